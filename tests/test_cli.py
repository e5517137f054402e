"""End-to-end CLI tests that run commands in sequence, as an operator would."""

import pytest

from gaugefold.cli import main
from gaugefold.functions.times import HOUR, MINUTE
from gaugefold.plans.warehouse import Warehouse
from gaugefold.queries.catalog import all_queries
from gaugefold.schemas import RAW
from tests.rows import collect_sorted


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_end_to_end_generate_rollup_chart_export_and_load(
    spark, warehouse, tmp_path, run, capsys
):
    for _ in range(2):
        run(
            "generate",
            warehouse.root,
            "--sensors",
            3,
            "--period",
            "2024-06-01T23:00",
            "2024-06-02T01:00",
        )
    run("roll-up", warehouse.root, "--as-of", "2024-06-03T02:00")
    run("chart", warehouse.root, "--as-of", "2024-06-03T02:00", "--points", 10)
    run("backfill", warehouse.root, "--arrived-since", "2024-06-02T00:30")
    assert capsys.readouterr().out == "2024-06-02\n"
    assert [table.read().count() for table in warehouse.core_tables.values()] == [
        360,
        360,
        6,
        6,
        3,
    ]
    assert warehouse.chart_points.read().count() == 60

    run("distribute", warehouse.root, 2)
    assert {table.version().shards for table in warehouse.core_tables.values()} == {2}
    run("export", warehouse.root, tmp_path / "export")
    target_warehouse = Warehouse(spark, str(tmp_path / "copy"))
    run("load", target_warehouse.root, tmp_path / "export")
    run("follow", target_warehouse.root, "csv", tmp_path / "export")
    assert collect_sorted(target_warehouse.raw.read(), *RAW.names) == collect_sorted(
        warehouse.raw.read(), *RAW.names
    )

    run("upkeep", warehouse.root, "--as-of", "2024-06-09", "--retention-days", 7)
    assert f"{warehouse.raw.path}/data/" in capsys.readouterr().out
    assert (warehouse.raw.read().count(), warehouse.rollups[HOUR].read().count()) == (
        180,
        6,
    )
    run("sizes", warehouse.root)
    assert "kB" in capsys.readouterr().out
    run(
        "sql",
        warehouse.root,
        "SELECT (SELECT count(*) FROM sensors_by_day) || '/' || count(*) FROM rollup_progress",
    )
    assert "6/4" in capsys.readouterr().out


def test_roll_up_reads_plain_parquet_input(warehouse, plant_dir, run):
    run(
        "roll-up",
        warehouse.root,
        "--input",
        f"{plant_dir}/sensors.parquet",
        "--as-of",
        "2025-01-06",
        "--no-wait",
    )
    assert not warehouse.rollups[MINUTE].read().isEmpty()
    with pytest.raises(SystemExit, match="after the run time"):
        run("roll-up", warehouse.root, "--as-of", "2025-01-06", "--lag", 1)


def test_missing_warehouse_exits_without_creating_it(tmp_path, run):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("roll-up", tmp_path / "typo")
    assert not (tmp_path / "typo").exists()


def test_query_command_writes_parquet_output(spark, awkward_dir, tmp_path, run):
    run("query", "generate_trial_load", awkward_dir, "--output", tmp_path / "result")
    sensor_counts_df = (
        spark.read.parquet(str(tmp_path / "result")).groupBy("sensor_id").count()
    )
    assert collect_sorted(sensor_counts_df, "count") == [(60,)] * 9


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in all_queries().values())
