"""Helpers for building and inspecting test rows and tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugefold.functions.times import utc
from gaugefold.schemas import READINGS_PER_MESSAGE
from gaugefold.sources.tables import INPUT_SCHEMAS, table_path


def number(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def to_datetime(value: datetime | str) -> datetime:
    return utc(value) if isinstance(value, str) else value


def make_message(
    event_time,
    readings: Sequence = (1,),
    ingested=None,
    sensor: tuple[int, str] = (7, "TP-7"),
) -> tuple:
    """Build a wide message row with null-padded readings. ``ingested`` defaults to ``event_time`` plus 65 seconds."""
    ingestion_time = (
        to_datetime(ingested)
        if ingested
        else to_datetime(event_time) + timedelta(seconds=65)
    )
    padding = [None] * (READINGS_PER_MESSAGE - len(readings))
    return (
        *sensor,
        to_datetime(event_time),
        ingestion_time,
        *map(number, readings),
        *padding,
    )


def make_rollup_row(
    event_time,
    avg_value,
    min_value=None,
    max_value=None,
    sensor: tuple[int, str] = (7, "TP-7"),
) -> tuple:
    return (
        *sensor,
        to_datetime(event_time),
        *map(number, (avg_value, min_value, max_value)),
    )


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [tuple(row.values()) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Any missing from ``tables`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, ()), schema),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def get_parquet_mtimes(directory: str) -> dict[str, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts input rows read by the block's Spark stages. Call it only after the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return int(jvm_context.dagScheduler().nextStageId())

    def count_input_rows() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
            for stage_id in stage_ids
        )

    first_stage_id = get_next_stage_id()
    yield count_input_rows
    stage_ids = range(first_stage_id, get_next_stage_id())
