"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from gaugefold.functions.times import HOUR, to_micros, utc
from gaugefold.operators.rules import LegacyRules, StandardRules
from gaugefold.operators.schedule import RUN_DELAYS
from gaugefold.plans import backfill, charts, ingest, rollups, sizing, upkeep, views
from gaugefold.plans.warehouse import Warehouse
from gaugefold.queries.catalog import all_queries
from gaugefold.schemas import CHANGE_FEED, RAW
from gaugefold.session import build_session
from gaugefold.sources import csv_lines, synthetic
from gaugefold.sources.files import Folder, write_parquet
from gaugefold.sources.partitioned import ConcurrentModificationError
from gaugefold.streaming import alerts, windows
from gaugefold.streaming.ingest import (
    start_change_follower,
    start_file_loader,
    start_resend_filter,
    start_test_feed,
)
from gaugefold.streaming.sinks import await_queries

logger = logging.getLogger(__name__)

# Streaming jobs with a Parquet file source: job name -> (start function, input schema).
_PARQUET_STREAMS = {
    "changes": (start_change_follower, CHANGE_FEED),
    "messages": (start_resend_filter, RAW),
    "minutes": (windows.start_minute_rollup, RAW),
    "chain": (windows.start_rollup_chain, RAW),
    "charts": (windows.start_hourly_charts, RAW),
    "silences": (alerts.start_silence_watch, RAW),
}


def _load(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the CSV files in a folder, skipping lines that were already loaded."""
    ingest.load_lines(
        warehouse, csv_lines.read_landed_files(warehouse.spark, args.folder)
    )


def _refresh_rollups(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Refresh the minute, hour, day and week rollup tables. Run every minute."""
    messages_df = (
        warehouse.spark.read.schema(RAW).parquet(args.input) if args.input else None
    )
    rules = LegacyRules if args.legacy else StandardRules
    rollups.run_cascade(
        warehouse,
        args.as_of - args.lag,
        messages_df,
        rules,
        None if args.no_wait else RUN_DELAYS,
    )


def _refresh_charts(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Downsample closed hours to chart points. Run every hour."""
    charts.downsample_closed_hours(
        warehouse, args.as_of - args.lag - RUN_DELAYS[HOUR], threshold=args.points
    )


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild rollups and charts for days with late-arriving messages, and print those days."""
    run_backfill = backfill.backfill_streamed if args.streamed else backfill.backfill
    for day in run_backfill(warehouse, args.arrived_since):
        print(day)


def _run_maintenance(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact small files, compress old partitions, drop expired ones, and list retired paths. Run every hour."""
    upkeep.run_maintenance(warehouse, args.as_of, args.retention_days)
    for table in warehouse.growing_tables:
        for path, is_retired, since, size in table.leftovers():
            if is_retired:
                print(path, since.isoformat(timespec="seconds"), size, sep="\t")
            else:
                logger.warning(
                    "%s belongs to a write that is still running or has failed since %s",
                    path,
                    since,
                )


def _distribute(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Shard the raw table and the four rollup tables by sensor id, all with the given number of shards."""
    for table in warehouse.core_tables.values():
        upkeep.distribute(table, args.shards)


def _show_table_sizes(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Show the row count and size of the raw table and the four rollup tables."""
    sizing.compute_table_sizes(warehouse).show()


def _run_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run Spark SQL on the warehouse views (sensors, sensors_by_hour, rollup_progress, etc.) and show the result."""
    views.create_views(warehouse)
    warehouse.spark.sql(args.statement).show(truncate=False)


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write the raw table to a new folder as headerless CSV files."""
    csv_lines.write_export(warehouse.raw.read(), args.folder)


def _generate(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load synthetic messages for a past period, or stream them every minute if no period is given."""
    sensor_master_df = synthetic.generate_sensor_master(warehouse.spark, args.sensors)
    if args.period:
        start, end = args.period
        load_progress = {f"generated from {start.isoformat()}": to_micros(end)}
        ingest.load_messages(
            warehouse,
            synthetic.generate_messages(sensor_master_df, start, end),
            load_progress,
        )
    else:
        rate_df = warehouse.spark.readStream.format("rate").load()
        await_queries(
            start_test_feed(warehouse, rate_df, sensor_master_df, timedelta(seconds=10))
        )


def _run_stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job on files as they arrive in a folder."""
    if args.job == "csv":
        await_queries(start_file_loader(warehouse, args.folder, args.every))
    else:
        start_job, schema = _PARQUET_STREAMS[args.job]
        await_queries(
            start_job(
                warehouse,
                warehouse.spark.readStream.schema(schema).parquet(args.folder),
                args.every,
            )
        )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of input tables."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_parquet(result_df, args.output)
    else:
        result_df.show(truncate=40)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    """Open the warehouse. To catch mistyped paths, only commands that supply their own input may create one."""
    has_input = args.command in ("load", "generate", "follow") or getattr(
        args, "input", None
    )
    if not has_input and not Folder(spark, args.warehouse).names():
        raise SystemExit(f"gaugefold: no warehouse at {args.warehouse}")
    return Warehouse(spark, args.warehouse)


def _make_duration_parser(unit: str) -> Callable[[str], timedelta]:
    return lambda value: timedelta(**{unit: float(value)})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gaugefold", description="Times are ISO 8601, and UTC without an offset."
    )
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, with_as_of: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.add_argument("warehouse", help="folder that holds the tables")
        subparser.set_defaults(
            run=lambda spark, args: handler(_open_warehouse(spark, args), args)
        )
        if with_as_of:
            subparser.add_argument(
                "--as-of",
                type=utc,
                default=datetime.now(UTC),
                help="run time (default: now)",
            )
        if handler in (_refresh_rollups, _refresh_charts):
            lag_help = "minutes to stay behind, so that fewer hours close before their files have landed"
            subparser.add_argument(
                "--lag",
                type=_make_duration_parser("minutes"),
                default=timedelta(),
                help=lag_help,
            )
        return subparser

    add_command("load", _load).add_argument("folder")

    rollup_parser = add_command("roll-up", _refresh_rollups, with_as_of=True)
    rollup_parser.add_argument(
        "--input", help="Parquet files of raw messages to read instead of the raw table"
    )
    rollup_parser.add_argument(
        "--legacy",
        action="store_true",
        help="use the rules that existing tables were filled by",
    )
    rollup_parser.add_argument(
        "--no-wait",
        action="store_true",
        help="close buckets at their end, not by the timetable",
    )

    add_command("chart", _refresh_charts, with_as_of=True).add_argument(
        "--points", type=int, default=120, help="per sensor and hour"
    )
    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "--arrived-since",
        type=utc,
        help="default: since the last backfill; if streamed, ever",
    )
    backfill_parser.add_argument(
        "--streamed",
        action="store_true",
        help="for tables that 'follow' fills by windows",
    )
    retention_help = "for raw messages (default: keep all)"
    add_command("upkeep", _run_maintenance, with_as_of=True).add_argument(
        "--retention-days", type=_make_duration_parser("days"), help=retention_help
    )
    add_command("distribute", _distribute).add_argument("shards", type=int)
    add_command("sql", _run_sql).add_argument("statement")
    add_command("sizes", _show_table_sizes)
    add_command("export", _export).add_argument("folder")

    generate_parser = add_command("generate", _generate)
    generate_parser.add_argument("--sensors", type=int, default=1024)
    generate_parser.add_argument(
        "--period", type=utc, nargs=2, metavar=("START", "END")
    )

    follow_parser = add_command("follow", _run_stream)
    follow_parser.add_argument("job", choices=["csv", *_PARQUET_STREAMS])
    follow_parser.add_argument("folder")
    follow_parser.add_argument(
        "--every",
        type=_make_duration_parser("seconds"),
        help="seconds between batches (default: catch up, stop)",
    )

    query_parser = subparsers.add_parser(
        "query", help=inspect.getdoc(_run_query), description=inspect.getdoc(_run_query)
    )
    query_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, using the given Spark session or creating a new one."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gaugefold").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(args.master), args)
    except (rollups.RunBeforeWatermarkError, ConcurrentModificationError) as exc:
        raise SystemExit(f"gaugefold: {exc}") from exc
