"""Rollup jobs using the standard and legacy rules, and reports on their schedule."""

from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType

from gaugefold.functions.times import (
    DAY,
    HOUR,
    MAX_TIMESTAMP,
    MINUTE,
    ROLLUP_GRAINS,
    WEEK,
    between,
    from_micros,
    instant,
    is_one_of,
    start_of_day,
    utc,
)
from gaugefold.operators import rollup, schedule
from gaugefold.operators.combine import labelled_union
from gaugefold.operators.rules import LegacyRules, StandardRules
from gaugefold.plans.backfill import rebuild_days, rebuild_hours
from gaugefold.plans.ingest import load_lines, load_messages
from gaugefold.plans.rollups import RollupJob, merge_hour_totals, run_cascade
from gaugefold.plans.upkeep import drop_expired
from gaugefold.plans.warehouse import Warehouse
from gaugefold.queries.common import FIRST_LOAD
from gaugefold.schemas import ROLLUP, make_schema
from gaugefold.session import run_concurrently
from gaugefold.sources.files import work_folder
from gaugefold.sources.partitioned import PartitionedTable
from gaugefold.sources.tables import read_table

# Each job's source table, and a scheduled run time near the end of that table's data.
_SOURCES = {
    MINUTE: "sensors",
    HOUR: "minute_history",
    DAY: "hour_history",
    WEEK: "day_history",
}
_RUN_TIMES = {
    MINUTE: utc("2025-01-06 02:00:30"),
    HOUR: utc("2024-12-25 23:01"),
    DAY: utc("2024-12-18 00:10"),
    WEEK: utc("2024-10-21 02:00"),
}
_AS_OF = utc("2025-01-06 02:00")
_LEGACY_START = utc("2024-12-28")
_PLANT_ZONE = "America/Chicago"

_RUN_ROLLUP_SCHEMA = make_schema(make_schema(rolled_at=TimestampType()), ROLLUP)


def _run_job_once(
    spark: SparkSession, data_dir: str, rules: StandardRules
) -> DataFrame:
    """Resume a job from its ``rollup_progress`` watermark, run it once if due, and return the appended rows."""
    grain = rules.grain
    job = RollupJob(
        rules,
        read_table(spark, data_dir, _SOURCES[grain]),
        Warehouse.fresh(spark).rollups[grain],
    )
    job.set_up(
        schedule.get_latest_watermarks(
            read_table(spark, data_dir, "rollup_progress")
        ).get(grain)
    )
    if job.is_due(_RUN_TIMES[grain]):
        job.run(_RUN_TIMES[grain])
    return job.target.read()


def _run_initial_cascade(
    spark: SparkSession, data_dir: str, rules: type[StandardRules], as_of: datetime
) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    run_cascade(warehouse, as_of, read_table(spark, data_dir, "sensors"), rules)
    return labelled_union(
        "grain",
        {grain.name: table.read() for grain, table in warehouse.rollups.items()},
    )


def rollup_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages ingested since the last watermark by sensor and minute."""
    return _run_job_once(spark, data_dir, StandardRules(MINUTE))


def rollup_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate minute rows into the hours that have closed since the last watermark."""
    return _run_job_once(spark, data_dir, StandardRules(HOUR))


def rollup_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hour rows into the days that have closed since the last watermark."""
    return _run_job_once(spark, data_dir, StandardRules(DAY))


def rollup_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate day rows into the weeks (Sunday to Saturday) that have closed since the last watermark."""
    return _run_job_once(spark, data_dir, StandardRules(WEEK))


def rollup_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the four rollup tables and populate them from raw messages in order: minute, hour, day, week."""
    return _run_initial_cascade(spark, data_dir, StandardRules, _AS_OF)


def rollup_minute_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy minute job, which includes the open minute and groups by the untruncated timestamp."""
    return _run_job_once(spark, data_dir, LegacyRules(MINUTE))


def rollup_hour_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy hour job, which emits one row per input minute, labelled with its hour."""
    return _run_job_once(spark, data_dir, LegacyRules(HOUR))


def rollup_day_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy day job, which emits one row per input hour, labelled with its day."""
    return _run_job_once(spark, data_dir, LegacyRules(DAY))


def rollup_week_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy week job, which emits one row per input day, dated backwards from the run date."""
    return _run_job_once(spark, data_dir, LegacyRules(WEEK))


def rollup_cascade_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four legacy jobs, to validate a migration against the existing tables."""
    return _run_initial_cascade(spark, data_dir, LegacyRules, _AS_OF)


def rollup_minute_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery over five minute-job runs: one fails before committing and one is a no-op."""
    path = work_folder(spark, "minute")
    messages = read_table(spark, data_dir, "sensors")

    def create_job() -> RollupJob:
        return RollupJob(
            StandardRules(MINUTE),
            messages,
            PartitionedTable(spark, path, _RUN_ROLLUP_SCHEMA),
        )

    create_job().set_up(schedule.INITIAL_WATERMARK)
    create_job().run(utc("2024-12-29"))
    create_job().write(utc("2025-01-01"))
    for as_of in ("2025-01-04", "2025-01-04 00:00:30", "2025-01-07"):
        create_job().run(utc(as_of))
    return create_job().target.read()


def rollup_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each job's watermark and the input backlog for its next run."""
    sources = {
        grain: read_table(spark, data_dir, name) for grain, name in _SOURCES.items()
    }
    return schedule.compute_backlog(
        read_table(spark, data_dir, "rollup_progress"), sources, _AS_OF
    )


def rollup_hour_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the hour rollup on the production schedule, excluding messages that arrived too late."""
    return schedule.simulate_scheduled_hours(read_table(spark, data_dir, "sensors"))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late messages per sensor and day that missed the hour, day and week jobs and need a backfill."""
    return schedule.build_late_messages_report(read_table(spark, data_dir, "sensors"))


def legacy_schedule_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily counts of messages reaching the legacy and standard tables on the production schedule."""
    return schedule.compute_schedule_coverage(
        read_table(spark, data_dir, "sensors"), _LEGACY_START
    )


def legacy_timetable_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the four legacy rollups on their production schedule, as a baseline for validating a migration."""
    base_dir = work_folder(spark, "legacy")
    source_df = read_table(spark, data_dir, "sensors")
    rollups = {}
    for grain in ROLLUP_GRAINS:
        table = PartitionedTable(
            spark,
            f"{base_dir}/{grain.name}",
            _RUN_ROLLUP_SCHEMA,
            WEEK if grain == WEEK else DAY,
        )
        table.overwrite(schedule.simulate_legacy_runs(source_df, grain, _LEGACY_START))
        source_df = rollups[grain.name] = table.read()
    return labelled_union("grain", rollups).drop("rolled_at")


def rollup_as_files_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV lines in four batches by arrival, running the minute job after each to count every line exactly once."""
    lines = read_table(spark, data_dir, "landing_lines")
    root = work_folder(spark, "warehouse")
    minute_table = PartitionedTable(
        spark, f"{root}/minute", make_schema(_RUN_ROLLUP_SCHEMA, source_rows=LongType())
    )
    run_times = [
        utc("2024-12-29"),
        utc("2025-01-01"),
        _AS_OF,
        MINUTE.floor(MAX_TIMESTAMP),
    ]
    batch_filters = [
        between("file_time", start, end) for start, end in pairwise([None, *run_times])
    ]
    max_file_times = lines.agg(
        *(
            F.unix_micros(F.max(F.when(cond, F.col("file_time"))))
            for cond in batch_filters
        )
    ).first()
    for batch_filter, max_file_time, run_time in zip(
        batch_filters, max_file_times, run_times
    ):
        warehouse = Warehouse(spark, root, clock=partial(from_micros, max_file_time))
        if max_file_time is not None:
            load_lines(warehouse, lines.filter(batch_filter))
        RollupJob(StandardRules(MINUTE), warehouse.raw, minute_table).run(run_time)
    run_no = F.array_position(
        F.array(*map(instant, run_times)), F.col("rolled_at")
    ).cast("int")
    return minute_table.read().select(
        run_no.alias("run_no"), *ROLLUP.names, F.col("source_rows").alias("messages")
    )


def rollup_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hour table up to an ingest cutoff, then backfill only the day partitions affected by later messages."""
    cutoff = utc("2025-01-04")
    warehouse = Warehouse.fresh(spark)
    messages = read_table(spark, data_dir, "sensors")
    hour_table = warehouse.rollups[HOUR]
    hour_table.overwrite(
        rollup.hour_rollup(messages.filter(between("ingest_time", None, cutoff)))
    )
    affected_days = hour_table.partitions_of(
        messages.filter(between("ingest_time", cutoff, None))
    )
    rebuild_hours(warehouse, messages, affected_days)
    return hour_table.read().withColumn(
        "rebuilt", is_one_of(hour_table.partition(), affected_days)
    )


def rollup_backfill_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all four grains from on-time messages, expire old raw partitions, and backfill retained days with late data."""
    warehouse = Warehouse.fresh(spark)
    messages = read_table(spark, data_dir, "sensors").filter(
        between("ingest_time", None, _AS_OF)
    )
    run_concurrently(
        spark,
        lambda: load_messages(warehouse, messages, FIRST_LOAD),
        lambda: run_cascade(warehouse, _AS_OF, messages.filter(schedule.is_on_time())),
    )
    drop_expired(warehouse.raw, _AS_OF, timedelta(days=7))
    rebuilt_days = rebuild_days(
        warehouse, warehouse.raw.read().filter(~schedule.is_on_time())
    )

    def read_with_rebuilt_flag(table: PartitionedTable) -> DataFrame:
        rebuilt_partitions = {
            table.period.floor(start_of_day(day)).date() for day in rebuilt_days
        }
        return table.read().withColumn(
            "rebuilt", is_one_of(table.partition(), rebuilt_partitions)
        )

    return labelled_union(
        "grain",
        {
            grain.name: read_with_rebuilt_flag(table)
            for grain, table in warehouse.rollups.items()
        },
    )


def rollup_hour_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert messages, in three batches by ingest time, into one reading-weighted row per sensor and hour."""
    warehouse = Warehouse.fresh(spark)
    messages = read_table(spark, data_dir, "sensors")
    for batch_id, (start, end) in enumerate(
        pairwise([None, utc("2024-12-30"), utc("2025-01-03"), None])
    ):
        merge_hour_totals(
            warehouse, messages.filter(between("ingest_time", start, end)), batch_id
        )
    return warehouse.hour_totals.read()


def rollup_minute_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute table from array-layout messages, looking up names in the sensor master."""
    minute_table = Warehouse.fresh(spark).rollups[MINUTE]
    array_messages, sensor_master = (
        read_table(spark, data_dir, name) for name in ("sensor_arrays", "sensor_master")
    )
    minute_table.overwrite(rollup.array_minute_rollup(array_messages, sensor_master))
    return minute_table.read()


def rollup_average_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the difference between the cascade's average of averages and the true daily mean."""
    return rollup.compute_average_drift(read_table(spark, data_dir, "sensors"))


def rollup_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hour rows by calendar day in the plant's time zone, accounting for DST transitions."""
    return rollup.local_day_rollup(
        read_table(spark, data_dir, "hour_history"), _PLANT_ZONE
    )


def rollup_family_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hour rows by day and sensor family, derived from the name in the sensor master."""
    hour_history, sensor_master = (
        read_table(spark, data_dir, name) for name in ("hour_history", "sensor_master")
    )
    return rollup.family_day_rollup(hour_history, sensor_master)


def rebuild_weeks_from_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the week table using the data retained for each period: raw, minute, hour or day rows."""
    history = {
        grain: read_table(spark, data_dir, f"{grain.name}_history")
        for grain in (MINUTE, HOUR, DAY)
    }
    week_df = rollup.roll_up_weeks_from_all_grains(
        read_table(spark, data_dir, "sensors"), history
    )
    week_table = PartitionedTable(
        spark, work_folder(spark, "week"), week_df.schema, WEEK
    )
    week_table.overwrite(week_df)
    return week_table.read()
