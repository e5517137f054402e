"""Table profiling: daily control totals, per-sensor row counts, partition coverage and sample rows."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.times import DAY, EPOCH, Grain, start_of_day
from gaugefold.functions.totals import count_and_sum_columns, reading_totals
from gaugefold.operators.combine import labelled_union
from gaugefold.schemas import MESSAGE_KEY


def compute_daily_control_totals(messages: DataFrame) -> DataFrame:
    """Compute the daily control totals used to reconcile a load with its source."""
    by_day_and_id = messages.groupBy(
        DAY.date("sensed_time").alias("sensed_date"), "sensor_id"
    )
    return (
        by_day_and_id.agg(
            *reading_totals(),
            F.min("sensed_time").alias("first"),
            F.max("sensed_time").alias("last"),
        )
        .groupBy("sensed_date")
        .agg(
            F.sum("source_rows").alias("messages"),
            F.count("*").alias("sensor_ids"),
            F.min("first").alias("first_sensed"),
            F.max("last").alias("last_sensed"),
            *(F.sum(name).alias(name) for name in ("value_count", "value_sum")),
        )
        .select(
            "sensed_date",
            "messages",
            "sensor_ids",
            "first_sensed",
            "last_sensed",
            *count_and_sum_columns(),
        )
    )


def build_sensor_inventory(
    tables: Mapping[str, DataFrame], bucket_keys: Sequence[str] = ("sensor_id",)
) -> DataFrame:
    """Return each sensor id's row count per table, as ``<name>_rows``, and its time range across all tables.

    Each table is first aggregated by ``bucket_keys``, which avoids a shuffle if it is bucketed by them.
    """
    aggs = [
        F.count("*").alias("rows"),
        F.min("sensed_time").alias("first"),
        F.max("sensed_time").alias("last"),
    ]
    stats = labelled_union(
        "table",
        {
            name: table.groupBy(*bucket_keys).agg(*aggs)
            for name, table in tables.items()
        },
    )
    return stats.groupBy("sensor_id").agg(
        *(
            F.sum(F.when(F.col("table") == name, F.col("rows")).otherwise(0)).alias(
                f"{name}_rows"
            )
            for name in tables
        ),
        F.min("first").alias("first_sensed"),
        F.max("last").alias("last_sensed"),
    )


def preview_keys(tables: Mapping[str, DataFrame], num_rows: int = 10) -> DataFrame:
    """Return the keys of up to ``num_rows`` arbitrary rows from each table."""
    samples = {
        name: table.select(*MESSAGE_KEY).limit(num_rows)
        for name, table in tables.items()
    }
    return labelled_union("table_name", samples)


def fill_missing_partitions(
    partitions: DataFrame, period: Grain, start: datetime, end: datetime
) -> DataFrame:
    """Add a row for each missing ``partition_date`` in the periods from ``start`` up to ``end``.

    Added rows have a ``row_count`` of zero. ``planned`` indicates whether a partition is in that range.
    """
    start_day, end_day = (
        (boundary - EPOCH).days for boundary in (period.floor(start), period.ceil(end))
    )
    day_numbers = partitions.sparkSession.range(
        start_day, end_day, period.length.days, numPartitions=1
    )
    calendar = day_numbers.select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("partition_date"),
        F.lit(True).alias("planned"),
    )
    return calendar.join(partitions, "partition_date", "full").fillna(
        {"planned": False, "row_count": 0}
    )


def build_day_calendar(
    df: DataFrame, first_day: date, as_of: datetime, lookahead: timedelta
) -> DataFrame:
    """Classify each daily partition as ``filled``, a ``gap``, ``ahead`` (not yet due) or ``outside`` the calendar."""
    day = F.col("partition_date")
    counts = df.groupBy(DAY.date("sensed_time").alias("partition_date")).agg(
        F.count("*").alias("row_count")
    )
    state = (
        F.when(~F.col("planned"), "outside")
        .when(F.col("row_count") > 0, "filled")
        .when(day < DAY.floor(as_of).date(), "gap")
        .otherwise("ahead")
    )
    return fill_missing_partitions(
        counts, DAY, start_of_day(first_day), as_of + lookahead
    ).select(
        day,
        DAY.start_of_number(F.unix_date(day)).alias("range_start"),
        DAY.start_of_number(F.unix_date(day) + 1).alias("range_end"),
        "row_count",
        state.alias("state"),
    )
