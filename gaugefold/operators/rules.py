"""Input range and aggregation rules for one incremental rollup run, from its last watermark to the next."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.times import DAY, MINUTE, WEEK, Grain, day_of_week
from gaugefold.operators.rollup import roll_up_messages, roll_up_rows


@dataclass(frozen=True)
class StandardRules:
    """Rules that roll up each bucket once, after it has closed, into one row per sensor."""

    grain: Grain

    @property
    def clock(self) -> str:
        """The input's watermark column. The minute grain uses ingest time so that no message is missed."""
        return "ingest_time" if self.grain == MINUTE else "sensed_time"

    @property
    def alignment(self) -> Grain:
        """The grain that all watermarks and stored timestamps are aligned to."""
        return self.grain

    @property
    def keeps_dates(self) -> bool:
        """Whether a row's bucket label depends only on its input, not on when the job ran."""
        return True

    def next_mark(self, as_of: datetime) -> datetime:
        return self.alignment.floor(as_of)

    def limit(self, watermark: datetime) -> datetime:
        """Return the exclusive upper bound of the `clock` values processed at ``watermark``.

        A run filters the untransformed column between two limits, so the predicate can prune the scan.
        """
        return watermark if self.grain == MINUTE else self.grain.ceil(watermark)

    def roll_up(self, df: DataFrame, watermark: Column) -> DataFrame:
        """Aggregate one run's input, adding a ``source_rows`` count and the watermark as ``rolled_at``."""
        aggregate = roll_up_messages if self.grain == MINUTE else roll_up_rows
        return aggregate(df, self.grain.start("sensed_time")).withColumn(
            "rolled_at", watermark
        )


@dataclass(frozen=True)
class LegacyRules(StandardRules):
    """Rules used to populate the existing tables, for row-level validation of a migration.

    They have three quirks. A run includes the open bucket and skips the one at its last watermark. Rows
    are grouped by untruncated timestamp and only labelled with the bucket, so labels can be duplicated.
    The weekly watermark advances by day, and each row's label is the run date minus the row's weekday number.
    """

    @property
    def alignment(self) -> Grain:
        return DAY if self.grain == WEEK else self.grain

    @property
    def keeps_dates(self) -> bool:
        return self.grain != WEEK

    def limit(self, watermark: datetime) -> datetime:
        return self.alignment.floor(watermark) + self.alignment.length

    def roll_up(self, df: DataFrame, watermark: Column) -> DataFrame:
        """Aggregate using the legacy rules. ``watermark`` may vary by row to compute multiple runs at once."""
        if self.grain == WEEK:
            bucket_label = DAY.start_of_number(
                DAY.number("rolled_at") - day_of_week("sensed_time")
            )
        else:
            bucket_label = self.grain.start("sensed_time")
        aggregate = roll_up_messages if self.grain == MINUTE else roll_up_rows
        rollups = aggregate(
            df.withColumn("rolled_at", watermark), F.col("sensed_time"), "rolled_at"
        )
        return rollups.withColumn("sensed_time", bucket_label)
