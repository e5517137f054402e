"""Global ordering through range partitioning, avoiding a single-task sort."""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MAX_RANGES = 1 << 16
_RANGES_PER_TASK = 8
_SAMPLES_PER_RANGE = 16


@dataclass(frozen=True)
class KeyRanges:
    """Contiguous ranges of integer or string keys, each defined by its inclusive lower bound."""

    firsts: Column
    count: int

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyRanges":
        """Build ranges with similar distinct key counts: a few per shuffle partition, up to ``MAX_RANGES``.

        Bounds come from a hash-based sample of about 16 keys per range, so they are stable across retries.
        """
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_ranges = min(MAX_RANGES, _RANGES_PER_TASK * num_partitions)
        keys = df.select(F.col(key).alias("key")).filter("key IS NOT NULL")
        distinct_count, min_key = keys.agg(
            F.approx_count_distinct("key"), F.min("key")
        ).first()
        sample_modulus = distinct_count // (target_ranges * _SAMPLES_PER_RANGE) + 1
        sample = (
            keys.filter(F.pmod(F.xxhash64("key"), F.lit(sample_modulus)) == 0)
            .distinct()
            .collect()
        )
        bounds = sorted({min_key, *(row.key for row in sample)})[::_SAMPLES_PER_RANGE]
        return cls(
            F.from_json(F.lit(json.dumps(bounds)), ArrayType(df.schema[key].dataType)),
            len(bounds),
        )

    def number(self, key: str) -> Column:
        """Return each key's zero-based range index using binary search. Nulls are placed after all ranges."""
        strides = F.lit(
            [1 << power for power in reversed(range(self.count.bit_length()))]
        )

        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(self.firsts, index + stride) <= F.col(key), index + stride
            ).otherwise(index)

        return F.when(F.col(key).isNull(), self.count).otherwise(
            F.aggregate(strides, F.lit(0), advance)
        )


def assign_positions(keys: DataFrame, key: str) -> DataFrame:
    """Assign distinct keys a zero-based ``position`` in ascending order (strings by code point, nulls last)."""
    bucketed = keys.select(key, KeyRanges.of(keys, key).number(key).alias("range"))
    sizes = bucketed.groupBy("range").count()
    # One row per range, so ``MAX_RANGES`` bounds both this unpartitioned window and the broadcast.
    offsets = sizes.select(
        "range",
        (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("before"),
    )
    local_index = F.row_number().over(Window.partitionBy("range").orderBy(key)) - 1
    return bucketed.join(F.broadcast(offsets), "range").select(
        key, (F.col("before") + local_index).alias("position")
    )
