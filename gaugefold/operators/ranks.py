"""Exact order statistics of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugefold.functions.times import floor_div
from gaugefold.operators.combine import drop_null_rows


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, Fraction],
    bin_bits: int = 16,
) -> DataFrame:
    """Return ``value_count`` and the ``ceil(q * n)``-th smallest value for each ``q``, per group of n non-null integers.

    Equal values are counted before the first shuffle. A running total over coarse bins then locates
    the bin containing each rank, and only that bin's values (at most ``2 ** bin_bits``) are sorted.
    Rows with a null key are dropped.
    """
    values = drop_null_rows(df.select(*keys, value.alias("value")), *keys, "value")
    non_nullable_bin = F.zeroifnull(F.shiftright("value", bin_bits))
    histogram = (
        values.groupBy(*keys, "value").count().withColumn("bin", non_nullable_bin)
    )

    def contains_quantile(q: Fraction) -> Column:
        rank = -floor_div(-F.col("total") * q.numerator, q.denominator)
        return (F.col("below") < rank) & (rank <= F.col("below") + F.col("count"))

    def count_preceding(window) -> Column:
        return F.sum("count").over(window) - F.col("count")

    group_window = Window.partitionBy(*keys)
    target_bins = (
        histogram.groupBy(*keys, "bin")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "below": count_preceding(group_window.orderBy("bin")),
                "total": F.sum("count").over(group_window),
            }
        )
        .filter(
            F.array_contains(F.array(*map(contains_quantile, quantiles.values())), True)
        )
        .select(*keys, "bin", "below", "total")
    )
    bin_window = Window.partitionBy(*keys, "bin").orderBy("value")
    quantile_exprs = (
        F.max(F.when(contains_quantile(q), F.col("value"))).alias(name)
        for name, q in quantiles.items()
    )
    return (
        histogram.join(target_bins, [*keys, "bin"])
        .withColumn("below", F.col("below") + count_preceding(bin_window))
        .groupBy(*keys)
        .agg(F.max("total").alias("value_count"), *quantile_exprs)
    )
