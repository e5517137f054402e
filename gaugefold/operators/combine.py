"""Join and union helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_IN_LIST_SIZE = 200


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with about one row per key.

    There is no broadcast hint, because lookups grow with the number of sensors. Spark broadcasts a
    lookup under its size threshold; above that, adaptive query execution splits the hot key across
    tasks. This requires both sides to be shuffled for the join itself, so the rebalance hint stops
    the join from reusing the shuffle of the aggregation that built the lookup.
    """
    return facts.join(lookup.hint("rebalance"), list(keys), how)


def isin_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build an IN filter from the distinct values of ``column``, so Parquet can skip pages before a join.

    If there are too many values to list, the filter matches every row.
    """
    values = [
        row[0]
        for row in df.select(column).distinct().limit(_MAX_IN_LIST_SIZE + 1).collect()
    ]
    return (
        F.col(column).isin(values) if len(values) <= _MAX_IN_LIST_SIZE else F.lit(True)
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``, before a step whose result feeds both sides of a join.

    Spark would otherwise infer different null filters for each side and compute the step twice.
    """
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``column`` with the label of each row's source."""
    return union_all(
        df.select(F.lit(label).alias(column), "*") for label, df in dfs.items()
    )
