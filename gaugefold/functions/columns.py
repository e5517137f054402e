"""Helpers for adding expensive computed columns to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns like ``withColumns``, but evaluate each expression only once per row.

    Spark inlines a regular column's expression into every filter and aggregate that references it.
    Generator output is not inlined, which avoids recomputing expensive expressions.
    """
    struct_array = F.array(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )
    return (
        input_df.withColumn("_computed", struct_array)
        .select("*", F.inline_outer("_computed"))
        .drop("_computed")
    )
