"""Helpers for joining narrow, materialized lookup tables back to wide DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000
BROADCAST_TEXT_BYTES = 32 << 20


def prepare_lookup(stored: DataFrame) -> DataFrame:
    """Add a size-based hint to a narrow, materialized lookup table before joining it to a much wider one.

    Runs an action to measure the table. With at most ``BROADCAST_ROWS`` rows and ``BROADCAST_TEXT_BYTES`` of
    string and binary data, it is broadcast to avoid shuffling the wide side. Otherwise both sides are
    shuffled, with a rebalance hint that lets adaptive query execution split a skewed key.
    """
    size_exprs = (
        F.sum(F.octet_length(name))
        for name, dtype in stored.dtypes
        if dtype in ("string", "binary")
    )
    row_count, *column_bytes = stored.agg(
        F.count("*"), *map(F.zeroifnull, size_exprs)
    ).first()
    can_broadcast = (
        row_count <= BROADCAST_ROWS and sum(column_bytes) <= BROADCAST_TEXT_BYTES
    )
    return F.broadcast(stored) if can_broadcast else stored.hint("rebalance")
