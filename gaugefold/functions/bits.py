"""Bitmask helpers that store a set of up to 64 positions, such as the minutes of an hour, in one long.

``bit_or`` merges these sets with map-side aggregation, which ``count_distinct`` and ``collect_set`` cannot do.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(position: Column) -> Column:
    """Return a bitmask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def highest_set_bit(mask: Column) -> Column:
    """Return the position of the highest set bit, or -1 if no bit is set."""
    return F.length(F.ltrim(F.bin(mask), F.lit("0"))) - 1
