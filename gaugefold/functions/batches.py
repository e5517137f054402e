"""Helpers for applying NumPy functions to the Arrow batches of a DataFrame."""

import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from gaugefold.schemas import make_schema

Batches = Iterator[pa.RecordBatch]

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


class Segments(NamedTuple):
    """Time series segments: one metadata row each in ``heads``, with all points concatenated in ``x`` and ``y``."""

    heads: pa.RecordBatch
    counts: np.ndarray
    x: np.ndarray
    y: np.ndarray


def map_batches(
    rows: DataFrame,
    func: Callable[[Batches], Batches],
    kept: Sequence[str],
    **new_fields: DataType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must return the ``kept`` columns followed by ``new_fields``."""
    return rows.mapInArrow(
        func,
        make_schema(StructType([rows.schema[name] for name in kept]), **new_fields),
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create a vectorized UDF that calls ``func`` once per batch, with one Arrow array per argument."""
    return F.arrow_udf(func, return_type)


def get_value_lengths(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Return the length of each list or byte string in a column."""
    length_func = (
        pc.list_value_length
        if pa.types.is_nested(batch[column].type)
        else pc.binary_length
    )
    return length_func(batch[column]).to_numpy().astype(np.int64)


def flatten_list_column(
    batch: pa.RecordBatch, column: str, missing: int | None = None
) -> np.ndarray:
    """Flatten a list column into one array. The fill value ``missing`` is required if any element is null."""
    values = batch[column].flatten()
    return (values.fill_null(missing) if values.null_count else values).to_numpy()


def integers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """Convert a non-null integer column to an int64 array."""
    return batch[column].to_numpy().astype(np.int64)


def slice_batches(
    batches: Batches, column: str, target_size: int = 1_000_000
) -> Batches:
    """Split batches into slices that each hold about ``target_size`` list elements in ``column``."""
    for batch in batches:
        lengths = get_value_lengths(batch, column)
        slice_ids = (np.cumsum(lengths) - lengths) // target_size
        _, starts, row_counts = np.unique(
            slice_ids, return_index=True, return_counts=True
        )
        yield from (
            batch.slice(start, count) for start, count in zip(starts, row_counts)
        )


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the row indices where any of ``keys`` changes, including the first row. Keys must be non-null."""
    key_changes = [
        pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
        for key in keys
    ]
    return np.flatnonzero(np.r_[True, np.logical_or.reduce(key_changes)])


def output(
    batch: pa.RecordBatch,
    kept: Sequence[str],
    repeats: np.ndarray | int = 1,
    **new_columns,
) -> pa.RecordBatch:
    """Build an output batch: select ``kept``, repeat each row ``repeats`` times, and append ``new_columns``."""
    result = batch.select(list(kept)).take(np.arange(batch.num_rows).repeat(repeats))
    for name, values in new_columns.items():
        result = result.append_column(name, pa.array(values))
    return result
