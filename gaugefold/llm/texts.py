"""Utilities for processing a batch of texts as one NumPy byte array and wrapping such code as column functions."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from gaugefold.functions.batches import make_arrow_udf

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SLICE_SIZE = 1 << 20

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_HASH_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of contiguous segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """Byte ranges of the words in a batch. Text ``i`` has words ``offsets[i]`` to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Byte strings in a contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array that has no nulls."""
        binary = strings.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self.offsets) - 1, buffers)

    def is_one_of(self, byte_values: bytes) -> np.ndarray:
        """Return a boolean mask of the bytes that are in ``byte_values``."""
        return np.frombuffer(
            self.data.tobytes().translate(
                bytes(byte in byte_values for byte in range(256))
            ),
            bool,
        )

    def words(self, separators: bytes = WHITE_SPACE) -> Words:
        """Split each text into words, defined as maximal runs of non-separator bytes."""
        in_word = ~self.is_one_of(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return Words(
            starts,
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )


class RollingHash:
    """Polynomial hashes of arbitrary byte ranges, computed from prefix sums. Hashes depend on content, not position."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(data) + 1))[1:]
        terms *= data.astype(np.uint16) + np.uint16(1)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = np.cumprod(
            np.broadcast_to(_HASH_MULTIPLIER_INVERSE, len(data) + 1)
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])

    def windows(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` bytes. Only the high bits are well mixed."""
        return (self._sums[width:] - self._sums[:-width]) * self._shifts[:-width]


class WordCache:
    """Cache for the results of an expensive per-word function, local to each Python worker.

    Each entry takes about 150 bytes. A full cache evicts its newer half, since frequent words tend to be
    inserted first. Eviction and worker loss only affect performance.
    """

    def __init__(
        self, spark: SparkSession, capacity: int = 280_000, max_word_bytes: int = 48
    ):
        self._per_worker = spark.sparkContext.broadcast({})
        self._capacity = capacity
        self._longest = max_word_bytes

    def look_up(
        self, words: Texts, compute: Callable[[list[bytes]], Iterable[bytes]]
    ) -> tuple[pa.Array, pa.Array]:
        """Return the results for the distinct words and each word's index into them, computing any cache misses."""
        cache = self._per_worker.value
        if len(cache) > self._capacity:
            for _ in range(len(cache) - self._capacity // 2):
                cache.popitem()
        encoded = words.to_arrow().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        results = list(map(cache.get, distinct_words))
        miss_indices = [index for index, result in enumerate(results) if result is None]
        uncached_words = [distinct_words[index] for index in miss_indices]
        for index, word, result in zip(
            miss_indices, uncached_words, compute(uncached_words), strict=True
        ):
            results[index] = result
            if len(word) <= self._longest:
                cache[word] = result
        return pa.array(results, pa.binary()), encoded.indices


def whole_text(text: Column | str) -> Column:
    """Normalise a text column for the operators: nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def iter_slices(*columns: pa.Array, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes or elements over non-null text or list columns. Rows are never split."""
    length_funcs = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
        for column in columns
    )
    row_sizes = sum(
        length_func(column).to_numpy().astype(np.int64) + 1
        for length_func, column in zip(length_funcs, columns)
    )
    _, starts = np.unique(
        lengths_to_offsets(row_sizes)[:-1] // limit, return_index=True
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(row_sizes)])
    )


def map_slices(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    limit: int = SLICE_SIZE,
) -> Column:
    """Apply ``func`` as an Arrow UDF of type ``return_type``, splitting batches with `iter_slices` to bound task memory."""

    def apply_to_slices(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            yield from (
                func(*(array[row_slice] for array in arrays))
                for row_slice in iter_slices(*arrays, limit=limit)
            )
            pa.default_memory_pool().release_unused()

    return make_arrow_udf(apply_to_slices, return_type)(*columns)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *texts: Column | str,
    limit: int = SLICE_SIZE,
) -> Column:
    """Apply `map_slices` to text columns normalised by `whole_text`."""
    return map_slices(func, return_type, *map(whole_text, texts), limit=limit)


def make_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from arrays of equal length."""
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values)
        for values in fields.values()
    ]
    return pa.StructArray.from_arrays(arrays, list(fields))


def make_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def word_count(text: Column | str) -> Column:
    """Count the words in a text, splitting on ASCII whitespace. Returns 0 for null."""
    return map_texts(
        lambda strings: pa.array(np.diff(Texts.of(strings).words().offsets)),
        "long",
        text,
    )
