"""Order MinHash sketches (Marçais et al., 2019) and banded alignment (Ukkonen, 1985) of word shingles."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugefold.llm.texts import (
    HASH_MULTIPLIER,
    RollingHash,
    Texts,
    make_list_array,
    lengths_to_offsets,
    map_texts,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
    make_struct_array,
)

_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_CACHE_BLOCK_SIZE = 1 << 18
_NARROW_MARGINS = 256, 4096
# Prevents floating-point error from rounding (1 - 0.8) * 10 down to 1.
_ROUNDING_TOLERANCE = 1e-9


class Shingles(NamedTuple):
    """Shingle hashes for a batch in text order, both plain and labelled with their per-text occurrence index."""

    plain: np.ndarray
    labelled: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, width: int) -> "Shingles":
        """Build shingles from lowercased, whitespace-delimited words. A text under ``width`` words is one shingle."""
        texts = Texts.of(pc.utf8_lower(strings))
        words = texts.words()
        word_counts = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(np.maximum(word_counts, width))
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = RollingHash(
            texts.data
        ).between(words.starts, words.ends)
        windows = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            windows = windows * HASH_MULTIPLIER + padded[shift : shift + len(windows)]
        lengths = np.diff(padded_offsets) - width + 1
        plain = mix64(
            windows[concat_ranges(padded_offsets[:-1], lengths)] + HASH_MULTIPLIER
        )
        offsets = lengths_to_offsets(lengths)
        return cls(
            plain,
            mix64(
                plain
                + _count_prior_occurrences(plain, offsets_to_segment_ids(offsets))
                * HASH_MULTIPLIER
            ),
            offsets,
        )


def _count_prior_occurrences(values: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each value within the same text."""
    order = np.argsort(values, kind="stable")
    positions = np.arange(len(values))
    is_first = np.r_[
        True, (np.diff(values[order]) != 0) | (np.diff(text_ids[order]) != 0)
    ]
    counts = np.empty(len(values), np.uint64)
    counts[order] = positions - np.maximum.accumulate(positions * is_first)
    return counts


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix, in time proportional to that length."""
    min_length = min(len(left), len(right))
    length = 0
    stride = 64
    while length < min_length:
        end = min(length + stride, min_length)
        mismatches = left[length:end] != right[length:end]
        if mismatches[first_mismatch := mismatches.argmax()]:
            return length + first_mismatch
        length, stride = end, 4 * stride
    return min_length


def banded_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int, margin: int | None = None
) -> int:
    """Return the edit distance of two non-empty sequences, or ``max_edits + 1`` if it exceeds ``max_edits``.

    For each edit count, tracks the furthest row reached on each diagonal, within the band from which
    the last cell is still reachable. ``margin`` narrows the band to that many diagonals around those
    of the first and last cells; the result may then overestimate the distance, but never underestimates it.
    """
    target_diagonal = len(right) - len(left)
    centre = max_edits + 1
    if abs(target_diagonal) > max_edits:
        return max_edits + 1
    margin = max_edits if margin is None else margin
    band_min = max(min(target_diagonal, 0) - margin, -len(left))
    band_max = min(max(target_diagonal, 0) + margin, len(right))
    furthest_rows = np.full(2 * max_edits + 3, -2)
    furthest_rows[centre] = -1
    for edits in range(max_edits + 1):
        low = max(-edits, target_diagonal - (max_edits - edits), band_min)
        high = min(edits, target_diagonal + (max_edits - edits), band_max)
        diagonals = np.arange(low, high + 1)
        padded_band = furthest_rows[centre + low - 1 : centre + high + 2]
        rows = np.maximum(
            np.maximum(padded_band[1:-1], padded_band[2:]) + 1, padded_band[:-2]
        )
        rows = np.minimum(np.minimum(rows, len(left)), len(right) - diagonals)
        columns = rows + diagonals
        for index in np.flatnonzero(
            left.take(rows, mode="clip") == right.take(columns, mode="clip")
        ):
            rows[index] += _common_prefix_length(
                left[rows[index] :], right[columns[index] :]
            )
        padded_band[1:-1] = rows
        if furthest_rows[centre + target_diagonal] == len(left):
            return edits
    return max_edits + 1


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Return whether the edit distance is at most ``max_edits``.

    Searching the full band is quadratic in the number of edits. Scattered edits stay close to the diagonal,
    so long sequences try narrow bands first and fall back to the full band only if no alignment is found.
    """
    margins = (*(margin for margin in _NARROW_MARGINS if 4 * margin < max_edits), None)
    return any(
        banded_edit_distance(left, right, max_edits, margin) <= max_edits
        for margin in margins
    )


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    The similarity of two texts is 1 minus the edit distance of their shingle sequences divided by the
    longer sequence's length. Each of the ``samples`` takes a text's ``picks`` lowest-ranked shingles in text order.
    With the defaults, the probability that a pair shares no sample is about 1 in 75,000 exactly at the
    threshold, and less than 1 in ten billion at a similarity of 0.9.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    picks: int = 3
    samples: int = 32

    def __post_init__(self):
        if (
            min(self.shingle_words, self.picks, self.samples) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "counts must be positive, and the similarity above 0 and at most 1"
            )

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of the text's ``length`` in shingles and its ``buckets``, one per sample."""
        return map_texts(
            self._sketches,
            "length long, buckets array<long>",
            text,
            limit=_CACHE_BLOCK_SIZE,
        )

    def labelled_shingles(self, text: Column | str) -> Column:
        """Return the hashes of the text's occurrence-labelled shingles, which are all distinct."""
        return map_texts(self._labelled, "array<long>", text)

    def aligns(self, left: Column | str, right: Column | str) -> Column:
        """Return whether two texts meet the similarity threshold."""
        return map_texts(self._aligned, "boolean", left, right)

    def least_overlap(self, length: Column) -> Column:
        """Return the minimum number of labelled shingles a text of this length shares with any near-duplicate."""
        return length - F.floor((1 - self.similarity) * length + _ROUNDING_TOLERANCE)

    def _sketches(self, strings: pa.Array) -> pa.Array:
        _, labelled, offsets = Shingles.of(strings, self.shingle_words)
        # Pack the rank into the high 32 bits and the position into the low 32, so the minimum also gives the argmin.
        high_bits = labelled & _HIGH_32_BITS_MASK
        positions = np.arange(len(labelled), dtype=np.uint64)
        multipliers = mix64(
            np.arange(1, self.samples + 1, dtype=np.uint64) * HASH_MULTIPLIER
        ) | np.uint64(1)
        selected = np.empty((self.picks, len(strings), self.samples), np.int64)
        ranks = np.empty_like(high_bits)
        for sample, multiplier in enumerate(multipliers):
            np.multiply(high_bits, multiplier, out=ranks)
            ranks |= positions
            for min_positions in selected[:, :, sample]:
                min_positions[:] = (
                    np.minimum.reduceat(ranks, offsets[:-1]) & ~_HIGH_32_BITS_MASK
                )
                ranks[min_positions] |= _HIGH_32_BITS_MASK
        buckets = multipliers
        for shingle_positions in np.sort(selected, axis=0):
            buckets = mix64(buckets + labelled[shingle_positions])
        bucket_lists = make_list_array(
            buckets.ravel().view(np.int64), np.arange(len(strings) + 1) * self.samples
        )
        return make_struct_array(length=np.diff(offsets), buckets=bucket_lists)

    def _labelled(self, strings: pa.Array) -> pa.Array:
        _, labelled, offsets = Shingles.of(strings, self.shingle_words)
        return make_list_array(labelled.view(np.int64), offsets)

    def _aligned(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        texts = pa.concat_arrays([left_texts, right_texts]).dictionary_encode()
        plain, labelled, offsets = Shingles.of(texts.dictionary, self.shingle_words)

        def is_near_duplicate(pair: np.ndarray) -> bool:
            left, right = (
                slice(offsets[text_id], offsets[text_id + 1]) for text_id in pair
            )
            max_length = max(len(plain[left]), len(plain[right]))
            max_edits = int((1 - self.similarity) * max_length + _ROUNDING_TOLERANCE)
            overlap = len(
                np.intersect1d(labelled[left], labelled[right], assume_unique=True)
            )
            return max_length - overlap <= max_edits and is_within_edit_distance(
                plain[left], plain[right], max_edits
            )

        return pa.array(
            map(is_near_duplicate, texts.indices.to_numpy().reshape(2, -1).T),
            pa.bool_(),
        )
