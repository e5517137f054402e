"""Fuzzy text fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A text is split wherever the rolling hash of the last seven bytes falls below a threshold, so boundaries are
content-defined, and each piece is hashed to one character. The format is ``block:fine:coarse:whole``: the
signature for an average piece size of ``block`` bytes, the signature for twice that, and a full-text hash.
The block size is the smallest power of two at which the whole text has at most 64 pieces.

Very short texts have only a few pieces, as do texts that repeat a line more than 64 times. Their signatures
often collide, so the full-text hash distinguishes them and `fingerprint_similarity` down-weights them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.functions.batches import make_arrow_udf
from gaugefold.llm.texts import RollingHash, Texts, map_texts, offsets_to_segment_ids

CONTEXT_BYTES = 7
MAX_PIECES = 64
MIN_SIGNIFICANT_PIECES = 8

_BASE64_ALPHABET = np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8
)
# A level-k boundary applies to every block size up to 2 ** k. No boundary reaches the last level.
_LOWEST_LEVEL, _LEVELS = 2, 34
_FULL_HASH_CHARS = 10
_EMPTY_FINGERPRINT = f"{1 << _LOWEST_LEVEL}:::{'A' * _FULL_HASH_CHARS}"


def fingerprint(text: Column | str) -> Column:
    """Compute a deterministic fingerprint of the full text. Null is treated as the empty string."""
    return map_texts(_compute_fingerprints, "string", text, limit=1 << 18)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the similarity of two fingerprints in [0, 1]: 1 - signature edit distance / longer signature length.

    Uses the best score across shared block sizes, or 0 if there are none. If both signatures are
    shorter than ``MIN_SIGNIFICANT_PIECES``, the missing characters count as mismatches.
    Identical fingerprints score 1 and unrelated ones about 0.1. Null is treated as the empty text's fingerprint.
    """
    return make_arrow_udf(_compute_similarities, "double")(
        *(F.coalesce(side, F.lit(_EMPTY_FINGERPRINT)) for side in (left, right))
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing column of that name.

    Duplicate rows and rows with a null ``doc_id`` are preserved, and empty input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def _compute_fingerprints(strings: pa.Array) -> pa.Array:
    texts = Texts.of(strings)
    rolling_hash = RollingHash(texts.data)
    context_hashes = rolling_hash.windows(CONTEXT_BYTES)
    starts = np.flatnonzero(context_hashes < np.uint64(1 << 64 - _LOWEST_LEVEL))
    boundaries = starts + CONTEXT_BYTES
    text_ids = offsets_to_segment_ids(np.searchsorted(starts, texts.offsets))
    leading_zeros = (
        32 - np.frexp((context_hashes[starts] >> np.uint64(32)).astype(np.uint32))[1]
    )
    levels = np.where(boundaries < texts.offsets[1:][text_ids], leading_zeros, 0)

    level_counts = np.bincount(
        text_ids * _LEVELS + levels, minlength=len(strings) * _LEVELS
    ).reshape(-1, _LEVELS)
    cumulative_counts = level_counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    block_levels = _LOWEST_LEVEL + (
        cumulative_counts[:, _LOWEST_LEVEL:] < MAX_PIECES
    ).argmax(axis=1)
    relative_levels = levels - block_levels[text_ids]

    def build_signature(level_offset: int) -> pa.Array:
        piece_offsets = np.union1d(
            boundaries[relative_levels >= level_offset], texts.offsets
        )
        return _encode_hashes(
            rolling_hash.between(piece_offsets[:-1], piece_offsets[1:]),
            np.searchsorted(piece_offsets, texts.offsets),
            1,
        )

    text_hashes = rolling_hash.between(texts.offsets[:-1], texts.offsets[1:])
    digests = _encode_hashes(text_hashes, np.arange(len(strings) + 1), _FULL_HASH_CHARS)
    return pc.binary_join_element_wise(
        pa.array(1 << block_levels).cast(pa.string()),
        build_signature(0),
        build_signature(1),
        digests,
        ":",
    )


def _encode_hashes(
    hashes: np.ndarray, offsets: np.ndarray, chars_per_hash: int
) -> pa.Array:
    """Encode each segment of hashes as a base64 string, using each hash's highest bits, six per character."""
    sextets = (
        hashes[:, None]
        << np.arange(0, 6 * chars_per_hash, 6, np.uint64)
        >> np.uint64(58)
    )
    return (
        Texts(_BASE64_ALPHABET[sextets.ravel()], offsets * chars_per_hash)
        .to_arrow()
        .cast(pa.string())
    )


def _compute_similarities(ones: pa.Array, others: pa.Array) -> pa.Array:
    best_scores = pc.equal(ones, others).to_numpy(zero_copy_only=False).astype(float)
    right_parsed = _parse_signatures(others)
    for left_block_sizes, left_signatures in _parse_signatures(ones):
        for right_block_sizes, right_signatures in right_parsed:
            rows = np.flatnonzero(left_block_sizes == right_block_sizes)
            pairs = Texts.of(left_signatures.take(rows)), Texts.of(
                right_signatures.take(rows)
            )
            length_weights = (
                np.maximum(*(np.diff(side.offsets) for side in pairs))
                / MIN_SIGNIFICANT_PIECES
            )
            best_scores[rows] = np.maximum(
                best_scores[rows],
                edit_similarities(*pairs) * np.minimum(length_weights, 1),
            )
    return pa.array(best_scores)


def _parse_signatures(fingerprints: pa.Array) -> list[tuple[np.ndarray, pa.Array]]:
    """Parse fingerprints into fine and coarse (block sizes, signatures) pairs."""
    parts = pc.split_pattern(fingerprints, ":")
    block_sizes = pc.list_element(parts, 0).cast(pa.int64()).to_numpy()
    return [
        (block_sizes, pc.list_element(parts, 1)),
        (2 * block_sizes, pc.list_element(parts, 2)),
    ]


def edit_similarities(ones: Texts, others: Texts) -> np.ndarray:
    """Return 1 - edit distance / longer length, vectorised over pairs of strings up to ``MAX_PIECES`` long."""
    (left, left_lengths), (right, right_lengths) = _to_padded_matrix(
        ones
    ), _to_padded_matrix(others)
    # Each cell stores its distance minus its column index, so insertions cost zero and reduce to a running minimum.
    dp_row = np.zeros((MAX_PIECES + 1, len(left_lengths)), np.int8)
    distances = right_lengths.copy()
    for i, left_chars in enumerate(left[: left_lengths.max(initial=0)], 1):
        dp_row[1:] = np.minimum(dp_row[:-1] - (right == left_chars), dp_row[1:] + 1)
        dp_row[0] = i
        for stride in (1 << power for power in range(MAX_PIECES.bit_length())):
            dp_row[stride:] = np.minimum(dp_row[stride:], dp_row[:-stride])
        finished_pairs = np.flatnonzero(left_lengths == i)
        distances[finished_pairs] += dp_row[
            right_lengths[finished_pairs], finished_pairs
        ]
    return 1 - distances / np.maximum(np.maximum(left_lengths, right_lengths), 1)


def _to_padded_matrix(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one short text per column, along with the text lengths."""
    lengths = np.diff(texts.offsets)
    padded = np.zeros((len(lengths), MAX_PIECES), np.uint8)
    padded[np.arange(MAX_PIECES) < lengths[:, None]] = texts.data
    return np.ascontiguousarray(padded.T), lengths
