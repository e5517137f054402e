"""Byte-level byte-pair encoding (BPE) implemented as a tree reduction.

Encodings form a monoid: `join` combines the encodings of two adjacent byte strings by re-encoding only a
window around their boundary. A piece of text is therefore encoded by recursively splitting it down to a
few bytes and joining the results. Across pre-tokenization boundaries the join is plain concatenation,
which lets a batch encode each distinct word only once.
"""

import base64
import heapq
import os
from array import array
from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugefold.llm.texts import (
    WHITE_SPACE,
    Texts,
    WordCache,
    make_list_array,
    lengths_to_offsets,
    map_slices,
    map_texts,
)

Ranks = Mapping[bytes, int]
Tokens = tuple[bytes, ...]

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

LEAF_BYTES = 4
_BATCH_BYTES = 1 << 21
_WINDOW_CACHE_SIZE = 85_000

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = WHITE_SPACE + b"\xc2\xe1\xe2\xe3"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


def merge_pairs(data: bytes, ranks: Ranks) -> Tokens:
    """Run reference BPE: from single bytes, repeatedly merge the lowest-ranked adjacent pair, leftmost first."""
    size = len(data)
    token_ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := data[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if token_ends[start] != boundary or token_ends[boundary] != end:
            continue
        token_ends[start], token_ends[boundary], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(data[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if (
            end < size
            and (rank := ranks.get(data[start : token_ends[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, end, token_ends[end]))
    return tuple(
        data[start : token_ends[start]] for start in range(size) if token_ends[start]
    )


def join(left: Tokens, right: Tokens, merge: Callable[[bytes], Tokens]) -> Tokens:
    """Combine the encodings of two adjacent byte strings into the encoding of their concatenation.

    A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own bytes.
    Once re-encoding a window preserves its outermost tokens, every adjacent pair in the result has occurred
    in a valid encoding, so nothing outside can change. Until then, the window doubles on each unstable side.
    """
    lookback = lookahead = 1
    while True:
        window = left[-lookback:] + right[:lookahead]
        merged = merge(b"".join(window))
        left_stable = merged[0] == window[0] or lookback >= len(left)
        right_stable = merged[-1] == window[-1] or lookahead >= len(right)
        if left_stable and right_stable:
            return left[:-lookback] + merged + right[lookahead:]
        lookback = lookback if left_stable else 2 * lookback
        lookahead = lookahead if right_stable else 2 * lookahead


def encode_by_halves(
    data: bytes, merge: Callable[[bytes], Tokens], leaf_bytes: int = LEAF_BYTES
) -> Tokens:
    """Compute ``merge(data)`` recursively, splitting at powers of two to match token boundaries in long runs."""
    if len(data) <= leaf_bytes:
        return merge(data)
    split = 1 << (len(data) - 1).bit_length() - 1
    left = encode_by_halves(data[:split], merge, leaf_bytes)
    right = encode_by_halves(data[split:], merge, leaf_bytes)
    return join(left, right, merge)


class _MergeCache(dict):
    """Cache of `merge_pairs` results for short leaves and boundary windows, which recur far more than whole words."""

    def __init__(self, ranks: Ranks):
        self._ranks = ranks

    def __missing__(self, data: bytes) -> Tokens:
        tokens = merge_pairs(data, self._ranks)
        if len(data) <= 4 * LEAF_BYTES and len(self) < _WINDOW_CACHE_SIZE:
            self[data] = tokens
        return tokens


def _find_safe_splits(texts: Texts) -> np.ndarray:
    """Return byte offsets where `SPLIT_PATTERN` always splits and where pre-splitting preserves its matches.

    These are: at text boundaries; between an ASCII letter and an ASCII non-letter; between a visible
    ASCII character and whitespace; and on both sides of the last whitespace character before a word,
    except after a plain space, which belongs to that word.
    """
    data = texts.data
    is_split = np.zeros(len(texts.data) + 1, bool)
    is_ascii = data < 128
    is_letter = (data | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_newline = data == ord("\n")
    is_space = is_newline | (data == ord(" "))
    is_split[texts.offsets] = True
    before_word = ~texts.is_one_of(_WHITESPACE_LEAD_BYTES)[1:] & ~is_split[1:-1]
    is_split[:-2] |= is_space[:-1] & before_word
    is_split[1:-1] |= is_newline[:-1] & before_word
    is_split[1:-1] |= is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]
    is_split[1:-1] |= is_ascii[:-1] & (data[:-1] > ord(" ")) & is_space[1:]
    return np.flatnonzero(is_split)


def encode_by_words(
    strings: pa.Array,
    cache: WordCache,
    encode: Callable[[list[bytes]], Iterable[bytes]],
) -> pa.Array:
    """Return each text's token ids. ``encode`` maps uncached words to packed 32-bit ids using `SPLIT_PATTERN`."""
    texts = Texts.of(strings)
    words = Texts(texts.data, _find_safe_splits(texts))
    encodings, indices = cache.look_up(words, encode)
    packed = Texts.of(encodings.take(indices))
    return make_list_array(
        packed.data.view(np.int32),
        packed.offsets[np.searchsorted(words.offsets, texts.offsets)] // 4,
    )


class BytePairCodec:
    """BPE encoder and decoder backed by a ranks file with one base64 token and its id per line.

    The file is read on the driver and broadcast; its size does not depend on the corpus.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        lines = (
            line.split() for line in Path(ranks_path).read_bytes().splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._ranks = spark.sparkContext.broadcast(ranks)
        self._tokens = spark.sparkContext.broadcast(
            pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
        )
        self._cache = WordCache(spark)

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids (empty for null). Special tokens are treated as ordinary text."""
        return map_texts(self.encode_batch, "array<int>", text, limit=_BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes (empty for a null array). A null or out-of-vocabulary id raises an error."""
        return map_slices(
            self.decode_batch, "binary", F.coalesce(ids, F.array().cast("array<int>"))
        )

    def encode_batch(self, strings: pa.Array) -> pa.ListArray:
        ranks = self._ranks.value
        merge = self._windows.__getitem__

        def encode_word(word: bytes) -> bytes:
            ids = [
                ranks[token]
                for piece in map(str.encode, SPLIT_PATTERN.findall(word.decode()))
                for token in (
                    (piece,) if piece in ranks else encode_by_halves(piece, merge)
                )
            ]
            return array("i", ids).tobytes()

        return encode_by_words(strings, self._cache, partial(map, encode_word))

    @cached_property
    def _windows(self) -> _MergeCache:
        return _MergeCache(self._ranks.value)

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode by pairwise tree reduction. Token bytes are contiguous, so each concatenation only drops an offset."""
        tokens = self._tokens.value.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        (data, offsets), node_counts = (
            Texts.of(tokens),
            id_lists.value_lengths().to_numpy(),
        )
        while (node_counts > 1).any():
            parent_counts = (node_counts + 1) // 2
            left_children = 2 * np.arange(parent_counts.sum()) - np.repeat(
                lengths_to_offsets(node_counts % 2)[:-1], parent_counts
            )
            offsets = np.append(offsets[left_children], offsets[-1])
            node_counts = parent_counts
        return Texts(data, offsets[lengths_to_offsets(node_counts)]).to_arrow()


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for every row.

    Null and empty texts produce empty arrays. Duplicate rows and rows with a null ``doc_id`` are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    return docs.select("doc_id", codec.encode("text").alias("ids"))
