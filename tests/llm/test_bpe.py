"""Test tree-reduction BPE encoding against sequential merging and tiktoken."""

import base64
from collections import Counter
from functools import partial
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugefold.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    encode_by_halves,
    encode_documents,
    merge_pairs,
    get_tokenizer_path,
)
from gaugefold.llm.queries import RANKS_FILE, bpe_round_trip
from gaugefold.llm.texts import Texts, WordCache
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts

EDGE_CASE_FRAGMENTS = [
    *"as'd1.!_é温😀 \n\t\r\x0b\x1c\x7f\x85\xa0\u1680\u2003\u2028\u3000\u200b",
    "  ",
    "\n\n",
    "'ll",
    "'re",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=8,
)
vocabularies = st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25)


def build_tiktoken_encoding(name: str) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(get_tokenizer_path(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module", params=[RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def codecs(spark, request):
    return BytePairCodec(
        spark, get_tokenizer_path(request.param)
    ), build_tiktoken_encoding(request.param)


def reference_bpe_merge(data: bytes, ranks: dict) -> tuple:
    tokens = [bytes([byte]) for byte in data]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(tokens, tokens[1:]))
        if a + b in ranks
    ]:
        _, i = min(pairs)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tuple(tokens)


@settings(max_examples=500, deadline=None)
@given(vocabularies, st.text("ab", max_size=60), st.integers(1, 5))
def test_tree_reduction_matches_sequential_merge_for_any_vocabulary(
    vocabulary, text, leaf_bytes
):
    ranks = {token.encode(): rank for rank, token in enumerate(vocabulary)}
    actual = encode_by_halves(
        text.encode(), partial(merge_pairs, ranks=ranks), leaf_bytes
    )
    assert (
        actual
        == merge_pairs(text.encode(), ranks)
        == reference_bpe_merge(text.encode(), ranks)
    )


def test_window_expands_when_boundary_merge_cascades_through_entire_half():
    data = bytes(range(65))
    ranks = {data[i : i + 2]: 64 - i for i in range(64)}
    assert encode_by_halves(
        data, partial(merge_pairs, ranks=ranks)
    ) == reference_bpe_merge(data, ranks)


@settings(max_examples=300, deadline=None)
@given(edge_case_texts)
def test_token_ids_match_tiktoken_and_round_trip(codecs, texts):
    codec, reference = codecs
    ids = codec.encode_batch(pa.array(texts))
    assert ids.to_pylist() == [reference.encode_ordinary(text) for text in texts]
    assert codec.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


def test_very_long_pretokens_match_tiktoken(codecs):
    codec, reference = codecs
    texts = [
        " " + "a" * 20_001,
        "=" * 9_999,
        " " * 5_000 + "x",
        "温度" * 3_000,
        "1234567" * 2_000,
    ]
    assert codec.encode_batch(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_edge_case_documents_round_trip(spark, odd_docs, no_docs):
    codec = BytePairCodec(spark, get_tokenizer_path(RANKS_FILE))
    reference = build_tiktoken_encoding(RANKS_FILE)
    result_df = encode_documents(odd_docs, codec).withColumn(
        "text", codec.decode("ids").cast("string")
    )
    assert collect_row_counts(result_df) == Counter(
        (r[0], tuple(reference.encode_ordinary(r[1] or "")), r[1] or "")
        for r in EDGE_CASE_ROWS
    )
    assert encode_documents(no_docs, codec).isEmpty()
    # The input is deliberately invalid UTF-8.
    decoded_col = codec.decode(
        codec.encode(F.unhex(F.lit("61FF")).cast("string"))
    ).cast("string")
    assert spark.range(1).select(decoded_col).first()[0] == "a\ufffd"


def test_corpus_digests_match_reference(spark, plant_dir, corpus):
    reference = build_tiktoken_encoding(RANKS_FILE)

    def build_expected_row(row: dict) -> tuple:
        ids = np.array(reference.encode_ordinary(row["text"]), "<u4")
        return (
            row["doc_id"],
            len(ids),
            sha256(ids).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )

    assert collect_row_counts(bpe_round_trip(spark, plant_dir)) == Counter(
        map(build_expected_row, corpus)
    )


def test_full_cache_evicts_newer_words_and_returns_correct_results(spark):
    cache = WordCache(spark, capacity=2)
    cache_misses = []

    def to_uppercase(words: list[bytes]) -> list[bytes]:
        cache_misses.extend(words)
        return [word.upper() for word in words]

    for _ in range(2):
        results, positions = cache.look_up(
            Texts.of(pa.array(list("abca"))), to_uppercase
        )
        assert results.take(positions).to_pylist() == [b"A", b"B", b"C", b"A"]
    assert cache_misses == [b"a", b"b", b"c", b"b", b"c"]
