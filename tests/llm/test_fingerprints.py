"""Test fingerprints against a byte-by-byte reference, and their similarity against a reference edit distance."""

import base64
import random
from collections import Counter
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugefold.llm.fingerprints import (
    edit_similarities,
    fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
)
from gaugefold.llm.texts import HASH_MULTIPLIER, Texts, mix64
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_document,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
)
from tests.llm.test_near_duplicates import edit_distance

# Unrelated sequences over a 64-character alphabet align at about 10% of positions by chance.
CHANCE_SIMILARITY_THRESHOLD = 0.1


def polynomial_hash(data: bytes) -> int:
    value = 0
    for byte in reversed(data):
        value = (value + byte + 1) * int(HASH_MULTIPLIER) % 2**64
    return value


def reference_fingerprint(text: str | None) -> str:
    data = (text or "").encode()
    rolling_hashes = {
        end: polynomial_hash(data[end - 7 : end]) for end in range(7, len(data))
    }

    def compute_signature(block_size: int) -> str:
        boundaries = sorted(
            {
                0,
                len(data),
                *(
                    end
                    for end, value in rolling_hashes.items()
                    if value < 2**64 // block_size
                ),
            }
        )
        chunk_hashes = mix64(
            np.array(
                [
                    polynomial_hash(data[start:end])
                    for start, end in pairwise(boundaries)
                ],
                np.uint64,
            )
        )
        return "".join(
            base64.b64encode(int(value).to_bytes(8)).decode()[0]
            for value in chunk_hashes
        )

    block_size = next(
        4 << power for power in count() if len(compute_signature(4 << power)) <= 64
    )
    (text_hash,) = mix64(np.array([polynomial_hash(data)], np.uint64)).tolist()
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}:{base64.b64encode(text_hash.to_bytes(8)).decode()[:10]}"


def compute_similarities(spark, pairs) -> list[float]:
    pairs_df = spark.createDataFrame(
        pa.table([range(len(pairs)), *zip(*pairs)], ["n", "one", "other"])
    ).coalesce(1)
    return [
        row[1]
        for row in sorted(
            pairs_df.select(
                "n", fingerprint_similarity(fingerprint("one"), fingerprint("other"))
            ).collect()
        )
    ]


def test_fingerprints_match_per_text_reference(spark, no_docs):
    rows = [row for row in EDGE_CASE_ROWS if row[1] != LONG_TEXT]
    rows += [make_document(100 + n, generate_text(n * n, n)) for n in range(25)]
    rows += [make_document(200, "ab " * 900), make_document(201, "a" * 999)]
    docs = create_documents_df(spark, rows)
    result_df = fingerprint_documents(docs.withColumn("fingerprint", docs["doc_id"]))
    assert collect_row_counts(result_df, "doc_id", "fingerprint") == Counter(
        (row[0], reference_fingerprint(row[1])) for row in rows
    )
    assert fingerprint_documents(no_docs).isEmpty()


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abc", max_size=64), st.text("abc", max_size=64)), max_size=6
    )
)
def test_similarities_match_reference_edit_distance(pairs):
    pairs = [
        *pairs,
        ("a" * 64, "b" * 64),
        ("ab" * 32, "ba" * 32),
        ("c", "a" * 63 + "c"),
        ("c", "c" + "a" * 63),
    ]
    actual = edit_similarities(
        *(Texts.of(pa.array(side, pa.string())) for side in zip(*pairs))
    )
    assert actual.tolist() == pytest.approx(
        [1 - edit_distance(a, b) / max(len(a), len(b), 1) for a, b in pairs]
    )


def test_mean_similarity_approximates_unchanged_fraction(spark):
    def make_edited_pairs(text: str, unrelated_text: str) -> list[tuple[str, str]]:
        variants = [
            text,
            f"new start {text}",
            text[:9000] + unrelated_text[9000:],
            text[:6000],
            unrelated_text,
        ]
        return [(text, variant) for variant in variants]

    pairs = [
        pair
        for seed in range(30)
        for pair in make_edited_pairs(
            generate_text(2000, seed), generate_text(2000, 100 + seed)
        )
    ]
    means = np.reshape(compute_similarities(spark, pairs), (30, -1)).mean(axis=0)
    assert means[0] == 1 and means[1:] == pytest.approx(
        [1, 0.75, 0.5, CHANCE_SIMILARITY_THRESHOLD], abs=0.06
    )


def test_long_text_suffix_affects_similarity_and_incompatible_block_sizes_score_zero(
    spark,
):
    pairs = [
        (LONG_TEXT, LONG_TEXT[:-300_000] + generate_text(50_000, 5)),
        (LONG_TEXT, LONG_TEXT[:5000]),
        (None, ""),
        ("", "a"),
    ]
    changed_suffix_score, *other_scores = compute_similarities(spark, pairs)
    assert 0.5 < changed_suffix_score < 0.9 and other_scores == [0, 1, 0]


def test_edited_pairs_score_higher_than_unrelated_pairs(spark, corpus):
    texts = [row["text"] for row in random.Random(0).sample(corpus, 300)]
    unrelated_pairs = list(pairwise(texts))
    edited_pairs = [
        (text, text[: len(text) * 3 // 4] + other[: len(text) // 4])
        for text, other in unrelated_pairs
    ]
    assert (
        np.mean(
            np.greater(
                compute_similarities(spark, edited_pairs),
                compute_similarities(spark, unrelated_pairs),
            )
        )
        > 0.97
    )


def test_texts_with_few_chunks_do_not_collide(spark):
    texts = [
        *map(str, range(500)),
        *(f"{generate_text(8, seed)}\n" * 200 for seed in range(500)),
    ]
    assert len(
        collect_row_counts(
            fingerprint_documents(create_documents_from_texts(spark, texts)),
            "fingerprint",
        )
    ) == len(texts)
    assert max(compute_similarities(spark, list(pairwise(texts)))) < 0.5
    assert set(compute_similarities(spark, list(zip(texts, texts)))) == {1}


def test_null_fingerprint_is_treated_as_empty_text(spark):
    null_fingerprint = F.lit(None).cast("string")
    result_df = create_documents_from_texts(spark, ["", "a"]).select(
        "text", fingerprint_similarity(null_fingerprint, fingerprint("text"))
    )
    assert dict(result_df.collect()) == {"": 1, "a": 0}
