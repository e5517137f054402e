"""Test Order MinHash, banded alignment and near-duplicate clustering against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugefold.llm import near_duplicates
from gaugefold.llm.components import connected_components
from gaugefold.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from gaugefold.llm.order_minhash import (
    OrderMinHash,
    Shingles,
    banded_edit_distance,
    is_within_edit_distance,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_document,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
    words,
)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def shingles(text: str) -> list[tuple]:
    tokens = text.lower().split()
    return [
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    ]


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        components.update(
            dict.fromkeys(merged := components[src] | components[dst], merged)
        )
    return {node: min(component) for node, component in components.items()}


def cluster_by_brute_force(texts: list[str]) -> dict[int, int]:
    sequences = [shingles(text) for text in texts]

    def is_similar(left, right) -> bool:
        return not set(left).isdisjoint(right) and 5 * edit_distance(
            left, right
        ) <= max(len(left), len(right))

    ids = range(len(texts))
    return find_connected_components(
        ids,
        (
            pair
            for pair in combinations(ids, 2)
            if is_similar(*(sequences[n] for n in pair))
        ),
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, tokens = random.Random(seed), text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + rng.randint(0, 1)] = [f"new{rng.random()}"][
            : rng.randint(0, 2)
        ]
    return " ".join(tokens)


symbol_sequences = st.lists(st.integers(0, 2), min_size=1, max_size=14)


@settings(max_examples=1000, deadline=None)
@given(symbol_sequences, symbol_sequences, st.integers(0, 14), st.integers(0, 3))
def test_narrow_band_never_underestimates_distance(left, right, limit, margin):
    distance = banded_edit_distance(np.array(left), np.array(right), limit, margin)
    assert min(edit_distance(left, right), limit + 1) <= distance <= limit + 1


def test_large_shift_falls_back_to_full_band():
    tokens = np.arange(10_000)
    shifted = np.roll(tokens, 700)
    assert banded_edit_distance(tokens, shifted, 1400, margin=256) > 1400
    assert is_within_edit_distance(
        tokens, shifted, 1400
    ) and not is_within_edit_distance(tokens, shifted, 1399)


def test_narrow_band_is_exact_for_scattered_edits_in_long_text():
    tokens = np.arange(30_000)
    edited = np.delete(np.where(tokens % 10 == 0, -1, tokens), np.s_[5::100])
    assert banded_edit_distance(tokens, edited, 6000, margin=0) == 3300
    assert is_within_edit_distance(
        tokens, edited, 3300
    ) and not is_within_edit_distance(tokens, edited, 3299)


@settings(max_examples=400, deadline=None)
@given(symbol_sequences, symbol_sequences, st.integers(0, 16))
def test_banded_distance_matches_edit_distance_up_to_limit(left, right, limit):
    assert banded_edit_distance(np.array(left), np.array(right), limit) == min(
        edit_distance(left, right), limit + 1
    )


def test_repeated_shingles_are_labelled_by_occurrence_per_document():
    hashes, labelled_hashes, offsets = Shingles.of(
        pa.array(["a b " * 10, "A  b\n" * 10]), 5
    )
    assert offsets.tolist() == [0, 16, 32]
    assert (len(set(hashes)), len(set(labelled_hashes))) == (2, 16)
    assert labelled_hashes[:16].tolist() == labelled_hashes[16:].tolist()


def test_reordering_words_reduces_sketch_similarity(spark):
    tokens = words(300, 1)
    minhash = OrderMinHash(shingle_words=1, samples=400)
    texts = [
        " ".join(permutation)
        for permutation in (tokens, tokens, tokens[150:] + tokens[:150], tokens[::-1])
    ]
    sketches = (
        create_documents_from_texts(spark, texts)
        .select("doc_id", minhash.sketch("text")["buckets"])
        .orderBy("doc_id")
        .collect()
    )
    identical_score, rotated_score, reversed_score = (
        np.mean(np.array(row[1]) == sketches[0][1]) for row in sketches[1:]
    )
    assert (identical_score, reversed_score) == (
        1,
        0,
    ) and rotated_score == pytest.approx(0.25, abs=0.08)


def test_clusters_match_brute_force_alignment(spark):
    base_texts = [generate_text(length, length) for length in (9, 30, 60, 90, 120)]
    texts = [
        apply_random_edits(base, num_edits, seed)
        for base in base_texts
        for seed, num_edits in enumerate((0, 0, 1, 2, 3, 5, 8))
    ]
    revisions = [generate_text(100, 7)]
    for step in range(8):
        revisions.append(apply_random_edits(revisions[-1], 3, step))
    halves = generate_text(50, 8), generate_text(50, 9)
    texts += [
        *revisions,
        " ".join(halves),
        " ".join(halves[::-1]),
        base_texts[1].upper(),
        "one two",
        "one  TWO",
        "one too",
    ]
    random.Random(0).shuffle(texts)
    actual = near_duplicate_classes(create_documents_from_texts(spark, texts)).collect()
    assert {row.doc_id: row.class_id for row in actual} == cluster_by_brute_force(texts)
    assert all(row.keep == (row.doc_id == row.class_id) for row in actual)


def test_skewed_buckets_preserve_matches_without_all_pairs_comparison(
    spark, monkeypatch
):
    prefix = generate_text(40, 1)
    base = generate_text(200, 2)
    original_aligned = near_duplicates._aligned
    pair_counts = []
    prefixed_texts = [f"{prefix} {generate_text(16, 100 + n)}" for n in range(150)]
    near_duplicate_texts = [f"{text} more" for text in prefixed_texts[:40]]
    variants = [apply_random_edits(base, 2, seed) for seed in range(400)]

    def aligned_spy(candidates, *args):
        pair_counts.append(candidates.count())
        return original_aligned(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", aligned_spy)
    # With only a few short samples, most near-duplicate pairs collide only in the shared prefix's buckets.
    clusters_df = near_duplicate_classes(
        create_documents_from_texts(
            spark, prefixed_texts + near_duplicate_texts + variants
        ),
        OrderMinHash(picks=1, samples=4),
    )
    class_ids = [row.class_id for row in clusters_df.orderBy("doc_id").collect()]
    assert class_ids == [*range(150), *range(40), *[190] * 400]
    assert pair_counts[1] > 0 and sum(pair_counts) < 4 * len(class_ids)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((1000, leaf) for leaf in range(900, 1100)), (5, 5)]
    actual = dict(
        connected_components(
            spark.createDataFrame(pa.table(list(zip(*edges)), ["a", "b"]))
        ).collect()
    )
    assert actual == {
        node: 0 if node < 200 else 900 for node in [*range(1, 200), *range(901, 1100)]
    }


def test_deduplicates_edge_case_documents_to_one_row_per_cluster(spark):
    docs = create_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            make_document(8, apply_random_edits(LONG_TEXT, 20, 1)),
            make_document(9, LONG_TEXT[:600_000]),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id", "keep") == Counter(
        (n, "extra") for n in (-(2**62), 1, 4, 5, 6, 7, 9, None, None)
    )


def test_empty_input_returns_no_clusters(no_docs):
    assert near_duplicate_classes(no_docs).isEmpty()
