"""Cube sampling preserves inclusion probabilities and word and document totals; targets follow source weights."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gaugefold.llm import joins, mixing
from gaugefold.llm.mixing import (
    MixConfig,
    cyclic_weights,
    run_flight_phase,
    landing,
    mix_sources,
    plan_mix,
    round_copy_counts,
)
from gaugefold.llm.ordering import assign_positions
from gaugefold.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_document,
    create_documents_df,
)


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(sizes: dict) -> dict:
    """Allocate targets by cyclic weights 1, 2, 3, capping each at 3x its source size and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    uncapped_weights, targets = {
        source: position % 3 + 1 for position, source in enumerate(sorted_sources)
    }, {}
    while uncapped_weights:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = [
            source
            for source, weight in uncapped_weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * words_per_weight
                for source, weight in uncapped_weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped
        }
    return targets


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    assert Counter((r.doc_id, r.source, r.size) for r in plan) == Counter(
        (r[0], r[3], size(r[1])) for r in rows
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.taken == row.copies * row.size and 0 <= row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) + 1e-6
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / max(sizes[source], 1)
            )
            <= 3
        )


@pytest.mark.parametrize("outsized_share", [0.02, 1])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(
    monkeypatch, outsized_share
):
    monkeypatch.setattr(mixing, "_OUTSIZED_SHARE", outsized_share)
    sizes = [90, 50, 50, 50, 21, 8, 3, 0]
    row_counts = [1, 2, 1, 1, 1, 3, 1, 1]
    rng = np.random.default_rng(0)
    initial_probs = [0.3, 0.3, 0.9, 0.5, 0.1, 0.3, 1.0, 0.6]
    outcomes = []
    for _ in range(3000):
        outcomes.append(probs := list(initial_probs))
        undecided = run_flight_phase(probs, sizes, row_counts, rng)
        assert (
            sorted(undecided) == [n for n, prob in enumerate(probs) if 0 < prob < 1]
            and len(undecided) <= 2
        )
    for balancing_var in (sizes, row_counts):
        np.testing.assert_allclose(
            np.dot(outcomes, balancing_var), np.dot(initial_probs, balancing_var)
        )
    np.testing.assert_allclose(np.mean(outcomes, axis=0), initial_probs, atol=0.03)


def test_flight_phase_resolves_oversized_document():
    sizes = [5000, *range(1000, 0, -20)]
    for seed in range(20):
        assert 0 not in run_flight_phase(
            [0.45] * len(sizes), sizes, [1] * len(sizes), np.random.default_rng(seed)
        )


def test_landing_phase_minimises_word_count_error():
    probs = [1.0, 0.4, 0.45]
    landing(probs, [5, 100, 90], [1, 1, 1], [1, 2])
    assert probs == [1, 0, 1]


@pytest.mark.parametrize("rate", [0.3, 0.5, 1.5, 2.2])
def test_rounding_meets_target_when_one_document_has_half_the_words(rate):
    sizes = np.array([2100, *range(200, 0, -10)])
    balancing_vars = np.stack([sizes, np.ones_like(sizes)])
    target = rate * sizes.sum()
    for seed in range(20):
        copies = round_copy_counts(
            np.full(len(sizes), rate),
            balancing_vars,
            3,
            0.01 * target,
            np.random.default_rng(seed),
        )
        assert set(copies) <= {0, 1, 2, 3} and copies @ sizes == pytest.approx(
            target, rel=0.01
        )
        assert copies.sum() == pytest.approx(rate * len(sizes), abs=3)


@pytest.mark.parametrize(
    ("units", "rate", "taken"), [(1, 1.4, 1), (1, 2.6, 3), (500, 0.0026, 1)]
)
def test_fractional_target_rounds_to_nearest_document_count(units, rate, taken):
    balancing_vars = np.tile([[100], [1]], units)
    assert (
        round_copy_counts(
            np.full(units, rate), balancing_vars, 3, 0.0, np.random.default_rng(0)
        ).sum()
        == taken
    )


def test_source_mix_meets_target_for_each_source(spark, plant_dir, corpus):
    plan = source_mix(spark, plant_dir).collect()
    sampled_words = Counter()
    assert_meets_targets(plan, [tuple(row.values()) for row in corpus])
    for row in plan:
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(
        {row.source: row.target for row in plan}, rel=MixConfig().tolerance
    )


def test_skewed_source_is_balanced_across_blocks_regardless_of_row_order(spark):
    rng = random.Random(3)
    sources = rng.choices(
        ["hot", "b", "B", "é", "tiny", None], [60, 15, 15, 8, 1, 5], k=900
    )
    rows = [
        make_document(n, "w " * int(rng.paretovariate(1.5) * 10), source=source)
        for n, source in enumerate(sources)
    ]
    docs = create_documents_df(spark, rows)
    config = MixConfig(block_rows=32)
    weights = cyclic_weights(docs)
    plan = plan_mix(docs, weights, config).collect()
    assert_meets_targets(plan, rows)
    assert {row.copies for row in plan if row.source == "tiny"} == {3}
    assert sorted(
        plan_mix(
            create_documents_df(spark, rows[::-1]).repartition(3), weights, config
        ).collect()
    ) == sorted(plan)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_edge_case_documents_are_replicated_as_planned(
    odd_docs, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    weights = cyclic_weights(odd_docs)
    plan = plan_mix(odd_docs, weights).collect()
    mixed_df = mix_sources(odd_docs, weights)
    assert_meets_targets(plan, EDGE_CASE_ROWS)
    assert mixed_df.columns == odd_docs.columns
    expected = Counter(
        (row.doc_id, row.source, "extra") for row in plan for _ in range(row.copies)
    )
    assert collect_row_counts(mixed_df, "doc_id", "source", "copies") == expected


@pytest.mark.parametrize(
    "of_b",
    [[], [None], [-1.0], [np.nan]],
    ids=["unlisted", "null", "negative", "not a number"],
)
def test_source_with_missing_or_invalid_weight_is_not_sampled(spark, of_b):
    docs = create_documents_df(
        spark, [make_document(n, "a b", source="ab"[n % 2]) for n in range(20)]
    )
    weights = spark.createDataFrame(
        pa.table({"source": ["a", "absent", *"b" * len(of_b)], "weight": [1, 5, *of_b]})
    )
    plan = plan_mix(docs, weights, MixConfig(share=0.75))
    assert collect_row_counts(plan, "source", "copies") == {
        ("a", 1): 5,
        ("a", 2): 5,
        ("b", 0): 10,
    }


def test_positions_follow_code_point_order_across_range_partitions(spark):
    keys = [*(f"{n:x}" for n in range(3000)), "", "Z", "\uffff", "😀", '"\\']
    actual = (
        assign_positions(
            spark.createDataFrame(pa.table({"source": [None, *keys]})), "source"
        )
        .orderBy("position")
        .collect()
    )
    assert actual == [
        (key, position) for position, key in enumerate([*sorted(keys), None])
    ]


def test_empty_input_returns_empty_plan(no_docs):
    assert plan_mix(no_docs, cyclic_weights(no_docs)).isEmpty()
