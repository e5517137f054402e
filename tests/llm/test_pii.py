"""Test PII patterns against reference regexes, and the CRF against path enumeration and held-out examples.

All names, addresses, numbers and keys in this module are synthetic.
"""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugefold.llm.crf import Chain, Field
from gaugefold.llm.pii import find_personal_data, mask_personal_data, train_tagger
from gaugefold.llm.pii_examples import generate_labelled_examples
from gaugefold.llm.pii_patterns import pattern_spans
from gaugefold.llm.queries import personal_data
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_from_texts,
)


def reference_pii_spans(text: str) -> list[tuple]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(match: str) -> bool:
        weighted_digits = (
            digit * (1 + index % 2)
            for index, digit in enumerate(reversed(extract_digits(match)))
        )
        return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(match),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "b.c",
    " ",
    "-",
    "+",
    "1",
    "0",
    "256",
    "1.2",
    "(55)",
    "é",
    "٣",
    "4111 1111 1111 1111",
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert pattern_spans(text) == reference_pii_spans(text)


def test_patterns_handle_very_long_character_runs():
    text = f"{'a' * 10**6} {'1' * 10**6} {'0' * 9000}1.2.3.4 x@y.z_w@y.z"
    lengths = [(kind, end - start) for kind, start, end in pattern_spans(text)]
    assert lengths == [("email", 5), ("email", 6), ("ip", 9007)]


def make_random_crf(seed: int, lengths: list[int]) -> tuple[Field, Chain]:
    rng = np.random.default_rng(seed)
    crf = Field(rng.normal(0, 0.7, (5, 7, 3)) + [0.4, 0, 0], rng.normal(0, 1, (3, 3)))
    forms = rng.integers(5, size=sum(lengths))
    features = rng.integers(1, 7, (5, 2))
    return crf, Chain.of(forms, features, np.cumsum([0, *lengths]))


def compute_path_scores(crf: Field, chain: Chain) -> dict[tuple, float]:
    emissions, path_scores = crf.scores(chain), {}
    for labels in product(range(3), repeat=len(chain.places)):
        path = np.zeros(len(chain.forms), int)
        path[chain.places] = labels
        path_scores[labels] = (
            emissions[chain.places, labels].sum()
            + crf.transitions[path[:-1], path[1:]].sum()
        )
    return path_scores


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_highest_scoring_path(seed):
    crf, chain = make_random_crf(seed, [1, 0, 5])
    scores = compute_path_scores(crf, chain)
    assert tuple(crf.decode(chain)) == max(scores, key=scores.get)


def test_loss_gradient_matches_finite_differences():
    (crf, chain), labels = make_random_crf(0, [3, 1]), (1, 2, 0, 1)
    true_path = np.zeros(len(chain.forms), int)
    true_path[chain.places] = labels

    def compute_reference_loss() -> float:
        scores = compute_path_scores(crf, chain)
        return np.logaddexp.reduce(list(scores.values())) - scores[labels]

    loss, gradients = crf.loss(chain, true_path)
    assert loss == pytest.approx(compute_reference_loss())
    for weights, gradient in zip(crf, gradients):
        loss_before = compute_reference_loss()
        weights += (
            perturbation := np.random.default_rng(1).normal(0, 1e-6, weights.shape)
        )
        assert compute_reference_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_labelled_examples(spark))


def test_held_out_examples_are_tagged_with_high_precision_and_recall(spark, tagger):
    examples = generate_labelled_examples(spark, rows=700, seed=99).collect()
    expected = {(n, *span) for n, row in enumerate(examples) for span in row.spans}
    rows = find_personal_data(
        create_documents_from_texts(spark, (row.text for row in examples)), tagger
    ).collect()
    predicted = {
        (row.doc_id, *span)
        for row in rows
        for span in row.spans
        if span.kind in tagger.kinds
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_masks_pii_without_false_positives(spark, tagger):
    expected = {
        "Grüße 🙂 an Frau Jördis Beispiel, a.b@example.org.": "Grüße 🙂 an Frau [NAME], [EMAIL].",
        "we met at 12 Sample Street and left": "we met at [ADDRESS] and left",
        "use password=9f3a77c0b1d2e4f5a6 from 10.0.0.1 now": "use password=[SECRET] from [IP] now",
        'set token = "ab4111111111111111cdef01" here': 'set token = "[SECRET]" here',
        "call +1 (555) 555-0100 or (555) 555-0199 today": "call [PHONE] or [LOCAL_PHONE] today",
        "was born on 1980-02-29 and published on 2020-01-31.": "was born on [BIRTH_DATE] and published on 2020-01-31.",
        f"{LONG_TEXT} Dr. Ada Example": f"{LONG_TEXT} Dr. [NAME]",
    }
    non_pii_texts = [
        "Released under the MIT License.",
        "Licensed under the Apache License, Version 2.0.",
    ]
    non_pii_texts += ["see commit 9f3a77c0", "A Long Headline In Title Case " * 20]
    actual = (
        mask_personal_data(
            create_documents_from_texts(spark, [*expected, *non_pii_texts]), tagger
        )
        .select("doc_id", "text")
        .collect()
    )
    assert [text for _, text in sorted(actual)] == [*expected.values(), *non_pii_texts]


def test_corpus_query_preserves_pattern_spans_and_detects_secrets(
    spark, plant_dir, corpus
):
    results_by_id = {
        row.doc_id: row for row in personal_data(spark, plant_dir).collect()
    }
    for row in corpus:
        result, spans = results_by_id[row["doc_id"]], reference_pii_spans(row["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert result.base_sha256 == sha256(
            serialised_spans.encode()
        ).hexdigest() and result.spans.startswith(serialised_spans)
        assert result[1:5] == tuple(
            serialised_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )
        num_secrets = len(re.findall('password=|token = "|AKIA', row["text"]))
        assert result.spans.count("secret") >= num_secrets
        assert re.search("[0-9]", row["text"]) or num_secrets or not result.spans


def test_edge_case_documents_have_no_spans_and_are_unchanged(odd_docs, no_docs, tagger):
    assert collect_row_counts(find_personal_data(odd_docs, tagger), "spans") == {
        ((),): len(EDGE_CASE_ROWS)
    }
    assert collect_row_counts(
        mask_personal_data(odd_docs, tagger)
    ) == collect_row_counts(odd_docs)
    assert find_personal_data(no_docs, tagger).isEmpty()


def test_training_ignores_null_empty_and_invalid_spans(spark):
    invalid_spans = [
        None,
        (None, 0, 3),
        ("name", None, 3),
        ("address", 0, None),
        ("secret", 4, 4),
        ("secret", -2, 3),
    ]
    rows = [
        (f"ask Mr. Ab{'c' * n} now", [("name", 8, 10 + n), *invalid_spans])
        for n in range(30)
    ]
    rows += [(None, invalid_spans), ("no labels", None), ("", [])]
    trained_tagger = train_tagger(
        spark.createDataFrame(rows, generate_labelled_examples(spark, rows=0).schema)
    )
    assert trained_tagger.kinds == ("name",)
    assert (
        mask_personal_data(
            create_documents_from_texts(spark, ["ask Mr. Xyz now"]), trained_tagger
        )
        .first()
        .text
        == "ask Mr. [NAME] now"
    )


def test_untrained_tagger_still_masks_pattern_matches(spark):
    untrained_tagger = train_tagger(generate_labelled_examples(spark, rows=0))
    docs = create_documents_from_texts(spark, ["Mr. Ab Cd, a@b.c", ""])
    assert collect_row_counts(mask_personal_data(docs, untrained_tagger), "text") == {
        ("Mr. Ab Cd, [EMAIL]",): 1,
        ("",): 1,
    }
