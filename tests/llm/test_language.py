"""Test the language identification model's gradients, held-out accuracy and edge-case handling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugefold.llm.gru import PADDING, Network
from gaugefold.llm.language import (
    TrainingConfig,
    held_out,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from gaugefold.llm.queries import document_languages, read_documents
from tests.llm.corpus import (
    LONG_TEXT,
    collect_row_counts,
    make_document,
    create_documents_df,
    create_documents_from_texts,
    generate_text,
)

FAST_TRAINING = TrainingConfig(steps=40, batch=32)


def to_cyrillic(text: str) -> str:
    return text.translate(str.maketrans("etaoinshr", "етаоинсхр"))


@pytest.fixture(scope="module")
def model(spark):
    rows = [make_document(n, generate_text(60, n)) for n in range(40)]
    rows += [
        make_document(n, to_cyrillic(generate_text(60, n)), "ru") for n in range(4)
    ]
    return train_language_model(create_documents_df(spark, rows), FAST_TRAINING)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(4 * weights.astype(np.float64) for weights in Network.untrained(4, 3, rng))
    )
    symbols = rng.integers(5, size=(7, 6))
    labels = rng.integers(3, size=6)
    symbols[4:, 0] = PADDING

    def compute_loss() -> float:
        return -np.log(
            network.probabilities(symbols)[labels, :, np.arange(6)].T[
                symbols != PADDING
            ]
        ).mean()

    for weights, gradients in zip(network, network.gradients(symbols, labels)):
        baseline_loss = compute_loss()
        weights += (perturbation := rng.normal(0, 1e-7, weights.shape))
        assert compute_loss() - baseline_loss == pytest.approx(
            (gradients * perturbation).sum(), rel=1e-3
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, plant_dir, corpus, tmp_path
):
    masked_label = F.when(held_out(), "held out").otherwise(F.col("lang"))
    read_documents(spark, plant_dir).withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    true_labels = {row["doc_id"]: row["lang"] for row in corpus}
    predictions = document_languages(spark, str(tmp_path)).collect()
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(corpus) and len(is_correct) == pytest.approx(
        len(corpus) / 3, rel=0.15
    )
    assert np.mean(is_correct) > 0.98
    assert {row.lang_pred for row in predictions} <= {
        *true_labels.values(),
        "und",
    } and all(0 <= row.score <= 1 for row in predictions)


def test_all_bytes_of_long_text_are_weighted_equally(spark, model):
    mixed_text = LONG_TEXT[:100_000] + to_cyrillic(LONG_TEXT[:160_000])
    (row,) = identify_languages(
        create_documents_from_texts(spark, [mixed_text]), model
    ).collect()
    assert row.lang_pred == "ru" and row.score == pytest.approx(
        1 - 100_000 / len(mixed_text.encode()), abs=0.02
    )
    assert filter_by_language_score(
        create_documents_from_texts(spark, [mixed_text]), model, min_score=0.8
    ).isEmpty()


def test_texts_without_letters_are_undetermined_and_filtered_out(
    odd_docs, no_docs, model
):
    undetermined_df = identify_languages(odd_docs, model).filter("lang_pred = 'und'")
    assert collect_row_counts(undetermined_df, "doc_id", "score") == {
        (n, 0): 1 for n in (1, 2, 3, -(2**62), None)
    }
    filtered_df = filter_by_language_score(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert collect_row_counts(filtered_df, "doc_id") == {
        (4,): 1,
        (5,): 1,
        (6,): 2,
        (7,): 1,
        (None,): 1,
    }
    assert identify_languages(no_docs, model).isEmpty()


def test_training_is_independent_of_row_order(odd_docs):
    first, second = (
        train_language_model(docs, FAST_TRAINING)
        for docs in (odd_docs, odd_docs.repartition(5))
    )
    assert first.languages == second.languages == ("de", "en")
    assert all(np.array_equal(*pair) for pair in zip(first.network, second.network))


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_letters(
    odd_docs,
):
    untrained_model = train_language_model(odd_docs.withColumn("lang", F.lit(None)))
    assert set(
        collect_row_counts(
            identify_languages(odd_docs, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert filter_by_language_score(odd_docs, untrained_model).count() == 6


def test_training_raises_when_max_languages_is_exceeded(odd_docs):
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(odd_docs, TrainingConfig(max_languages=1))
