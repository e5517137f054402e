"""Test the output of each corpus pipeline stage on realistic, edge-case and empty inputs."""

import re
from collections import Counter
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gaugefold.llm.pii_patterns import pattern_spans
from gaugefold.sources.tables import table_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    create_documents_from_texts,
)
from tests.llm.test_mixing import size, compute_expected_targets


@pytest.fixture
def stage_results(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline on a directory and returns each stage's output rows."""

    def run_pipeline(data_dir: str) -> list:
        monkeypatch.setattr(
            corpus_pipeline, "work_folder", lambda *_: str(tmp_path / "stages")
        )
        row_count = corpus_pipeline.run(spark, data_dir).count()
        tables = [
            pq.read_table(tmp_path / "stages" / name)
            for name, _ in corpus_pipeline.STAGES
        ]
        input_schema = pq.read_table(table_path(data_dir, "documents")).schema
        assert all(
            (table.schema.names, table.schema.types)
            == (input_schema.names, input_schema.types)
            for table in tables[:-1]
        )
        assert len(tables[-1]) == row_count
        return [table.to_pylist() for table in tables]

    return run_pipeline


def assert_encodes(encoded: list[dict], docs: list[dict]) -> None:
    expected_digests = Counter(
        (row["doc_id"], sha256((row["text"] or "").encode()).hexdigest())
        for row in docs
    )
    assert (
        Counter((row["doc_id"], row["decoded_sha256"]) for row in encoded)
        == expected_digests
    )
    assert all(len(row["ids"]) == row["n_tokens"] for row in encoded)


def test_corpus_is_filtered_masked_mixed_and_encoded(stage_results, plant_dir, corpus):
    filtered, deduplicated, masked, mixed, encoded = stage_results(plant_dir)
    assert len(filtered) > 0.98 * len(corpus)
    assert (
        0.75 * len(filtered)
        < len({row["text"] for row in deduplicated})
        == len(deduplicated)
        < len({row["text"] for row in filtered})
    )

    original_texts = {row["doc_id"]: row["text"] for row in deduplicated}
    assert {row["doc_id"] for row in masked} == original_texts.keys()
    assert any(map(pattern_spans, original_texts.values())) and not any(
        pattern_spans(row["text"]) for row in masked
    )
    assert all(
        row["text"] == original_texts[row["doc_id"]]
        or re.search("[0-9]|AKIA", original_texts[row["doc_id"]])
        for row in masked
    )
    assert all(row["n_chars"] == len(row["text"]) for row in masked)

    input_word_counts = Counter()
    sampled_word_counts = Counter()
    for word_counts, rows in (
        (input_word_counts, masked),
        (sampled_word_counts, mixed),
    ):
        for row in rows:
            word_counts[row["source"]] += size(row["text"])
    assert sampled_word_counts == pytest.approx(
        compute_expected_targets(input_word_counts), rel=0.1
    )
    assert_encodes(encoded, mixed)


@pytest.mark.parametrize(
    ("rows", "kept"),
    [(EDGE_CASE_ROWS, {4, 5, 6, 7, None}), ([], set())],
    ids=["odd", "none"],
)
def test_pipeline_handles_edge_case_and_empty_inputs(
    spark, stage_results, tmp_path, rows, kept
):
    create_documents_df(spark, rows).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    _, deduplicated, masked, mixed, encoded = stage_results(str(tmp_path))
    assert (
        Counter(row["doc_id"] for row in deduplicated)
        == Counter(row["doc_id"] for row in masked)
        == Counter(kept)
    )
    assert {row["doc_id"] for row in mixed} <= kept
    assert_encodes(encoded, mixed)


def test_masking_and_encoding_stages_handle_null_text(spark, odd_docs):
    masked_df = corpus_pipeline.mask_private_spans(spark, odd_docs, "")
    assert Counter(masked_df.collect()) == Counter(odd_docs.collect())
    encoded_df = corpus_pipeline.encode_to_ids(spark, odd_docs, "")
    assert_encodes(encoded_df.toArrow().to_pylist(), odd_docs.toArrow().to_pylist())


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "stages")
    calls = []
    create_documents_from_texts(spark, "abcd").write.parquet(
        table_path(data_dir, "documents")
    )

    def keep_even_ids(spark, docs, sf_dir):
        calls.append("even")
        return docs.filter("doc_id % 2 = 0")

    def fail_once(spark, docs, sf_dir):
        calls.append("shaky")
        return docs.filter(
            f"assert_true(doc_id = 0 OR {calls.count('shaky') > 1}, 'cut short') IS NULL"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", keep_even_ids), ("shaky", fail_once)]
    )
    with pytest.raises(Exception, match="cut short"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    for _ in range(2):
        assert collect_row_counts(
            corpus_pipeline.run(spark, data_dir, output_dir), "text"
        ) == {("a",): 1, ("c",): 1}
    assert calls == ["even", "shaky", "shaky"]

    create_documents_from_texts(spark, "e").write.parquet(
        table_path(data_dir, "documents"), mode="append"
    )
    with pytest.raises(ValueError, match="other input files"):
        corpus_pipeline.run(spark, data_dir, output_dir)
