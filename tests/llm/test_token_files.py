"""Encoded blocks and token files round-trip the token IDs from the tokenizers library and detect corruption."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugefold.llm.bpe import get_tokenizer_path
from gaugefold.llm.queries import END_ID, TOKENIZER_FILE, token_file_index
from gaugefold.llm.rans import (
    PRECISION,
    Coder,
    CorruptBlockError,
    normalise_frequencies,
)
from gaugefold.llm.token_files import read_token_files, write_token_files
from gaugefold.session import holding
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_document,
    create_documents_df,
)
from tests.llm.test_bpe import EDGE_CASE_FRAGMENTS

id_lists = st.lists(st.sampled_from([0, 0, 0, 0, 1, 5, 70_000]), max_size=300)


def encode_with_reference_tokenizer(
    texts, tokenizer_file: str = TOKENIZER_FILE
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, END_ID], "<u4").tobytes() for encoding in encodings
    ]


@settings(max_examples=80, deadline=None)
@given(id_lists, st.integers(1, 40), st.integers(1, 5), st.data())
def test_any_block_slice_decodes_from_checkpoints(values, steps, lanes, data):
    ids = np.array(values, np.int64)
    coder = Coder(normalise_frequencies(np.bincount(ids, minlength=1)))
    block = coder.encode(ids, steps, lanes)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert coder.decode(block).tolist() == values
    assert coder.decode(block, start, end).tolist() == values[start:end]


@pytest.fixture(scope="module")
def skewed():
    ids = np.random.default_rng(0).zipf(1.2, 300_000) % 50_000
    return ids, Coder(normalise_frequencies(np.bincount(ids)))


def test_encoded_size_is_close_to_entropy_bound(skewed):
    ids, coder = skewed
    entropy_bytes = -np.log2(np.bincount(ids)[ids] / len(ids)).sum() / 8
    assert entropy_bytes < len(coder.encode(ids)) < 1.03 * entropy_bytes


def test_normalisation_keeps_nonzero_frequency_for_rare_ids():
    frequencies = normalise_frequencies(np.array([10**15, 0, 1, 3]))
    assert frequencies.tolist() == [2**PRECISION - 2, 0, 1, 1]
    with pytest.raises(ValueError, match="no frequency"):
        Coder(frequencies).encode(np.array([1]))


def test_corruption_is_detected_and_isolated_to_its_checkpoint(skewed):
    ids, coder = skewed
    block = coder.encode(ids[:20_000], steps=100, max_lanes=16)
    # Deliberately corrupted copies.
    bit_flipped = block[:-40] + bytes([block[-40] ^ 1]) + block[-39:]
    for corrupted in (bit_flipped, block[:-400], block[:10], b"x" + block[1:]):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupted)
    assert coder.decode(bit_flipped, 0, 15_000).tolist() == ids[:15_000].tolist()


def test_token_file_index_matches_reference_tokenizer(spark, plant_dir, corpus):
    rows = sorted((row["doc_id"], row["text"]) for row in corpus)
    encoded_docs = encode_with_reference_tokenizer(text for _, text in rows)
    offsets = accumulate((len(encoded) // 4 for encoded in encoded_docs), initial=0)
    expected = [
        (row[0], offset, len(encoded) // 4, zlib.crc32(encoded))
        for row, offset, encoded in zip(rows, offsets, encoded_docs)
    ]
    assert sorted(map(tuple, token_file_index(spark, plant_dir).collect())) == expected


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_edge_case_documents_round_trip_across_shards_and_blocks(spark, tmp_path, name):
    rng = np.random.default_rng(0)
    rows = [
        row for row in EDGE_CASE_ROWS if name == TOKENIZER_FILE or row[1] != LONG_TEXT
    ]
    rows += [
        make_document(n, "".join(rng.choice(EDGE_CASE_FRAGMENTS, 40)))
        for n in range(500, 100, -1)
    ]
    path = str(tmp_path / "tokens")
    with holding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            create_documents_df(spark, rows),
            path,
            get_tokenizer_path(name),
            END_ID,
            block_bytes=1000,
        )

    actual = read_token_files(spark, path).toArrow().sort_by("start").to_pydict()
    expected = zip(
        (row[0] for row in rows),
        encode_with_reference_tokenizer((row[1] for row in rows), name),
    )
    assert sorted(zip(actual["doc_id"], actual["ids"]), key=repr) == sorted(
        expected, key=repr
    )
    assert actual["doc_id"] == [None, None, *sorted(actual["doc_id"][2:])]
    assert actual["start"] == list(accumulate(actual["n_tokens"][:-1], initial=0))
    shards = [
        pq.read_table(file)["doc_ids"].to_pylist()
        for file in sorted(Path(path, "blocks").rglob("*.parquet"))
    ]
    assert (
        len(shards) > 4
        and [n for shard in shards for block in shard for n in block]
        == actual["doc_id"]
    )

    subset = (
        read_token_files(spark, path, doc_ids=(130, 222))
        .toArrow()
        .sort_by("start")
        .to_pydict()
    )
    start_index = actual["doc_id"].index(130)
    assert subset == {
        column: values[start_index : start_index + 93]
        for column, values in actual.items()
    }


def test_empty_input_writes_empty_token_files(spark, no_docs, tmp_path):
    write_token_files(
        no_docs, str(tmp_path), get_tokenizer_path(TOKENIZER_FILE), END_ID
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
