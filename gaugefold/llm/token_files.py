"""Read and write a tokenised corpus as entropy-coded blocks that can be decoded in parallel.

    <path>/blocks/shard=0000000/   Parquet, in ascending ``doc_id`` order. Each row is one `gaugefold.llm.rans` block,
                                   with its document ids, document lengths and offset within the shard.
    <path>/manifest/               One row: the frequency table shared by all blocks and each shard's start offset.

All files are written by Spark, so any file system works and a failed task leaves no partial output. The
manifest is written last; a directory without one is an incomplete corpus.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from gaugefold.functions.batches import Batches
from gaugefold.llm.bpe import encode_by_words
from gaugefold.llm.rans import Coder, normalise_frequencies
from gaugefold.llm.texts import (
    Texts,
    WordCache,
    lengths_to_offsets,
    iter_slices,
    whole_text,
)
from gaugefold.session import holding
from gaugefold.sources.files import OwnedFolder, get_shared_root

BLOCK_BYTES = 1 << 22
_WORD_CACHE_SIZE = 800_000

_ENCODED_SCHEMA = "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, payload binary"
_BLOCK_SCHEMA = f"{_ENCODED_SCHEMA}, first_doc_id long, last_doc_id long"
_DRAFT_SCHEMA = f"{_ENCODED_SCHEMA}, seen array<long>, counts array<long>"
_MANIFEST_SCHEMA = "frequencies array<long>, shard_starts array<long>, end_id int"

# Payloads are large, so Parquet must check the page size after every row.
_BLOCK_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "64g",
    "spark.sql.files.openCostInBytes": "64g",
}


class _DocumentTokenizer:
    """Broadcast tokenizer, loaded from a file, that encodes batches of documents and appends ``end_id`` to each document."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        # Per-word caching is only safe under these conditions, where a word has the same ids in isolation as in context.
        self._by_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # A byte-level token has one character per byte.
        tokens = map(
            tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
        )
        self._token_bytes = np.array([len(token or "") for token in tokens], np.int32)
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._cache = WordCache(spark, _WORD_CACHE_SIZE)
        self._end_id = end_id

    def blocks(
        self, batches: Batches, block_bytes: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document ids, document lengths and token ids for each block of about ``block_bytes`` of text."""
        tokenizer = self._tokenizer.value
        tokenizer.encode_special_tokens = True

        def encode_words(words: list[bytes]) -> list[bytes]:
            """Encode all words in one call (twice as fast as one call per word), then split the ids by byte offset."""
            pretokenized = [[word.decode() for word in words]]
            (encoding,) = tokenizer.encode_batch_fast(
                pretokenized, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32)
            word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
            packed = Texts(
                ids.view(np.uint8),
                4
                * np.searchsorted(
                    lengths_to_offsets(self._token_bytes[ids]), word_offsets
                ),
            )
            return packed.to_arrow().to_numpy(zero_copy_only=False).tolist()

        for batch in batches:
            for row_slice in iter_slices(batch["text"], limit=block_bytes):
                texts = batch["text"][row_slice]
                if self._by_words:
                    token_lists = encode_by_words(texts, self._cache, encode_words)
                else:
                    encodings = (
                        tokenizer.encode(text, add_special_tokens=False)
                        for text in texts.to_pylist()
                    )
                    token_lists = pa.array(
                        (encoding.ids for encoding in encodings), pa.list_(pa.int32())
                    )
                lengths = token_lists.value_lengths().to_numpy().astype(np.int64)
                ids = np.insert(
                    token_lists.flatten().to_numpy(), np.cumsum(lengths), self._end_id
                )
                yield batch["doc_id"][row_slice], lengths + 1, ids


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenise each document in full, append ``end_id``, and write the ids to a new directory in ``doc_id`` order.

    Texts are tokenised only once, into intermediate draft blocks that are each encoded with their own token counts.
    The counts are then aggregated into a shared frequency table, which is used to re-encode the drafts.
    Special token strings in the input are treated as ordinary text.

    Null and empty texts produce only ``end_id``, and a document is never split across blocks. Null ids sort
    first; rows with duplicate ids are all written, ordered by a hash of their text. Other columns are ignored,
    and empty input produces an empty corpus.
    """
    spark = docs.sparkSession
    staging_dir = OwnedFolder(spark, get_shared_root(spark), "token-drafts")
    draft_blocks = _build_draft_blocks(
        docs, _DocumentTokenizer(spark, tokenizer_path, end_id), block_bytes
    )
    draft_blocks.write.options(**_BLOCK_OPTIONS).parquet(f"{staging_dir.path}/blocks")
    staged_blocks = spark.read.schema(_DRAFT_SCHEMA).parquet(
        f"{staging_dir.path}/blocks"
    )
    token_counts = (
        staged_blocks.select(F.inline(F.arrays_zip("seen", "counts")))
        .groupBy("seen")
        .sum("counts")
        .toArrow()
    )
    frequencies = _frequencies(*(column.to_numpy() for column in token_counts.columns))

    def reencode_blocks(batches: Batches) -> Batches:
        shared_coder = Coder(frequencies)
        for draft in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            draft_coder = Coder(
                _frequencies(
                    *(draft[name].flatten().to_numpy() for name in ("seen", "counts"))
                )
            )
            payload = pa.array(
                [shared_coder.encode(draft_coder.decode(draft["payload"][0].as_py()))]
            )
            yield draft.drop_columns(["payload", "seen", "counts"]).append_column(
                "payload", payload
            )

    blocks = staged_blocks.mapInArrow(reencode_blocks, _ENCODED_SCHEMA)
    with_id_bounds = blocks.withColumns(
        {"first_doc_id": F.array_min("doc_ids"), "last_doc_id": F.array_max("doc_ids")}
    )
    sorted_blocks = with_id_bounds.withColumn(
        "shard", F.format_string("%07d", "shard")
    ).sortWithinPartitions("shard", "offset")
    with holding(spark, _ONE_FILE_PER_TASK):
        sorted_blocks.write.options(**_BLOCK_OPTIONS).parquet(
            f"{path}/blocks", partitionBy="shard"
        )
    staging_dir.remove("blocks")

    shard_sizes = dict(
        _read_blocks(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    shard_starts = lengths_to_offsets(
        np.array(
            [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=0) + 1)
            ]
        )
    )
    manifest = pa.table(
        {
            "frequencies": [frequencies],
            "shard_starts": [shard_starts],
            "end_id": [np.int32(end_id)],
        }
    )
    spark.createDataFrame(manifest, _MANIFEST_SCHEMA).write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (little-endian u32 bytes) per document.

    If ``doc_ids`` gives an inclusive (min, max) range, only overlapping blocks are read, and decoding starts
    from the nearest checkpoints. A corrupt block fails the job.
    """
    (manifest,) = (
        spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest").collect()
    )
    frequencies = np.array(manifest.frequencies)
    shard_starts = np.array(manifest.shard_starts)

    def decode_blocks(batches: Batches) -> Batches:
        coder = Coder(frequencies)
        for block in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            start, stop = block["first"], block["last"]
            offsets = lengths_to_offsets(np.array(block["lengths"]))[start : stop + 1]
            ids = coder.decode(block["payload"], int(offsets[0]), int(offsets[-1]))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"][start:stop], pa.int64()),
                    "start": shard_starts[block["shard"]]
                    + block["offset"]
                    + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": Texts(
                        ids.view(np.uint8), 4 * (offsets - offsets[0])
                    ).to_arrow(),
                }
            )

    blocks, start, stop = _read_blocks(spark, path), F.lit(0), F.size("doc_ids")
    if doc_ids:
        min_id, max_id = doc_ids
        blocks = blocks.filter(
            (F.col("last_doc_id") >= min_id) & (F.col("first_doc_id") <= max_id)
        )
        start = F.size("doc_ids") - F.size(
            F.filter("doc_ids", lambda doc_id: doc_id >= min_id)
        )
        stop = F.size("doc_ids") - F.size(
            F.filter("doc_ids", lambda doc_id: doc_id > max_id)
        )
    selected_blocks = blocks.withColumns({"first": start, "last": stop}).filter(
        "first < last"
    )
    return selected_blocks.mapInArrow(
        decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _build_draft_blocks(
    docs: DataFrame, tokenizer: _DocumentTokenizer, block_bytes: int
) -> DataFrame:
    """Range-partition documents by id and encode them as blocks, each with its distinct token ids (``seen``) and ``counts``."""

    def encode_shard(batches: Batches) -> Batches:
        shard = np.int32(TaskContext.get().partitionId())
        offset = 0
        for doc_ids, lengths, ids in tokenizer.blocks(batches, block_bytes):
            counts = np.bincount(ids)
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [lengths],
                    "payload": [Coder(normalise_frequencies(counts)).encode(ids)],
                    "seen": [np.flatnonzero(counts)],
                    "counts": [counts[counts > 0]],
                }
            )
            offset += len(ids)

    texts = docs.select(F.col("doc_id").cast("long"), whole_text("text").alias("text"))
    sort_keys = "doc_id", F.xxhash64("text")
    return (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_shard, _DRAFT_SCHEMA)
    )


def _frequencies(ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a normalised frequency table from distinct token ids and their counts. Its size is bounded by the vocabulary."""
    counts_by_id = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts_by_id[ids] = counts
    return normalise_frequencies(counts_by_id)
