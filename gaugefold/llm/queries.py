"""Predefined queries built on the corpus operators, each taking a Spark session and a directory of input tables."""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugefold.llm.bpe import BytePairCodec, encode_documents, get_tokenizer_path
from gaugefold.llm.language import held_out, identify_languages, train_language_model
from gaugefold.llm.licenses import scan_licenses
from gaugefold.llm.mixing import cyclic_weights, plan_mix
from gaugefold.llm.near_duplicates import near_duplicate_classes
from gaugefold.llm.pii import find_personal_data, format_spans, train_tagger
from gaugefold.llm.pii_examples import generate_labelled_examples
from gaugefold.llm.pii_patterns import PATTERN_KINDS
from gaugefold.llm.search import quantise_embeddings, top_inner_products
from gaugefold.llm.texts import Texts, lengths_to_offsets, map_slices, make_struct_array
from gaugefold.llm.token_files import read_token_files, write_token_files
from gaugefold.sources.files import work_folder
from gaugefold.sources.tables import table_path

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
QUERY_STRIDE = 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicate_classes(read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "keep"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    return plan_mix(docs, cyclic_weights(docs))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document, with the supporting sentences."""
    return scan_licenses(read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(
        read_documents(spark, data_dir), train_tagger(generate_labelled_examples(spark))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its ids and decoded bytes."""
    return round_trip_digests(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every twentieth embedding, by inner product after quantisation."""
    vectors = quantise_embeddings(
        spark.read.parquet(table_path(data_dir, "embeddings"))
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's offset, length and checksum."""
    path = work_folder(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        path,
        get_tokenizer_path(TOKENIZER_FILE),
        END_ID,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def round_trip_digests(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids_sha256`` (little-endian u32), ``decoded_sha256`` and optionally ``ids``.

    The ids are returned only through the digest UDF, so a single Python worker runs both steps.
    """
    codec = BytePairCodec(docs.sparkSession, get_tokenizer_path(RANKS_FILE))

    def hash_texts(texts: Texts) -> list[str]:
        return [
            sha256(texts.data[start:end]).hexdigest()
            for start, end in pairwise(texts.offsets.tolist())
        ]

    def compute_digests(token_ids: pa.ListArray) -> pa.Array:
        lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
        packed = Texts(
            token_ids.flatten().to_numpy().astype("<u4").view(np.uint8),
            4 * lengths_to_offsets(lengths),
        )
        decoded = Texts.of(codec.decode_batch(token_ids))
        ids_field = {"ids": token_ids} if with_ids else {}
        return make_struct_array(
            n_tokens=lengths,
            ids_sha256=hash_texts(packed),
            decoded_sha256=hash_texts(decoded),
            **ids_field,
        )

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (
        ", ids array<int>" if with_ids else ""
    )
    digests = encode_documents(docs, codec).select(
        "doc_id", map_slices(compute_digests, schema, F.col("ids")).alias("digests")
    )
    return digests.select("doc_id", "digests.*")
