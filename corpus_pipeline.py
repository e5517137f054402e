"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve their input columns, including extra columns with any name. Every stage
processes text without truncation and returns an empty result for empty input.
"""

import logging
from argparse import ArgumentParser
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugefold.llm.language import (
    held_out,
    filter_by_language_score,
    train_language_model,
)
from gaugefold.llm.mixing import cyclic_weights, mix_sources
from gaugefold.llm.near_duplicates import drop_near_duplicates
from gaugefold.llm.pii import mask_personal_data, train_tagger
from gaugefold.llm.pii_examples import generate_labelled_examples
from gaugefold.llm.queries import read_documents, round_trip_digests
from gaugefold.session import build_session
from gaugefold.sources.files import Folder, OwnedFolder, work_folder

logger = logging.getLogger(__name__)

# Marker files stored with the results: a hash of the input file names, and the name of a stage's completed attempt.
_INPUT, _FINISHED = "_input", "_finished"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mostly in one of the corpus's labelled languages.

    The ``lang`` column may be null and is left unchanged. Duplicate rows are all kept or all dropped.
    """
    return filter_by_language_score(
        docs, train_language_model(docs.filter(~held_out()))
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest id per cluster of exact and near duplicates.

    Identical rows are deduplicated too. Null and empty texts form one cluster. Rows with a null id pass through.
    """
    return drop_near_duplicates(docs)


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``. Keeps all rows; null text stays null."""
    masked_df = mask_personal_data(
        docs, train_tagger(generate_labelled_examples(spark))
    )
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2, 3.

    Rows may be dropped or repeated up to three times, and keep their original id. A null source sorts last,
    null and empty texts count as zero words, and duplicate rows share one sampling decision.
    """
    return mix_sources(docs, cyclic_weights(docs))


def encode_to_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, the token count, and digests of the ids and decoded bytes.

    Null and empty texts produce no tokens. Other columns are dropped.
    """
    return round_trip_digests(docs, with_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("pii", mask_private_spans),
    ("mix_sources", mix_to_weights),
    ("bpe", encode_to_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Results are written under ``output_dir``, which defaults to a new subdirectory of the shared folder. An
    interrupted run resumes after its last completed stage when rerun with the same input and ``output_dir``.
    """
    docs = read_documents(spark, sf_dir)
    run_dir = output_dir or work_folder(spark, "corpus")
    _validate_output_dir(Folder(spark, run_dir), docs)
    for name, stage in STAGES:
        stage_dir = Folder(spark, f"{run_dir}/{name}")
        if not _finished(stage_dir):
            attempt_dir = OwnedFolder(spark, stage_dir.path, "attempt")
            stage(spark, docs, sf_dir).write.parquet(attempt_dir.path)
            stage_dir.publish_text(_FINISHED, attempt_dir.name)
        result_path = _finished(stage_dir)
        logger.info("the result of %s is in %s", name, result_path)
        docs = spark.read.parquet(result_path)
    return docs


def _validate_output_dir(output: Folder, docs: DataFrame) -> None:
    """Record or verify a hash of the input file names, so results from a different input are never reused."""
    input_hash = sha256("\n".join(sorted(docs.inputFiles())).encode()).hexdigest()
    if (
        not output.publish_text(_INPUT, input_hash)
        and output.read_text(_INPUT) != input_hash
    ):
        raise ValueError(f"{output.path} holds the results of other input files")


def _finished(stage_dir: Folder) -> str | None:
    """Return the path of the stage's completed attempt, or None if there is none."""
    return (
        f"{stage_dir.path}/{stage_dir.read_text(_FINISHED)}"
        if stage_dir.has(_FINISHED)
        else None
    )


def main() -> None:
    """Run the pipeline from the command line or via ``spark-submit``."""
    parser = ArgumentParser(
        description="Turn raw documents into the token ids of a training mix."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output_dir",
        help="where each stage's result goes; name it again to resume a run",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    run(build_session(), args.data_dir, args.output_dir)


if __name__ == "__main__":
    main()
