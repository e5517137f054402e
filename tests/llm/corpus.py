"""Small synthetic document tables for tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from gaugefold.schemas import make_schema
from tests.rows import create_df

DOCUMENT_SCHEMA = make_schema(
    doc_id=LongType(),
    text=StringType(),
    lang=StringType(),
    source=StringType(),
    n_chars=LongType(),
)

# Extra columns whose names collide with the columns the operators create.
CONFLICTING_COLUMNS = (
    *(
        "class_id",
        "keep",
        "digest",
        "row",
        "rows",
        "unit",
        "copies",
        "size",
        "count",
        "score",
        "lang_pred",
        "found",
    ),
    *(
        "spans",
        "ids",
        "digests",
        "sequence",
        "licenses",
        "lot",
        "rank",
        "shard",
        "key",
        "odd.name",
    ),
)


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("etaoinshr", k=rng.randint(2, 8))) for _ in range(count)
    ]


def generate_text(word_count: int, seed: int) -> str:
    return " ".join(words(word_count, seed))


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


LONG_TEXT = generate_text(200_000, 1)
EDGE_CASE_ROWS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \n\t "),
    make_document(4, "x", None, None),
    make_document(5, LONG_TEXT),
    make_document(6, generate_text(40, 2)),
    make_document(6, generate_text(40, 2)),
    make_document(7, "Grüße 温度 🌡️\u00a0\u2028 \x00 e\u0301 <|endoftext|>", "de", ""),
    make_document(-(2**62), "12345 !!! ???", source="books"),
    make_document(None, generate_text(30, 3)),
    (None,) * 5,
]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame coalesced to two partitions, with ``CONFLICTING_COLUMNS`` added."""
    return (
        create_df(spark, rows, DOCUMENT_SCHEMA)
        .coalesce(2)
        .select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
    )


def create_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_documents_df(
        spark, (make_document(*id_and_text) for id_and_text in enumerate(texts))
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, converting lists to tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
