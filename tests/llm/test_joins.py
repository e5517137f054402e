"""Test that a lookup table is broadcast only when both its row count and text size are within the thresholds."""

import pytest
from pyspark.sql import functions as F

from gaugefold.llm import joins


@pytest.mark.parametrize(
    ("rows", "name", "is_broadcast"),
    [
        (0, "web", True),
        (10, None, True),
        (10, "web", True),
        (11, "web", False),
        (2, "é" * 26, False),
    ],
)
def test_lookup_is_broadcast_only_within_size_thresholds(
    spark, monkeypatch, capsys, rows, name, is_broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "BROADCAST_TEXT_BYTES", 100)
    joins.prepare_lookup(
        spark.range(rows).withColumn("source", F.lit(name).cast("string"))
    ).explain("extended")
    assert ("broadcast" in capsys.readouterr().out) == is_broadcast
