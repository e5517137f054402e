"""Captures are classified using the URL lists in effect at fetch time. All hosts and lists here are synthetic."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from gaugefold.functions.times import utc
from gaugefold.llm.url_filter import (
    ACTIONS,
    VERDICT_COLUMNS,
    classify_captures,
    validity_intervals,
)
from gaugefold.schemas import make_schema
from gaugefold.session import holding
from tests.rows import create_df, collect_sorted

CAPTURE_SCHEMA = make_schema(n=LongType(), url=StringType(), fetched_at=TimestampType())
LIST_ENTRY_SCHEMA = make_schema(
    list_name=StringType(),
    pattern=StringType(),
    action=StringType(),
    listed_at=TimestampType(),
)
JANUARY = utc("2024-01-01")
MARCH = utc("2024-03-01")
MAY = utc("2024-05-01")
TICK = timedelta(microseconds=1)

LIST_ENTRIES = [
    ("spam", "*.Bad.example", "block", JANUARY),
    ("spam", "bad.example/", "remove", MARCH),
    ("spam", "bad.example", "BLOCK", MAY),
    ("spam", "bad.example", "block", MAY),
    ("spam", "bad.example", "remove", MAY),
    ("spam", "https://bad.example/fine", "allow", JANUARY),
    (None, "10.0.0.1", "block", utc("1960-01-01")),
    ("spam", None, "block", JANUARY),
    ("spam", "other.example", None, JANUARY),
    ("spam", "other.example", "block", None),
]
CASES = [
    ("http://bad.example/", JANUARY - TICK, False),
    ("http://bad.example/", JANUARY, True),
    (" HTTPS://user:pw@WWW.BAD.example.:8080/x?y#z", MARCH - TICK, True),
    ("bad.example", MARCH, False),
    ("bad.example", utc("2999-01-01"), True),
    ("bad.example", utc("2999-01-01"), True),
    ("http://bad.example/fine/page", MAY, False),
    ("http://bad.example/finer", MAY, True),
    ("http://notbad.example/bad.example?bad.example", MAY, False),
    ("http://bad.example@other.example/", MAY, False),
    ("http://" + "a." * 50_000 + "bad.example" + "/b" * 50_000, MAY, True),
    ("http://10.0.0.1/", utc("1969-01-01"), True),
    ("http://5.10.0.0.1/", MAY, False),
    ("http://bad.example/", None, False),
    ("", MAY, False),
    (None, MAY, False),
]


def test_list_entries_produce_non_overlapping_validity_intervals(spark):
    assert collect_sorted(
        validity_intervals(create_df(spark, LIST_ENTRIES, LIST_ENTRY_SCHEMA))
    ) == [
        (None, "10.0.0.1", "block", utc("1960-01-01"), None),
        ("spam", "bad.example", "block", JANUARY, MARCH),
        ("spam", "bad.example", "block", MAY, None),
        ("spam", "bad.example/fine", "allow", JANUARY, None),
    ]


def test_classifies_captures_at_interval_and_pattern_boundaries(spark):
    captures_df = create_df(
        spark,
        [(n, url, fetched_at) for n, (url, fetched_at, _) in enumerate(CASES)],
        CAPTURE_SCHEMA,
    )
    extra_columns = dict.fromkeys(
        ("pattern", "blocked", "time", "row", "verdict"), F.lit("extra")
    )
    classified_df = classify_captures(
        captures_df.withColumns(extra_columns),
        create_df(spark, LIST_ENTRIES, LIST_ENTRY_SCHEMA).withColumn("day", F.lit(1)),
    )
    assert classified_df.columns == [
        *CAPTURE_SCHEMA.names,
        "time",
        "row",
        "verdict",
        *VERDICT_COLUMNS,
    ]
    assert collect_sorted(classified_df, "n", "blocked", "time") == [
        (n, case[2], "extra") for n, case in enumerate(CASES)
    ]


def test_classification_matches_replay_of_random_list_histories(spark):
    rng = random.Random(2)
    patterns = ["example", "a.example", "a.example/x", "b.a.example", "b.a.example/x/y"]

    def generate_timestamp():
        return JANUARY + rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 46)) * TICK

    entries = [
        (
            rng.choice("pq"),
            rng.choice(patterns),
            rng.choice(ACTIONS),
            generate_timestamp(),
        )
        for _ in range(400)
    ]
    urls = [
        host + path
        for host in ("example", "a.example", "c.b.a.example", "z")
        for path in ("", "/x", "/x/y/z")
    ]
    captures = [(n, rng.choice(urls), generate_timestamp()) for n in range(500)]

    def compute_expected_verdict(url, fetched_at):
        history = sorted(
            (entry for entry in entries if entry[3] <= fetched_at),
            key=lambda e: (e[3], ACTIONS.index(e[2])),
        )
        matching_rules = [
            (
                pattern.count("."),
                pattern.count("/"),
                action == "block",
                list_name,
                pattern,
            )
            for (list_name, pattern), action in {
                entry[:2]: entry[2] for entry in history
            }.items()
            if action != "remove"
            and re.match(rf"([^/]*\.)?{re.escape(pattern)}(/|$)", url)
        ]
        return max(matching_rules)[2:] if matching_rules else (False, None, None)

    classified_df = classify_captures(
        create_df(spark, captures, CAPTURE_SCHEMA),
        create_df(spark, entries, LIST_ENTRY_SCHEMA),
    )
    assert collect_sorted(classified_df, "n", "blocked", "list_name", "pattern") == [
        (n, *compute_expected_verdict(*rest)) for n, *rest in captures
    ]


@pytest.mark.parametrize(
    ("captures", "entries"), [([], LIST_ENTRIES), ([(1, "bad.example", MAY)], [])]
)
def test_handles_empty_captures_or_list_entries(spark, captures, entries):
    classified_df = classify_captures(
        create_df(spark, captures, CAPTURE_SCHEMA),
        create_df(spark, entries, LIST_ENTRY_SCHEMA),
    )
    assert collect_sorted(classified_df, "blocked") == [(False,)] * len(captures)


def test_query_plan_has_no_python_udf_forced_broadcast_or_cross_join(spark, capsys):
    with holding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        classify_captures(
            create_df(spark, [(1, "bad.example", MAY)], CAPTURE_SCHEMA),
            create_df(spark, LIST_ENTRIES, LIST_ENTRY_SCHEMA),
        ).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Broadcast|Cartesian|SinglePartition",
        capsys.readouterr().out,
    )
