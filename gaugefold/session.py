"""SparkSession setup and helpers for running Spark actions."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Whole-stage codegen over all 64 raw message columns overloads the JVM compiler and makes jobs up to
# three times slower. This setting makes Spark generate many small methods instead. Results are unaffected.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": "50"}

_settings_lock = threading.Lock()
_setting_ref_counts: Counter = Counter()
_previous_settings: dict[tuple[int, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession for the CLI. The library itself works with any session and time zone."""
    builder = SparkSession.builder.appName("gaugefold")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **WIDE_ROW_SETTINGS,
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def holding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. The last thread to exit restores the previous values."""
    with _settings_lock:
        for key, value in settings.items():
            session_key = (id(spark), key)
            if not _setting_ref_counts[session_key]:
                _previous_settings[session_key] = spark.conf.get(key, None)
                spark.conf.set(key, value)
            _setting_ref_counts[session_key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in settings:
                session_key = (id(spark), key)
                _setting_ref_counts[session_key] -= 1
                if _setting_ref_counts[session_key]:
                    continue
                del _setting_ref_counts[session_key]
                if (previous_value := _previous_settings.pop(session_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist on exit. Lost cache blocks are recomputed from lineage."""
    with holding(rows.sparkSession, WIDE_ROW_SETTINGS):
        rows.persist()
        try:
            yield rows
        finally:
            rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
