"""Classify URL captures against the blocklist entries that were in effect at fetch time.

A list is a table of timestamped entries: ``list_name``, ``pattern``, ``action`` and ``listed_at``. A pattern is
a domain, which also matches its subdomains, with an optional path, which also matches its subpaths. A ``block``
or ``allow`` action is valid from its timestamp until the next entry for that list and pattern; ``remove`` ends it.

Only DataFrame operations are used. Captures are never sorted or grouped by host, so a host that accounts for
a third of them is just a skewed join key, which adaptive query execution splits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugefold.operators.combine import join_lookup
from gaugefold.sources.files import materialize

# In ascending priority, used to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
VERDICT_COLUMNS = (
    "blocked",
    "action",
    "list_name",
    "pattern",
    "valid_from",
    "valid_to",
)

# Scheme and user info are optional and skipped. The capture groups are the host and the path.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::[0-9]*)?([^?#\s]*)"
_IP_ADDRESS_PATTERN = r"^(?:[0-9.]+|\[.*)$"

# Time is bucketed into cells of 2 ** level microseconds, at every fourth level. Two top-level cells cover all timestamps.
_LEVEL_STEP, _TOP_LEVEL = 4, 63
_MAX_MICROS = (1 << 63) - 1
_DAY_CELL_LEVEL = 36


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Return ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to`` (exclusive, null if open-ended).

    Patterns are canonicalised. Entries without a host, a timestamp or a known action are ignored, and a null
    list name is treated as a separate list. Each pattern's history is sorted in roughly day-sized window
    partitions, so it can be arbitrarily long.
    """
    pattern = F.concat_ws(
        "/", F.array_join(_host_labels("pattern"), "."), _path_segments("pattern")
    )
    priority = F.array_position(F.lit(list(ACTIONS)), F.lower("action"))
    valid_entries = entries.filter(
        (F.size(_host_labels("pattern")) > 0)
        & (priority > 0)
        & F.col("listed_at").isNotNull()
    )
    valid_from = F.col("listed_at").cast("timestamp").alias("valid_from")
    grouped = valid_entries.groupBy("list_name", pattern.alias("pattern"), valid_from)
    changes = grouped.agg(F.max(priority).cast("int").alias("strength")).select(
        F.struct("list_name", "pattern").alias("subject"),
        F.shiftright(F.unix_micros("valid_from"), _DAY_CELL_LEVEL).alias("day"),
        F.element_at(F.lit(list(ACTIONS)), F.col("strength")).alias("action"),
        "valid_from",
    )
    first_change_by_day = changes.groupBy("subject", "day").agg(
        F.min("valid_from").alias("first")
    )
    next_day_changes = first_change_by_day.withColumn(
        "first", F.lead("first").over(Window.partitionBy("subject").orderBy("day"))
    )
    next_change_in_day = F.lead("valid_from").over(
        Window.partitionBy("subject", "day").orderBy("valid_from")
    )
    intervals = changes.join(next_day_changes, ["subject", "day"]).withColumn(
        "valid_to", F.coalesce(next_change_in_day, "first")
    )
    return intervals.filter("action != 'remove'").select(
        "subject.*", "action", "valid_from", "valid_to"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the deciding validity interval to every row of ``captures`` (``url``, ``fetched_at``).

    Among the entries active at fetch time, the longest host takes precedence, then the longest path. Ties
    between lists go to ``block``, then to the list name that sorts last. Hosts are matched case-insensitively
    and paths case-sensitively; scheme, user info, port, query and fragment are ignored. A capture with no active
    entry, host or timestamp is not blocked and has null interval columns. Duplicate rows are preserved, existing
    columns named in ``VERDICT_COLUMNS`` are replaced, and either input may be empty.
    """
    intervals = materialize(
        _assign_time_cells(validity_intervals(entries)), "list-intervals"
    )
    url = F.col("url").cast("string")
    time = F.col("fetched_at").cast("timestamp")
    fetches = captures.select(url.alias("url"), time.alias("time")).dropna().distinct()
    active_matches = _as_of_join(_covering_patterns(fetches, intervals), intervals)
    precedence = F.struct(
        "labels",
        "segments",
        (F.col("action") == "block").alias("blocked"),
        *VERDICT_COLUMNS[1:],
    )
    verdicts = active_matches.groupBy("url", "time").agg(
        F.max(precedence).alias("verdict")
    )

    keyed_captures = captures.drop(*VERDICT_COLUMNS).select(
        F.struct("*").alias("row"), url.alias("url"), time.alias("time")
    )
    return join_lookup(keyed_captures, verdicts, ["url", "time"], "left").select(
        "row.*",
        F.coalesce("verdict.blocked", F.lit(False)).alias("blocked"),
        *(f"verdict.{name}" for name in VERDICT_COLUMNS[1:]),
    )


def _host_labels(url: str) -> Column:
    """Split the host into dot-separated labels. An IP address has no parent domains, so it stays a single label."""
    host = F.lower(F.regexp_extract(url, _URL_PATTERN, 1))
    labels = F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(
        F.split(host, r"\.")
    )
    return F.filter(labels, lambda label: ~label.isin("", "*"))


def _path_segments(url: str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _covering_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode each fetch into every ``pattern`` that would match it, up to the maximum depth of the listed patterns."""
    max_depths = (
        F.zeroifnull(F.max(F.size(split_func("pattern"))))
        for split_func in (_host_labels, _path_segments)
    )
    max_labels, max_segments = intervals.agg(*max_depths).first()
    parsed = fetches.select(
        "*", _host_labels("url").alias("host"), _path_segments("url").alias("path")
    )

    def explode_depths(array_col: str, max_depth: int) -> Column:
        return F.explode(
            F.sequence(F.lit(0), F.least(F.size(array_col), F.lit(max_depth)))
        )

    host_suffixes = parsed.withColumn(
        "labels", explode_depths("host", max_labels)
    ).filter("labels > 0")
    domain = F.array_join(F.slice("host", -F.col("labels"), "labels"), ".")
    pattern = F.concat_ws("/", domain, F.slice("path", 1, F.col("segments")))
    path_prefixes = host_suffixes.withColumn(
        "segments", explode_depths("path", max_segments)
    )
    return path_prefixes.select(
        "url", "time", "labels", "segments", pattern.alias("pattern")
    )


def _time_cell_id(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("level"))


def _assign_time_cells(intervals: DataFrame) -> DataFrame:
    """Explode each interval into the one or two cells it overlaps, at the lowest ``level`` whose cells are longer than it."""
    start_micros = F.unix_micros("valid_from")
    end_micros = F.unix_micros("valid_to") - 1
    level = F.least(
        F.ceil(F.length(F.bin(end_micros - start_micros)) / _LEVEL_STEP) * _LEVEL_STEP,
        F.lit(_TOP_LEVEL),
    )
    cells = F.sequence(
        _time_cell_id(start_micros),
        _time_cell_id(F.coalesce(end_micros, F.lit(_MAX_MICROS))),
    )
    return intervals.withColumn("level", level.cast("int")).withColumn(
        "cell", F.explode(cells)
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each probe row to the intervals that have the same pattern and contain its ``time``.

    Each probe looks up one cell per level used by its pattern. Intervals within a list do not overlap, so a
    cell holds at most 18 per list, no matter how often the pattern was added and removed.
    """
    levels = intervals.groupBy("pattern").agg(F.collect_set("level").alias("levels"))
    probes_by_level = (
        join_lookup(probes, levels, ["pattern"])
        .withColumn("level", F.explode("levels"))
        .drop("levels")
    )
    candidates = probes_by_level.withColumn(
        "cell", _time_cell_id(F.unix_micros("time"))
    ).join(intervals, ["pattern", "level", "cell"])
    return candidates.filter(
        "valid_from <= time AND (valid_to IS NULL OR time < valid_to)"
    )
