"""Mix sources to target weights by balanced sampling, using the cube method of Deville and Tillé (2004).

A source with a sampling rate of 1.4 contributes each document once, and a second time with probability 0.4.
Rather than being sampled independently, the inclusion probabilities follow a random walk towards 0 or 1 that
preserves the source's expected word and document counts. Blocks of a source are sampled in parallel, each
leaving at most two documents undecided. These are regrouped and sampled again until the source's last two are
rounded. If one is so long that rounding misses the target, the others are rebalanced and resampled.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugefold.llm.joins import prepare_lookup
from gaugefold.llm.ordering import assign_positions
from gaugefold.llm.texts import word_count
from gaugefold.operators.combine import union_all
from gaugefold.sources.files import materialize

_ROUNDING_TOLERANCE = 1e-9
# A unit with more than this fraction of its block's undecided words cannot be balanced by just two other units.
_OUTSIZED_SHARE = 0.02
_MAX_LANDING_ATTEMPTS = 16
# How far a source may deviate from its expected document count to get closer to its target word count.
_SPARE_DOCUMENTS = 3


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources.

    The mix contains ``share`` times the corpus word count, with at most ``max_repeats`` copies of any document.
    Each task samples about ``block_rows`` documents together, regardless of source size. Sampling is retried
    when a source's relative error from its target exceeds ``tolerance``; see `round_copy_counts`.
    """

    share: float = 1.0
    max_repeats: int = 3
    seed: int = 0
    block_rows: int = 4096
    tolerance: float = 0.01

    def __post_init__(self):
        if not (
            self.share >= 0
            and self.tolerance >= 0
            and self.max_repeats >= 1
            and self.block_rows >= 4
        ):
            raise ValueError(
                "share and tolerance must be at least 0, max_repeats at least 1 and block_rows at least 4"
            )


def cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in code point order with nulls last."""
    sources = assign_positions(
        materialize(docs.select(_source_column()).distinct(), "sources"), "source"
    )
    return sources.select(
        "source",
        F.lit(list(cycle))[(F.col("position") % len(cycle)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row's ``size`` in words, its source's ``source_size`` and ``target``, words ``taken`` and ``copies``.

    The word budget is allocated by ``weights`` (``source``, ``weight``). Whatever a source cannot supply within
    the repeat limit is redistributed to the others. A source misses its target by at most half of one document.

    A null source is treated like any other, and sources without a positive weight are not sampled. Null and
    empty texts have size 0, and long texts are never split. Rows with the same ID, source and text (null-safe)
    get the same copy count. Other columns are ignored, and empty input returns no rows. The result is
    deterministic for the given rows and seed, regardless of row order or partitioning.
    """
    rows = _compute_copy_counts(docs, weights, config).withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return rows.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from `plan_mix`, keeping all columns."""
    copy_counts = prepare_lookup(
        _compute_copy_counts(docs, weights, config)
        .filter("copies > 0")
        .select("doc_id", "unit", "copies")
    )
    rows = docs.select(
        "doc_id", _sampling_unit_hash(config), F.struct("*").alias("row")
    )
    sampled = rows.join(
        copy_counts,
        rows["doc_id"].eqNullSafe(copy_counts["doc_id"])
        & (rows["unit"] == copy_counts["unit"]),
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _sampling_unit_hash(config: MixConfig) -> Column:
    """Return a seeded row hash. ``xxhash64`` skips nulls, so a null flag for the source is included."""
    return F.xxhash64(
        F.lit(config.seed), "doc_id", F.isnull("source"), "source", "text"
    ).alias("unit")


def _compute_source_rates(
    units: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, target, expected ``copies`` per document and number of ``blocks``."""
    sizes = units.select(
        "source", F.expr("size * rows AS words"), F.lit(0.0).alias("weight")
    )
    requested_weight = F.nanvl(F.col("weight").cast("double"), F.lit(0.0))
    source_weights = weights.select(
        _source_column(), F.lit(None).cast("long").alias("words"), requested_weight
    )
    aggregations = (
        F.sum("words").alias("source_size"),
        F.count("words").alias("units"),
        F.max("weight").alias("weight"),
    )
    sources = materialize(
        sizes.union(source_weights)
        .groupBy("source")
        .agg(*aggregations)
        .filter("units > 0"),
        "source-sizes",
    )

    size = F.col("source_size")
    weight = F.col("weight")
    max_words = size * config.max_repeats
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= max_words
        remaining_budget = F.sum(size) * config.share - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        new_words_per_weight = (
            sources.filter(size > 0)
            .agg(F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))))
            .first()[0]
        )
        if new_words_per_weight is None or new_words_per_weight <= words_per_weight:
            break
        words_per_weight = new_words_per_weight

    target = F.least(weight * words_per_weight, max_words.cast("double"))
    return sources.select(
        F.col("source").alias("rated_source"),
        size,
        target.alias("target"),
        F.zeroifnull(F.try_divide(target, size)).alias("copies"),
        F.ceil(F.col("units") / config.block_rows).alias("blocks"),
    )


def _compute_copy_counts(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute an integer number of ``copies`` for each sampling unit, a group of ``rows`` identical rows."""
    doc_sizes = docs.select(
        "doc_id",
        _source_column(),
        _sampling_unit_hash(config),
        word_count("text").alias("size"),
    )
    units = materialize(
        doc_sizes.groupBy(*doc_sizes.columns).agg(F.count("*").alias("rows")), "sizes"
    )
    rates = prepare_lookup(_compute_source_rates(units, weights, config))
    pending = units.join(rates, F.col("source").eqNullSafe(F.col("rated_source"))).drop(
        "rated_source"
    )
    decided = []
    is_integer = F.col("copies") == F.floor("copies")

    def sample_group(block: pa.Table) -> pa.Table:
        return _sample_block(block, config)

    while not decided or not pending.isEmpty():
        blocks = pending.withColumn("block", F.pmod("unit", "blocks"))
        sampled = materialize(
            blocks.groupBy("source", "block").applyInArrow(sample_group, blocks.schema),
            "mix",
        )
        decided.append(sampled.filter(is_integer))
        pending = sampled.filter(~is_integer).withColumn(
            "blocks", F.ceil(2 * F.col("blocks") / config.block_rows)
        )
    return union_all(decided).withColumn("copies", F.col("copies").cast("int"))


def _sample_block(block: pa.Table, config: MixConfig) -> pa.Table:
    """Round a block's copy counts, leaving at most two fractional, or none if it is the source's only block."""
    block = block.sort_by(
        [("size", "descending"), ("unit", "ascending"), ("doc_id", "ascending")]
    )
    expected, sizes, rows = (
        block[name].to_numpy() for name in ("copies", "size", "rows")
    )
    unit_hash, num_blocks, target = (
        block[name][0].as_py() for name in ("unit", "blocks", "target")
    )
    amounts = np.stack([sizes * rows, rows])
    rng = np.random.default_rng([unit_hash % (1 << 64), num_blocks])
    if num_blocks == 1:
        copies = round_copy_counts(
            expected, amounts, config.max_repeats, config.tolerance * target, rng
        )
    else:
        probs = (expected % 1).tolist()
        run_flight_phase(probs, *amounts.tolist(), rng)
        copies = np.floor(expected) + probs
    column_index = block.schema.get_field_index("copies")
    return block.set_column(column_index, block.field(column_index), pa.array(copies))


def round_copy_counts(
    expected: np.ndarray,
    amounts: np.ndarray,
    most: int,
    word_tolerance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Round the ``expected`` copy counts to integers no greater than ``most``.

    The two rows of ``amounts`` hold each unit's word count and row count. One pass of `run_flight_phase` and
    `landing` is almost always within ``word_tolerance`` of the target. Otherwise, the largest unit in the landing
    phase is fixed at an integer, the other expected counts are rebalanced, and sampling is retried. This
    sacrifices exact inclusion probabilities to meet the target. Returns the attempt with the smallest word count
    error among the first attempt and those within ``_SPARE_DOCUMENTS`` of the expected row count.
    """
    totals = amounts @ expected
    free = amounts[0] > 0
    candidates = []

    def clamped_word_error(copies: np.ndarray) -> float:
        return max(abs(amounts[0] @ copies - totals[0]), word_tolerance)

    for _ in range(_MAX_LANDING_ATTEMPTS):
        probs = (expected % 1).tolist()
        undecided = run_flight_phase(probs, *amounts.tolist(), rng)
        landing(probs, *amounts.tolist(), undecided)
        rounded = np.floor(expected) + probs
        if not candidates or abs(amounts[1] @ rounded - totals[1]) <= _SPARE_DOCUMENTS:
            candidates.append(rounded)
        if clamped_word_error(candidates[-1]) == word_tolerance or not undecided:
            break
        unit = max(undecided, key=amounts[0].item)
        free[unit] = False
        roundings = np.tile(expected, (2, 1))
        roundings[:, unit] = np.floor(expected[unit]) + np.array(
            [probs[unit], 1 - probs[unit]]
        )
        expected = min(
            map(partial(_restore_totals, totals, amounts, free, most), roundings),
            key=clamped_word_error,
        )
    return min(candidates, key=clamped_word_error)


def _restore_totals(
    totals: np.ndarray,
    amounts: np.ndarray,
    free: np.ndarray,
    most: int,
    expected: np.ndarray,
) -> np.ndarray:
    """Adjust the ``free`` units of ``expected`` by least squares to match the word total with minimal row count error."""
    candidates = []
    for row_offset in sorted(range(1 - _SPARE_DOCUMENTS, _SPARE_DOCUMENTS), key=abs):
        target_totals, adjusted, adjustable = (
            totals + (0, row_offset),
            expected.copy(),
            free,
        )
        while adjustable.any():
            adjusted[adjustable] += np.linalg.lstsq(
                amounts[:, adjustable], target_totals - amounts @ adjusted
            )[0]
            in_bounds = (adjusted >= 0) & (adjusted <= most)
            adjusted, adjustable = adjusted.clip(0, most), adjustable & in_bounds
            if in_bounds.all():
                break
        if np.allclose(amounts @ adjusted, target_totals):
            return adjusted
        candidates.append(adjusted)
    return min(candidates, key=lambda adjusted: abs(amounts[0] @ adjusted - totals[0]))


def run_flight_phase(
    probs: list[float], words: list[int], rows: list[int], rng: np.random.Generator
) -> list[int]:
    """Move ``probs`` to 0 or 1 in place, preserving both totals and all expectations. Return the undecided units.

    Units must be sorted largest first, so large units are decided while others remain to balance them.
    An outlier is balanced against all other units at once. After the outliers, each step needs only three
    units: the two largest undecided ones and the smallest.
    """
    undecided = deque(unit for unit, prob in enumerate(probs) if 0 < prob < 1)
    while len(undecided) > 2 and (
        direction := _get_outlier_direction(undecided, probs, words, rows)
    ):
        _take_random_step(probs, dict(zip(undecided, direction)), rng)
        undecided = deque(unit for unit in undecided if 0 < probs[unit] < 1)
    while len(undecided) > 2:
        a, b, c = undecided.popleft(), undecided.popleft(), undecided.pop()
        # The cross product of the two constraints spans their null space, unless they are parallel.
        cross = [
            words[i] * rows[j] - words[j] * rows[i] for i, j in ((b, c), (c, a), (a, b))
        ]
        _take_random_step(
            probs,
            dict(zip((a, b, c), cross if any(cross) else (rows[b], -rows[a]))),
            rng,
        )
        undecided.extendleft(unit for unit in (b, a) if 0 < probs[unit] < 1)
        if 0 < probs[c] < 1:
            undecided.append(c)
    return list(undecided)


def _get_outlier_direction(
    units: Sequence[int], probs: list[float], words: list[int], rows: list[int]
) -> list[float]:
    """Return a direction that raises the first unit's probability and balances it across the other units.

    Returns an empty list if the first unit is not an outlier or no balanced direction exists.
    """
    amounts = np.array([(words[unit], rows[unit]) for unit in units], float).T
    if amounts[0, 0] <= _OUTSIZED_SHARE * amounts[0].sum():
        return []
    amounts /= amounts[:, :1]
    std_devs = np.sqrt([probs[unit] * (1 - probs[unit]) for unit in units])[1:]
    direction = np.r_[
        1, -std_devs * np.linalg.lstsq(amounts[:, 1:] * std_devs, amounts[:, 0])[0]
    ]
    return direction.tolist() if np.allclose(amounts @ direction, 0, atol=1e-12) else []


def _take_random_step(
    probs: list[float], direction: Mapping[int, float], rng: np.random.Generator
) -> None:
    """Step forward or backward at random until a probability reaches 0 or 1, preserving all expectations."""
    slopes = [(unit, slope) for unit, slope in direction.items() if slope]
    max_forward = min(((slope > 0) - probs[unit]) / slope for unit, slope in slopes)
    max_backward = min((probs[unit] - (slope < 0)) / slope for unit, slope in slopes)
    step_size = (
        max_forward
        if rng.random() * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for unit, slope in slopes:
        prob = probs[unit] + step_size * slope
        probs[unit] = (
            prob
            if _ROUNDING_TOLERANCE < prob < 1 - _ROUNDING_TOLERANCE
            else float(round(prob))
        )


def landing(
    probs: list[float], words: list[int], rows: list[int], undecided: list[int]
) -> None:
    """Round the undecided probabilities in place, minimising word count error and then document count error."""

    def compute_errors(outcome: tuple[float, ...]) -> list[float]:
        deltas = [
            (unit, rounded - probs[unit]) for unit, rounded in zip(undecided, outcome)
        ]
        return [
            abs(sum(amounts[unit] * delta for unit, delta in deltas))
            for amounts in (words, rows)
        ]

    for unit, rounded in zip(
        undecided, min(product((0.0, 1.0), repeat=len(undecided)), key=compute_errors)
    ):
        probs[unit] = rounded
