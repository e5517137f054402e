"""Exact top-k inner product search, pruned using the means and standard deviations of vector segments.

Split two vectors into segments of ``n`` components. Their squared distance is at least the sum over the
segments of ``n * ((mean - mean')^2 + (std - std')^2)`` (Hwang, Han and Ahn, 2012). The score is
``(|q|^2 + |x|^2 - distance^2) / 2``, so it is at most the sum of ``n * (mean * mean' + std * std')``.
This upper bound is evaluated over progressively shorter segments, and a pair is pruned as soon as it cannot
beat the query's current k-th best score. Only the remaining pairs are scored exactly.

A higher threshold prunes more pairs, so candidates are searched in waves of increasing size. Every task in
a wave starts from the k-th best scores found by the previous waves.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugefold.sources.files import materialize

_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_NO_SCORE = np.iinfo(np.int64).min
_HASH_RANGE = 1 << 62
_TASKS_PER_CORE = 64
_MIN_QUERIES_PER_TASK = 512
_MAX_SQUARED_NORM = 9.2e18
# Bounds are doubles, so they are relaxed by this fraction of the product of the norms, well above any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_QUERIES_AT_ONCE = 1024
_CANDIDATES_AT_ONCE = 256
_PAIRS_AT_ONCE = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Search settings: results per query, segment lengths from coarse to fine, and block sizes per task.

    Each wave multiplies the total number of candidates searched by ``wave_growth``.
    """

    k: int = 20
    segment_lengths: tuple[int, ...] = (16, 4, 2)
    query_block: int = 16384
    candidate_block: int = 16384
    wave_growth: int = 4

    def __post_init__(self):
        if (
            min(self.k, self.query_block, self.candidate_block, *self.segment_lengths)
            < 1
        ):
            raise ValueError("k, segment lengths and block sizes must be positive")
        if self.wave_growth < 2:
            raise ValueError("wave_growth must be at least 2")

    def waves(self, num_blocks: int) -> Iterator[range]:
        """Yield the candidate block ids for each wave. The first wave has a single block."""
        start, stop = 0, 1
        while start < num_blocks:
            yield range(start, min(stop, num_blocks))
            start, stop = stop, stop * self.wave_growth

    def query_blocks(self, num_queries: int, wave: range, cores: int) -> int:
        """Return the smallest query block count that keeps the cores busy. Candidates are shuffled once per block."""
        return max(
            num_queries // self.query_block + 1,
            min(num_queries // _MIN_QUERIES_PER_TASK + 1, cores // len(wave)),
        )


@dataclass(frozen=True)
class _Vectors:
    """``count`` vectors, deduplicated by id and stored sorted by hash so that range filters can skip data."""

    stored: DataFrame
    count: int

    @classmethod
    def of(cls, vectors: DataFrame) -> "_Vectors":
        deduplicated = vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        hashed = deduplicated.withColumn(
            "lot", F.pmod(F.xxhash64("vec_id"), F.lit(_HASH_RANGE))
        )
        stored = materialize(hashed.sortWithinPartitions("lot"), "vectors")
        return cls(stored, stored.count())

    def in_blocks(self, num_blocks: int, block_ids: range, block_col: str) -> DataFrame:
        """Split into ``num_blocks`` roughly equal blocks and return those in ``block_ids``, with the id in ``block_col``."""
        width = _HASH_RANGE // num_blocks + 1
        selected = self.stored.filter(
            F.col("lot").between(block_ids.start * width, block_ids.stop * width - 1)
        )
        return selected.select(
            "vec_id", "vector", F.expr(f"lot div {width}").cast("int").alias(block_col)
        )


def quantise_embeddings(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantise each component of ``embedding`` to ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or vector is null, a component is null or not finite, or the norm is so
    large that a score could overflow 64 bits.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, x: acc + (F.abs(x) + 1) ** 2
    )
    valid_rows = embeddings.filter(
        F.col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs use the output schema of `quantise_embeddings`; other columns are ignored. Ties are broken by
    the smaller id, and a query never matches its own id. Shorter vectors are zero-padded. Rows are deduplicated
    by id, keeping the minimum vector. The result is empty if either input is empty.

    Each tile (one query block paired with one candidate block) is searched in a single task, so neither input
    has to fit in memory.
    """
    query_vectors = _Vectors.of(queries)
    candidate_vectors = _Vectors.of(candidates)
    num_blocks = candidate_vectors.count // config.candidate_block + 1
    top_k = _select_top_k(
        queries.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0), config.k
    )
    for wave in config.waves(num_blocks):
        matches = _search_wave(
            query_vectors,
            candidate_vectors.in_blocks(num_blocks, wave, "candidate_block"),
            wave,
            top_k,
            config,
        )
        top_k = materialize(
            _select_top_k(matches.unionByName(top_k.drop("rank")), config.k), "nearest"
        )
    return top_k


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_wave(
    query_vectors: _Vectors,
    candidates: DataFrame,
    wave: range,
    top_k: DataFrame,
    config: SearchConfig,
) -> DataFrame:
    """Return the wave's candidates that outrank each query's k-th result in ``top_k``, at most ``k`` per block."""
    cores = top_k.sparkSession.sparkContext.defaultParallelism
    block_ids = range(config.query_blocks(query_vectors.count, wave, cores))
    thresholds = (
        top_k.filter(F.col("rank") == config.k)
        .drop("rank")
        .toDF("vec_id", "last_id", "last_score")
    )
    queries = query_vectors.in_blocks(len(block_ids), block_ids, "query_block").join(
        thresholds, "vec_id", "left"
    )
    # Tiles are cheap to shuffle but slow to search, so assign them round-robin instead of hashing or coalescing by size.
    num_tasks = min(len(block_ids) * len(wave), _TASKS_PER_CORE * cores)
    task_id = (
        (F.col("query_block").cast("long") * len(wave) + F.col("candidate_block"))
        % num_tasks
    ).cast("int")

    def group_by_tile(df: DataFrame, other_block_col: str, other_block_ids: range):
        replicated = df.withColumn(
            other_block_col,
            F.explode(
                F.sequence(F.lit(other_block_ids[0]), F.lit(other_block_ids[-1]))
            ),
        )
        partitioned = replicated.withColumn("task", task_id).repartitionById(
            num_tasks, "task"
        )
        return partitioned.groupBy("task", "query_block", "candidate_block")

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        starts = range(0, max(len(tile_queries), 1), _QUERIES_AT_ONCE)
        chunks = (tile_queries.slice(start, _QUERIES_AT_ONCE) for start in starts)
        return pa.concat_tables(
            _search_tile(chunk, tile_candidates, config) for chunk in chunks
        )

    tiles = group_by_tile(queries, "candidate_block", wave).cogroup(
        group_by_tile(candidates, "query_block", block_ids)
    )
    return tiles.applyInArrow(search_tile, _RESULT_SCHEMA)


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations per vector, scaled so the dot product of two rows bounds their score."""
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % length))
    )
    segments = padded.reshape(len(vectors), padded.shape[1] // length, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * np.sqrt(length)


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padding all rows to a common width."""
    vector_columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in vector_columns]
    width = max(sizes.max(initial=1) for sizes in lengths)
    matrices = [np.zeros((len(sizes), width), np.int64) for sizes in lengths]
    for matrix, vectors, sizes in zip(matrices, vector_columns, lengths):
        matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return matrices


def _search_tile(
    queries: pa.Table, candidates: pa.Table, config: SearchConfig
) -> pa.Table:
    """Return each query's top ``k`` candidates that outrank its ``last_score`` and ``last_id`` threshold, if not null.

    Candidates are scanned in ascending id order, so those that only tie a query's k-th best in this tile can be pruned too.
    """
    candidates = candidates.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    query_matrix, candidate_matrix = _to_matrices(queries, candidates)
    level_stats = [
        (segment_statistics(query_matrix, n), segment_statistics(candidate_matrix, n))
        for n in config.segment_lengths
    ]
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(candidate_matrix, axis=1).max(initial=0)
    )

    last_scores = queries["last_score"].fill_null(_NO_SCORE + 1).to_numpy()[:, None]
    last_ids = queries["last_id"].fill_null(0).to_numpy()[:, None]
    top_scores = (last_scores - 1).repeat(config.k, axis=1)
    top_ids = np.zeros((len(query_matrix), config.k), np.int64)
    for start in range(0, len(candidate_matrix), _CANDIDATES_AT_ONCE):
        active_indices = np.arange(
            start, min(start + _CANDIDATES_AT_ONCE, len(candidate_matrix))
        )
        pair_mask = query_ids[:, None] != candidate_ids[active_indices]
        for query_stats, candidate_stats in level_stats:
            pair_mask &= (
                query_stats @ candidate_stats[active_indices].T
                > (top_scores[:, -1] - tolerance)[:, None]
            )
            candidate_mask = pair_mask.any(axis=0)
            active_indices = active_indices[candidate_mask]
            pair_mask = pair_mask.compress(candidate_mask, axis=1)
        scores = _exact_scores(
            query_matrix, candidate_matrix[active_indices], pair_mask
        )
        rows = np.flatnonzero((scores > top_scores[:, -1:]).any(axis=1))
        all_scores = np.hstack([top_scores[rows], scores[rows]])
        all_ids = np.hstack(
            [
                top_ids[rows],
                np.broadcast_to(
                    candidate_ids[active_indices], (len(rows), len(active_indices))
                ),
            ]
        )
        order = np.argsort(~all_scores, axis=1, kind="stable")[:, : config.k]
        top_scores[rows], top_ids[rows] = np.take_along_axis(
            all_scores, order, 1
        ), np.take_along_axis(all_ids, order, 1)

    beats_threshold = (top_scores > last_scores) | (
        (top_scores == last_scores) & (top_ids < last_ids)
    )
    result_query_ids = query_ids.repeat(beats_threshold.sum(axis=1))
    return pa.table(
        {
            "query_id": result_query_ids,
            "vec_id": top_ids[beats_threshold],
            "score": top_scores[beats_threshold],
        }
    )


def _exact_scores(
    asked: np.ndarray, stored: np.ndarray, open_pairs: np.ndarray
) -> np.ndarray:
    """Return integer inner products where the ``open_pairs`` mask is true, and ``_NO_SCORE`` elsewhere."""
    scores, (rows, columns) = np.full(open_pairs.shape, _NO_SCORE), np.nonzero(
        open_pairs
    )
    for start in range(0, len(rows), _PAIRS_AT_ONCE):
        chunk_rows = rows[start : start + _PAIRS_AT_ONCE]
        chunk_columns = columns[start : start + _PAIRS_AT_ONCE]
        scores[chunk_rows, chunk_columns] = np.einsum(
            "ij,ij->i",
            asked.take(chunk_rows, axis=0),
            stored.take(chunk_columns, axis=0),
        )
    return scores
