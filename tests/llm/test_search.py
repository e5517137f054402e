"""Test pruned top-k inner product search against brute-force scoring."""

import math
from operator import mul

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gaugefold.llm import search
from gaugefold.llm.queries import nearest_embeddings
from gaugefold.llm.queries_sql import TOP_INNER_PRODUCTS_SQL
from gaugefold.llm.search import (
    SearchConfig,
    quantise_embeddings,
    segment_statistics,
    top_inner_products,
)
from gaugefold.sources.tables import table_path


def create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.withColumns(
        dict.fromkeys(
            ("vector", "score", "rank", "query_block", "lot", "last_id"), F.lit("extra")
        )
    )


def brute_force_top_k(rows, query_ids, k: int) -> list[tuple]:
    vectors = {vec_id: [math.floor(64 * x) for x in vector] for vec_id, vector in rows}
    results = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(map(mul, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors.keys() - {query_id}
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def test_upper_bounds_tighten_to_exact_scores_as_segments_shrink():
    vectors = np.random.default_rng(0).integers(-9, 9, (50, 30))
    bounds = [
        (statistics := segment_statistics(vectors, length)) @ statistics.T
        for length in (32, 16, 4, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) < 1e-9).all()
    np.testing.assert_allclose(bounds[-1], vectors @ vectors.T, atol=1e-9)


@pytest.fixture
def scored(monkeypatch) -> list[int]:
    """Record the number of pairs scored by each call to ``_exact_scores``."""
    pair_counts = []
    original_exact_scores = search._exact_scores

    def exact_scores_spy(queries, candidates, pair_mask):
        pair_counts.append(pair_mask.sum())
        return original_exact_scores(queries, candidates, pair_mask)

    monkeypatch.setattr(search, "_exact_scores", exact_scores_spy)
    return pair_counts


def with_last_results(queries: pa.Table, scores, ids) -> pa.Table:
    with_scores = queries.append_column("last_score", pa.array(scores, pa.int64()))
    return with_scores.append_column("last_id", pa.array(ids, pa.int64()))


def test_prunes_most_pairs_of_smooth_vectors(scored):
    vectors = np.random.default_rng(0).integers(-5, 6, (8000, 64)).cumsum(axis=1)
    table = pa.table({"vec_id": range(len(vectors)), "vector": list(vectors)})
    actual = search._search_tile(
        with_last_results(table[:10], [None] * 10, [None] * 10),
        table[10:],
        SearchConfig(k=5),
    )
    assert (
        actual["score"].to_pylist()
        == np.sort(vectors[:10] @ vectors[10:].T)[:, :-6:-1].ravel().tolist()
    )
    assert sum(scored) < 0.05 * 10 * len(vectors)


def test_thresholds_from_earlier_waves_prune_random_vectors(scored):
    vectors = np.random.default_rng(0).normal(0, 8, (260_000, 64)).astype(np.int64)
    table = pa.table({"vec_id": range(4000), "vector": list(vectors[:4000])})
    thresholds = np.sort(vectors[:10] @ vectors[4000:].T)[:, -20]
    actual = search._search_tile(
        with_last_results(table[:10], thresholds, [0] * 10), table[10:], SearchConfig()
    )
    scores = vectors[:10] @ vectors[10:4000].T
    assert sorted(actual["score"].to_pylist()) == sorted(
        scores[scores > thresholds[:, None]]
    )
    assert sum(scored) < 0.15 * scores.size


def test_tie_with_earlier_wave_is_broken_by_smaller_id():
    table = pa.table({"vec_id": [-2, 1, 3, 5, 7], "vector": [[2], [1], [2], [2], [3]]})
    query = with_last_results(pa.table({"vec_id": [100], "vector": [[1]]}), [2], [4])
    assert search._search_tile(query, table, SearchConfig())["vec_id"].to_pylist() == [
        7,
        -2,
        3,
    ]


@pytest.mark.parametrize(
    ("blocks", "count"), [(1, 1), (2, 2), (4, 2), (5, 3), (60_000, 9)]
)
def test_expected_number_of_waves_covers_each_block_once(blocks, count):
    waves = list(SearchConfig().waves(blocks))
    assert len(waves) == count and [block for wave in waves for block in wave] == list(
        range(blocks)
    )


def test_query_block_count_increases_only_for_parallelism():
    assert SearchConfig().query_blocks(100_000, range(0, 1), cores=64) == 64
    assert SearchConfig().query_blocks(100_000, range(64, 256), cores=64) == 7
    assert SearchConfig().query_blocks(10, range(0, 1), cores=64) == 1


def test_task_handles_multiple_query_batches(spark):
    int_vectors = np.random.default_rng(2).integers(-8, 9, (2500, 6))
    vectors = quantise_embeddings(
        create_embeddings_df(spark, enumerate((int_vectors / 64).tolist()))
    )
    actual = top_inner_products(
        vectors, vectors, SearchConfig(k=2, candidate_block=100, wave_growth=32)
    )
    scores = int_vectors @ int_vectors.T
    np.fill_diagonal(scores, scores.min() - 1)
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :2]
    assert [row.vec_id for row in sorted(actual.collect())] == expected.ravel().tolist()


def test_nearest_embeddings_matches_reference_sql(spark, plant_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(plant_dir, "embeddings")).create_view(
            "embeddings"
        )
        expected = connection.sql(TOP_INNER_PRODUCTS_SQL).fetchall()
    assert sorted(map(tuple, nearest_embeddings(spark, plant_dir).collect())) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "settings",
    [
        SearchConfig(),
        SearchConfig(3, (5, 3), query_block=20, candidate_block=300),
        SearchConfig(candidate_block=15, wave_growth=8),
    ],
)
def test_handles_ties_duplicates_and_extreme_vectors_across_block_sizes(
    spark, settings
):
    rng = np.random.default_rng(1)
    rows = [
        (n, [0.3] * 9 if n % 3 == 0 else rng.uniform(-0.1, 0.1, 9).tolist())
        for n in range(-10, 900)
    ]
    rows += [
        (1000, []),
        (1010, [-1.0]),
        (1020, [3e7, 1e-9]),
        (1021, [3e7, 1 / 64]),
        (1030, [3e7, 1 / 64] + [0.0] * 20),
    ]
    invalid_rows = [
        (2000, None),
        (2010, [None]),
        (2020, [math.nan]),
        (2030, [-math.inf]),
        (2040, [1e30]),
        (None, [1.0]),
    ]
    vectors = quantise_embeddings(
        create_embeddings_df(spark, rows + rows[:5] + invalid_rows)
    )
    actual = top_inner_products(vectors.filter("vec_id % 10 = 0"), vectors, settings)
    assert sorted(map(tuple, actual.collect())) == brute_force_top_k(
        rows, (n for n, _ in rows if n % 10 == 0), settings.k
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    rows = [(n, [-0.5, n]) for n in range(count)]
    vectors = quantise_embeddings(create_embeddings_df(spark, rows))
    assert sorted(
        map(tuple, top_inner_products(vectors, vectors).collect())
    ) == brute_force_top_k(rows, range(count), 20)
