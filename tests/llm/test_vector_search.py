"""Test the pruned top-k inner product search against brute-force scoring of all pairs."""

import math
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from casesift.llm import vector_search
from tests.brute_force import assert_matches_sql, read_rows


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [(-sum(map(mul, query, v)), i) for i, v in candidates if i != query_id]
        ranked = enumerate(sorted(scores)[:k], 1)
        results += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in ranked
        ]
    return sorted(results)


def collect_top_k(spark, queries, candidates, k):
    input_dfs = [
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
        .withColumns({"id": lit("mine"), "block": lit("mine"), "score": lit("mine")})
        .coalesce(2)
        for rows in (queries, candidates)
    ]
    return sorted(vector_search.top_inner_products(*input_dfs, k).collect())


def make_skewed_vectors(n, dim):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(n, 4)) @ rng.normal(size=(4, dim)) + rng.normal(
        size=(n, dim)
    )
    return (20 * vectors * rng.lognormal(0, 0.7, (n, 1))).astype(np.int64)


@pytest.mark.parametrize("table", ["sample", "odd"])
def test_job_matches_brute_force(spark, sample_dir, tmp_path, table):
    edge_cases = [
        [1, 0.5],
        None,
        [math.nan, 1],
        [None, 1],
        [-math.inf, 0],
        [-0.001, 0.9],
        [0, 0],
        [1, 1],
    ]
    embeddings = pa.array(edge_cases, pa.list_(pa.float32()))
    edge_case_table = pa.table({"vec_id": range(0, 400, 50), "embedding": embeddings})
    pq.write_table(edge_case_table, tmp_path / "embeddings.parquet")
    data_dir = sample_dir if table == "sample" else str(tmp_path)

    vectors = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in read_rows(data_dir, "embeddings")
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    result_df = vector_search.nearest_embeddings(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    queries = [row for row in vectors if row[0] % 50 == 0]
    assert sorted(result_df.collect()) == brute_force_top_k(queries, vectors, 5)
    assert_matches_sql(result_df, vector_search.NEAREST_EMBEDDINGS_SQL, data_dir)


def test_handles_many_blocks_with_heavily_duplicated_vector(spark, monkeypatch):
    for name, value in {
        "BLOCK_VALUES": 800,
        "STEP_CANDIDATES": 16,
        "STEP_QUERIES": 25,
    }.items():
        monkeypatch.setattr(vector_search, name, value)
    vectors = make_skewed_vectors(600, 8)
    vectors[::3] = 5 * vectors[1]
    rows = list(enumerate(vectors.tolist(), -300))
    assert collect_top_k(spark, rows[::5], rows, 4) == brute_force_top_k(
        rows[::5], rows, 4
    )


def test_prunes_most_tiles_before_shuffle_when_norms_are_skewed(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", 400)
    original_plan_wave = vector_search.plan_wave
    tile_counts = []

    def spy_plan_wave(*args):
        requested, tiles = original_plan_wave(*args)
        tile_counts.extend(tiles.values())
        return requested, tiles

    monkeypatch.setattr(vector_search, "plan_wave", spy_plan_wave)
    rows = list(enumerate(make_skewed_vectors(2_000, 8).tolist()))
    assert collect_top_k(spark, rows[::10], rows, 5) == brute_force_top_k(
        rows[::10], rows, 5
    )
    assert sum(tile_counts) < 0.2 * (2_000 * 8 / 400) * (200 * 8 / 400)


def test_handles_edge_case_rows(spark):
    large_value = 2**29
    valid_rows = [
        (1, [1, 2]),
        (2, [0, 0]),
        (3, []),
        (4, [-1]),
        (5, [1, 2, 3]),
        (6, [large_value + 1, large_value]),
    ]
    invalid_rows = [(None, [9, 9]), (7, None), (8, [9, None])]
    candidates = valid_rows + valid_rows[:1] + [(1, [5, 5])]
    actual = collect_top_k(
        spark, candidates + invalid_rows, candidates + invalid_rows, 20
    )
    assert actual == brute_force_top_k(valid_rows, candidates, 20)
    assert (
        collect_top_k(spark, [], valid_rows, 1)
        == collect_top_k(spark, valid_rows, [], 1)
        == []
    )
    with pytest.raises(ValueError, match="cannot score"):
        collect_top_k(spark, valid_rows, [(1, [-(2**63)])], 1)


def test_score_bounds_prune_most_inner_products():
    vectors = make_skewed_vectors(20_000, 32)
    table = pa.table({"id": np.arange(len(vectors)), "vector": list(vectors)})
    rotation = np.linalg.svd(vectors.T @ vectors)[0]
    queries, block = (
        vector_search.RotatedBlock(rows, rotation, 4) for rows in (table[:50], table)
    )
    actual, n_scored = vector_search.search_block(queries, block, 5)
    scores = vectors[:50] @ vectors.T
    np.fill_diagonal(scores, vector_search.NO_SCORE)
    assert sorted(actual["score"].to_pylist()) == sorted(
        np.sort(scores)[:, -5:].ravel()
    )
    assert n_scored < 0.05 * scores.size
