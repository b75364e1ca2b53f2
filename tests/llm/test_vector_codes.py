"""Test the tree search and product quantization codebooks against a brute-force reference."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from casesift.llm import vector_codes
from tests.brute_force import read_rows


def pairwise_squared_distances(subvectors, centroids):
    return np.square(subvectors[:, None] - centroids).sum(axis=2)


def brute_force_quantize(vectors, n_subvectors=16, n_centroids=64):
    """Return codebooks, centroid indexes and quantization errors. Vectors must be sorted by ID."""
    codebooks, indexes, errors = [], [], 0
    for subvectors in np.hsplit(np.array(vectors), n_subvectors):
        centroids = subvectors[:n_centroids].copy()
        for _ in range(2):
            nearest = pairwise_squared_distances(subvectors, centroids).argmin(axis=1)
            for index in set(nearest):
                centroids[index] = (
                    subvectors[nearest == index].sum(axis=0) // (nearest == index).sum()
                )
        codebooks.append(centroids)
        indexes.append(pairwise_squared_distances(subvectors, centroids).argmin(axis=1))
        errors += pairwise_squared_distances(subvectors, centroids).min(axis=1)
    return np.array(codebooks), np.transpose(indexes), errors


@given(
    st.integers(0, 10**6),
    st.integers(1, 90),
    st.integers(1, 4),
    st.sampled_from([1, 7, 10**8]),
)
@settings(max_examples=150, deadline=None)
def test_tree_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    seed, n_centroids, dim, scale
):
    rng = np.random.default_rng(seed)
    centroids, queries = (
        scale * rng.integers(-3, 4, (n, dim)) for n in (n_centroids, 200)
    )
    search = vector_codes.NearestNeighborSearch(
        vector_codes.build_tree(centroids), queries
    )
    assert (
        search.indexes == pairwise_squared_distances(queries, centroids).argmin(axis=1)
    ).all()
    assert (
        search.errors == pairwise_squared_distances(queries, centroids).min(axis=1)
    ).all()


def test_range_pruning_skips_most_distance_computations():
    rng = np.random.default_rng(5)
    centroids, queries = (
        rng.normal(0, 32, (n, 4)).astype(np.int64) for n in (256, 2_000)
    )
    search = vector_codes.NearestNeighborSearch(
        vector_codes.build_tree(centroids), queries
    )
    assert search.n_distances < 0.25 * len(centroids) * len(queries)


@pytest.mark.parametrize("table", ["sample", "odd", "odd with many labels"])
def test_job_matches_brute_force(spark, sample_dir, tmp_path, monkeypatch, table):
    if "many labels" in table:
        monkeypatch.setattr(vector_codes, "MAX_BROADCAST_LABELS", 1)
    edge_cases = np.random.default_rng(6).normal(0, 0.01, (90, 32)).tolist()
    edge_cases[::3] = edge_cases[:1] * 30
    edge_cases[1], edge_cases[2], edge_cases[4], edge_cases[5] = (
        None,
        [None] * 32,
        [math.nan] * 32,
        [0.0] * 31 + [math.inf],
    )
    columns = {"vec_id": range(50, -40, -1), "label": [None, 1, 1, 2, None] * 18}
    edge_cases = pa.table(
        {**columns, "embedding": pa.array(edge_cases, pa.list_(pa.float32()))}
    )
    pq.write_table(edge_cases, tmp_path / "embeddings.parquet")
    data_dir = sample_dir if table == "sample" else str(tmp_path)

    rows = [
        row
        for row in sorted(
            read_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
        )
        if row["embedding"]
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    codebooks, indexes, errors = brute_force_quantize(
        [[math.floor(256 * x) for x in row["embedding"]] for row in rows]
    )
    checksum = hashlib.sha256(
        ",".join(str(x) for x in codebooks.flat).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    assert sorted(vector_codes.compressed_embeddings(spark, data_dir).collect()) == [
        (
            row["vec_id"],
            bytes(code.tolist()).hex(),
            error,
            error_by_label[row["label"]],
            checksum,
        )
        for row, code, error in zip(rows, indexes, errors)
    ]


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)
    return df.withColumns({"code": lit("stale"), "salt": lit("mine")})


def test_edge_case_rows_decode_with_reported_error(spark):
    valid_rows = [
        (1, [4, 4, -9]),
        (1, [4, 4, -9]),
        (2, [-3]),
        (3, []),
        (None, [9, 9, 9]),
    ]
    df = make_vectors_df(spark, [*valid_rows, (0, None), (-1, [1, None])])
    padded = np.array([vector + [0] * (4 - len(vector)) for _, vector in valid_rows])
    codebooks = vector_codes.fit_codebooks(df, n_parts=2, n_entries=3)
    assert (codebooks == brute_force_quantize(padded, 2, 3)[0]).all()

    encoded_df = vector_codes.encode_vectors(df, codebooks)
    actual = vector_codes.decode_vectors(encoded_df, codebooks).collect()
    errors = np.square(padded - [row.decoded for row in actual[:5]]).sum(axis=1)
    assert [row.error for row in actual] == [*errors, None, None]
    assert [(row.code, row.decoded, row.salt) for row in actual[5:]] == [
        (None, None, "mine")
    ] * 2
    with pytest.raises(ValueError, match="overflow"):
        vector_codes.fit_codebooks(make_vectors_df(spark, [(1, [2**40])]))


def test_empty_table_gives_empty_codebooks(spark):
    codebooks = vector_codes.fit_codebooks(make_vectors_df(spark, []))
    assert codebooks.size == 0
    assert (
        vector_codes.encode_vectors(make_vectors_df(spark, [(1, [2])]), codebooks)
        .first()
        .code
        is None
    )


def test_restoring_stored_codes_requires_matching_codebooks(spark, tmp_path):
    x = np.random.default_rng(7).normal(0, 0.2, (80, 8))
    table = pa.table({"vec_id": range(80), "label": [0] * 80, "embedding": x.tolist()})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    codes_dir, matching_dir, mismatched_dir = (
        f"{tmp_path}/{name}" for name in ("codes", "own", "other")
    )
    codes_df = vector_codes.compressed_embeddings(
        spark, str(tmp_path), 4, 9, codebooks_dir=matching_dir
    )
    codes_df.write.parquet(codes_dir)

    restored = sorted(
        vector_codes.restored_embeddings(spark, codes_dir, matching_dir).collect()
    )
    residuals = np.floor(
        256 * np.array([row.embedding for row in restored])
    ) - np.floor(256 * x)
    assert np.square(residuals).sum(axis=1).tolist() == [
        row.error for row in sorted(codes_df.collect())
    ]
    vector_codes.save_codebooks(spark, np.empty((4, 0, 2), np.int64), mismatched_dir)
    assert vector_codes.load_codebooks(spark, mismatched_dir).shape == (4, 0, 2)
    with pytest.raises(ValueError, match="do not belong"):
        vector_codes.restored_embeddings(spark, codes_dir, mismatched_dir)
