"""Test spectral divide-and-conquer against LAPACK, and whitening against exact arithmetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import col, lit

from casesift.llm import whitening
from casesift.llm.vectors import is_finite
from tests.brute_force import read_rows

SPECTRA = {
    "even": np.linspace(1, 2, 41),
    "graded": np.logspace(-14, 0, 30),
    "tied": np.repeat([0.0, 1.0, 2.0], 7),
    "clustered": 1 + 1e-13 * np.arange(12),
    "single": np.array([3.0]),
    "zero": np.zeros(4),
}


@pytest.mark.parametrize("rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_are_accurate_to_double_precision(name, rotated):
    spectrum, size = SPECTRA[name], len(SPECTRA[name])
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(size, size))).Q
    matrix = (basis * spectrum) @ basis.T if rotated else np.diag(spectrum)
    matrix = (matrix + matrix.T) / 2
    eigenvectors = whitening.leading_eigenvectors(matrix, size)
    assert_allclose(eigenvectors.T @ eigenvectors, np.eye(size), atol=1e-13)
    assert_allclose(matrix @ eigenvectors, eigenvectors * spectrum[::-1], atol=1e-13)
    assert_allclose(whitening.leading_eigenvectors(matrix, 1), eigenvectors[:, :1])


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(2).normal(size=(20, 20)) * np.logspace(0, -4, 20)
    u, _, vt = np.linalg.svd(matrix)
    assert_allclose(whitening.polar_factor(matrix), u @ vt, atol=1e-10)


@pytest.mark.parametrize("table", ["sample", "odd"])
def test_job_matches_exact_arithmetic(spark, sample_dir, tmp_path, table):
    edge_cases = [
        [1, 0.5, 2],
        None,
        [math.nan, 1, 2],
        [None, 1, 2],
        [-math.inf, 0, 2],
        [-0.001, 0.9, 2],
    ]
    edge_cases = pa.array(
        [*edge_cases, [0, 0, 2], [1, 1, 2], [1, 1, 2]], pa.list_(pa.float32())
    )
    edge_cases = pa.table({"vec_id": range(9), "embedding": edge_cases})
    pq.write_table(edge_cases, tmp_path / "embeddings.parquet")
    data_dir = sample_dir if table == "sample" else str(tmp_path)
    vectors = {
        row["vec_id"]: [math.floor(64 * c) + 1_000_000 for c in row["embedding"]]
        for row in read_rows(data_dir, "embeddings")
        if row["embedding"]
        and all(c is not None and math.isfinite(c) for c in row["embedding"])
    }
    x = np.array([vectors[vec_id] for vec_id in sorted(vectors)])
    n = len(vectors)
    scaled_centered = n * x - x.sum(axis=0)
    variances, eigenvectors = np.linalg.eigh(scaled_centered.T @ scaled_centered / n**3)
    k = 32 if table == "sample" else 2
    expected = (scaled_centered / n @ eigenvectors[:, ::-1][:, :k]) / np.sqrt(
        variances[::-1][:k]
    )

    result_df = whitening.whitened_embeddings(spark, data_dir)
    expected_dtypes = [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "double",
        "double",
        "double",
    ]
    assert [dtype for _, dtype in result_df.dtypes] == expected_dtypes
    pdf = result_df.toPandas().sort_values(["vec_id", "component"])
    actual = {name: pdf[name].to_numpy().reshape(n, k) for name in pdf}
    assert (actual["component"] == np.arange(1, k + 1)).all() and (
        actual["n"] == n
    ).all()
    assert (
        actual["deviation"] == np.square(scaled_centered).sum(axis=1, keepdims=True)
    ).all()
    assert_allclose(
        actual["explained"][0], variances[::-1][:k] / variances.sum(), rtol=1e-12
    )
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert_allclose(actual["whitened"] * signs, expected, atol=1e-10)
    assert len(set(pdf["identity_error"])) == 1 and pdf["identity_error"].max() < 1e-12


@pytest.mark.parametrize(
    "n, sums", [(1, [0, 0]), (3, [-7, 11]), (10**9, [10**15 + 1, -5])]
)
def test_deviation_is_exact_within_int64_and_null_on_overflow(spark, n, sums):
    limit = math.isqrt(2**63) // n
    offsets = [
        0,
        -1,
        limit - 1,
        limit,
        limit + 1,
        -limit - 2,
        limit * 13 // 10,
        2**32,
        2**32 + 1,
        2**61,
    ]
    vectors = [[sums[0] // n + offset, 0] for offset in offsets]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<long>")
    deviation = whitening.scaled_deviation(col("vector"), np.int64(sums), n)
    exact = [
        sum((n * x - total) ** 2 for x, total in zip(vector, sums))
        for vector in vectors
    ]
    actual = [value for (value,) in df.coalesce(1).select(deviation).collect()]
    assert actual == [value if value < 2**63 else None for value in exact]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_is_finite_rejects_null_nan_and_infinity(spark, kind):
    values = [0.0, -3e38, 3e38, None, math.nan, math.inf, -math.inf]
    vectors = [
        None,
        [],
        *([a] for a in values),
        *([a, b] for a in values for b in values),
    ]
    df = spark.createDataFrame(
        [(vector,) for vector in vectors], f"vector array<{kind}>"
    )
    assert [
        is_valid for (is_valid,) in df.select(is_finite(col("vector"))).collect()
    ] == [
        vector is not None and all(x is not None and math.isfinite(x) for x in vector)
        for vector in vectors
    ]


def make_vectors_df(spark, vectors):
    schema = "vector array<double>, whitened string"
    df = spark.createDataFrame([(vector, "stale") for vector in vectors], schema)
    return df.withColumn("center", lit("mine")).coalesce(2)


def test_handles_edge_case_rows_with_repeated_eigenvalues(spark):
    valid_vectors = [[1.0], [-1.0, 0.0], [0.0, 1.0], [0.0, -1.0], [], []]
    df = make_vectors_df(spark, [*valid_vectors, None, [None, 1.0], [math.nan]])
    model = whitening.fit_whitening(df)
    assert model.n_vectors == 6 and model.variances == pytest.approx([1 / 3] * 2)
    whitened_df = whitening.whiten(df, model)
    actual = whitened_df.collect()
    assert [row.whitened for row in actual[4:]] == [[0, 0], [0, 0], None, None, None]
    assert {row.center for row in actual} == {"mine"}
    assert whitening.identity_error(whitened_df, 2) < 1e-14


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.1, 7e9]] * 7])
def test_vectors_without_variance_have_no_components(spark, vectors):
    df = make_vectors_df(spark, vectors)
    actual = whitening.whiten(df, whitening.fit_whitening(df)).collect()
    assert [row.whitened for row in actual] == [
        None if v is None else [] for v in vectors
    ]


def test_job_handles_empty_table(spark, tmp_path):
    empty_df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    empty_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_saved_model_reproduces_job_output(spark, tmp_path):
    x = np.random.default_rng(3).integers(-64, 64, (30, 3))
    table = pa.table({"vec_id": range(30), "embedding": (x / 64).tolist()})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    result_df = whitening.whitened_embeddings(
        spark, str(tmp_path), 2, f"{tmp_path}/model"
    )
    model = whitening.load_whitening(spark, f"{tmp_path}/model")
    actual = whitening.whiten(
        make_vectors_df(spark, (x + float(whitening.OFFSET)).tolist()), model
    ).collect()
    expected = [row.whitened for row in sorted(result_df.collect())]
    assert_allclose(np.ravel([row.whitened for row in actual]), expected, atol=1e-14)


def test_saves_and_loads_model_without_components(spark, tmp_path):
    whitening.save_whitening(
        spark, whitening.fit_whitening(make_vectors_df(spark, [])), f"{tmp_path}/model"
    )
    model = whitening.load_whitening(spark, f"{tmp_path}/model")
    assert (
        whitening.whiten(make_vectors_df(spark, [[1.0]]), model).first().whitened == []
    )
