"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

A few directions dominate raw embeddings, and therefore every distance and inner product. Whitening
weights all directions equally, which is what search and clustering assume.

Spark computes the mean in one pass and the covariance in a second. Vectors are centered before they
are multiplied, so a large common offset causes no loss of precision. The covariance is then
decomposed by spectral divide and conquer (Nakatsukasa and Higham, 2013). The polar factor of the
shifted matrix is +1 on the eigenvectors above the shift and -1 on those below, so it yields a
projector that splits the space in two. Subspaces are split recursively down to single components,
skipping those that contain none of the requested components. The polar factor is computed with the
QR-based dynamically weighted Halley iteration (QDWH). The resulting whitening matrix is broadcast
and applied to each partition without a shuffle.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrow_udf,
    col,
    concat,
    floor,
    get,
    lit,
    posexplode,
    posexplode_outer,
    when,
)

from casesift.llm.sums import sum_arrays
from casesift.llm.vectors import as_lists, as_matrix, is_finite, max_dimension
from casesift.sources.storage import ensure_checkpoint_dir, fail_if_exists

N_COMPONENTS = 32

# The job represents a component c in fixed point as floor(64 * c) + OFFSET.
QUANTIZATION_STEPS, OFFSET = 64, 1_000_000

EPSILON = np.finfo(float).eps

# A variance below this fraction of the total is rounding noise and is treated as zero.
MIN_VARIANCE_SHARE = 1e-11

# Shifts to try, in standard deviations from the mean eigenvalue. Later values are fallbacks for
# when an eigenvalue coincides with an earlier shift.
SHIFTS = (0.0, 0.0137, -0.0291, 0.0573, -0.1129, 0.2311)


class Whitening(NamedTuple):
    """A fitted whitening model. Column k of ``directions`` is the unit axis for ``variances[k]``.

    The mean is stored as ``center`` plus a small ``correction``, because a single double cannot
    represent it precisely when the vectors are far from the origin.
    """

    n_vectors: int
    center: np.ndarray
    correction: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal factor of a square matrix's polar decomposition using QDWH.

    ``bound`` is a lower bound on the scaled matrix's singular values. Each iteration applies the
    rational function that moves it closest to 1, which takes six iterations from machine epsilon.
    """
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    bound = EPSILON
    for _ in range(12):
        d = np.cbrt(4 * (1 - bound**2) / bound**4)
        root = math.sqrt(1 + d)
        a = root + math.sqrt(8 - 4 * d + 8 * (2 - bound**2) / (bound**2 * root)) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(size)])).Q
        previous = x
        x = b / c * x + (a - b / c) / math.sqrt(c) * q[:size] @ q[size:].T
        bound = min(bound * (a + b * bound**2) / (1 + c * bound**2), 1.0)
        if 1 - bound < 10 * EPSILON and np.linalg.norm(x - previous) < np.cbrt(EPSILON):
            break
    return x


def split_spectrum(
    matrix: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases for the upper and lower parts of a symmetric matrix's spectrum.

    The matrix must be nonzero with zero trace. Uses the first split whose off-diagonal residual is
    within ``tolerance``, falling back to the split with the smallest residual.
    """
    size, rng = len(matrix), np.random.default_rng(0)
    identity, splits = np.eye(size), []
    for shift in np.multiply(SHIFTS, np.linalg.norm(matrix) / math.sqrt(size)):
        sign = polar_factor(matrix - shift * identity)
        projector = (sign + sign.T) / 4 + identity / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        # Subspace iteration: the second step removes the rounding error left by the first.
        basis = rng.normal(size=(size, size))
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
        upper, lower = basis[:, :rank], basis[:, rank:]
        splits.append((np.linalg.norm(lower.T @ matrix @ upper), upper, lower))
        if splits[-1][0] <= tolerance:
            break
    return min(splits, key=lambda split: split[0])[1:]


def leading_eigenvectors(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return unit eigenvectors for a symmetric matrix's ``k`` largest eigenvalues, as columns."""
    eigenvectors = []
    subspaces = [(np.eye(len(matrix)), matrix)]
    while subspaces and len(eigenvectors) < k:
        basis, block = subspaces.pop()
        tolerance = 4 * EPSILON * math.sqrt(len(block)) * np.linalg.norm(block)
        shifted = block - np.trace(block) / max(len(block), 1) * np.eye(len(block))
        if np.linalg.norm(shifted) <= tolerance:
            # Only one distinct eigenvalue remains, so any basis of its eigenspace is valid.
            eigenvectors.extend(basis.T)
            continue
        for sub_basis in reversed(split_spectrum(shifted, tolerance)):
            sub_block = sub_basis.T @ block @ sub_basis
            subspaces.append((basis @ sub_basis, (sub_block + sub_block.T) / 2))
    return np.reshape(eigenvectors[:k], (len(eigenvectors[:k]), len(matrix))).T


def compute_moments(
    vectors: DataFrame, width: int
) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Return the count, the mean (as a center and a correction) and the population covariance."""

    def center_and_augment(
        batch: pa.RecordBatch, center: np.ndarray | float
    ) -> np.ndarray:
        centered = as_matrix(batch.column(0), width, float) - center
        return np.column_stack([centered, np.ones(len(batch))])

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (center_and_augment(batch, 0.0).sum(axis=0) for batch in batches)

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        return (
            x.T @ x for x in (center_and_augment(batch, center) for batch in batches)
        )

    totals = sum_arrays(vectors, compute_partial_sums, (width + 1,))
    n_vectors = int(totals[-1])
    center = totals[:-1] / max(n_vectors, 1)
    means = sum_arrays(vectors, compute_partial_grams, (width + 1, width + 1)) / max(
        n_vectors, 1
    )
    correction = means[-1, :-1]
    return (
        n_vectors,
        center,
        correction,
        means[:-1, :-1] - np.outer(correction, correction),
    )


def fit_whitening(
    rows: DataFrame, column: str = "vector", n_components: int = N_COMPONENTS
) -> Whitening:
    """Fit a whitening model with the top ``n_components`` principal components of a vector column.

    Vectors that are null or have a null or non-finite component are ignored, shorter vectors are
    zero-padded, and duplicates are counted each time. Zero-variance directions cannot be whitened
    and are dropped, so small, constant or empty inputs yield fewer components or none. Components
    with equal variance form an arbitrary orthonormal basis of their eigenspace. Signs are chosen
    so that each component's largest-magnitude entry is positive.
    """
    vectors = rows.where(is_finite(col(column))).select(
        col(column).cast("array<double>")
    )
    n_vectors, center, correction, covariance = compute_moments(
        vectors, max_dimension(rows, column)
    )
    if not np.isfinite(covariance).all():
        raise ValueError("the vectors are too long for their covariance to be finite")

    directions = leading_eigenvectors(covariance, n_components)
    variances = np.einsum("ik,ik->k", directions, covariance @ directions)
    total_variance = float(np.trace(covariance))
    noise_floor = max(
        MIN_VARIANCE_SHARE * total_variance, EPSILON * float(correction @ correction)
    )
    order = [
        k for k in np.argsort(-variances, kind="stable") if variances[k] > noise_floor
    ]
    signs = [np.sign(max(directions[:, k], key=abs)) for k in order]
    directions = directions[:, order] * signs
    return Whitening(
        n_vectors, center, correction, directions, variances[order], total_variance
    )


def whiten(rows: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """Add ``whitened``: standardized principal component scores, by descending explained variance.

    The result is null if the vector is null or has a null or non-finite component. Vectors are
    zero-padded or truncated to the width the model was fitted on.
    """
    transform = model.directions / np.sqrt(model.variances)
    model_bc = rows.sparkSession.sparkContext.broadcast(
        (model.center, model.correction, transform)
    )

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        center, correction, matrix = model_bc.value
        return as_lists(
            (as_matrix(vectors, len(center), float) - center - correction) @ matrix
        )

    is_valid = is_finite(col(column))
    vector = when(is_valid, col(column)).otherwise(array()).cast("array<double>")
    return rows.withColumn("whitened", when(is_valid, project(vector)))


def save_whitening(spark: SparkSession, model: Whitening, model_dir: str) -> None:
    """Write a fitted whitening model to a new directory as a single Parquet row."""
    fields = model._replace(directions=model.directions.ravel())._asdict()
    spark.createDataFrame(pa.table({k: [v] for k, v in fields.items()})).write.parquet(
        model_dir
    )


def load_whitening(spark: SparkSession, model_dir: str) -> Whitening:
    """Load a model written by ``save_whitening``, with no loss of precision."""
    row = spark.read.parquet(model_dir).first()
    directions = np.reshape(row.directions, (len(row.center), len(row.variances)))
    arrays = {
        name: np.array(row[name]) for name in ("center", "correction", "variances")
    }
    return Whitening(**row.asDict())._replace(directions=directions, **arrays)


def identity_error(whitened: DataFrame, n_components: int) -> float:
    """Return the max absolute difference between the covariance of ``whitened`` and the identity."""
    *_, covariance = compute_moments(whitened.select("whitened").dropna(), n_components)
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def scaled_deviation(vector: Column, sums: np.ndarray, n_vectors: int) -> Column:
    """Return the exact squared norm of ``n_vectors * vector - sums``, or null on int64 overflow."""
    floored_mean, remainder = np.divmod(sums, max(n_vectors, 1))

    @arrow_udf("long")
    def deviation(vectors: pa.Array) -> pa.Array:
        centered = as_matrix(vectors, len(floored_mean)) - floored_mean
        # Integers wrap around at 2^64, so the sum is exact if its float estimate is well below that.
        exact = np.square(n_vectors * centered - remainder).sum(axis=1)
        estimate = np.square(float(n_vectors) * centered - remainder).sum(axis=1)
        return pa.array(exact, mask=(estimate > 1.5 * 2**63) | (exact < 0))

    return deviation(vector)


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    n_components: int = N_COMPONENTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Whiten all embeddings in fixed-point form and return one row per embedding and component.

    ``explained`` is the component's explained variance ratio, and ``identity_error`` is computed
    from the output as an independent check. ``deviation`` is the exact squared distance from the
    mean times ``n`` squared, or null on int64 overflow. Null and non-finite embeddings are dropped.
    The model is saved to ``model_dir`` if it is given, so that new vectors in the same fixed-point
    form can be projected into the same space.
    """
    fail_if_exists(spark, *filter(None, [model_dir]))
    ensure_checkpoint_dir(spark)
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    embeddings = embeddings.where(is_finite(col("embedding")))
    padding = array_repeat(
        lit(0.0), max_dimension(embeddings, "embedding") - F.size("embedding")
    )
    padded = concat(col("embedding").cast("array<double>"), padding)
    fixed_point = F.transform(padded, lambda c: floor(QUANTIZATION_STEPS * c) + OFFSET)
    # Checkpoint to avoid recomputing the fixed-point conversion in each of the following passes.
    vectors = embeddings.select("vec_id", fixed_point.alias("vector")).checkpoint()

    model = fit_whitening(vectors, n_components=n_components)
    if model_dir:
        save_whitening(spark, model, model_dir)
    whitened = whiten(vectors, model)
    n = lit(model.n_vectors).cast("long")
    dimension_sums = (
        vectors.select(posexplode("vector")).groupBy("pos").agg(F.sum("col"))
    )
    sums = np.int64([total for _, total in sorted(dimension_sums.collect())])
    deviation = scaled_deviation(col("vector"), sums, model.n_vectors)
    variance_ratios = lit(
        [float(v / model.total_variance) for v in model.variances]
    ).cast("array<double>")
    return (
        whitened.select("vec_id", deviation.alias("deviation"), "whitened")
        .select(
            "vec_id",
            "deviation",
            posexplode_outer("whitened").alias("place", "whitened"),
        )
        .where(col("place").isNotNull())
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(variance_ratios, col("place")).alias("explained"),
            lit(identity_error(whitened, len(model.variances))).alias("identity_error"),
        )
    )
