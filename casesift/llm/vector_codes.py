"""Compress integer vectors to one byte per subvector using product quantization.

Each vector is split into equal-width subvectors, and each subvector is replaced by the index of the
nearest centroid in its subspace's codebook. Codebooks are trained on all vectors with Lloyd's
algorithm, one Spark pass per iteration. Training uses integer arithmetic, so the result does not
depend on partitioning.

Nearest centroids are found with a geometric near-neighbor access tree, GNAT (Brin, 1995). Each node
has a few split points, and each split point has a child holding the centroids closest to it. The
node stores the distance range for every (split point, child) pair. By the triangle inequality, one
query-to-split-point distance is enough to prune every child whose lower bound strictly exceeds the
current best distance. Bounds are rounded outwards and candidates are compared on exact squared
distances, so ties are never pruned and always resolve to the lower index.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    broadcast,
    col,
    lit,
    lower,
    pmod,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from casesift.llm.sums import sum_arrays
from casesift.llm.vectors import as_lists, as_matrix, is_finite, quantize, max_dimension
from casesift.sources.storage import ensure_checkpoint_dir, fail_if_exists

N_PARTS, N_ENTRIES, N_ROUNDS = 16, 64, 2
QUANTIZATION_STEPS = 256

# A centroid index must fit in one byte.
MAX_ENTRIES = 256

SPLIT_POINTS = 6

# Relative margin on both sides of a distance, well above the rounding error of a square root.
SLACK = 1e-12

# Broadcast the per-label totals up to this many labels; above that, use a salted join.
MAX_BROADCAST_LABELS, LABEL_SALTS = 100_000, 1_024


def squared_distances(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    diffs = points - other
    return np.einsum("...i,...i->...", diffs, diffs)


class GnatNode:
    """A GNAT node over the codebook centroids at ``indexes``. The centroids must be distinct.

    ``low[i, j]`` and ``high[i, j]`` bound the distances from split point i to split point j and
    to every centroid in j's subtree.
    """

    def __init__(self, codebook: np.ndarray, indexes: np.ndarray):
        points = codebook[indexes]
        distances = np.sqrt(squared_distances(points[:, None], points))
        # Choose split points by farthest-first traversal to keep the children well separated.
        splits = [int(distances.sum(axis=1).argmin())]
        while len(splits) < min(SPLIT_POINTS, len(indexes)):
            splits.append(int(distances[splits].min(axis=0).argmax()))
        assignments = distances[splits].argmin(axis=0)

        self.indexes = indexes[splits]
        self.points = points[splits]
        self.children = []
        self.low, self.high = np.empty((2, len(splits), len(splits)))
        for child, split in enumerate(splits):
            members = np.flatnonzero(assignments == child)
            self.low[:, child] = distances[splits][:, members].min(axis=1) * (1 - SLACK)
            self.high[:, child] = distances[splits][:, members].max(axis=1) * (
                1 + SLACK
            )
            child_indexes = indexes[members[members != split]]
            self.children.append(
                GnatNode(codebook, child_indexes) if len(child_indexes) else None
            )


class NearestNeighborSearch:
    """Find the nearest centroid for each query in a batch with a vectorized tree traversal.

    ``n_distances`` counts the distance computations performed.
    """

    def __init__(self, root: GnatNode, queries: np.ndarray):
        self.queries = np.ascontiguousarray(queries)
        self.n_distances = 0
        self.indexes = np.zeros(len(queries), np.int64)
        self.errors = np.full(len(queries), np.iinfo(np.int64).max)
        self.radii = np.full(len(queries), np.inf)
        self.visit(root, np.arange(len(queries)))

    def visit(self, node: GnatNode, rows: np.ndarray) -> None:
        # Lower bound, per child and query, on the distance to any centroid in that child.
        lower_bounds = np.zeros((len(node.indexes), len(rows)))
        for split, index in enumerate(node.indexes):
            positions = np.flatnonzero(lower_bounds[split] <= self.radii[rows])
            active = rows[positions]
            sq_dists = squared_distances(self.queries[active], node.points[split])
            low, high = np.sqrt(sq_dists) * [[1 - SLACK], [1 + SLACK]]
            self.n_distances += len(active)

            best = self.errors[active]
            better = (sq_dists < best) | (
                (sq_dists == best) & (index < self.indexes[active])
            )
            updated = active[better]
            self.indexes[updated], self.errors[updated], self.radii[updated] = (
                index,
                sq_dists[better],
                high[better],
            )
            new_bounds = np.maximum(
                node.low[split, :, None] - high, low - node.high[split, :, None]
            )
            lower_bounds[:, positions] = np.maximum(
                lower_bounds[:, positions], new_bounds
            )

        # Visit the child of each query's nearest split point first to shrink its radius early.
        best = self.indexes[rows]
        for is_first_pass in (True, False):
            for index, child, bound in zip(node.indexes, node.children, lower_bounds):
                should_visit = ((best == index) == is_first_pass) & (
                    bound <= self.radii[rows]
                )
                if child is not None and should_visit.any():
                    self.visit(child, rows[should_visit])


def build_tree(codebook: np.ndarray) -> GnatNode:
    """Build a GNAT over a codebook, keeping only the first of any duplicates since it wins ties."""
    return GnatNode(
        codebook, np.sort(np.unique(codebook, axis=0, return_index=True)[1])
    )


def split_into_subvectors(vectors: pa.Array, codebooks: np.ndarray) -> np.ndarray:
    """Reshape vectors to (subspace, row, component). Raise if a squared distance could overflow."""
    n_parts, _, subvector_dim = codebooks.shape
    matrix = as_matrix(vectors, n_parts * subvector_dim)
    limit = math.isqrt((2**63 - 1) // max(4 * matrix.shape[1], 1))
    if matrix.size and not -limit <= matrix.min() <= matrix.max() <= limit:
        raise ValueError(
            f"a squared distance could overflow with components beyond {limit}"
        )
    return matrix.reshape(len(matrix), n_parts, subvector_dim).swapaxes(0, 1)


def fit_codebooks(
    rows: DataFrame,
    n_parts: int = N_PARTS,
    n_entries: int = N_ENTRIES,
    n_rounds: int = N_ROUNDS,
) -> np.ndarray:
    """Train codebooks of shape (subspace, centroid, component) on ``vec_id`` and integer ``vector``.

    Centroids are initialized from the ``n_entries`` vectors with the smallest ids, or from all
    vectors if there are fewer. Null ids sort last, and ties are broken by vector. Each iteration
    assigns every subvector to its nearest centroid, then updates each centroid to the floored mean
    of its cluster. Centroids of empty clusters are unchanged. Vectors that are null or contain a
    null are ignored, duplicates are counted each time, and all vectors are zero-padded to a
    multiple of ``n_parts`` components.
    """
    if n_parts < 1 or not 1 <= n_entries <= MAX_ENTRIES:
        raise ValueError(
            f"codebooks need at least 1 part and 1 to {MAX_ENTRIES} entries"
        )
    vector = col("vector").cast("array<long>").alias("vector")
    vectors = rows.where(is_finite(col("vector"))).select("vec_id", vector)
    subvector_dim = max(math.ceil(max_dimension(vectors) / n_parts), 1)
    seeds = (
        vectors.orderBy(asc_nulls_last("vec_id"), "vector").limit(n_entries).toArrow()
    )
    codebooks = split_into_subvectors(
        seeds["vector"], np.empty((n_parts, 0, subvector_dim))
    ).copy()

    for _ in range(n_rounds if len(seeds) else 0):
        codebooks_bc = rows.sparkSession.sparkContext.broadcast(codebooks)
        shape = (n_parts, len(seeds), subvector_dim + 1)

        def compute_cluster_totals(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            trees = [build_tree(codebook) for codebook in codebooks_bc.value]
            for batch in batches:
                totals = np.zeros(shape, np.int64)
                by_subspace = split_into_subvectors(batch["vector"], codebooks_bc.value)
                for tree, subvectors, total in zip(trees, by_subspace, totals):
                    augmented = np.column_stack(
                        [subvectors, np.ones(len(subvectors), np.int64)]
                    )
                    np.add.at(
                        total,
                        NearestNeighborSearch(tree, subvectors).indexes,
                        augmented,
                    )
                yield totals

        totals = sum_arrays(
            vectors.select("vector"), compute_cluster_totals, shape, np.int64
        )
        codebooks_bc.destroy()
        sums, counts = totals[..., :-1], totals[..., -1:]
        codebooks = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
    return codebooks


def encode_vectors(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``code`` (one byte per subvector of ``vector``) and the squared reconstruction ``error``.

    Ties between centroids resolve to the lower index. Both columns are null if the vector is null
    or contains a null, or if the codebooks are empty. Vectors are zero-padded or truncated to the
    codebooks' width.
    """
    codebooks_bc = rows.sparkSession.sparkContext.broadcast(codebooks)

    @arrow_udf("code binary, error long")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = [
            build_tree(codebook) for codebook in codebooks_bc.value if len(codebook)
        ]
        for vectors in batches:
            searches = [
                *map(
                    NearestNeighborSearch,
                    trees,
                    split_into_subvectors(vectors, codebooks_bc.value),
                )
            ]
            indexes = np.uint8([search.indexes for search in searches]).reshape(
                -1, len(vectors)
            )
            errors = sum(
                (search.errors for search in searches), np.zeros(len(vectors), np.int64)
            )
            codes = pa.array([code.tobytes() for code in indexes.T], pa.binary())
            yield pa.StructArray.from_arrays([codes, errors], ["code", "error"])

    is_valid = is_finite(col("vector")) & lit(codebooks.size > 0)
    encoded = encode(
        when(is_valid, col("vector")).otherwise(array()).cast("array<long>")
    )
    return rows.withColumns(
        {name: when(is_valid, encoded[name]) for name in ("code", "error")}
    )


def decode_vectors(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Add ``decoded``: the concatenated centroids that ``code`` indexes, or null if it is invalid."""
    codebooks_bc = rows.sparkSession.sparkContext.broadcast(codebooks)

    @arrow_udf("array<long>")
    def decode(codes: pa.Array) -> pa.Array:
        n_parts, n_entries, subvector_dim = codebooks_bc.value.shape
        codes = codes.fill_null(b"").to_pylist()
        is_valid = np.array(
            [len(code) == n_parts and max(code) < n_entries for code in codes]
        )
        indexes = np.frombuffer(
            b"".join(c for c, ok in zip(codes, is_valid) if ok), np.uint8
        )
        centroids = codebooks_bc.value[np.arange(n_parts), indexes.reshape(-1, n_parts)]
        vectors = as_lists(centroids.reshape(-1, n_parts * subvector_dim))
        return vectors.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return rows.withColumn("decoded", decode("code"))


def codebook_checksum(codebooks: np.ndarray) -> str:
    """Return the SHA-256 hex digest of all codebook components as comma-separated decimals."""
    return hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()


def save_codebooks(
    spark: SparkSession, codebooks: np.ndarray, codebooks_dir: str
) -> None:
    """Write the codebooks to a new directory as a single Parquet row."""
    table = pa.table({"shape": [codebooks.shape], "components": [codebooks.ravel()]})
    spark.createDataFrame(table).write.parquet(codebooks_dir)


def load_codebooks(spark: SparkSession, codebooks_dir: str) -> np.ndarray:
    """Load codebooks written by ``save_codebooks``."""
    shape, components = (
        spark.read.parquet(codebooks_dir).select("shape", "components").first()
    )
    return np.int64(components).reshape(shape)


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``: the sum of ``error`` per ``label``, with null labels as one group."""
    salted = codes.withColumn(
        "salt", pmod(xxhash64("vec_id", "code"), lit(LABEL_SALTS))
    )
    totals = (
        codes.groupBy("label").agg(F.sum("error").alias("label_error")).checkpoint()
    )
    join_keys = ["label"]
    if totals.count() <= MAX_BROADCAST_LABELS:
        totals = broadcast(totals)
    else:
        join_keys = ["label", "salt"]
        partial_sum = F.sum("error").alias("error")
        total = F.sum("error").over(Window.partitionBy("label")).alias("label_error")
        totals = (
            salted.groupBy(join_keys)
            .agg(partial_sum)
            .select(*join_keys, total)
            .checkpoint()
        )
    totals = totals.select(struct(*join_keys).alias("key"), "label_error")
    return (
        salted.withColumn("key", struct(*join_keys))
        .join(totals, "key")
        .drop("key", "salt")
    )


def compressed_embeddings(
    spark: SparkSession,
    data_dir: str,
    n_parts: int = N_PARTS,
    n_entries: int = N_ENTRIES,
    n_rounds: int = N_ROUNDS,
    codebooks_dir: str | None = None,
) -> DataFrame:
    """Train codebooks on all embeddings and return each one's hex code and reconstruction error.

    Components are scaled by 256 and rounded down. ``label_error`` shows which labels compress
    poorly, and ``codebooks_sha256`` identifies the codebooks needed for decoding. Null and
    non-finite embeddings are dropped. The codebooks are saved to ``codebooks_dir`` if it is given.
    """
    fail_if_exists(spark, *filter(None, [codebooks_dir]))
    ensure_checkpoint_dir(spark)
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.where(is_finite(col("embedding"))).select(
        "vec_id",
        "label",
        quantize(col("embedding"), QUANTIZATION_STEPS).alias("vector"),
    )
    codebooks = fit_codebooks(vectors, n_parts, n_entries, n_rounds)
    if codebooks_dir:
        save_codebooks(spark, codebooks, codebooks_dir)
    codes = encode_vectors(vectors, codebooks).drop("vector").checkpoint()
    return with_label_errors(codes).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebook_checksum(codebooks)).alias("codebooks_sha256"),
    )


def restored_embeddings(
    spark: SparkSession, codes_dir: str, codebooks_dir: str
) -> DataFrame:
    """Reconstruct approximate embeddings from the saved output of ``compressed_embeddings``.

    Each component is dequantized to the midpoint of its bin, and null or invalid codes yield null.
    Raises ``ValueError`` on a codebook checksum mismatch, since codes produced with other
    codebooks would decode incorrectly.
    """
    codebooks = load_codebooks(spark, codebooks_dir)
    codes = spark.read.parquet(codes_dir)
    if not codes.where(
        ~col("codebooks_sha256").eqNullSafe(codebook_checksum(codebooks))
    ).isEmpty():
        raise ValueError(f"some codes in {codes_dir} do not belong to {codebooks_dir}")
    decoded = decode_vectors(
        codes.select("vec_id", unhex("code").alias("code")), codebooks
    )
    embedding = transform("decoded", lambda x: (x + 0.5) / QUANTIZATION_STEPS)
    return decoded.select("vec_id", embedding.cast("array<float>").alias("embedding"))
