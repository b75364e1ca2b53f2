"""Exact top-k maximum inner product search with upper-bound pruning.

Candidates are scanned in descending norm order, and each query uses its current k-th best score as
a threshold. Two Cauchy-Schwarz bounds avoid most of the computation:

* a score cannot exceed the product of the two norms, so a query terminates early once that product
  falls below its threshold;
* after rotating onto the candidates' singular vectors, the leading coordinates account for most of
  a score, and the rest contribute at most the product of the two residual norms.

The remaining pairs are scored in integer arithmetic, so rounding error never affects the ranking.

The first bound also limits the shuffle. Candidates are range-partitioned into blocks by norm, and
the blocks are searched in waves, largest norms first. A query is sent only to the blocks that can
still meet its threshold, and blocks that no query needs are not shuffled. The number of queries can
scale with the data, because each task searches one block for a bounded subset of them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    desc,
    exists,
    explode,
    isnull,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    spark_partition_id,
    sqrt,
    xxhash64,
    zeroifnull,
)

from casesift.llm.sums import sum_arrays
from casesift.llm.vectors import MAX_DIMENSIONS, as_matrix, is_finite, quantize
from casesift.sources.storage import empty_table, ensure_checkpoint_dir

NEIGHBORS = 5
QUERY_EVERY = 50
QUANTIZATION_STEPS = 256

# Target number of values per query or candidate block, and the batch sizes for one search step.
BLOCK_VALUES = 2 << 20
STEP_CANDIDATES, STEP_QUERIES = 512, 1_024

# Each wave covers this multiple of the number of blocks already searched, up to a limit.
WAVE_GROWTH, MAX_WAVE_BLOCKS = 8, 4_096

# Partial inner products use the leading directions holding this fraction of the candidates' energy.
HEAD_ENERGY = 0.8

# Margin added to the bounds as a fraction of the product of the norms, well above rounding error.
SLACK = 1e-9

NO_SCORE = np.iinfo(np.int64).min

# Brute-force DuckDB reference query for ``nearest_embeddings``.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON c.vec_id <> q.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER by_score)::INTEGER AS rank, vec_id, score
FROM scores WINDOW by_score AS (PARTITION BY query_id ORDER BY score DESC, vec_id) QUALIFY rank <= 5
"""


def singular_directions(candidates: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """Return the candidates' right singular vectors and the number needed for ``HEAD_ENERGY``.

    The vectors are ordered by descending singular value. They are computed from the Gram matrix,
    to which each task contributes one partial sum.
    """

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        return (
            x.T @ x
            for x in (as_matrix(batch["vector"], width, float) for batch in batches)
        )

    gram = sum_arrays(
        candidates.select("vector"), compute_partial_grams, (width, width)
    )
    directions, energy, _ = np.linalg.svd(gram)
    return (
        directions,
        int(np.searchsorted(np.cumsum(energy), HEAD_ENERGY * energy.sum())) + 1,
    )


class RotatedBlock:
    """A block of vectors sorted by descending norm, with precomputed terms for the score bounds."""

    def __init__(self, table: pa.Table, directions: np.ndarray, n_head: int):
        vectors = as_matrix(table["vector"], len(directions))
        norms = np.linalg.norm(vectors, axis=1)
        order = np.lexsort((table["id"].to_numpy(), -norms))
        self.ids = table["id"].to_numpy()[order]
        self.vectors = vectors[order]
        self.lengths = norms[order]
        has_threshold = "bar" in table.column_names
        self.bars = (
            table["bar"].to_numpy()[order]
            if has_threshold
            else np.full(len(order), NO_SCORE)
        )
        head, tail = np.hsplit(self.vectors @ directions, [n_head])
        # The dot product of two such rows is the partial inner product + residual bound + slack.
        bound_terms = [np.linalg.norm(tail, axis=1), math.sqrt(SLACK) * self.lengths]
        self.bounding = np.column_stack([head, *bound_terms])


def search_block(
    queries: RotatedBlock, candidates: RotatedBlock, k: int
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` matches in a block and the number of pairs scored.

    Candidates that share the query's id or score below its threshold are excluded.
    """
    scores = np.full((len(queries.ids), k), NO_SCORE)
    ids, n_scored = np.zeros_like(scores), 0
    for start in range(0, len(candidates.ids), STEP_CANDIDATES):
        thresholds = np.maximum(scores[:, -1], queries.bars)
        active = np.flatnonzero(
            queries.lengths * candidates.lengths[start] * (1 + SLACK) >= thresholds
        )
        if not len(active):
            break
        bounds = (
            queries.bounding[active]
            @ candidates.bounding[start : start + STEP_CANDIDATES].T
        )
        pairs_to_score = np.argwhere(bounds >= thresholds[active, None])
        n_scored += len(pairs_to_score)

        n_chunks = 1 + len(pairs_to_score) * queries.vectors.shape[1] // BLOCK_VALUES
        for chunk in np.array_split(pairs_to_score, n_chunks):
            rows = active[chunk[:, 0]]
            columns = start + chunk[:, 1]
            exact = np.einsum(
                "ij,ij->i", queries.vectors[rows], candidates.vectors[columns]
            )
            eligible = (exact >= thresholds[rows]) & (
                queries.ids[rows] != candidates.ids[columns]
            )
            updated = np.unique(rows[eligible])
            merged_rows = np.append(np.repeat(updated, k), rows[eligible])
            merged_scores = np.append(scores[updated], exact[eligible])
            merged_ids = np.append(ids[updated], candidates.ids[columns[eligible]])
            order = np.lexsort((merged_ids, ~merged_scores, merged_rows))
            top_k = order[
                np.searchsorted(merged_rows[order], updated)[:, None] + np.arange(k)
            ]
            scores[updated], ids[updated] = merged_scores[top_k], merged_ids[top_k]

    matches = {
        "query_id": np.repeat(queries.ids, k),
        "vec_id": ids.ravel(),
        "score": scores.ravel(),
    }
    return pa.table(matches).filter(scores.ravel() != NO_SCORE), n_scored


def plan_wave(
    queries: DataFrame, longest: dict[int, float], width: int
) -> tuple[DataFrame, dict[int, int]]:
    """Replicate each query to the blocks whose maximum norm could meet its threshold (``bar``).

    ``longest`` maps each block id to its maximum norm. Also returns, for each block that receives
    queries, the number of tiles to split those queries into.
    """
    block_ids = lit(list(longest))
    max_norms = lit(list(longest.values()))
    limits = arrays_zip(block_ids.alias("block"), max_norms.alias("top"))
    eligible = F.filter(
        limits, lambda b: col("length") * b["top"] * (1 + SLACK) >= col("bar")
    )
    routed_queries = queries.withColumn("block", explode(eligible["block"]))
    counts = routed_queries.groupBy("block").count().collect()
    return routed_queries, {
        block: math.ceil(count * width / BLOCK_VALUES) for block, count in counts
    }


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int = NEIGHBORS
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an integer array ``vector``; other columns are
    ignored. Candidates with the query's id are excluded, ties resolve to the smaller id, and a
    query with fewer than ``k`` candidates returns all of them. Rows with a null id, vector or
    component are dropped, and shorter vectors are zero-padded. Duplicate candidates are kept, while
    queries are deduplicated by id, keeping the lexicographically smallest vector. The result is
    empty if either input is empty. Raises ``ValueError`` if a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    spark = candidates.sparkSession
    vector = col("vector")
    queries, candidates = (
        df.select(col("vec_id").cast("long").alias("id"), vector.cast("array<long>"))
        .dropna()
        .where(~exists(vector, isnull))
        for df in (queries, candidates)
    )
    ensure_checkpoint_dir(spark)
    norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    queries = queries.groupBy("id").agg(F.min(vector).alias("vector"))
    queries = queries.withColumns(
        {"length": norm, "bar": lit(int(NO_SCORE))}
    ).checkpoint()
    candidates = candidates.withColumn("length", norm)

    stats = [F.count("*"), zeroifnull(F.max(size(vector))), zeroifnull(F.max("length"))]
    _, query_width, max_query_norm = queries.agg(*stats).first()
    n_candidates, candidate_width, max_candidate_norm = candidates.agg(*stats).first()
    width = max(query_width, candidate_width, 1)
    if (
        width > MAX_DIMENSIONS
        or max_query_norm * max_candidate_norm * (1 + SLACK) >= 2**63
    ):
        raise ValueError(
            f"cannot score {width} dimensions at lengths up to {max_candidate_norm:g}"
        )

    n_cores = spark.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_candidates * width / BLOCK_VALUES), n_cores)
    # The last key spreads duplicate rows across partitions; checkpointing keeps the ranges stable.
    blocks = (
        candidates.withColumn("copy", monotonically_increasing_id())
        .repartitionByRange(n_blocks, desc("length"), "id", xxhash64(vector), "copy")
        .select("id", "vector", "length", spark_partition_id().alias("block"))
        .checkpoint()
    )
    rotation_bc = spark.sparkContext.broadcast(singular_directions(blocks, width))
    block_max_norms = sorted(blocks.groupBy("block").agg(F.max("length")).collect())

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        block = RotatedBlock(tile_candidates, *rotation_bc.value)
        offsets = range(0, max(len(tile_queries), 1), STEP_QUERIES)
        batches = (
            RotatedBlock(tile_queries.slice(i, STEP_QUERIES), *rotation_bc.value)
            for i in offsets
        )
        return pa.concat_tables(search_block(batch, block, k)[0] for batch in batches)

    match_schema = "query_id long, vec_id long, score long"
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(score_window).alias("rank")
    top_k = empty_table(spark, match_schema).select("query_id", rank, "vec_id", "score")
    n_searched = 0
    while n_searched < len(block_max_norms):
        wave = block_max_norms[n_searched:][
            : min(max(WAVE_GROWTH * n_searched, 1), MAX_WAVE_BLOCKS)
        ]
        n_searched += len(wave)
        thresholds = top_k.where(col("rank") == k).select(
            col("query_id").alias("id"), "score"
        )
        wave_queries = queries.join(thresholds, "id", "left").withColumn(
            "bar", coalesce("score", "bar")
        )
        routed_queries, tile_counts = plan_wave(
            wave_queries.drop("score"), dict(wave), width
        )
        if not tile_counts:
            # The remaining blocks have no larger norms, so they can be pruned as well.
            break
        n_tiles = map_from_arrays(lit(list(tile_counts)), lit([*tile_counts.values()]))[
            col("block")
        ]
        replicated_blocks = blocks.withColumn(
            "tile", explode(sequence(lit(0), n_tiles - 1))
        )
        top_k = (
            routed_queries.withColumn("tile", pmod(F.hash("id"), n_tiles))
            .groupBy("block", "tile")
            .cogroup(replicated_blocks.groupBy("block", "tile"))
            .applyInArrow(search_tile, match_schema)
            .unionByName(top_k.drop("rank"))
            .select("query_id", rank, "vec_id", "score")
            .where(col("rank") <= k)
            .checkpoint()
        )
    return top_k


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = NEIGHBORS,
    query_every: int = QUERY_EVERY,
) -> DataFrame:
    """Find the top ``k`` inner products for each embedding whose id is a multiple of ``query_every``.

    Components are scaled by 256 and rounded down, so scores are exact integers. Embeddings that
    are null or have a null or non-finite component are dropped; all others are candidates.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.where(is_finite(col("embedding"))).select(
        "vec_id", quantize(col("embedding"), QUANTIZATION_STEPS).alias("vector")
    )
    return top_inner_products(
        vectors.where(col("vec_id") % query_every == 0), vectors, k
    )
