"""Exact near-duplicate document clustering using a grouped prefix join on word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets meets a threshold. If
all sets are sorted in the same order, rarest shingle first, two linked sets must share a shingle
within their *prefixes*: at a threshold of 75%, the first quarter of each. The join has five steps.

1. Deduplicate identical sets and count shingles across the corpus. Shingles *unique* to one set
   cannot appear in any intersection, so only their count is retained. Sets whose prefix contains
   only unique shingles are pruned, which eliminates most documents.
2. Collapse sets with the same size and prefix into a *group*.
3. For each group, select the most central group that passes the filters with it, and verify the
   members against that group's leader (the pivot). This resolves a million near duplicates in a
   million comparisons.
4. Expand and verify all other group pairs that pass the filters, in tiles of bounded size, unless
   their members are already known to be in the same cluster.
5. Compute the connected components of the links to obtain the clusters.

Steps 2 and 3 are optimizations and do not affect recall. Text is scanned twice and never shuffled.
Shingles and sets are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from casesift.llm.words import (
    Hashes,
    count_distinct,
    hash_ngrams,
    hash_words,
    iter_slices,
    lookup_indices,
)
from casesift.sources.storage import ensure_checkpoint_dir, new_scratch_path

SHINGLE_WORDS = 5
MIN_PERCENT = 75

# Target number of shingle occurrences per shard when counting shingles.
SHARD_SHINGLES = 1_700_000

# Minimum occurrences for a shingle to be a hot key. The threshold rises for very large corpora to
# limit the input of the task that selects the most frequent shingles for broadcast.
HOT_OCCURRENCES = 1_000
MAX_HOT_SHINGLES = 1 << 19
HOT_SALTS = 1_024

# A shared shingle is encoded as a token that sorts by frequency: the top byte holds log2 of the
# number of sets containing it, and the remaining bits hold its shard and its index in that shard.
LEVEL_SHIFT, SHARD_SHIFT, HOT_LEVEL = 56, 28, 127

# Target size of a block (one side of a tile) in sets or tokens, whichever is reached first.
BLOCK_SETS = 256
BLOCK_TOKENS = 1 << 17

# Brute-force DuckDB reference query for ``near_duplicate_documents``.
NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), []) AS w
    FROM documents
), numbered AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER d, lead(word, 2) OVER d,
                                      lead(word, 3) OVER d, lead(word, 4) OVER d) AS shingle
    FROM numbered WINDOW d AS (PARTITION BY doc_id ORDER BY i) QUALIFY i <= greatest(n - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reached JOIN sizes USING (doc_id) GROUP BY ALL
"""


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, Hashes]:
    """Return each text's set key and distinct shingle hashes. The key is the sum of the hashes."""
    words = hash_words(pc.ascii_lower(texts))
    shingles, _ = count_distinct(hash_ngrams(words, n_words, keep_short=True))
    return np.diff(np.append(0, np.cumsum(shingles.values))[shingles.offsets]), shingles


def summarize_shingle_sets(docs: DataFrame, n_words: int) -> DataFrame:
    """Return each row's ``doc_id``, ``set_key`` and ``size`` (first pass).

    The last row of each slice of texts also lists, in ``repeats``, the shingles found in three or
    more texts of that slice. A more sparsely distributed shingle is not detected as hot, but adds
    fewer than three occurrences per slice to its shard.
    """

    @arrow_udf("set_key long, size long, repeats map<long, long>")
    def summarize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            keys, shingles = shingle_sets(texts, n_words)
            values, counts = np.unique(shingles.values, return_counts=True)
            is_frequent = counts >= 3
            offsets = np.append(np.zeros(len(keys), np.int32), is_frequent.sum())
            repeats = pa.MapArray.from_arrays(
                offsets, values[is_frequent], counts[is_frequent]
            )
            yield pa.StructArray.from_arrays(
                [keys, shingles.lengths, repeats], ["set_key", "size", "repeats"]
            )

    return docs.select("doc_id", summarize("text").alias("set")).select(
        "doc_id", "set.*"
    )


def pack_by_shard(
    shards: np.ndarray, set_keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack set keys and values into arrays, one row per shard, to avoid per-row overhead."""
    order = pc.sort_indices(shards).to_numpy()
    shard_ids, counts = np.unique(np.int32(shards), return_counts=True)
    offsets = np.append(0, np.cumsum(counts))
    lists = [
        pa.ListArray.from_arrays(offsets, array[order]) for array in (set_keys, values)
    ]
    return pa.record_batch([shard_ids, *lists], ["shard", "owners", "values"])


def distinct_pairs(
    set_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (set key, value) pairs in ascending order."""
    order = np.lexsort((values, set_keys))
    set_keys, values = set_keys[order], values[order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = (set_keys[1:] != set_keys[:-1]) | (values[1:] != values[:-1])
    return set_keys[is_first], values[is_first]


def find_shared_tokens(
    docs: DataFrame, summaries: DataFrame, n_words: int
) -> DataFrame:
    """Return the sorted ``tokens`` of the shared shingles for each ``set_key`` (second pass).

    Occurrences are sharded by shingle for counting, and the shared ones are then resharded by set.
    Hot shingles need no counting. They are routed through extra shards, keyed by set and salted by
    input partition, so neither a frequent shingle nor a heavily duplicated set can skew a task.
    """
    spark = docs.sparkSession
    total = summaries.agg(F.sum("size")).first()[0] or 0
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(math.ceil(total / SHARD_SHINGLES), n_partitions)
    top_shingles = (
        summaries.select(explode("repeats").alias("shingle", "n"))
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .where(col("n") >= max(HOT_OCCURRENCES, total // (64 * MAX_HOT_SHINGLES)))
        .orderBy(desc("n"), "shingle")
        .limit(MAX_HOT_SHINGLES)
        .toArrow()
    )
    hot_shingles = spark.sparkContext.broadcast(
        top_shingles["shingle"].to_numpy()[::-1].copy()
    )

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salt = TaskContext.get().partitionId() % HOT_SALTS
        seen = np.zeros(0, np.int64)
        for batch in iter_slices(batches):
            keys, shingles = shingle_sets(batch["text"], n_words)
            # Emit each distinct set only once per task.
            is_new = lookup_indices(keys, np.append(seen, keys)) == len(
                seen
            ) + np.arange(len(keys))
            seen = np.append(seen, keys[is_new])
            shingles = shingles.where(is_new[shingles.rows])
            set_keys = keys[shingles.rows]
            values = shingles.values
            is_hot = lookup_indices(values, hot_shingles.value) >= 0
            shards = (
                np.where(is_hot, set_keys + salt, values) % n_shards + is_hot * n_shards
            )
            yield pack_by_shard(shards, set_keys, values)

    def encode_shared_shingles(key: tuple, shard: pa.Table) -> pa.Table:
        set_keys, values = (
            pc.list_flatten(shard[c]).to_numpy() for c in ("owners", "values")
        )
        shard_id = key[0].as_py()
        sorted_values = np.sort(values)
        repeated = np.unique(sorted_values[1:][sorted_values[1:] == sorted_values[:-1]])
        indices = lookup_indices(
            values, repeated if shard_id < n_shards else hot_shingles.value
        )
        set_keys, indices = distinct_pairs(
            set_keys[indices >= 0], np.int64(indices[indices >= 0])
        )
        if shard_id < n_shards:
            levels = np.log2(np.bincount(indices)[indices]).astype(np.int64)
            tokens = levels << LEVEL_SHIFT | shard_id << SHARD_SHIFT | indices
            set_keys = set_keys[levels > 0]
            tokens = tokens[levels > 0]
        else:
            tokens = HOT_LEVEL << LEVEL_SHIFT | indices
        return pa.table(pack_by_shard(set_keys % n_shards, set_keys, tokens))

    def assemble_sets(shard: pa.Table) -> pa.Table:
        set_keys, tokens = (
            pc.list_flatten(shard[c]).to_numpy() for c in ("owners", "values")
        )
        set_keys, tokens = distinct_pairs(set_keys, tokens)
        unique_keys, counts = np.unique(set_keys, return_counts=True)
        token_lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(counts)), tokens)
        return pa.table({"set_key": unique_keys, "tokens": token_lists})

    # Partition directly by shard id: hashing would give some tasks several shards and others none.
    packed_schema = "shard int, owners array<long>, values array<long>"
    return (
        docs.select("text")
        .mapInArrow(shard_shingles, packed_schema)
        .repartitionById(2 * n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(encode_shared_shingles, packed_schema)
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(assemble_sets, "set_key long, tokens array<long>")
    )


def explode_prefixes(rows: DataFrame, percent: int) -> DataFrame:
    """Explode ``prefix`` into one row per ``token`` and add the size bound ``reach``.

    If a token is the first that two sets share, their overlap is limited to the tokens from that
    position on. ``reach`` is the largest candidate size for which that overlap meets the threshold.
    A pair passes the length and position filters iff each set's size is at most the other's reach.
    """
    max_overlap = col("n_shared") - col("place")
    return (
        rows.select("*", posexplode("prefix").alias("place", "token"))
        .withColumn(
            "reach", floor(max_overlap * (100 + percent) / percent) - col("size")
        )
        .drop("prefix", "place")
    )


def assign_pivot_labels(sets: DataFrame, percent: int) -> DataFrame:
    """Verify each set against one pivot, and use the pivot as its ``label`` if they are linked.

    Each token's candidate pivot is the most central group with that token in its prefix: the one
    with the fewest unique shingles and the most frequent shared ones, which among edited copies is
    the original. A group uses the best candidate that passes the filters, falling back to its own
    leader. The best candidate overall is its ``neighborhood``, later used to colocate similar sets.
    """
    groups = sets.groupBy("group_key", "size", "n_shared", "prefix").agg(
        F.min("set_key").alias("leader")
    )
    centrality = struct(
        (col("n_shared") - col("size")).alias("minus_own"),
        shiftright(col("prefix")[0], LEVEL_SHIFT).alias("lowest_level"),
        "size",
        "leader",
    )
    entries = explode_prefixes(groups.withColumn("centrality", centrality), percent)
    candidates = (
        entries.groupBy("token")
        .agg(F.max(struct("centrality.*", "reach")).alias("nominee"))
        .checkpoint()
    )
    candidate = col("nominee")
    eligible = (candidate["size"] <= col("reach")) & (col("size") <= candidate["reach"])
    pivots = (
        entries.join(candidates, "token")
        .groupBy("group_key")
        .agg(
            coalesce(F.max(when(eligible, candidate))["leader"], F.min("leader")).alias(
                "pivot"
            ),
            F.max(candidate)["leader"].alias("neighborhood"),
        )
        .checkpoint()
    )

    pivot_sets = sets.select(
        col("set_key").alias("pivot"),
        col("size").alias("pivot_size"),
        col("tokens").alias("pivot_tokens"),
    )
    overlap = F.size(array_intersect("tokens", "pivot_tokens")).cast("long")
    is_linked = (100 + percent) * overlap >= percent * (col("size") + col("pivot_size"))
    return (
        sets.join(pivots, "group_key")
        .join(pivot_sets, "pivot")
        .withColumn("label", when(is_linked, col("pivot")).otherwise(col("set_key")))
        .select("set_key", "size", "n_shared", "prefix", "neighborhood", "label")
    )


def find_candidate_cell_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return the cell pairs whose groups may contain a link between two different labels.

    Columns ``a`` and ``b`` each hold a ``cell`` and its number of ``blocks``; ``a`` has at least as
    many blocks as ``b``. Each cell is joined once per token, with the loosest bounds of its groups.
    """
    label = when(F.min("label") == F.max("label"), F.min("label"))
    entries = (
        explode_prefixes(members, percent)
        .groupBy("token", "cell")
        .agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            label.alias("label"),
        )
    )
    # The smaller set of a link always has size <= reach. Sets that share a frequent passage but
    # differ too much elsewhere fail this filter, so they are never joined with each other.
    smaller = entries.where(col("size") <= col("reach"))
    pairs = (
        smaller.alias("x")
        .join(entries.alias("y"), "token")
        .where((col("x.size") <= col("y.reach")) & (col("y.size") <= col("x.reach")))
        .where(coalesce(col("x.label") != col("y.label"), lit(True)))
        .select(
            least("x.cell", "y.cell").alias("x"),
            greatest("x.cell", "y.cell").alias("y"),
        )
        .distinct()
    )
    estimated_blocks = F.sum(
        greatest(lit(1 / BLOCK_SETS), col("n_shared") / BLOCK_TOKENS)
    )
    cells = (
        members.groupBy("cell")
        .agg(struct(least(ceil(estimated_blocks), count("*")).alias("blocks"), "cell"))
        .checkpoint()
    )
    return (
        pairs.join(cells.toDF("x", "one"), "x")
        .join(cells.toDF("y", "other"), "y")
        .select(greatest("one", "other").alias("a"), least("one", "other").alias("b"))
    )


def intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right lists by matrix multiplication."""
    common = np.intersect1d(left.flatten(), right.flatten())
    sides = [
        (
            len(lists),
            lists.value_parent_indices().to_numpy(),
            lookup_indices(lists.flatten(), common),
        )
        for lists in (left, right)
    ]
    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common), 4096):
        width = min(4096, len(common) - start)
        matrices = []
        for n_rows, rows, columns in sides:
            in_chunk = (columns >= start) & (columns < start + width)
            matrices.append(np.zeros((n_rows, width), np.float32))
            matrices[-1][rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (matrices[0] @ matrices[1].T).astype(np.int64)
    return counts


def verify_tile(
    left: pa.StructArray, right: pa.StructArray, percent: int
) -> tuple[pa.StructArray, pa.StructArray, np.ndarray]:
    """Return each block's sets with a differently labeled candidate, and their adjacency matrix."""
    group_prefixes, group_indices = [], []
    for block in (left, right):
        _, first_indices, inverse = np.unique(block.field("group_key"), True, True)
        group_prefixes.append(block.field("prefix").take(first_indices))
        group_indices.append(inverse)
    candidates = (intersection_sizes(*group_prefixes) > 0)[np.ix_(*group_indices)]
    candidates &= np.not_equal.outer(left.field("label"), right.field("label"))
    if not candidates.any():
        return left[:0], right[:0], candidates[:0, :0]

    left = left.filter(candidates.any(axis=1))
    right = right.filter(candidates.any(axis=0))
    overlap = intersection_sizes(left.field("tokens"), right.field("tokens"))
    sizes = np.add.outer(left.field("size"), right.field("size"))
    return left, right, (100 + percent) * overlap >= percent * sizes


def find_tile_links(
    left: pa.StructArray, right: pa.StructArray, percent: int
) -> set[tuple[int, int]]:
    """Return at most one link per set, preserving the connectivity of the two blocks' labels."""
    left, right, is_linked = verify_tile(left, right, percent)
    if not is_linked.any():
        return set()

    labels = np.concatenate([left.field("label"), right.field("label")])
    roots = labels.copy()
    previous = None
    fill = labels.max()
    min_left = roots[: len(left)]
    min_right = roots[len(left) :]
    while not np.array_equal(roots, previous):
        previous = roots.copy()
        np.minimum(
            min_right,
            np.where(is_linked, min_left[:, None], fill).min(axis=0),
            out=min_right,
        )
        np.minimum(
            min_left, np.where(is_linked, min_right, fill).min(axis=1), out=min_left
        )
    return set(zip(labels[roots < labels].tolist(), roots[roots < labels].tolist()))


def expand_cell_pairs(
    sets: DataFrame, members: DataFrame, pairs: DataFrame, all_tiles: bool
) -> DataFrame:
    """Split the paired cells into blocks of sets, and return each tile as ``left`` and ``right``.

    Without ``all_tiles``, each block of the larger cell is paired with only one block of the other,
    and blocks within a cell form a shallow tree. This is linear work but connects most of a cluster.
    """
    a, b = col("a"), col("b")
    tiles = pairs.withColumn("i", explode(sequence(lit(0), a["blocks"] - 1)))
    if all_tiles:
        last_block = when(a == b, col("i")).otherwise(b["blocks"] - 1)
        tiles = tiles.withColumn("j", explode(sequence(lit(0), last_block)))
    else:
        paired_block = when(a == b, floor(col("i") / 16)).otherwise(
            col("i") % b["blocks"]
        )
        tiles = tiles.withColumn("j", paired_block)
    tiles = tiles.select(
        xxhash64("a.cell", "i").alias("x"), xxhash64("b.cell", "j").alias("y")
    )

    cells = pairs.select(inline(F.array(a, b))).distinct()
    member = struct("label", *sets.drop("set_key", "n_shared").columns)
    blocks = (
        members.join(cells, "cell")
        .select(
            "set_key",
            "label",
            xxhash64("cell", pmod("set_key", "blocks")).alias("block"),
        )
        .join(sets, "set_key")
        .groupBy("block")
        .agg(collect_list(member))
        .checkpoint()
    )
    return (
        tiles.join(blocks.toDF("x", "left"), "x")
        .join(blocks.toDF("y", "right"), "y")
        .select("left", "right")
    )


def verify_cell_pairs(
    sets: DataFrame, members: DataFrame, pairs: DataFrame, percent: int, all_tiles: bool
) -> DataFrame:
    """Verify the paired cells' tiles and return links between labels as ``high`` and ``low``."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = set()
            for left, right in zip(batch["left"], batch["right"]):
                links |= find_tile_links(left.values, right.values, percent)
            high, low = np.array(list(links), np.int64).reshape(-1, 2).T
            yield pa.record_batch({"high": high, "low": low})

    tiles = expand_cell_pairs(sets, members, pairs, all_tiles)
    return tiles.mapInArrow(verify_tiles, "high long, low long")


def count_links(
    rows: DataFrame, sets: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Return ``n_links`` per ``set_key``: the number of other rows linked to a row with that key.

    Identical sets are counted without being compared. Every other candidate pair appears in exactly
    one tile, which emits one sum per set rather than the individual pairs.
    """
    row_counts = rows.groupBy("set_key").agg(count("*").alias("n_rows"))
    members = members.withColumn("label", col("set_key"))
    pairs = find_candidate_cell_pairs(members, percent).checkpoint()

    def count_tile_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_block, right_block in zip(batch["left"], batch["right"]):
                left, right, is_linked = verify_tile(
                    left_block.values, right_block.values, percent
                )
                # When a block is compared with itself, drop mirrored pairs and self-matches.
                if left_block.equals(right_block):
                    is_linked = np.triu(is_linked, 1)
                for source, target, links in (
                    (left, right, is_linked),
                    (right, left, is_linked.T),
                ):
                    link_counts = links @ target.field("n_rows").to_numpy()
                    yield pa.record_batch(
                        {"set_key": source.field("label"), "n_links": link_counts}
                    )

    return (
        expand_cell_pairs(
            sets.join(row_counts, "set_key"), members, pairs, all_tiles=True
        )
        .mapInArrow(count_tile_links, "set_key long, n_links long")
        .unionByName(row_counts.select("set_key", (col("n_rows") - 1).alias("n_links")))
        .groupBy("set_key")
        .agg(F.sum("n_links").alias("n_links"))
    )


def merge_connected_labels(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Assign the same ``label`` to all rows whose labels are connected by ``links``.

    Each iteration maps every label to its smallest neighbor and relabels the links, until no link
    connects two different labels. Labels are hashes, so even a long chain shrinks by a roughly
    constant fraction per iteration.
    """
    spark = links.sparkSession
    ordered = [greatest("high", "low").alias("high"), least("high", "low").alias("low")]
    while True:
        # Use Parquet: a checkpoint retains its size estimate, which the joins cube every iteration.
        path = new_scratch_path(spark, "links")
        links.where(col("high") != col("low")).select(ordered).distinct().write.parquet(
            path
        )
        links = spark.read.schema("high long, low long").parquet(path)
        if links.isEmpty():
            return rows
        label_mapping = links.groupBy("high").agg(F.min("low")).checkpoint()
        for endpoint in ("high", "low"):
            links = links.join(label_mapping.toDF(endpoint, "moved"), endpoint, "left")
            links = links.withColumn(endpoint, coalesce("moved", endpoint)).drop(
                "moved"
            )
        rows = rows.join(label_mapping.toDF("label", "moved"), "label", "left")
        rows = rows.withColumn("label", coalesce("moved", "label")).drop("moved")


def cluster_near_duplicates(
    docs: DataFrame,
    percent: int = MIN_PERCENT,
    n_words: int = SHINGLE_WORDS,
    with_links: bool = False,
) -> DataFrame:
    """Cluster ``docs`` and return ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    Text is split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its
    distinct n-grams of ``n_words`` words; a shorter text forms a single shingle. Two texts are
    linked if their intersection is at least ``percent`` of their union, and ``component_id`` is the
    smallest id in the connected component. Ids may be of any orderable type; other columns are
    ignored.

    ``with_links`` adds ``n_links``, the exact number of other rows linked to each row. No candidate
    group pair can be skipped in this mode, so a large cluster takes quadratic work.

    A text that is null or has no words has no shingles and no links. Texts are never truncated.
    Every row is treated as a separate document, even if its id is duplicated, and ``component_id``
    is null only if all ids in the cluster are null.

    The right side of every join on a potentially skewed key is checkpointed, which lets adaptive
    query execution split the skewed partition.
    """
    if not 0 < percent <= 100 or n_words < 1:
        raise ValueError("percent must be 1 to 100, and n_words at least 1")
    ensure_checkpoint_dir(docs.sparkSession)
    size, label = col("size"), col("label")

    summaries = summarize_shingle_sets(docs, n_words).checkpoint()
    # Shingles unique to a set are the rarest, so they occupy the first positions of its prefix.
    prefix_length = col("n_shared") - ceil(size * percent / 100) + 1
    sets = (
        find_shared_tokens(docs, summaries, n_words)
        .join(summaries.groupBy("set_key").agg(F.max("size").alias("size")), "set_key")
        .withColumn("n_shared", F.size("tokens").cast("long"))
        .where(prefix_length > 0)
        .withColumn("prefix", F.slice("tokens", 1, prefix_length.cast("int")))
        .withColumn("group_key", xxhash64("size", "prefix"))
        .checkpoint()
    )
    members = assign_pivot_labels(sets, percent).checkpoint()

    # Bucket sets into cells: by label if they have been relabeled, otherwise by neighborhood.
    # Sets with too many unique shingles to be the smaller side of a link go into separate cells.
    is_relabeled = label != col("set_key")
    can_be_smaller = (100 + percent) * col("n_shared") >= 2 * percent * size
    blocking_key = when(is_relabeled, label).otherwise(col("neighborhood"))
    cell = xxhash64(blocking_key, is_relabeled, can_be_smaller)
    unmerged = members.withColumn("cell", cell)
    all_tiles, prev_n_tiles = False, math.inf
    while not all_tiles:
        members = members.withColumn("cell", cell)
        pairs = find_candidate_cell_pairs(members, percent).checkpoint()
        n_blocks, n_tiles = pairs.agg(
            F.sum("a.blocks"), F.sum(col("a.blocks") * col("b.blocks"))
        ).first()
        # For large cell pairs, run cheap partial passes first, while they halve the tile count.
        all_tiles = not n_tiles or n_tiles <= 4 * n_blocks or 2 * n_tiles > prev_n_tiles
        prev_n_tiles = n_tiles
        links = verify_cell_pairs(sets, members, pairs, percent, all_tiles)
        # A pivot may itself be assigned to another pivot, which links the two labels.
        active_labels = members.select(label.alias("set_key")).distinct()
        pivot_links = members.join(active_labels, "set_key").select("set_key", "label")
        members = merge_connected_labels(members, links.union(pivot_links))
        members = (
            members.select("set_key", "label") if all_tiles else members
        ).checkpoint()

    if with_links:
        link_counts = count_links(summaries.where(size > 0), sets, unmerged, percent)
        members = link_counts.join(members, "set_key", "left").checkpoint()
    labeled = summaries.join(members, "set_key", "left")
    labeled = labeled.withColumn("label", coalesce("label", "set_key"))
    min_doc_ids = (
        labeled.groupBy("label").agg(F.min("doc_id").alias("first")).checkpoint()
    )
    return labeled.join(min_doc_ids, "label").select(
        "doc_id",
        size.alias("n_shingles"),
        when(size > 0, col("first")).otherwise(col("doc_id")).alias("component_id"),
        *([zeroifnull("n_links").alias("n_links")] if with_links else []),
    )


def near_duplicate_documents(
    spark: SparkSession,
    data_dir: str,
    percent: int = MIN_PERCENT,
    with_links: bool = False,
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate cluster.

    ``with_links`` also counts each document's direct matches, which distinguishes a dense cluster
    from a long transitive chain whose endpoints have nothing in common.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return cluster_near_duplicates(docs, percent, with_links=with_links)
