"""Remove long passages that already occur in an earlier document, using recompression.

A *window* is a fixed number of consecutive words. It is a *repeat* if the same word sequence also
occurs in a document with a smaller id. Every word covered by a repeat is removed.

Recompression (Jez, 2015) compresses all texts in rounds. Each round first replaces every run of
equal symbols with a new symbol. It then splits the alphabet into left and right symbols, and
replaces every adjacent left-right pair with a new symbol. A round is one Spark job: it counts
adjacent symbol pairs across the corpus, and the split is chosen to cover as many of them as
possible. A new symbol is identified by a hash of its parts, so it is consistent across tasks.

Whether two symbols merge depends only on those symbols. Identical passages are therefore compressed
identically, except for a few boundary symbols that may merge with their context. Trimming these in
every round leaves the window's *interior*, which is the same wherever the window occurs.

1. A window's *core* is the leading symbols of its interior, at the highest level where they still
   cover enough words. Adjacent windows share cores, and cores are counted across the corpus.
2. A window can be a repeat only if another text contains its core. Only these candidates are
   verified, using a hash of all their words, against the smallest id that contains them.

No step uses caps or sampling. Each task deduplicates hashes locally before the shuffle, so a
passage found in a third of all documents costs a shard no more than a rare one.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
    when,
    xxhash64,
)

from casesift.llm.sums import sum_arrays
from casesift.llm.words import (
    GOLDEN_GAMMA,
    Hashes,
    bytes_to_texts,
    hash_words,
    iter_slices,
    lookup_indices,
    mix64,
    texts_to_bytes,
)
from casesift.operators.lookups import split_by_key
from casesift.sources.storage import ensure_checkpoint_dir

WINDOW_WORDS = 13

# Minimum fraction of a window that a core must cover, which keeps false positives rare.
CORE_SHARE = 0.4

# The alphabet is unbounded, so it is split by symbol class: the top bits of the symbol's hash.
CLASS_BITS = 9
N_CLASSES = 2**CLASS_BITS

# Number of hashes a task deduplicates at a time, and target number of input words per shard.
CHUNK_NAMES = 1_000_000
SHARD_WORDS = 2_500_000

# Brute-force DuckDB reference query for ``deduplicated_passages``.
DEDUPLICATED_PASSAGES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), []) AS w FROM documents
), words AS (
    SELECT doc_id, len(w) AS n, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM texts
), windows AS (
    SELECT doc_id, i, word, CASE WHEN i + {WINDOW_WORDS - 1} <= n THEN string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND {WINDOW_WORDS - 1} FOLLOWING
    ) END AS passage FROM words
), judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows
), covered AS (
    SELECT doc_id, i, word, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN {WINDOW_WORDS - 1} PRECEDING AND CURRENT ROW
    ) AS goes FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


class Level(NamedTuple):
    """Texts at one compression level: symbol hashes (``names``) and a mask of text starts.

    Symbol i covers the words from ``starts[i]`` up to but excluding ``starts[i + 1]``.
    """

    names: np.ndarray
    starts: np.ndarray
    begins_text: np.ndarray

    @classmethod
    def of_words(cls, words: Hashes) -> "Level":
        begins_text = np.zeros(len(words.values) + 1, bool)
        begins_text[words.offsets] = True
        starts = np.arange(len(begins_text), dtype=np.int32)
        return cls(words.values.view(np.uint64), starts, begins_text[:-1])

    @property
    def classes(self) -> np.ndarray:
        return (self.names >> np.uint64(64 - CLASS_BITS)).view(np.int64)

    def merged(self, merge_mask: np.ndarray) -> tuple["Level", np.ndarray]:
        """Merge each flagged symbol into its predecessor and hash the merged symbols.

        The hash combines the first part, the last part and the part count, which works for both
        runs and pairs. Also returns the new index of each old symbol and of the end position.
        """
        is_first = np.append(~merge_mask, True)
        bounds = np.flatnonzero(is_first)
        hashes = self.names[bounds[:-1]]
        merged = np.flatnonzero(np.diff(bounds) > 1)
        sizes = bounds[merged + 1] - bounds[merged]
        last = self.names[bounds[merged + 1] - 1]
        hashes[merged] = mix64(
            mix64(hashes[merged] + sizes.view(np.uint64) * GOLDEN_GAMMA) + last
        )
        parents = np.cumsum(is_first, dtype=np.int32) - 1
        return (
            Level(hashes, self.starts[bounds], self.begins_text[bounds[:-1]]),
            parents,
        )

    def name_runs(self) -> tuple["Level", np.ndarray]:
        return self.merged((self.names == np.roll(self.names, 1)) & ~self.begins_text)

    def name_pairs(self, is_left: np.ndarray) -> tuple["Level", np.ndarray]:
        return self.merged(np.roll(is_left, 1) & ~is_left & ~self.begins_text)


def choose_split(pair_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the left symbol classes, given the counts of adjacent class pairs.

    Greedy max-cut: each class goes opposite most of its assigned neighbors, which separates at
    least half of all pairs of different classes. The better orientation then covers a quarter.
    """
    weights = pair_counts + pair_counts.T
    sides = np.zeros(len(pair_counts), np.int64)
    for symbol_class in np.argsort(-weights.sum(axis=1), kind="stable"):
        sides[symbol_class] = -1 if weights[symbol_class] @ sides > 0 else 1
    return max(
        sides > 0,
        sides < 0,
        key=lambda is_left: pair_counts[is_left][:, ~is_left].sum(),
    )


def recompress(docs: DataFrame, n_rounds: int) -> tuple[list[np.ndarray], int]:
    """Recompress all texts and return each round's class split and the total word count.

    Each round recomputes earlier rounds from the text, which is cheaper than storing their symbols.
    """
    splits = []

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in iter_slices(batches):
            words = hash_words(batch["text"])
            level, _ = Level.of_words(words).name_runs()
            for left_classes in splits:
                level, _ = level.name_pairs(left_classes[level.classes])[0].name_runs()
            classes = level.classes
            pairs = (classes[:-1] * N_CLASSES + classes[1:])[~level.begins_text[1:]]
            yield np.append(
                np.bincount(pairs, minlength=N_CLASSES**2), len(words.values)
            )

    for _ in range(n_rounds):
        counts = sum_arrays(
            docs.select("text"), count_pairs, (N_CLASSES**2 + 1,), np.int64
        )
        splits.append(choose_split(counts[:-1].reshape(N_CLASSES, N_CLASSES)))
    return splits, int(counts[-1])


def window_starts(words: Hashes, n_words: int) -> np.ndarray:
    """Return the index of the first word of each window."""
    remaining_words = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    return np.flatnonzero(remaining_words >= n_words)


def span_sums(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    return prefix_sums[ends] - prefix_sums[starts]


def hash_window_cores(
    words: Hashes, starts: np.ndarray, n_words: int, splits: list[np.ndarray]
) -> np.ndarray:
    """Return the hash of each window's core, which depends only on the window's words.

    A window fully trimmed in the first round, such as a single repeated word, is its own core.
    """
    level = Level.of_words(words)
    core_words = max(int(CORE_SHARE * n_words), 1)
    cores = span_sums(level.names, starts, starts + n_words)
    # Track each window's interior as the inclusive symbol range [first, last] while it is nonempty.
    windows, first, last = np.arange(len(starts)), starts, starts + n_words - 1
    for left_classes in splits:
        # Trim the runs at both ends, since they may extend beyond the window.
        level, parents = level.name_runs()
        first, last = parents[first] + 1, parents[last] - 1
        windows, first, last = (
            array[first <= last] for array in (windows, first, last)
        )

        # Also trim a leading right or trailing left symbol, which may pair outside the interior.
        is_left = left_classes[level.classes]
        first, last = first + ~is_left[first], last - is_left[last]
        is_long_enough = level.starts[last + 1] - level.starts[first] >= core_words
        level, parents = level.name_pairs(is_left)
        windows = windows[is_long_enough]
        first, last = parents[first[is_long_enough]], parents[last[is_long_enough]]

        word_to_symbol = np.repeat(
            np.arange(len(level.names), dtype=np.int32), np.diff(level.starts)
        )
        ends = word_to_symbol[level.starts[first] + core_words - 1] + 1
        cores[windows] = span_sums(level.names, first, ends)
    return mix64(cores).view(np.int64)


def hash_windows(words: Hashes, starts: np.ndarray, n_words: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of all words in each window."""
    hashes = np.zeros(len(starts), np.uint64)
    values = words.values.view(np.uint64)
    for offset in range(n_words):
        hashes ^= hashes >> np.uint64(32)
        hashes *= GOLDEN_GAMMA
        hashes += values[offset:][starts]
    return mix64(hashes).view(np.int64)


def is_in_row_list(
    rows: np.ndarray, hashes: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Return a mask indicating whether each hash is in its row's list."""

    def make_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return np.int64(rows).view(np.uint64) * GOLDEN_GAMMA + np.int64(hashes).view(
            np.uint64
        )

    list_keys = make_keys(
        lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()
    )
    return lookup_indices(make_keys(rows, hashes), list_keys) >= 0


def resolve_duplicates(records: pa.Table, mutual: bool) -> tuple[pa.Table, pa.Table]:
    """Return the duplicates and the first occurrences among ``records``.

    Records have ``shard``, ``name`` (the hash), ``row`` and optionally ``rank``. A hash's records
    with the lowest rank are its first occurrences, and the rest are duplicates. If ``mutual``,
    ``row`` is used as the rank, and a first occurrence is also a duplicate when other rows share
    its hash. Each result contains a record at most once.
    """
    shards, hashes = (
        np.int64(records[column].to_numpy()) for column in ("shard", "name")
    )
    keys = shards.view(np.uint64) * GOLDEN_GAMMA + hashes.view(np.uint64)
    sorted_keys = np.sort(keys)
    groups = lookup_indices(
        keys, np.unique(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    )
    is_first = groups < 0
    is_dup = np.zeros(len(keys), bool)
    indices = np.flatnonzero(groups >= 0)

    rows, ranks = (
        records[column].to_numpy() for column in ("row", "row" if mutual else "rank")
    )
    indices = indices[np.lexsort((rows[indices], groups[indices]))]
    is_new = np.ones(len(indices), bool)
    is_new[1:] = (np.diff(groups[indices]) != 0) | (
        rows[indices[1:]] != rows[indices[:-1]]
    )
    indices = indices[is_new]
    groups, ranks = groups[indices], ranks[indices]
    min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(np.diff(groups, prepend=-1)))[
        groups
    ]
    is_first[indices] = ranks == min_ranks
    is_dup[indices] = np.bincount(groups)[groups] > 1 if mutual else ranks > min_ranks
    return records.filter(is_dup), records.filter(is_first)


def pack_records(records: pa.Table, key: str, keys: np.ndarray) -> pa.Table:
    """Pack the non-key columns into arrays, one row per key, to reduce shuffle overhead."""
    order = pc.sort_indices(keys).to_numpy()
    unique_keys, counts = np.unique(keys, return_counts=True)
    offsets = np.append(0, np.cumsum(counts))
    payload = records.drop_columns(key)
    lists = [
        pa.ListArray.from_arrays(offsets, c.to_numpy()[order]) for c in payload.columns
    ]
    return pa.table([unique_keys, *lists], [key, *payload.column_names])


def unpack_records(packed: pa.Table) -> pa.Table:
    columns = {name: pc.list_flatten(packed[name]) for name in packed.column_names[1:]}
    shards = packed["shard"].take(pc.list_parent_indices(packed["name"]))
    return pa.table({"shard": shards, **columns})


def find_duplicate_hashes(
    texts: DataFrame,
    hash_batch: Callable[[pa.RecordBatch], pa.Table],
    n_shards: int,
    mutual: bool,
) -> DataFrame:
    """Return, per ``row``, the hashes (``names``) flagged by ``resolve_duplicates`` over all texts.

    Duplicates found within a task need no global check, so they pass through extra shards.
    """
    hash_type = "int" if mutual else "long"
    schema = f"shard int, name array<{hash_type}>, row array<long>"

    def shard_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def resolve_chunk(chunk: list[pa.Table]) -> list[pa.RecordBatch]:
            duplicates, originals = resolve_duplicates(pa.concat_tables(chunk), mutual)
            salted = (
                duplicates["row"].to_numpy() % n_shards
                + TaskContext.get().partitionId()
            )
            shards = np.append(
                originals["shard"].to_numpy(), np.int32(n_shards + salted % n_shards)
            )
            return pack_records(
                pa.concat_tables([originals, duplicates]), "shard", shards
            ).to_batches()

        chunk = []
        for batch in iter_slices(batches):
            chunk.append(hash_batch(batch))
            if sum(map(len, chunk)) >= CHUNK_NAMES:
                yield from resolve_chunk(chunk)
                chunk = []
        yield from resolve_chunk(chunk) if chunk else []

    def resolve_shard(key: tuple, packed: pa.Table) -> pa.Table:
        records = unpack_records(packed)
        duplicates = (
            resolve_duplicates(records, mutual)[0]
            if key[0].as_py() < n_shards
            else records
        )
        duplicates = duplicates.select(["shard", "name", "row"])
        return pack_records(
            duplicates, "shard", np.int32(duplicates["row"].to_numpy() % n_shards)
        )

    def group_hashes_by_row(packed: pa.Table) -> pa.Table:
        records = (
            unpack_records(packed)
            .group_by(["row", "name"], use_threads=False)
            .aggregate([])
        )
        return pack_records(records, "row", records["row"].to_numpy()).rename_columns(
            ["row", "names"]
        )

    return (
        texts.mapInArrow(
            shard_hashes, schema if mutual else f"{schema}, rank array<long>"
        )
        .groupBy("shard")
        .applyInArrow(resolve_shard, schema)
        .groupBy("shard")
        .applyInArrow(group_hashes_by_row, f"row long, names array<{hash_type}>")
        .checkpoint()
    )


def remove_windows(
    texts: pa.Array, repeats: pa.ListArray, n_words: int
) -> pa.StructArray:
    """Remove from each text the windows whose hashes are listed in its ``repeats``."""
    data, offsets = texts_to_bytes(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    begins_word = in_word & ~np.roll(in_word, 1)
    text_starts = offsets[offsets < len(data)]
    begins_word[text_starts] = in_word[text_starts]
    word_byte_offsets = np.flatnonzero(begins_word)
    first_words = np.searchsorted(word_byte_offsets, offsets)

    affected = np.flatnonzero(repeats.value_lengths().fill_null(0).to_numpy())
    words = hash_words(texts.take(affected))
    starts = window_starts(words, n_words)
    rows = words.rows[starts]
    is_repeat = is_in_row_list(
        affected[rows], hash_windows(words, starts, n_words), repeats
    )
    rows, starts = affected[rows[is_repeat]], (starts - words.offsets[rows])[is_repeat]

    # Merge overlapping or adjacent windows into spans, each removed with its trailing whitespace.
    new_span = (np.diff(rows, prepend=-1) != 0) | (np.diff(starts, prepend=0) > n_words)
    rows = rows[new_span]
    span_starts = starts[new_span]
    ends = starts[np.roll(new_span, -1)] + n_words
    word_byte_offsets = np.append(word_byte_offsets, len(data))
    byte_starts = word_byte_offsets[first_words[rows] + span_starts]
    byte_ends = np.minimum(
        word_byte_offsets[first_words[rows] + ends], offsets[rows + 1]
    )
    boundaries = np.column_stack([byte_starts, byte_ends]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    removed_bytes = np.append(0, np.cumsum(byte_ends - byte_starts))[span_offsets]

    spans = pa.StructArray.from_arrays([span_starts, ends], ["first_word", "end_word"])
    fields = {
        "text": bytes_to_texts(data[keep_mask], offsets - removed_bytes).cast(
            pa.string()
        ),
        "n_words": np.diff(first_words),
        "n_removed": np.diff(np.append(0, np.cumsum(ends - span_starts))[span_offsets]),
        "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
    }
    return pa.record_batch(fields).to_struct_array()


def remove_repeats(docs: DataFrame, n_words: int = WINDOW_WORDS) -> DataFrame:
    """Remove from ``text`` each window of ``n_words`` words also found under a smaller ``doc_id``.

    Adds ``n_words`` (the original word count), ``n_removed``, and ``removed_spans``, a list of
    zero-based, half-open ranges from ``first_word`` to ``end_word``. Words are split on ASCII
    whitespace and compared without normalization. A span is removed with its trailing whitespace;
    all other whitespace is preserved. Windows are matched against the original input, so text
    removed from one document can still cause removals in later ones.

    Ids must be integers. Every row is returned, and texts are searched in full regardless of length.
    Repeats within a text, or between rows with the same id, are kept. Rows with a null id are
    excluded from matching and keep their text. A null text stays null and has a word count of zero.
    """
    if n_words < 1:
        raise ValueError(f"a window has at least 1 word, not {n_words}")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    row_key = xxhash64("doc_id", "text").alias("row")
    texts = docs.select(
        row_key, col("doc_id").cast("long").alias("rank"), "text"
    ).dropna()

    # Each round trims a few symbols from a window's interior, so longer windows allow more rounds.
    splits, total_words = recompress(texts, n_rounds=max(n_words.bit_length() - 2, 1))
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(math.ceil(total_words / SHARD_WORDS), n_partitions)

    def extract_cores(
        batch: pa.RecordBatch,
    ) -> tuple[Hashes, np.ndarray, np.ndarray, np.ndarray]:
        """Return the words, window starts, and the start and hash of each run of equal cores."""
        words = hash_words(batch["text"])
        starts = window_starts(words, n_words)
        cores = hash_window_cores(words, starts, n_words, splits)
        run_starts = np.flatnonzero(
            (np.diff(starts, prepend=-2) > 1) | (cores != np.roll(cores, 1))
        )
        if n_words == 1:
            run_starts = np.arange(len(starts))
        return words, starts, run_starts, cores[run_starts]

    def hash_cores(batch: pa.RecordBatch) -> pa.Table:
        words, starts, run_starts, cores = extract_cores(batch)
        # A 32-bit hash plus the shard is enough here: a collision only costs an extra verification.
        shards = np.int32((cores >> 32) % n_shards)
        rows = words.rows[starts[run_starts]]
        return pa.table(
            {"shard": shards, "name": np.int32(cores), "row": batch["row"].take(rows)}
        )

    def hash_candidate_windows(batch: pa.RecordBatch) -> pa.Table:
        words, starts, run_starts, cores = extract_cores(batch)
        rows = words.rows
        is_shared = is_in_row_list(
            rows[starts[run_starts]], np.int32(cores), batch["names"]
        )
        starts = starts[np.repeat(is_shared, np.diff(run_starts, append=len(starts)))]
        # Shard by a second hash, so window hashes only need to be unique within a shard.
        shard_keys = span_sums(
            words.values.view(np.uint64), starts, starts + n_words
        ) >> np.uint64(1)
        return pa.table(
            {
                "shard": np.int32(shard_keys.view(np.int64) % n_shards),
                "name": hash_windows(words, starts, n_words),
                **{
                    column: batch[column].take(rows[starts])
                    for column in ("row", "rank")
                },
            }
        )

    shared_cores = find_duplicate_hashes(
        texts.drop("rank"), hash_cores, n_shards, mutual=True
    )
    candidates = split_by_key(texts, shared_cores.select("row"))[1].join(
        shared_cores, "row"
    )
    repeats = find_duplicate_hashes(
        candidates, hash_candidate_windows, n_shards, mutual=False
    )

    span_type = "struct<first_word long, end_word long>"

    @arrow_udf(
        f"text string, n_words long, n_removed long, removed_spans array<{span_type}>"
    )
    def remove_windows_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in iter_slices(
            pa.record_batch(list(cols), ["text", "names"]) for cols in batches
        ):
            yield remove_windows(batch["text"], batch["names"], n_words)

    # Wrap the input columns in a struct to avoid name collisions with the intermediate columns.
    # Only texts that may contain repeats are shuffled for the join.
    rows = docs.select(row_key, struct("*").alias("doc"))
    unaffected, affected = split_by_key(rows, repeats.select("row"))
    doc, result = col("doc"), col("result")
    cleaned = doc.withField("text", when(doc["text"].isNotNull(), result["text"]))
    for name in ("n_words", "n_removed", "removed_spans"):
        cleaned = cleaned.withField(name, result[name])
    return (
        affected.join(repeats, "row", "left")
        .unionByName(unaffected, allowMissingColumns=True)
        .withColumn("result", remove_windows_udf(doc["text"], "names"))
        .select(cleaned.alias("doc"))
        .select("doc.*")
    )


def deduplicated_passages(
    spark: SparkSession, data_dir: str, n_words: int = WINDOW_WORDS
) -> DataFrame:
    """Count the words each document repeats from earlier ones, and checksum the remaining text.

    ``kept_sha256`` is computed over the remaining words joined by single spaces.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    normalized = regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    return remove_repeats(docs, n_words).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized), 256).alias("kept_sha256"),
    )
