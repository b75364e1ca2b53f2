"""Detect benchmark items in training documents, including reworded or edited copies.

Aligning every document with every item is infeasible, so the search uses seed-and-extend, as in
gene sequence search: passages are joined to items on rare *seeds*, and only those candidate pairs
are aligned at word level with the Smith-Waterman algorithm.

A seed is a pair of words that are adjacent or one word apart. Between consecutive matched words,
an alignment gains 2 if they are adjacent in both texts, 1 if a word is skipped, and nothing
otherwise. Any alignment that reaches the score threshold must therefore accumulate a minimum gain
from seeds, even when an item's most common positions are pruned and assumed to match in full. Only
seeds at the remaining, rarer positions are indexed. The result is identical to all-pairs alignment,
but an instruction shared by many items and documents generates no candidate pairs.

Seed rarity is estimated from corpus-wide word counts. Items are then indexed in blocks of bounded
size, and each block is broadcast for a map-side join with the documents. No text is shuffled, so
hot seeds do not cause partition skew.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from casesift.llm.sums import sum_arrays
from casesift.llm.words import (
    GOLDEN_GAMMA,
    Hashes,
    hash_words,
    iter_slices,
    normalize_text,
    concat_ranges,
    texts_to_bytes,
)
from casesift.sources.storage import empty_table, ensure_checkpoint_dir

# Alignment scores for a word match, a substitution, and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, -1, -1

# A copy must reach half of the item's self-alignment score. The score of 20 consecutive matches
# qualifies regardless of item length; less than that of 8 qualifies only if the whole item matches.
MIN_SIMILARITY = 0.5
SURE_WORDS, FEW_WORDS = 20, 8

# Long items are aligned in segments with 50% overlap. A passage covers the seeds in one stride of
# words, padded on both sides to fit the longest alignment that can reach the score threshold.
SEGMENT_WORDS, STRIDE_WORDS = 128, 256

# Approximate number of words per block of items. A block's index takes about 100 MB.
BLOCK_WORDS = 2_000_000

# Hash table sizes for the word counts and for the prefilter that rejects most word pairs.
COUNT_SLOTS, FILTER_SLOTS = 1 << 20, 1 << 24

# Positions whose seeds occur in more than this many segments are pruned first.
MANY_HOLDERS = 8

# A task joins and sorts about this many seed hits at a time.
STEP_HITS = 2_000_000

# Scripts written without spaces between words. Each character is tokenized as a word.
UNSPACED = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}])"
)


class SeedIndex(NamedTuple):
    """A block of segments and an inverted index of their rare seeds, sorted by ``seeds``.

    For each segment, ``needed`` is the minimum alignment score, ``reach`` is the maximum alignment
    span in document words, and ``quota`` is the minimum sum of ``gains`` from its postings.
    """

    words: np.ndarray
    offsets: np.ndarray
    needed: np.ndarray
    reach: np.ndarray
    quota: np.ndarray
    seeds: np.ndarray
    holders: np.ndarray
    gains: np.ndarray


def split_words(texts: pa.Array) -> Hashes:
    """Tokenize into hashed lowercase alphanumeric runs, or characters for unspaced scripts."""
    normalized = normalize_text(texts)
    data, offsets = texts_to_bytes(normalized)
    has_wide_chars = np.diff(np.searchsorted(np.flatnonzero(data >= 0xE0), offsets)) > 0
    spaced = pc.replace_substring_regex(
        normalized.filter(has_wide_chars), UNSPACED, r" \1 "
    )
    return hash_words(pc.replace_with_mask(normalized, has_wide_chars, spaced))


def pair_seeds(words: np.ndarray, distance: int) -> np.ndarray:
    """Hash each word with the word ``distance`` positions ahead, ignoring text boundaries."""
    words = words.view(np.uint64)
    return (words * GOLDEN_GAMMA + np.roll(words, -distance)).view(np.int64)


def build_item_segments(items: DataFrame) -> DataFrame:
    """Split items into distinct segments, each with its ``item_id`` and hashed ``words``."""

    @arrow_udf("array<long>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in map(split_words, iter_slices(batches)):
            yield pa.ListArray.from_arrays(words.offsets, words.values)

    length, step = size("words"), SEGMENT_WORDS // 2
    starts = sequence(lit(1), greatest(length - step, lit(1)), lit(step))
    return (
        items.select("item_id", tokenize("text").alias("words"))
        .withColumn("start", explode(when(length > 0, starts)))
        .select("item_id", F.slice("words", col("start"), SEGMENT_WORDS).alias("words"))
        .distinct()
    )


def count_words(docs: DataFrame) -> np.ndarray:
    """Count word occurrences in the corpus by hash bucket."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in iter_slices(batches):
            buckets = split_words(batch["text"]).values & COUNT_SLOTS - 1
            yield np.bincount(buckets, minlength=COUNT_SLOTS)

    return sum_arrays(docs.select("text"), count_batches, (COUNT_SLOTS,), np.int64)


def index_segments(
    segments: Hashes, word_counts: np.ndarray, min_similarity: float
) -> SeedIndex:
    """Build a seed index, pruning the positions with the most common seeds in each segment."""
    lengths, rows = segments.lengths, segments.rows
    min_scores = np.minimum(
        np.ceil(min_similarity * MATCH * lengths), MATCH * SURE_WORDS
    )
    min_scores = np.int32(
        np.maximum(min_scores, MATCH * np.minimum(lengths, FEW_WORDS))
    )
    n_remaining = segments.offsets[1:][rows] - np.arange(len(rows))
    counts = word_counts[segments.values & COUNT_SLOTS - 1] + 1.0

    # A single-word item uses that word as its seed, at distance 0.
    has_seed = {0: lengths[rows] == 1, 1: n_remaining > 1, 2: n_remaining > 2}
    positions = np.concatenate([np.flatnonzero(mask) for mask in has_seed.values()])
    distances = np.repeat(list(has_seed), [mask.sum() for mask in has_seed.values()])
    seeds = np.concatenate(
        [pair_seeds(segments.values, d)[mask] for d, mask in has_seed.items()]
    )
    _, seed_ids, seed_counts = np.unique(seeds, return_inverse=True, return_counts=True)
    seed_costs = (
        counts[positions] * counts[positions + distances] * seed_counts[seed_ids]
    )
    is_shared = (
        np.bincount(positions, seed_counts[seed_ids] > MANY_HOLDERS, len(rows)) > 0
    )
    prune_order = np.lexsort(
        (-np.bincount(positions, seed_costs, len(rows)), ~is_shared, rows)
    )
    ranks = np.argsort(prune_order) - segments.offsets[rows]

    # Maximum number of positions that can be pruned while the required gain stays positive. A third
    # is reserved for shared seeds, since a higher required gain filters out most spurious hits.
    max_pruned = ((min_scores - MATCH - 1) // MATCH)[rows]
    is_pruned = (
        ranks < np.where(is_shared, max_pruned, max_pruned * 2 // 3)
    ) & has_seed[1]
    min_gains = (
        min_scores
        - MATCH
        - MATCH * np.bincount(rows[is_pruned], minlength=len(lengths))
    )

    # Deduplicate postings by (seed, segment), keeping the highest gain.
    is_indexed = ~is_pruned[positions]
    seeds = seeds[is_indexed]
    segment_ids = np.int32(rows[positions[is_indexed]])
    gains = np.where(distances[is_indexed] == 1, MATCH, MATCH + GAP).astype(np.int8)
    order = np.lexsort((-gains, segment_ids, seeds))
    is_new_key = (np.diff(seeds[order]) != 0) | (np.diff(segment_ids[order]) != 0)
    order = order[np.append(True, is_new_key)]
    max_spans = lengths + (MATCH * lengths - min_scores) // -GAP
    return SeedIndex(
        *segments,
        min_scores,
        max_spans,
        min_gains,
        seeds[order],
        segment_ids[order],
        gains[order],
    )


def find_seed_hits(
    words: Hashes, index: SeedIndex, prefilter: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the position, word distance and postings range of each seed found in the index."""
    distances = (0, 1, 2) if (np.diff(index.offsets) == 1).any() else (1, 2)
    candidates = []
    for distance in distances:
        seeds = pair_seeds(words.values, distance)
        positions = np.flatnonzero(prefilter[seeds & FILTER_SLOTS - 1])
        lo, hi = (
            np.searchsorted(index.seeds, seeds[positions], s) for s in ("left", "right")
        )
        candidates.append(
            np.stack([positions, np.full(len(positions), distance), lo, hi])
        )
    hits = np.hstack(candidates)
    return tuple(hits[:, hits[2] < hits[3]])


def find_candidate_passages(
    words: Hashes, index: SeedIndex, prefilter: np.ndarray
) -> np.ndarray:
    """Return (segment, text, start word, end word) for passages that could reach the threshold."""
    hit_positions, distances, lo, hi = find_seed_hits(words, index, prefilter)
    n_chunks = math.ceil((hi - lo).sum() / STEP_HITS)
    passages = [np.zeros((4, 0), np.int64)]
    bounds = np.linspace(0, len(words.values), n_chunks + 1).astype(np.int64)
    for start, end in zip(bounds, bounds[1:]):
        in_chunk = (hit_positions >= start) & (hit_positions < end + index.reach.max())
        postings = concat_ranges(lo[in_chunk], hi[in_chunk])
        n_postings = (hi - lo)[in_chunk]
        is_adjacent = distances[in_chunk].repeat(n_postings) == 1
        gains = np.where(is_adjacent, index.gains[postings], MATCH + GAP)
        keys = np.int64(index.holders[postings]) << 32 | hit_positions[in_chunk].repeat(
            n_postings
        )
        order = np.argsort(keys)
        keys = keys[order]
        prefix_sums = np.append(0, np.cumsum(gains[order]))

        # Any hit may start an alignment, so sum the gains within the maximum span from each hit.
        segments, positions = keys >> 32, keys & 2**32 - 1
        rows = np.searchsorted(words.offsets, positions, "right") - 1
        window_sizes = np.minimum(
            index.reach[segments], words.offsets[rows + 1] - positions
        )
        window_gains = (
            prefix_sums[np.searchsorted(keys, keys + window_sizes)] - prefix_sums[:-1]
        )
        is_candidate = (window_gains >= index.quota[segments]) & (positions < end)
        segments = segments[is_candidate]
        rows = rows[is_candidate]
        strides = (
            (positions[is_candidate] - words.offsets[rows])
            // STRIDE_WORDS
            * STRIDE_WORDS
        )
        starts = np.maximum(strides - index.reach[segments], 0)
        stops = np.minimum(
            strides + STRIDE_WORDS + index.reach[segments], words.lengths[rows]
        )
        passages.append(np.unique(np.stack([segments, rows, starts, stops]), axis=1))
    return np.hstack(passages)


def smith_waterman(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Return each pair's best local alignment score, with its start and end in the passage.

    Vectorized across pairs, processing one item word at a time. Within a row, gaps of any length
    are handled with a running maximum. Each cell packs its score in the high bits and its start
    position in the low bits, so no traceback is needed. Ties are broken by the latest start.
    """
    height = max(map(len, items))
    width = max(map(len, passages))
    # The two padding values never match, so they can only lower a score.
    item_words = np.full((len(items), height), 0)
    passage_words = np.full((len(items), width), -1)
    for i, (item, passage) in enumerate(zip(items, passages)):
        item_words[i, : len(item)], passage_words[i, : len(passage)] = item, passage

    scale = np.int32(width + 1)
    initial_row = np.arange(scale, dtype=np.int32)
    gap_penalties = initial_row * GAP * scale
    row = np.tile(initial_row, (len(items), 1))
    best = row.copy()
    for word in item_words.T:
        match_scores = np.where(
            passage_words == word[:, None], MATCH * scale, MISMATCH * scale
        )
        diagonal = row[:, :-1] + match_scores
        row = np.maximum(row + GAP * scale, initial_row)
        np.maximum(row[:, 1:], diagonal, out=row[:, 1:])
        row = np.maximum.accumulate(row - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, row, out=best)
    return np.stack([*np.divmod(best.max(axis=1), scale), best.argmax(axis=1)]).astype(
        np.int32
    )


def alignment_schema(docs: DataFrame, id_type: str) -> str:
    id_fields = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {id_type}"
    )
    return f"{id_fields}, score int, similarity double, first_word long, end_word long"


def align_block(
    docs: DataFrame, index: SeedIndex, item_ids: pa.Array, id_type: str
) -> DataFrame:
    """Align candidate passages with a block's segments, keeping those that reach the threshold."""
    broadcast_index = docs.sparkSession.sparkContext.broadcast((tuple(index), item_ids))

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = SeedIndex(*broadcast_index.value[0])
        item_ids = broadcast_index.value[1]
        lengths = np.diff(index.offsets)
        prefilter = np.zeros(FILTER_SLOTS, bool)
        prefilter[index.seeds & FILTER_SLOTS - 1] = True
        for batch in iter_slices(batches):
            words = split_words(batch["text"])
            passages = find_candidate_passages(words, index, prefilter)
            passages = passages[:, np.argsort(lengths[passages[0]], kind="stable")]
            for offset in range(0, passages.shape[1], 64):
                segments, rows, starts, stops = passages[:, offset : offset + 64]
                spans = zip(words.offsets[rows] + starts, words.offsets[rows] + stops)
                scores, match_starts, match_ends = smith_waterman(
                    [
                        index.words[index.offsets[s] : index.offsets[s + 1]]
                        for s in segments
                    ],
                    [words.values[start:stop] for start, stop in spans],
                )
                columns = {
                    "doc_id": batch["doc_id"].take(rows),
                    "item_id": item_ids.take(segments),
                    "score": scores,
                    "similarity": scores / (MATCH * lengths[segments]),
                    "first_word": starts + match_starts,
                    "end_word": starts + match_ends,
                }
                yield pa.record_batch(columns).filter(scores >= index.needed[segments])

    schema = alignment_schema(docs, id_type)
    alignments = (
        docs.select("doc_id", "text").mapInArrow(align_batches, schema).checkpoint()
    )
    broadcast_index.destroy()
    return alignments


def find_contamination(
    docs: DataFrame, items: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) where the document contains a copy of the item.

    Each row describes the best alignment: its ``score``, its ``similarity`` (the fraction of the
    score of an exact match to the item, or to the segment for long items), and its zero-based word
    range in the document, from ``first_word`` to ``end_word`` (exclusive). Ties are broken by the
    last position. Words are runs of letters and digits; case, punctuation and whitespace are
    ignored. In Chinese, Japanese, Thai and similar scripts, each character is a word.

    Both inputs need a ``text`` column; extra columns are ignored. Null and empty texts never match.
    Items of up to ``FEW_WORDS`` words must match in full. Long texts are not truncated.
    Rows with the same id, including null, are aggregated together.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"a similarity lies above 0 and at most at 1, not at {min_similarity}"
        )
    ensure_checkpoint_dir(docs.sparkSession)
    segments = build_item_segments(items).checkpoint()
    n_blocks = math.ceil(
        (segments.agg(F.sum(size("words"))).first()[0] or 0) / BLOCK_WORDS
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    word_counts = count_words(docs)
    alignments = [empty_table(docs.sparkSession, alignment_schema(docs, id_type))]

    for block_id in range(n_blocks):
        in_block = pmod(xxhash64("item_id", "words"), lit(n_blocks)) == block_id
        if len(block := segments.where(in_block).toArrow()):
            offsets = np.append(
                0, np.cumsum(pc.list_value_length(block["words"]).to_numpy())
            )
            words = Hashes(pc.list_flatten(block["words"]).to_numpy(), offsets)
            index = index_segments(words, word_counts, min_similarity)
            alignments.append(
                align_block(docs, index, block["item_id"].combine_chunks(), id_type)
            )
    return (
        reduce(lambda acc, df: acc.unionByName(df), alignments)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max(struct("score", "similarity", "first_word", "end_word")).alias(
                "alignment"
            )
        )
        .select("doc_id", "item_id", "alignment.*")
    )


def contaminated_documents(
    spark: SparkSession, data_dir: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """List documents that contain a benchmark item, with the item id, score and match position."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_contamination(docs, items, min_similarity)
