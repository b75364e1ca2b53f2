"""Compute the exact top-k words of a corpus without shuffling the full vocabulary.

Most words occur only once or twice, yet a plain aggregation shuffles their partial counts from
every partition. Instead, each partition caches its counts and emits them in three rounds, following
the threshold algorithm of Cao and Wang (2004):

1. Emit the local top-k words. The k-th largest partial sum is the *threshold*, a lower bound on the
   count of the k-th most frequent word in the corpus.
2. Emit the words that meet the partition's proportional share of the threshold. Words that no
   partition has emitted are below the threshold, and every other word has an upper bound.
3. Emit the remaining counts for candidates whose upper bound meets the updated threshold.

High-cardinality partitions are counted in *blocks*, each treated as a separate partition, so task
memory is independent of both input size and vocabulary size.

No count is emitted twice, and the result matches a full aggregation, including ties.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from casesift.operators.features import DICTIONARY_SIZE, rank_words
from casesift.operators.kernels import split_words
from casesift.operators.lookups import split_by_key
from casesift.sources.storage import ensure_checkpoint_dir

# Approximate number of bytes of text to tokenize at a time.
SLICE_BYTES = 2_000_000

# Partial counts are merged whenever this many rows are buffered, and a block is flushed once it
# has this many distinct words.
BLOCK_WORDS = 250_000
BATCH_ROWS = 10_000


def count_words_by_partition(texts: DataFrame) -> DataFrame:
    """Return word ``occurrences`` and rank (``place``) per block, with the block's ``n_tokens``."""

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(partial_counts).group_by("values", use_threads=False)
        return grouped.aggregate([("counts", "sum")]).rename_columns(
            {"counts_sum": "counts"}
        )

    def rank_block(block: pa.Table) -> list[pa.RecordBatch]:
        counts = block.sort_by([("counts", "descending"), ("values", "ascending")])
        n_tokens = np.full(len(counts), counts["counts"].to_numpy().sum(), np.int64)
        columns = [counts["values"], counts["counts"], np.arange(len(counts)), n_tokens]
        table = pa.table(columns, ["word", "occurrences", "place", "n_tokens"])
        return table.to_batches(BATCH_ROWS)

    def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
        slice_ids = (
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // SLICE_BYTES
        )
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(texts)]
        ):
            yield pa.concat_arrays([texts[start:stop]])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for texts in (
            chunk for batch in batches for chunk in iter_slices(batch["text"])
        ):
            partial_counts.append(
                pa.Table.from_struct_array(pc.value_counts(split_words(texts)[0]))
            )
            if sum(map(len, partial_counts[1:])) >= BLOCK_WORDS:
                partial_counts = [merge_counts(partial_counts)]
            if len(partial_counts[0]) >= BLOCK_WORDS:
                yield from rank_block(partial_counts.pop())
        if partial_counts:
            yield from rank_block(merge_counts(partial_counts))

    schema = "word string, occurrences long, place long, n_tokens long"
    return texts.select("text").mapInArrow(count_partition, schema)


def to_exact_numeric(count: Column) -> Column:
    """Cast a count to decimal so that multiplication neither overflows nor loses precision."""
    return count.cast("decimal(18)")


def dictionary_by_thresholds(
    texts: DataFrame, size: int = DICTIONARY_SIZE
) -> DataFrame:
    """Build the same dictionary as ``make_dictionary``, with less shuffle for large vocabularies.

    Partial counts are cached on the executors that compute them. ``texts`` must be deterministic:
    a recomputed partition must contain the same rows in the same order, as in a file scan.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    occurrences = col("occurrences")
    is_local_top_k = col("place") < size

    def sum_by_word(partial_counts: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum(name).alias(name) for name in partial_counts.columns if name != "word"
        ]
        return partial_counts.groupBy("word").agg(*agg_exprs)

    def compute_threshold(word_counts: DataFrame) -> int:
        n_words, min_count = (
            rank_words(word_counts, size).agg(F.count("*"), F.min(occurrences)).first()
        )
        return min_count if n_words == size else 1

    counts = count_words_by_partition(texts).persist()
    try:
        (n_tokens,) = counts.where(col("place") == 0).agg(F.sum("n_tokens")).first()
        total_tokens = to_exact_numeric(lit(n_tokens or 0))
        # n_tokens is summed too, to track how much of the corpus has not yet reported each word.
        first_round = sum_by_word(
            counts.where(is_local_top_k).drop("place")
        ).checkpoint()
        threshold = to_exact_numeric(lit(compute_threshold(first_round)))

        # Any count not emitted by round 2 is below its partition's share of the threshold.
        meets_local_threshold = to_exact_numeric(
            occurrences
        ) * total_tokens >= threshold * to_exact_numeric(col("n_tokens"))
        second_round = counts.where(meets_local_threshold & ~is_local_top_k).drop(
            "place"
        )
        partial_sums = sum_by_word(first_round.unionByName(second_round)).checkpoint()
        shortfall = to_exact_numeric(compute_threshold(partial_sums) - occurrences)
        unreported_tokens = to_exact_numeric(total_tokens - col("n_tokens"))
        candidates = partial_sums.where(
            shortfall * total_tokens <= threshold * unreported_tokens
        ).drop("n_tokens")

        # False positives from hash collisions are harmless because they stay below the threshold.
        remaining_counts = counts.where(
            ~meets_local_threshold & ~is_local_top_k
        ).select("word", "occurrences")
        _, third_round = split_by_key(remaining_counts, candidates.select("word"))
        return rank_words(
            sum_by_word(candidates.unionByName(third_round)), size
        ).checkpoint()
    finally:
        counts.unpersist()
