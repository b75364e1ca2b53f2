"""Approximate statistics with error bounds, for corpora where exact results are too expensive."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from casesift.operators.features import (
    DICTIONARY_SIZE,
    explode_words,
    parse_corpus,
    rank_words,
)
from casesift.operators.kernels import split_words
from casesift.operators.scoring import score_texts
from casesift.sources.models import load_model
from casesift.sources.storage import new_scratch_path

# Lossy counting undercounts a word by at most one occurrence per this many tokens.
TOKENS_PER_MISS = 1_000_000

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14

# A count-min row overestimates by more than 1/100,000 of all tokens with probability below 0.096,
# so the minimum of two rows does so for under 1% of words on any corpus, and far fewer on real text.
SKETCH_ROWS = 2
SKETCH_WIDTH = 2**20
BLOCK_CELLS = 1_024

MARGIN_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
PERCENTILE_ACCURACY = 10_000


def approx_dictionary(
    spark: SparkSession,
    data_dir: str,
    dictionary_size: int = DICTIONARY_SIZE,
    tokens_per_miss: int = TOKENS_PER_MISS,
) -> DataFrame:
    """Find the most frequent words without materializing or shuffling the whole vocabulary.

    Each task runs lossy counting (Manku and Motwani, 2002) over its partition, pruning the long
    tail of rare words before the shuffle. A task undercounts a word by at most one occurrence per
    ``tokens_per_miss`` tokens, so the same bound holds for the sum over all tasks.
    """

    def count_frequent_words(batches):
        # "missed" is an upper bound on a word's occurrences before it was added to the table.
        tracked = pa.schema(
            {"word": pa.string(), "n": pa.int64(), "missed": pa.int64()}
        )
        tracked = tracked.empty_table()
        n_tokens = 0
        for batch in batches:
            words, _ = split_words(batch["text"])
            word_counts = words.value_counts()
            max_errors = np.full(len(word_counts), n_tokens // tokens_per_miss)
            batch_counts = pa.table(
                [*word_counts.flatten(), max_errors], schema=tracked.schema
            )
            n_tokens += len(words)

            merged = (
                pa.concat_tables([tracked, batch_counts])
                .group_by("word", use_threads=False)
                .aggregate([("n", "sum"), ("missed", "min")])
                .rename_columns({"n_sum": "n", "missed_min": "missed"})
            )
            upper_bounds = merged["n"].to_numpy() + merged["missed"].to_numpy()
            keep_mask = upper_bounds > n_tokens // tokens_per_miss
            # Keep enough words to fill the dictionary, even if they are below the threshold.
            keep_mask[np.argsort(upper_bounds, kind="stable")[-dictionary_size:]] = True
            tracked = merged.filter(keep_mask)

        yield from tracked.select(["word", "n"]).to_batches()
        yield pa.record_batch({"word": pa.nulls(1, pa.string()), "n": [n_tokens]})

    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    estimates = (
        documents.select("text")
        .mapInArrow(count_frequent_words, "word string, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("occurrences"))
    )
    # The row with a null word holds the total token count, so it always ranks first.
    return (
        rank_words(estimates, dictionary_size + 1)
        .select(
            (col("pos") - 1).alias("pos"),
            "word",
            col("occurrences").alias("estimate"),
            F.max("occurrences").over(Window.partitionBy()).alias("total_tokens"),
        )
        .where(col("word").isNotNull())
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word and document counts per source and for the whole corpus.

    Only HyperLogLog sketches are shuffled. The overall row merges the per-source sketches, so a
    word found in several sources is counted once.
    """
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    # Add the document ID once per line. Hash it first because the sketch ignores empty strings.
    id_hash = when(col("word").isNull(), xxhash64("doc_id"))
    sketches = (
        explode_words(documents, mark_lines=True)
        .groupBy("source_name")
        .agg(
            count("word").alias("n_tokens"),
            hll_sketch_agg("word", HLL_PRECISION).alias("words"),
            hll_sketch_agg(id_hash, HLL_PRECISION).alias("docs"),
        )
    )
    overall = sketches.agg(
        zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
        hll_union_agg("words").alias("words"),
        hll_union_agg("docs").alias("docs"),
    )
    return (
        sketches.withColumn("scope", lit("source"))
        .unionByName(overall.withColumn("scope", lit("all")), allowMissingColumns=True)
        .select(
            "scope",
            "source_name",
            "n_tokens",
            hll_sketch_estimate("words").alias("distinct_words"),
            hll_sketch_estimate("docs").alias("distinct_docs"),
        )
    )


def approx_requested_word_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    width: int = SKETCH_WIDTH,
) -> DataFrame:
    """Estimate the frequency of each requested word using a count-min sketch of the corpus.

    The sketch (Cormode and Muthukrishnan, 2005) is stored as a table of at most ``SKETCH_ROWS``
    times ``width`` cells, regardless of corpus size. Each token increments one cell per row, and a
    word's estimate is the minimum of its cells, so it never underestimates. Each task builds a
    partial sketch and emits it as packed blocks, so the corpus words are never shuffled.
    """
    output_dir = output_dir or new_scratch_path(spark, "word-sketch")
    n_blocks = math.ceil(SKETCH_ROWS * width / BLOCK_CELLS)

    def hash_to_cells(words: pa.Array) -> np.ndarray:
        """Return each word's cell index in every sketch row, using SipHash keyed by row number."""
        word_array = words.to_numpy(zero_copy_only=False)
        hashes = [
            pd.util.hash_array(word_array, hash_key=f"{row:016d}", categorize=False)
            for row in range(SKETCH_ROWS)
        ]
        return np.int64(np.column_stack(hashes) % width) + width * np.arange(
            SKETCH_ROWS
        )

    def build_partial_sketch(batches):
        counts = np.zeros(n_blocks * BLOCK_CELLS, np.int64)
        for batch in batches:
            words, word_counts = split_words(batch["text"])[0].value_counts().flatten()
            np.add.at(
                counts,
                hash_to_cells(words).ravel(),
                np.repeat(word_counts, SKETCH_ROWS),
            )
        blocks = pa.ListArray.from_arrays(np.arange(n_blocks + 1) * BLOCK_CELLS, counts)
        block_batch = pa.record_batch({"block": np.arange(n_blocks), "counts": blocks})
        yield block_batch.filter(counts.reshape(n_blocks, -1).any(axis=1))

    @arrow_udf("array<bigint>")
    def hash_to_cells_udf(words: pa.Array) -> pa.Array:
        offsets = np.arange(len(words) + 1) * SKETCH_ROWS
        return pa.ListArray.from_arrays(offsets, hash_to_cells(words).ravel())

    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    (
        documents.select("text")
        .mapInArrow(build_partial_sketch, "block bigint, counts array<bigint>")
        # Explode blocks after the shuffle; shuffling one row per cell would be far more expensive.
        .repartition("block")
        .select("block", posexplode("counts").alias("place", "n"))
        .where(col("n") > 0)
        .groupBy("block", "place")
        .agg(F.sum("n").alias("occurrences"))
        .select(
            (col("block") * BLOCK_CELLS + col("place")).alias("cell"), "occurrences"
        )
        .write.parquet(output_dir)
    )

    sketch = spark.read.schema("cell bigint, occurrences bigint").parquet(output_dir)
    requests = spark.read.parquet(f"{data_dir}/word_requests.parquet")
    return (
        requests.where(col("word").isNotNull())
        .groupBy("word")
        .agg(count_distinct("request_id").alias("n_requests"))
        .withColumn("cell", explode(hash_to_cells_udf("word")))
        .join(sketch, "cell", "left")
        .groupBy("word", "n_requests")
        .agg(F.min(zeroifnull("occurrences")).alias("estimate"))
    )


def approx_margin_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = MARGIN_PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the live model's margins per class to assess class overlap.

    Each value is an observed margin with a relative rank error of at most 1/10,000.
    """
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    fractions = [pct / 100 for pct in percentiles]
    return (
        score_texts(documents, model)
        .groupBy("label")
        .agg(
            count("*").alias("n_docs"),
            percentile_approx("margin", fractions, PERCENTILE_ACCURACY).alias("margin"),
        )
        .withColumn("pct", lit(list(percentiles)))
        .select("label", "n_docs", inline(arrays_zip("pct", "margin")))
        .select("label", "pct", "n_docs", "margin")
    )
