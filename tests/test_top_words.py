"""Tests comparing the threshold-based dictionary's output and shuffle size with a full count."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, translate, when, xxhash64

from casesift.operators.features import make_dictionary
from casesift.operators.top_words import (
    dictionary_by_thresholds,
    count_words_by_partition,
)
from tests.tables import WORDS
from tests.test_shuffles import measure_shuffle_bytes


def make_partitioned_words(spark, partitions):
    """Create a text DataFrame with one partition per list of words."""
    texts_col = lit([" ".join(words) for words in partitions])
    ids_df = spark.range(len(partitions), numPartitions=len(partitions))
    return ids_df.select(texts_col[col("id").cast("int")].alias("text"))


@pytest.mark.parametrize("size", [1, 7, 40, 500])
def test_matches_full_count_on_skewed_partitions_with_ties(spark, size):
    rng = random.Random(size)
    partition_sizes = [0, 3, 50, 60, 400, 90, 90]
    texts_df = make_partitioned_words(
        spark, [rng.choices(rng.sample(WORDS, 45), k=n) for n in partition_sizes]
    )
    expected = sorted(make_dictionary(texts_df, size).collect())
    assert sorted(dictionary_by_thresholds(texts_df, size).collect()) == expected


def test_finds_global_top_word_not_ranked_first_in_any_partition(spark):
    texts_df = make_partitioned_words(
        spark,
        [[local_top_word] * 5 + ["zzz"] * 2 + ["yyy"] for local_top_word in WORDS[:5]],
    )
    assert dictionary_by_thresholds(texts_df, 2).orderBy("pos").collect() == [
        ("zzz", 10, 0),
        (min(WORDS[:5]), 5, 1),
    ]


def test_rare_words_are_not_shuffled(spark):
    # Approximate the Zipf distribution of natural language: word n has frequency ~ 1/n.
    uniform_sample = pmod(xxhash64("id"), lit(2**30)) / 2**30
    word = translate(
        floor(F.pow(1e7, uniform_sample)).cast("string"), "0123456789", "abcdefghij"
    )
    texts_df = spark.range(600_000, numPartitions=4).select(word.alias("text"))
    full_count_bytes = measure_shuffle_bytes(
        spark, lambda: make_dictionary(texts_df, 500)
    )
    assert (
        measure_shuffle_bytes(spark, lambda: dictionary_by_thresholds(texts_df, 500))
        < full_count_bytes / 8
    )
    assert (
        dictionary_by_thresholds(texts_df, 500)
        .exceptAll(make_dictionary(texts_df, 500))
        .isEmpty()
    )


def test_large_vocabulary_is_counted_in_bounded_blocks(spark):
    word_id = when(col("id") % 10 == 0, col("id") % 70).otherwise(col("id"))
    word = translate(word_id.cast("string"), "0123456789", "abcdefghij")
    texts_df = spark.range(800_000, numPartitions=1).select(word.alias("text"))
    assert count_words_by_partition(texts_df).agg(F.max("place")).first()[0] < 600_000
    expected = sorted(make_dictionary(texts_df, 20).collect())
    assert sorted(dictionary_by_thresholds(texts_df, 20).collect()) == expected
