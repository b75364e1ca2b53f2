"""Incrementally update the training features so that they always match a full rebuild.

A new batch changes the dictionary, and newly added words must be backfilled for existing documents.
The table therefore stores each document's *bag of words* (all its distinct words) as well as its
features. Bags are bucketed by ``doc_id``. Each batch appends its bags, and features are recomputed
per bucket, without rereading raw text or shuffling stored data.

Each version is a directory under ``<table>/versions`` with the datasets below. It is committed only
after all of them are written, so readers always see features consistent with the dictionary:

``bags``, ``counts``
    The batch's delta, by document and by word; in a ``full`` version, a complete snapshot.
``messages``
    The message IDs ingested in the batch.
``dictionary``, ``features``
    The full state, in the format ``build_feature_table`` writes and ``train_from_features`` reads.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    lit,
    size,
    trunc,
    when,
)

from casesift.functions.text import utc_day
from casesift.operators.features import (
    DICTIONARY_SIZE,
    DOCUMENT,
    explode_words,
    parse_corpus,
    rank_words,
    split_by_length,
)
from casesift.operators.kernels import distinct_pairs, split_words
from casesift.operators.lookups import deduplicate_messages, filter_unseen_deliveries
from casesift.plans.corpus import read_corpus
from casesift.sources.buckets import read_bucketed, write_bucketed
from casesift.sources.storage import (
    MAX_VERSIONS_PER_READ,
    get_snapshot_paths,
    ensure_checkpoint_dir,
    latest_version,
    list_versions,
    new_version_path,
    new_scratch_path,
)

# Short documents have one row per line, with the distinct ``words`` joined by spaces. Long documents
# have one row per ``word`` to bound row size. Where ``word`` is null, ``occurrences`` holds a line
# count.
BAGS_SCHEMA = "doc_id string, label int, word string, occurrences bigint, words string"
COUNTS_SCHEMA = "word string, occurrences bigint"

# Maximum length of a short document within one version, in characters.
SHORT_DOCUMENT = 200_000


def build_word_bags(texts: DataFrame) -> DataFrame:
    """Build bags of words from ``text`` and ``n_lines`` rows (raw lines or existing bags)."""

    def deduplicate_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows = split_words(batch["text"])
            words = words.dictionary_encode()
            rows, word_ids = distinct_pairs(rows, words.indices.to_numpy())
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            word_lists = pa.ListArray.from_arrays(
                offsets, words.dictionary.take(word_ids)
            )
            yield batch.drop_columns("text").append_column(
                "words", pc.binary_join(word_lists, " ")
            )

    lines = texts.select(*DOCUMENT, col("n_lines").alias("occurrences"), "text")
    short_docs, long_docs, _ = split_by_length(lines, SHORT_DOCUMENT)
    schema = "doc_id string, label int, occurrences bigint, words string"
    return (
        explode_words(long_docs, mark_lines=True)
        .groupBy(*DOCUMENT, "word")
        .agg(F.sum(line_count()).alias("occurrences"))
        .unionByName(
            short_docs.mapInArrow(deduplicate_words, schema), allowMissingColumns=True
        )
    )


def line_count() -> Column:
    """Return the number of source lines that a bag row represents."""
    return when(col("word").isNull(), col("occurrences"))


def bags_to_texts(bags: DataFrame) -> DataFrame:
    """Convert stored bags to the input schema of ``build_word_bags``."""
    text = coalesce("words", "word", lit(""))
    return bags.select(*DOCUMENT, line_count().alias("n_lines"), text.alias("text"))


def bags_to_features(bags: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``n_lines`` and ``indices`` for each document that contains a dictionary word."""
    entries = dictionary.select("word", "pos").toArrow()
    vocabulary = entries["word"].combine_chunks()
    positions = entries["pos"].to_numpy()

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        words, rows = split_words(texts)
        word_ids = (
            pc.index_in(words, vocabulary.cast(words.type)).fill_null(-1).to_numpy()
        )
        rows, indices = distinct_pairs(
            rows[word_ids >= 0], positions[word_ids[word_ids >= 0]]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(rows, np.arange(len(texts) + 1)), indices
        )

    # For long documents, collect only dictionary words to bound the size of the aggregated text.
    text = concat_ws(" ", collect_list("words"), collect_set("word")).alias("text")
    return (
        bags.join(broadcast(dictionary.select("word", "pos")), "word", "left")
        .where(col("word").isNull() | col("pos").isNotNull())
        .groupBy(*DOCUMENT)
        .agg(F.sum(line_count()).alias("n_lines"), text)
        # Mark the UDF as nondeterministic so Spark does not evaluate it again for the filter.
        .select(
            *DOCUMENT, "n_lines", encode.asNondeterministic()("text").alias("indices")
        )
        .where(size("indices") > 0)
    )


def add_batch(
    texts: DataFrame,
    message_ids: DataFrame,
    table_path: str,
    dictionary_size: int,
    n_buckets: int,
) -> None:
    """Write a batch as the next table version.

    ``dictionary_size`` and ``n_buckets`` apply only to a new table; later versions reuse the stored
    values.
    """
    spark = texts.sparkSession
    versions_dir = f"{table_path}/versions"
    total_occurrences = F.sum("occurrences").alias("occurrences")
    previous_dirs = get_snapshot_paths(spark, versions_dir)
    latest = latest_version(spark, versions_dir)
    if latest:
        dictionary_size, n_buckets = spark.read.parquet(f"{latest.path}/part-*").first()
    is_full = not 0 < len(previous_dirs) < MAX_VERSIONS_PER_READ
    version_number = latest.number + 1 if latest else 0
    version_dir = new_version_path(
        versions_dir, version_number, "full" if is_full else "changes"
    )

    def read_bags(directories: Sequence[str]) -> AbstractContextManager[DataFrame]:
        paths = [f"{path}/bags" for path in directories]
        return read_bucketed(spark, paths, BAGS_SCHEMA, "doc_id", n_buckets)

    def read_counts(directories: Sequence[str]) -> DataFrame:
        return spark.read.schema(COUNTS_SCHEMA).parquet(
            *[f"{path}/counts" for path in directories]
        )

    lines = texts.select(*DOCUMENT, lit(1).cast("long").alias("n_lines"), "text")
    new_counts = explode_words(texts.select("text")).withColumn(
        "occurrences", lit(1).cast("long")
    )
    if is_full and previous_dirs:
        # Compact the bags every few batches to limit read amplification.
        with read_bags(previous_dirs) as previous_bags:
            compacted = build_word_bags(bags_to_texts(previous_bags).unionByName(lines))
            write_bucketed(compacted, f"{version_dir}/bags", "doc_id", n_buckets)
        new_counts = new_counts.unionByName(read_counts(previous_dirs))
    else:
        write_bucketed(
            build_word_bags(lines), f"{version_dir}/bags", "doc_id", n_buckets
        )
    snapshot_dirs = [version_dir] if is_full else [version_dir, *previous_dirs]

    new_counts.groupBy("word").agg(total_occurrences).write.parquet(
        f"{version_dir}/counts"
    )
    counts = read_counts(snapshot_dirs)
    dictionary = rank_words(
        counts.groupBy("word").agg(total_occurrences), dictionary_size
    )
    dictionary.write.parquet(f"{version_dir}/dictionary")
    with read_bags(snapshot_dirs) as all_bags:
        features = bags_to_features(
            all_bags, spark.read.parquet(f"{version_dir}/dictionary")
        )
        features.write.parquet(f"{version_dir}/features")
    message_ids.write.parquet(f"{version_dir}/messages")

    # This write puts the success marker in the version directory, committing all datasets at once.
    settings = lit(dictionary_size).alias("dictionary_size"), lit(n_buckets).alias(
        "n_buckets"
    )
    spark.range(1, numPartitions=1).select(*settings).write.mode("append").parquet(
        version_dir
    )


def update_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dictionary_size: int = DICTIONARY_SIZE,
    n_buckets: int = 0,
) -> DataFrame:
    """Initialize the feature table from the training corpus, then ingest the feed by received week.

    Messages are deduplicated and appended to the document with the same ``doc_id``. A rerun on the
    same directory processes only messages that are not in any committed version.
    ``n_buckets`` defaults to the number of shuffle partitions.
    """
    table_path = output_dir or new_scratch_path(spark, "feature-table")
    ensure_checkpoint_dir(spark)
    versions_dir = f"{table_path}/versions"
    n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not latest_version(spark, versions_dir):
        empty_message_ids = spark.range(0, numPartitions=1).toDF("message_id")
        corpus = read_corpus(spark, data_dir, "train")
        add_batch(corpus, empty_message_ids, table_path, dictionary_size, n_buckets)

    seen_paths = [
        f"{version.path}/messages" for version in list_versions(spark, versions_dir)
    ]
    feed = filter_unseen_deliveries(
        spark.read.parquet(f"{data_dir}/feed_lines.parquet"), seen_paths
    )
    week = trunc(utc_day(col("received_at")), "week").alias("week")
    new_messages = feed.select("message_id", "line_text", week)
    message_ids = new_messages.select("week", "message_id").distinct().checkpoint()
    texts = (
        parse_corpus(deduplicate_messages(new_messages)).drop("message_id").checkpoint()
    )
    for (week_start,) in sorted(message_ids.select("week").distinct().collect()):
        batch = (
            df.where(col("week") == week_start).drop("week")
            for df in (texts, message_ids)
        )
        add_batch(*batch, table_path, dictionary_size, n_buckets)

    return spark.read.parquet(
        f"{latest_version(spark, versions_dir).path}/features"
    ).select(
        *DOCUMENT,
        "n_lines",
        size("indices").alias("n_features"),
        array_join(col("indices").cast("array<string>"), ",").alias("indices"),
    )
