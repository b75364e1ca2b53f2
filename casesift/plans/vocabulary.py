"""Count words, build and maintain the dictionary, and encode documents with it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    log,
    sort_array,
    struct,
    transform,
    trunc,
    try_divide,
    when,
)

from casesift.functions.text import utc_day
from casesift.operators.features import (
    DICTIONARY_SIZE,
    encode_words,
    explode_words,
    make_dictionary,
    parse_corpus,
    build_presence_features,
    rank_words,
)
from casesift.operators.lookups import deduplicate_messages, filter_unseen_deliveries
from casesift.operators.top_words import dictionary_by_thresholds
from casesift.plans.corpus import read_corpus
from casesift.sources.models import load_model
from casesift.sources.storage import (
    MAX_VERSIONS_PER_READ,
    get_snapshot_paths,
    ensure_checkpoint_dir,
    latest_version,
    list_versions,
    new_version_path,
    new_scratch_path,
)

COUNTS_SCHEMA = "word string, occurrences bigint"
COVERAGE_SIZES = (100, 1_000, 5_000, 10_000, 20_000, 50_000, 100_000)


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occurrence count and document frequency of each word in the training corpus."""
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    return (
        explode_words(documents)
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            count_distinct("doc_id").alias("n_documents"),
        )
    )


def build_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dictionary_size: int = DICTIONARY_SIZE,
) -> DataFrame:
    """Write the most frequent training words with their counts and positions."""
    output_dir = output_dir or new_scratch_path(spark, "dictionary")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    dictionary = make_dictionary(documents, dictionary_size)
    dictionary.write.parquet(output_dir)
    return spark.read.schema(dictionary.schema).parquet(output_dir)


def build_dictionary_by_thresholds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dictionary_size: int = DICTIONARY_SIZE,
) -> DataFrame:
    """Write the same dictionary as ``build_dictionary``, without shuffling the rare words.

    This adds a few stages, and is worthwhile when each corpus partition has many times more
    distinct words than the dictionary.
    """
    output_dir = output_dir or new_scratch_path(spark, "dictionary")
    dictionary = dictionary_by_thresholds(
        read_corpus(spark, data_dir, "train"), dictionary_size
    )
    dictionary.write.parquet(output_dir)
    return spark.read.schema(dictionary.schema).parquet(output_dir)


def lookup_requested_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each requested word's dictionary position by exact match, defaulting to -1."""
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    requests = spark.read.parquet(f"{data_dir}/word_requests.parquet")
    return (
        requests.where(col("word").isNotNull())
        .select("request_id", "word")
        .distinct()
        .join(broadcast(make_dictionary(documents)), "word", "left")
        .select("request_id", "word", coalesce("pos", lit(-1)).alias("pos"))
    )


def filter_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the dictionary to the requested words, preserving their positions."""
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    requests = spark.read.parquet(f"{data_dir}/word_requests.parquet")
    # Use an inner join: a semi join could only broadcast the requests, which are unbounded.
    return (
        requests.select("word")
        .join(broadcast(make_dictionary(documents)), "word")
        .distinct()
    )


def encode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each test line as sorted positions in the training dictionary, keeping duplicates."""
    train = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    test = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    return (
        encode_words(test, broadcast(make_dictionary(train)))
        .groupBy("line_id", "doc_id")
        .agg(sort_array(collect_list("pos")).alias("positions"))
        .select(
            "line_id",
            "doc_id",
            F.size("positions").alias("n_known"),
            array_join(col("positions").cast("array<string>"), ",").alias("positions"),
        )
    )


def document_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one bag-of-words row per training document.

    A position that occurs n times is encoded once, as ``pos:n``. This bounds the row size by the
    dictionary size; listing every occurrence would be unbounded for heavily edited documents.
    """
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    entries = transform("bag", lambda entry: concat_ws(":", entry["pos"], entry["n"]))
    return (
        encode_words(documents, broadcast(make_dictionary(documents)))
        .groupBy("doc_id", "pos")
        .agg(F.count("*").alias("n"))
        .groupBy("doc_id")
        .agg(
            F.sum("n").alias("n_known"),
            sort_array(collect_list(struct("pos", "n"))).alias("bag"),
        )
        .withColumn("bag", array_join(entries, " "))
    )


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raw and normalized term frequencies of dictionary words per training document."""
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    counts = (
        encode_words(documents, broadcast(make_dictionary(documents)))
        .groupBy("doc_id", "pos")
        .agg(F.count("*").alias("n"))
    )
    # After aggregation, a document has at most one row per dictionary word, so its window is small.
    return counts.withColumn(
        "tf", col("n") / F.sum("n").over(Window.partitionBy("doc_id"))
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dictionary_size: int = DICTIONARY_SIZE,
    corpus: str = "train",
    case_prefix: str | None = None,
) -> DataFrame:
    """Write labeled word-presence ``features`` and the ``dictionary`` they refer to.

    ``data_dir`` may be an output directory of ``ingest_corpus``. The output is consumed by
    ``train_from_features``.
    """
    output_dir = output_dir or new_scratch_path(spark, "features")
    documents = read_corpus(spark, data_dir, corpus, case_prefix)

    make_dictionary(documents, dictionary_size).write.parquet(
        f"{output_dir}/dictionary"
    )
    dictionary = spark.read.parquet(f"{output_dir}/dictionary")
    build_presence_features(documents, broadcast(dictionary)).write.parquet(
        f"{output_dir}/features"
    )

    return spark.read.parquet(f"{output_dir}/features").select(
        "doc_id",
        "label",
        F.size("indices").alias("n_features"),
        array_join(col("indices").cast("array<string>"), ",").alias("indices"),
    )


def refresh_dictionary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update word counts from the feed in weekly batches, and compare the old and new dictionaries.

    ``<output_dir>/counts`` tracks all words, including out-of-vocabulary ones, so a word can enter
    the dictionary without a rescan of the corpus. Each batch writes a delta version, or
    periodically a full snapshot. ``<output_dir>/messages`` records the message ids processed by
    each batch, so a later run picks up all unprocessed messages regardless of their timestamps.
    ``<output_dir>/dictionary`` gets a new version and retains the original corpus dictionary.
    """
    output_dir = output_dir or new_scratch_path(spark, "dictionary-refresh")
    ensure_checkpoint_dir(spark)
    count_table = f"{output_dir}/counts"
    message_table = f"{output_dir}/messages"
    dictionary_table = f"{output_dir}/dictionary"
    total_count = F.sum("occurrences").alias("occurrences")

    if not latest_version(spark, count_table):
        documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
        counts = (
            explode_words(documents)
            .groupBy("word")
            .agg(F.count("*").alias("occurrences"))
        )
        counts.write.parquet(new_version_path(count_table))
    current_version = latest_version(spark, count_table).number

    # A batch's ids are written first, and are only valid once its counts have been committed.
    id_paths = [
        v.path
        for v in list_versions(spark, message_table)
        if v.number <= current_version
    ]
    feed = spark.read.parquet(f"{data_dir}/feed_lines.parquet")
    new_messages = filter_unseen_deliveries(feed, id_paths).select(
        "message_id",
        "line_text",
        trunc(utc_day(col("received_at")), "week").alias("week"),
    )
    weekly_ids = new_messages.select("week", "message_id").distinct().checkpoint()
    weekly_counts = (
        explode_words(parse_corpus(deduplicate_messages(new_messages)))
        .groupBy("week", "word")
        .agg(F.count("*").alias("occurrences"))
        .checkpoint()
    )
    for (week,) in sorted(weekly_ids.select("week").distinct().collect()):
        current_version += 1
        message_ids = weekly_ids.where(col("week") == week).drop("week")
        message_ids.write.parquet(
            new_version_path(message_table, current_version, "batch")
        )
        counts = weekly_counts.where(col("week") == week).drop("week")
        tag = "changes"
        if (
            len(paths := get_snapshot_paths(spark, count_table))
            >= MAX_VERSIONS_PER_READ
        ):
            stored_counts = spark.read.schema(COUNTS_SCHEMA).parquet(*paths)
            counts = stored_counts.unionByName(counts).groupBy("word").agg(total_count)
            tag = "full"
        counts.write.parquet(new_version_path(count_table, current_version, tag))

    snapshots = {}
    dictionary_paths = {
        v.number: v.path for v in list_versions(spark, dictionary_table)
    }
    for side, version in (("old", 0), ("new", current_version)):
        paths = get_snapshot_paths(spark, count_table, before=version + 1)
        counts = (
            spark.read.schema(COUNTS_SCHEMA)
            .parquet(*paths)
            .groupBy("word")
            .agg(total_count)
        )
        if version not in dictionary_paths:
            dictionary_paths[version] = new_version_path(dictionary_table, version)
            rank_words(counts).write.parquet(dictionary_paths[version])
        dictionary = spark.read.schema("word string, pos int").parquet(
            dictionary_paths[version]
        )
        snapshots[side] = counts.join(broadcast(dictionary), "word", "left").select(
            "word",
            col("occurrences").alias(f"{side}_count"),
            col("pos").alias(f"{side}_pos"),
        )

    # Counts never decrease, so the new snapshot contains every word in the old one.
    return (
        snapshots["new"]
        .join(snapshots["old"], "word", "left")
        .where(col("old_pos").isNotNull() | col("new_pos").isNotNull())
        .fillna({"old_count": 0, "old_pos": -1, "new_pos": -1})
        .select("word", "old_count", "new_count", "old_pos", "new_pos")
    )


def document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dictionary coverage per test document, and flag documents with no known tokens."""
    train = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    test = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    unknown_word = when(col("pos").isNull(), col("word"))
    return (
        encode_words(test, broadcast(make_dictionary(train)), keep_unknown=True)
        .groupBy("doc_id", "label")
        .agg(
            F.count("word").alias("n_tokens"),
            F.count("pos").alias("known_tokens"),
            count_distinct(unknown_word).alias("unknown_words"),
        )
        .withColumn("coverage", try_divide("known_tokens", "n_tokens"))
        .withColumn("dropped", col("known_tokens") == 0)
    )


def dictionary_coverage_curve(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = COVERAGE_SIZES
) -> DataFrame:
    """Compute token coverage for several dictionary sizes, to help choose one before training.

    Each dictionary is a prefix of the next larger one, so all sizes share one ranking and one pass
    over each corpus. ``tied_out`` counts the words excluded only by the alphabetical tie-break.
    """
    ensure_checkpoint_dir(spark)
    train = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    test = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    counts = (
        explode_words(train)
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
        .checkpoint()
    )
    ranked_words = rank_words(counts, max(sizes)).checkpoint()
    exploded_sizes = explode(lit(list(sizes))).alias("dict_size")

    dictionary_stats = (
        ranked_words.select("occurrences", "pos", exploded_sizes)
        .where(col("pos") < col("dict_size"))
        .groupBy("dict_size")
        .agg(
            F.count("*").cast("int").alias("n_words"),
            F.min("occurrences").alias("min_count"),
            F.sum("occurrences").alias("kept_tokens"),
        )
    )
    n_frequent_words = count_if(col("occurrences") >= col("min_count"))
    train_stats = (
        counts.select("occurrences", exploded_sizes)
        .join(broadcast(dictionary_stats), "dict_size")
        .groupBy("dict_size", "n_words", "min_count", "kept_tokens")
        .agg(
            (n_frequent_words - col("n_words")).alias("tied_out"),
            (col("kept_tokens") / F.sum("occurrences")).alias("train_coverage"),
        )
    )

    known_by_size = [
        struct(
            lit(size).alias("dict_size"), count_if(col("pos") < size).alias("n_known")
        )
        for size in sizes
    ]
    test_stats = (
        encode_words(test, broadcast(ranked_words), keep_unknown=True)
        .groupBy("doc_id")
        .agg(
            F.count("word").alias("n_tokens"),
            array(*known_by_size).alias("known_by_size"),
        )
        .select("n_tokens", inline("known_by_size"))
        .groupBy("dict_size")
        .agg(
            try_divide(F.sum("n_known"), F.sum("n_tokens")).alias("test_coverage"),
            count_if(col("n_known") == 0).alias("test_docs_lost"),
        )
    )

    return (
        spark.range(1, numPartitions=1)
        .select(exploded_sizes)
        .join(broadcast(train_stats.drop("kept_tokens")), "dict_size", "left")
        .join(broadcast(test_stats), "dict_size", "left")
        .fillna(0, ["n_words", "tied_out", "test_docs_lost"])
    )


def frequent_unknown_words(
    spark: SparkSession, data_dir: str, count: int = 1_000
) -> DataFrame:
    """Find the most frequent feed words that are out of vocabulary for the live model."""
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    feed = deduplicate_messages(spark.read.parquet(f"{data_dir}/feed_lines.parquet"))
    unknown_word_counts = (
        encode_words(parse_corpus(feed), model, keep_unknown=True)
        .where(col("word").isNotNull() & col("pos").isNull())
        .groupBy("word")
        .agg(
            F.count("*").alias("occurrences"),
            count_distinct("doc_id").alias("n_documents"),
            F.min("received_at").alias("first_received"),
        )
    )
    return rank_words(unknown_word_counts, count).select(
        "word",
        (col("pos") + 1).alias("word_rank"),
        "occurrences",
        "n_documents",
        "first_received",
    )


def word_class_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dictionary word's chi-square statistic and log odds ratio against the label.

    No trained model is needed. Both metrics use the word's 2x2 contingency table: ``a`` positive
    and ``b`` negative documents contain it, while ``c`` positive and ``d`` negative ones do not.
    """
    ensure_checkpoint_dir(spark)
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    dictionary = broadcast(make_dictionary(documents).checkpoint())

    # Append a sentinel position to every document to get the class totals in the same pass.
    sentinel_pos = -1
    doc_counts = (
        build_presence_features(documents, dictionary)
        .select("label", explode(array_append("indices", sentinel_pos)).alias("pos"))
        .groupBy("pos")
        .agg(
            count_if(col("label") == 1).alias("positive_docs"),
            count_if(col("label") == 0).alias("negative_docs"),
        )
    )

    global_window = Window.partitionBy()
    a = col("positive_docs").cast("double")
    b = col("negative_docs").cast("double")
    c = col("n_positive") - a
    d = col("n_negative") - b
    chi_square = try_divide(
        (a + b + c + d) * (a * d - b * c) ** 2, (a + b) * (c + d) * (a + c) * (b + d)
    )
    log_odds_ratio = log((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)))
    return (
        doc_counts.withColumn("n_positive", F.max("positive_docs").over(global_window))
        .withColumn("n_negative", F.max("negative_docs").over(global_window))
        .join(dictionary, "pos")
        .select(
            "pos",
            "word",
            "positive_docs",
            "negative_docs",
            chi_square.alias("chi_square"),
            log_odds_ratio.alias("log_odds_ratio"),
        )
    )
