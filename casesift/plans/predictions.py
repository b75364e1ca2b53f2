"""Batch scoring, incremental prediction upserts and drift monitoring for the live model."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    avg,
    col,
    count_if,
    lit,
    posexplode,
    row_number,
    try_divide,
    zeroifnull,
)

from casesift.functions.logistic import (
    MARGIN_DECIMALS,
    THRESHOLD,
    bin_proportions,
    confusion_counts,
    classification_metrics,
    population_stability_index,
)
from casesift.functions.text import utc_day
from casesift.operators.features import parse_corpus, build_presence_features
from casesift.operators.lookups import filter_unseen_deliveries
from casesift.operators.ordering import with_running_totals
from casesift.operators.scoring import score_texts
from casesift.plans.corpus import read_corpus
from casesift.sources.models import load_model
from casesift.sources.storage import (
    ensure_checkpoint_dir,
    latest_version,
    list_versions,
    new_version_path,
    read_upserted,
    fail_if_exists,
    new_scratch_path,
    upsert,
    write_with_metrics,
)

# The latest version of a document is chosen by publication time, with message ID as the tiebreaker.
# Both are null for corpus rows, so any message supersedes them.
RECENCY = ("published_at", "message_id")


def score_corpus(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = THRESHOLD,
    model_path: str | None = None,
    corpus: str = "test",
    case_prefix: str | None = None,
    evaluation_dir: str | None = None,
) -> DataFrame:
    """Classify every corpus document that contains a model word, and write the predictions.

    ``data_dir`` may be an output directory of ``ingest_corpus``. ``model_path`` is a saved model or
    a registry, and defaults to the live model in ``data_dir``. If set, ``evaluation_dir`` receives
    the same metrics as ``evaluate_predictions`` writes, collected while writing the predictions.
    """
    output_dir = output_dir or new_scratch_path(spark, "predictions")
    fail_if_exists(spark, *filter(None, [evaluation_dir]))
    model = load_model(spark, model_path or f"{data_dir}/live_model.parquet")
    documents = read_corpus(spark, data_dir, corpus, case_prefix)
    predictions = score_texts(documents, model, threshold=threshold)
    if evaluation_dir:
        counts = write_with_metrics(
            predictions, output_dir, *confusion_counts(col("prediction"))
        )
        columns = [
            lit(count).cast("long").alias(name) for name, count in counts.items()
        ]
        evaluation = spark.range(1, numPartitions=1).select(*columns)
        evaluation.withColumns(classification_metrics()).write.parquet(evaluation_dir)
    else:
        predictions.write.parquet(output_dir)
    return spark.read.schema(predictions.schema).parquet(output_dir)


def upsert_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert predictions for new and revised documents, keeping the latest per document.

    The table is initialized from the test corpus, and the feed is merged by received day.
    A revision replaces the whole text, so one without a model word clears the prediction. Merges
    are idempotent, so an interrupted job is safe to rerun. A completed run records its message IDs
    in ``<output_dir>/merged``, and later runs skip those messages.
    """
    table_path = output_dir or new_scratch_path(spark, "current-predictions")
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    keys = ["doc_id", "message_id", "published_at"]
    columns = [*keys, "margin", "probability", "prediction"]

    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    initial_predictions = (
        score_texts(documents, model, keep_empty=True)
        .withColumn("message_id", lit(None).cast("long"))
        .withColumn("published_at", lit(None).cast("timestamp"))
        .select(*columns)
    )
    if not latest_version(spark, table_path):
        upsert(initial_predictions, table_path, 0, "doc_id", RECENCY)

    # Score new messages once and stage them partitioned by day, so each merge reads one partition.
    staging_dir = new_scratch_path(spark, "scored-arrivals")
    merged_paths = [
        version.path for version in list_versions(spark, f"{table_path}/merged")
    ]
    unseen = filter_unseen_deliveries(
        spark.read.parquet(f"{data_dir}/feed_lines.parquet"), merged_paths
    )
    messages = parse_corpus(unseen).withColumn("day", utc_day(col("received_at")))
    scored = score_texts(messages, model, [*keys, "day"], keep_empty=True).select(
        *columns, "day"
    )
    scored.hint("rebalance", "day").write.partitionBy("day").parquet(staging_dir)
    staged = spark.read.schema(scored.schema).parquet(staging_dir)

    days = sorted(staged.select("day").distinct().collect())
    for version_number, (day,) in enumerate(
        days, start=latest_version(spark, table_path).number + 1
    ):
        upsert(
            staged.where(col("day") == day).drop("day"),
            table_path,
            version_number,
            "doc_id",
            RECENCY,
        )
    if days:
        message_ids = unseen.select("message_id").distinct()
        message_ids.write.parquet(
            new_version_path(f"{table_path}/merged", len(merged_paths), "batch")
        )
    return read_upserted(spark, table_path)


def borderline_messages(
    spark: SparkSession, data_dir: str, per_day: int = 10
) -> DataFrame:
    """Select each day's messages closest to the decision threshold for manual review."""
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    messages = parse_corpus(
        spark.read.parquet(f"{data_dir}/feed_lines.parquet")
    ).withColumn("received_day", utc_day(col("received_at")))
    margin_at_threshold = math.log(THRESHOLD / (1 - THRESHOLD))
    distance = F.round(F.abs(col("margin") - margin_at_threshold), MARGIN_DECIMALS)
    # Spark also applies the row_number limit before the shuffle, so skewed days are no bottleneck.
    rank_window = Window.partitionBy("received_day").orderBy(distance, "message_id")
    return (
        score_texts(messages, model, ["message_id", "doc_id", "received_day"])
        .withColumn("day_rank", row_number().over(rank_window))
        .where(col("day_rank") <= per_day)
        .select(
            "received_day",
            "day_rank",
            "message_id",
            "doc_id",
            "probability",
            "prediction",
        )
    )


def score_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score drift (PSI) for each publication day against the test corpus baseline."""
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    (baseline,) = (
        score_texts(documents, model).agg(bin_proportions(col("probability"))).first()
    )

    messages = (
        parse_corpus(spark.read.parquet(f"{data_dir}/feed_lines.parquet"))
        .where(col("published_at").isNotNull())
        .withColumn("published_day", utc_day(col("published_at")))
    )
    return (
        score_texts(messages, model, ["message_id", "published_day"])
        .groupBy("published_day")
        .agg(
            F.count("*").alias("n_messages"),
            avg("prediction").alias("flagged_share"),
            bin_proportions(col("probability")).alias("shares"),
        )
        .withColumn("drift", population_stability_index(col("shares"), baseline))
        .drop("shares")
    )


def score_drift_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the shift in mean margin between the test corpus and the feed to individual words.

    The mean margin is the sum of each word's weight times the fraction of texts that contain it, so
    ``margin_shift`` sums over all words to exactly the shift in mean margin.
    """
    ensure_checkpoint_dir(spark)
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    messages = parse_corpus(spark.read.parquet(f"{data_dir}/feed_lines.parquet"))
    test_features = build_presence_features(documents, model).select(
        lit(False).alias("in_feed"), "indices"
    )
    feed_features = build_presence_features(messages, model, ["message_id"]).select(
        lit(True).alias("in_feed"), "indices"
    )

    # Each text has exactly one exploded row at array position 0, so counting those counts texts.
    in_feed = col("in_feed")
    is_first = col("place") == 0
    doc_frequencies = (
        test_features.unionByName(feed_features)
        .select("in_feed", posexplode("indices").alias("place", "pos"))
        .groupBy("pos")
        .agg(
            count_if(~in_feed).alias("documents"),
            count_if(in_feed).alias("messages"),
            count_if(~in_feed & is_first).alias("first_in_documents"),
            count_if(in_feed & is_first).alias("first_in_messages"),
        )
        .checkpoint()
    )
    n_docs, n_messages = doc_frequencies.agg(
        zeroifnull(F.sum("first_in_documents")), zeroifnull(F.sum("first_in_messages"))
    ).first()
    return (
        doc_frequencies.join(model, "pos")
        .select(
            "word",
            "weight",
            try_divide("documents", lit(n_docs)).alias("test_share"),
            try_divide("messages", lit(n_messages)).alias("feed_share"),
        )
        .withColumn(
            "margin_shift", col("weight") * (col("feed_share") - col("test_share"))
        )
    )


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the revisions at which a document's predicted class changes.

    A heavily edited document can dominate the feed, which would skew a per-document window.
    Revisions are instead numbered across partitions and matched to their predecessors with a
    self-join on document ID and revision number, an evenly distributed join key.
    """
    ensure_checkpoint_dir(spark)
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    messages = parse_corpus(spark.read.parquet(f"{data_dir}/feed_lines.parquet"))
    scores = score_texts(messages, model, ["message_id", "doc_id", "published_at"])

    revisions = (
        with_running_totals(
            scores.drop("n_features", "probability"),
            group_by=["doc_id"],
            order_by=[asc_nulls_first("published_at"), asc("message_id")],
            amounts={"revision_no": lit(1)},
        )
        .where(col("revision_no_total") > 1)
        .checkpoint()
    )
    previous = revisions.select(
        "doc_id",
        (col("revision_no") + 1).alias("revision_no"),
        col("message_id").alias("previous_message_id"),
        col("margin").alias("previous_margin"),
        col("prediction").alias("previous_prediction"),
    )
    return (
        revisions.join(previous, ["doc_id", "revision_no"])
        .where(col("prediction") != col("previous_prediction"))
        .select(
            "message_id",
            "doc_id",
            "revision_no",
            "previous_message_id",
            "previous_margin",
            "margin",
            "prediction",
        )
    )
