"""Streaming jobs that monitor ingestion health, vocabulary and live model performance.

None of these jobs uses a watermark, so late data is never dropped. Every batch adds a table
version that can be read while the stream runs. The hourly and sliding-window tables grow without
bound, so each batch upserts only the rows it changed.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, window

from casesift.functions.logistic import COUNTS, confusion_counts, f1_score, predict
from casesift.functions.text import line_status, utc_day
from casesift.operators.features import (
    DICTIONARY_SIZE,
    explode_words,
    parse_corpus,
    rank_words,
)
from casesift.sources.models import load_model
from casesift.sources.storage import (
    latest_version,
    new_version_path,
    read_upserted,
    new_scratch_path,
    upsert,
)
from casesift.streaming.feed import (
    FEED_FILES,
    FEED_OPTIONS,
    FEED_SCHEMA,
    AVAILABLE_NOW_TRIGGER,
    deduplicate_stream,
    encode_and_deduplicate_stream,
)

LATE_AFTER = timedelta(hours=1)

HEALTH_SCHEMA = (
    "hour_start timestamp, n_deliveries bigint, n_messages bigint, n_parsed bigint, "
    "n_malformed bigint, n_skipped bigint, n_late bigint, n_undated bigint"
)
DICTIONARY_SCHEMA = "word string, occurrences bigint, pos int"
CONFUSION_SCHEMA = (
    "published_day date, tp bigint, fp bigint, fn bigint, tn bigint, f1 double"
)
UNKNOWN_RATE_SCHEMA = (
    "window_start timestamp, n_messages bigint, n_tokens bigint, n_unknown bigint, "
    "unknown_share double"
)


def stream_ingest_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain hourly counts of deliveries and unique, malformed and late messages in ``hours``."""
    output_dir = output_dir or new_scratch_path(spark, "ingest-health")
    table = f"{output_dir}/hours"

    def upsert_batch(hourly_counts: DataFrame, batch_id: int) -> None:
        upsert(hourly_counts, table, batch_id, "hour_start", ["n_deliveries"])

    reader = spark.readStream.schema(FEED_SCHEMA).options(**FEED_OPTIONS)
    deliveries = reader.parquet(f"{data_dir}/{FEED_FILES}").select(
        "message_id",
        "received_at",
        "published_at",
        line_status(col("line_text")).alias("status"),
    )
    # The union has one timestamp-only row per delivery and one full row per unique message.
    is_message = col("message_id").isNotNull()
    (
        deduplicate_stream(deliveries)
        .unionByName(deliveries.select("received_at"), allowMissingColumns=True)
        .groupBy(window("received_at", "1 hour").start.alias("hour_start"))
        .agg(
            count_if(~is_message).alias("n_deliveries"),
            count_if(is_message).alias("n_messages"),
            count_if(col("status") == "parsed").alias("n_parsed"),
            count_if(col("status") == "malformed").alias("n_malformed"),
            count_if(col("status") == "skipped").alias("n_skipped"),
            count_if(col("received_at") > col("published_at") + LATE_AFTER).alias(
                "n_late"
            ),
            count_if(is_message & col("published_at").isNull()).alias("n_undated"),
        )
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )

    return read_upserted(spark, table, HEALTH_SCHEMA)


def stream_dictionary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    dictionary_size: int = DICTIONARY_SIZE,
) -> DataFrame:
    """Maintain running word counts and write the most frequent words to ``dictionary``.

    Counts only increase, so a word can enter the dictionary only in a batch that contains it. Each
    batch therefore ranks just the previous dictionary and the words whose counts changed, and the
    cost per batch does not grow with the vocabulary.
    """
    output_dir = output_dir or new_scratch_path(spark, "running-dictionary")
    table = f"{output_dir}/dictionary"

    def update_dictionary(counts: DataFrame, batch_id: int) -> None:
        if previous := latest_version(spark, table, before=batch_id):
            previous_df = (
                spark.read.schema(DICTIONARY_SCHEMA).parquet(previous.path).drop("pos")
            )
            counts = counts.unionByName(previous_df)
        candidates = counts.groupBy("word").agg(
            F.max("occurrences").alias("occurrences")
        )
        rank_words(candidates, dictionary_size).write.parquet(
            new_version_path(table, batch_id)
        )

    reader = spark.readStream.schema(FEED_SCHEMA).options(**FEED_OPTIONS)
    deliveries = reader.parquet(f"{data_dir}/{FEED_FILES}")
    messages = parse_corpus(
        deduplicate_stream(deliveries.select("message_id", "line_text"))
    )
    (
        explode_words(messages)
        .groupBy("word")
        .agg(count("*").alias("occurrences"))
        .writeStream.outputMode("update")
        .foreachBatch(update_dictionary)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )

    if latest := latest_version(spark, table):
        return spark.read.schema(DICTIONARY_SCHEMA).parquet(latest.path)
    return spark.createDataFrame([], DICTIONARY_SCHEMA)


def stream_daily_confusion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Maintain the live model's confusion matrix and F1 per publication day in ``days``.

    Each batch is scored independently and its counts are added to the previous table version's.
    """
    output_dir = output_dir or new_scratch_path(spark, "daily-confusion")
    table = f"{output_dir}/days"
    model = load_model(spark, f"{data_dir}/live_model.parquet")

    def update_confusion_counts(messages: DataFrame, batch_id: int) -> None:
        counts = messages.groupBy("published_day").agg(
            *confusion_counts(predict(col("margin")))
        )
        if previous := latest_version(spark, table, before=batch_id):
            previous_df = spark.read.schema(CONFUSION_SCHEMA).parquet(previous.path)
            counts = counts.unionByName(previous_df.drop("f1"))
        (
            counts.groupBy("published_day")
            .agg(*[F.sum(name).alias(name) for name in COUNTS])
            .withColumn("f1", f1_score())
            .write.parquet(new_version_path(table, batch_id))
        )

    reader = spark.readStream.schema(FEED_SCHEMA).options(**FEED_OPTIONS)
    deliveries = (
        reader.parquet(f"{data_dir}/{FEED_FILES}")
        .where(col("published_at").isNotNull())
        .select(
            "message_id",
            utc_day(col("published_at")).alias("published_day"),
            "line_text",
        )
    )
    (
        encode_and_deduplicate_stream(
            parse_corpus(deliveries).drop("doc_id"), model, ["margin"]
        )
        .where(col("margin").isNotNull())
        .writeStream.foreachBatch(update_confusion_counts)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )

    if latest := latest_version(spark, table):
        return spark.read.schema(CONFUSION_SCHEMA).parquet(latest.path)
    return spark.createDataFrame([], CONFUSION_SCHEMA)


def stream_unknown_word_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Track the live model's out-of-vocabulary rate on the feed in ``windows``.

    Uses 24-hour windows on publication time, sliding every six hours. Tokens are counted map-side,
    so only the two counts per message are replicated across overlapping windows.
    """
    output_dir = output_dir or new_scratch_path(spark, "unknown-word-rate")
    table = f"{output_dir}/windows"
    model = load_model(spark, f"{data_dir}/live_model.parquet")

    def upsert_batch(window_metrics: DataFrame, batch_id: int) -> None:
        upsert(window_metrics, table, batch_id, "window_start", ["n_messages"])

    reader = spark.readStream.schema(FEED_SCHEMA).options(**FEED_OPTIONS)
    deliveries = (
        reader.parquet(f"{data_dir}/{FEED_FILES}")
        .where(col("published_at").isNotNull())
        .select("message_id", "published_at", "line_text")
    )
    texts = parse_corpus(deliveries).drop("doc_id", "label")
    (
        encode_and_deduplicate_stream(texts, model, ["n_tokens", "n_known"])
        .groupBy(
            window("published_at", "24 hours", "6 hours").start.alias("window_start")
        )
        .agg(
            count("*").alias("n_messages"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(col("n_tokens") - col("n_known")).alias("n_unknown"),
        )
        .withColumn("unknown_share", try_divide("n_unknown", "n_tokens"))
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )

    return read_upserted(spark, table, UNKNOWN_RATE_SCHEMA)
