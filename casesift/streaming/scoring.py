"""Streaming scoring jobs: per message, per merged document, and with hot-swappable models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    lit,
    posexplode_outer,
    sort_array,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from casesift.functions.logistic import predict, sigmoid
from casesift.functions.text import extract_document_fields, line_status
from casesift.operators.features import parse_corpus
from casesift.operators.scoring import score_features, score_texts
from casesift.sources.models import (
    load_model,
    get_active_model_name,
    list_registered_models,
)
from casesift.sources.storage import (
    latest_version,
    list_versions,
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

SCORES = "margin double, probability double, prediction int"
MESSAGE_SCORES_SCHEMA = (
    f"message_id bigint, doc_id string, published_at timestamp, {SCORES}"
)
DOCUMENT_SCORES_SCHEMA = f"doc_id string, n_messages bigint, n_features int, {SCORES}"
MODEL_SCORES_SCHEMA = f"message_id bigint, doc_id string, model string, {SCORES}"


def stream_classify_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Classify each incoming message and append it exactly once to one of two tables.

    Scored messages are written to ``<output_dir>/predictions``, which is returned. Messages that
    are malformed, skipped or have no in-vocabulary words are written to
    ``<output_dir>/quarantine`` with the reason.
    """
    output_dir = output_dir or new_scratch_path(spark, "classified-messages")
    prediction_table = f"{output_dir}/predictions"
    quarantine_table = f"{output_dir}/quarantine"
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    is_parsed = col("status") == "parsed"
    margin = col("margin")

    def classify_batch(messages: DataFrame, batch_id: int) -> None:
        messages.persist()
        (
            messages.where(margin.isNotNull())
            .withColumns(
                {"probability": sigmoid(margin), "prediction": predict(margin)}
            )
            .drop("status")
            .write.parquet(new_version_path(prediction_table, batch_id, "batch"))
        )
        reason = when(is_parsed, "no model word").otherwise(col("status"))
        (
            messages.where(margin.isNull())
            .select("message_id", "doc_id", "published_at", reason.alias("reason"))
            .write.parquet(new_version_path(quarantine_table, batch_id, "batch"))
        )
        messages.unpersist()

    reader = spark.readStream.schema(FEED_SCHEMA).options(**FEED_OPTIONS)
    raw_messages = reader.parquet(f"{data_dir}/{FEED_FILES}")
    fields = extract_document_fields(col("line_text"))
    texts = (
        raw_messages.withColumn("status", line_status(col("line_text")))
        .withColumns(
            {name: when(is_parsed, fields[name]) for name in ("doc_id", "text")}
        )
        .select("message_id", "doc_id", "published_at", "status", "text")
    )
    (
        encode_and_deduplicate_stream(texts, model, ["margin"])
        .writeStream.foreachBatch(classify_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )

    batch_paths = [version.path for version in list_versions(spark, prediction_table)]
    return spark.read.schema(MESSAGE_SCORES_SCHEMA).parquet(*batch_paths)


def stream_document_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Incrementally update each document's score as new messages are merged into it.

    The streaming state is each document's set of feature indices, bounded by the vocabulary size.
    Only documents updated in a micro-batch are rescored and upserted into ``<output_dir>/scores``.
    State and scores are model-specific, so the first run saves a snapshot of the model to
    ``<output_dir>/model``, and restarting with a different model raises ``ValueError``.
    """
    output_dir = output_dir or new_scratch_path(spark, "document-scores")
    table = f"{output_dir}/scores"
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    if snapshot := latest_version(spark, f"{output_dir}/model"):
        saved_model = load_model(spark, snapshot.path)
        if (
            not model.exceptAll(saved_model)
            .union(saved_model.exceptAll(model))
            .isEmpty()
        ):
            raise ValueError(
                f"{output_dir} was begun with another model; choose a new folder"
            )
    else:
        model.write.parquet(new_version_path(f"{output_dir}/model"))

    def upsert_scores(changed_documents: DataFrame, batch_id: int) -> None:
        upsert(
            score_features(changed_documents, model),
            table,
            batch_id,
            "doc_id",
            ["n_messages"],
        )

    reader = spark.readStream.schema(FEED_SCHEMA).options(**FEED_OPTIONS)
    raw_messages = reader.parquet(f"{data_dir}/{FEED_FILES}")
    texts = parse_corpus(raw_messages).select("message_id", "doc_id", "text")
    (
        encode_and_deduplicate_stream(texts, model, ["indices"])
        .select("doc_id", posexplode_outer("indices").alias("place", "pos"))
        .groupBy("doc_id")
        .agg(
            count_if(zeroifnull("place") == 0).alias("n_messages"),
            sort_array(collect_set("pos")).alias("indices"),
        )
        .writeStream.outputMode("update")
        .foreachBatch(upsert_scores)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )

    return read_upserted(spark, table, DOCUMENT_SCORES_SCHEMA).where(
        col("n_features") > 0
    )


def start_registry_scoring(
    spark: SparkSession,
    feed_path: str,
    registry: str,
    output_dir: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Start a streaming query that scores the feed with the registry's active model.

    The registry is checked before every micro-batch, so activating another model hot-swaps both
    the vocabulary and the weights in the running stream. Predictions are appended to
    ``<output_dir>/predictions`` with the name of the model that produced them.
    """
    table = f"{output_dir}/predictions"
    if get_active_model_name(spark, registry) is None:
        raise LookupError(f"no model is in use in {registry}")

    def classify_batch(messages: DataFrame, batch_id: int) -> None:
        # A replayed batch reuses its original model, even if the active model has changed.
        last = latest_version(spark, table)
        name = (
            last.tag
            if last and last.number == batch_id
            else get_active_model_name(spark, registry)
        )
        model = load_model(spark, list_registered_models(spark, registry)[name])
        (
            score_texts(messages, model, ["message_id", "doc_id"])
            .withColumn("model", lit(name))
            .drop("n_features")
            .write.parquet(new_version_path(table, batch_id, name))
        )

    raw_messages = (
        spark.readStream.schema(FEED_SCHEMA).options(**FEED_OPTIONS).parquet(feed_path)
    )
    return (
        parse_corpus(deduplicate_stream(raw_messages.select("message_id", "line_text")))
        .writeStream.foreachBatch(classify_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
