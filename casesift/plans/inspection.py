"""Model interpretability reports: top-weighted words, error analysis and feature attribution."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from casesift.functions.logistic import (
    MARGIN_DECIMALS,
    confusion_counts,
    f1_score,
    predict,
)
from casesift.operators.features import (
    MAX_BROADCAST_WORDS,
    encode_words,
    parse_corpus,
    build_presence_features,
)
from casesift.operators.ordering import with_running_totals
from casesift.operators.scoring import score_features
from casesift.sources.models import load_model
from casesift.sources.reports import TOP_WORDS, top_words_by_weight

PRUNED_SIZES = (10, 100, 1_000, 5_000, 20_000)


def top_terms(spark: SparkSession, data_dir: str, count: int = TOP_WORDS) -> DataFrame:
    """Return the highest-weighted words with their training document frequency per class."""
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    top_words = top_words_by_weight(model, count).select(
        "top_rank", "word", "pos", "weight"
    )

    word_doc_pairs = (
        encode_words(documents, broadcast(top_words))
        .select(*top_words.columns, "doc_id", "label")
        .distinct()
    )
    # Add a row with a null document for each word so that unmatched words stay in the result.
    return (
        word_doc_pairs.unionByName(top_words, allowMissingColumns=True)
        .groupBy(*top_words.columns)
        .agg(
            count_if(col("label") == 1).alias("positive_docs"),
            count_if(col("label") == 0).alias("negative_docs"),
        )
    )


def misclassified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all false positives and false negatives, each ranked by descending confidence."""
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    features = (
        encode_words(documents, model, keep_unknown=True)
        .groupBy("doc_id", "label")
        .agg(
            F.min("line_id").alias("first_line_id"),
            sort_array(collect_set("pos")).alias("indices"),
        )
    )

    is_false_positive = col("label") == 0
    rounded_margin = F.round("margin", MARGIN_DECIMALS)
    errors = (
        score_features(features, model)
        .where(col("prediction") != col("label"))
        .withColumn("error_kind", when(is_false_positive, "fp").otherwise("fn"))
        .withColumn(
            "confidence",
            when(is_false_positive, rounded_margin).otherwise(-rounded_margin),
        )
    )
    ranked = with_running_totals(
        errors,
        ["error_kind"],
        [desc("confidence"), asc("doc_id")],
        {"error_rank": lit(1)},
    )
    return ranked.select(
        "doc_id",
        "error_kind",
        "error_rank",
        "margin",
        "probability",
        "n_features",
        "first_line_id",
    )


def explain_flagged_documents(
    spark: SparkSession, data_dir: str, count: int = TOP_WORDS
) -> DataFrame:
    """Return each flagged test document's top words and their share of its positive weight sum."""
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))

    # A document has at most one row per model word, and is already in one partition.
    rank_window = Window.partitionBy("doc_id", "label").orderBy(
        desc("weight"), asc("word")
    )
    document_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = col("weight")
    return (
        build_presence_features(documents, model)
        .select("doc_id", "label", explode("indices").alias("pos"))
        .join(model, "pos")
        .select(
            "doc_id",
            row_number().over(rank_window).alias("word_rank"),
            "word",
            "weight",
            F.sum(weight).over(document_window).alias("margin"),
            F.sum(when(weight > 0, weight)).over(document_window).alias("push"),
        )
        .where(
            (predict(col("margin")) == 1) & (weight > 0) & (col("word_rank") <= count)
        )
        .withColumn("push_share", weight / col("push"))
        .drop("push")
    )


def decisive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a leave-one-out feature ablation, counting the predictions that flip without each word.

    The model is linear, so removing a word subtracts its weight from the margin. A single pass
    therefore evaluates every word on every document that contains it.
    """
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))

    is_correct = predict(col("margin")) == col("label")
    is_correct_without_word = predict(col("margin") - col("weight")) == col("label")
    return (
        build_presence_features(documents, model)
        .select("doc_id", "label", explode("indices").alias("pos"))
        .join(model, "pos")
        .withColumn(
            "margin", F.sum("weight").over(Window.partitionBy("doc_id", "label"))
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("n_docs"),
            count_if(is_correct & ~is_correct_without_word).alias("n_broken"),
            count_if(~is_correct & is_correct_without_word).alias("n_mended"),
        )
        .where(col("n_broken") + col("n_mended") > 0)
    )


def model_weight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare word weights between the live and trial models.

    The join key is ``word``, as the models' feature indices are unrelated. A word missing from a
    model has a null weight, treated as 0. ``impact`` is the weight delta times the test document
    frequency, so a small change to a common word can outrank a large change to a rare word.
    """
    live = load_model(spark, f"{data_dir}/live_model.parquet").select(
        "word", col("weight").alias("live_weight")
    )
    trial = load_model(spark, f"{data_dir}/trial_model.parquet").select(
        "word", col("weight").alias("trial_weight")
    )
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    weight_delta = zeroifnull("trial_weight") - zeroifnull("live_weight")
    return (
        encode_words(documents, live, keep_unknown=True)
        .join(trial, "word", "left")
        .where(col("live_weight").isNotNull() | col("trial_weight").isNotNull())
        .groupBy("word", "live_weight", "trial_weight")
        .agg(count_distinct("doc_id").alias("n_docs"))
        .withColumn("impact", weight_delta * col("n_docs"))
    )


def pruned_model_evaluation(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = PRUNED_SIZES
) -> DataFrame:
    """Evaluate the model pruned to its top N words by absolute weight, for each N in ``sizes``."""
    if max(sizes) > MAX_BROADCAST_WORDS:
        raise ValueError(f"a pruned model holds at most {MAX_BROADCAST_WORDS} words")
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))

    by_magnitude = [F.abs("weight").desc(), asc("pos")]
    top_features = (
        model.orderBy(*by_magnitude)
        .limit(max(sizes))
        .select("pos", row_number().over(Window.orderBy(*by_magnitude)).alias("place"))
    )
    pruned_margins = [
        struct(
            lit(size).alias("kept_words"),
            F.sum(when(col("place") <= size, col("weight")).otherwise(0.0)).alias(
                "margin"
            ),
        )
        for size in sizes
    ]
    prediction = predict(col("margin"))
    counts_by_size = (
        build_presence_features(documents, model)
        .select("doc_id", "label", explode("indices").alias("pos"))
        .join(model, "pos")
        .join(broadcast(top_features), "pos", "left")
        .groupBy("doc_id", "label")
        .agg(
            F.sum("weight").alias("whole_margin"),
            array(*pruned_margins).alias("pruned"),
        )
        .select("label", "whole_margin", inline("pruned"))
        .groupBy("kept_words")
        .agg(
            *confusion_counts(prediction),
            count_if(prediction != predict(col("whole_margin"))).alias("n_changed"),
        )
    )
    return (
        spark.range(1, numPartitions=1)
        .select(explode(lit(list(sizes))).alias("kept_words"))
        .join(broadcast(counts_by_size), "kept_words", "left")
        .fillna(0)
        .select(
            "kept_words", "tp", "fp", "fn", "tn", f1_score().alias("f1"), "n_changed"
        )
    )
