"""End-to-end classifier jobs for corpora stored as text files with one document per line.

``report_word_positions``, ``train_classifier`` and ``evaluate_classifier`` are standalone jobs
that exchange data through text reports. ``train_then_evaluate`` runs the whole workflow as one
restartable job and saves the model with its vocabulary and settings, so that
``evaluate_saved_classifier`` can evaluate it on any other corpus. ``ingest_train_score`` runs the
table-based pipeline, from landing files to stored predictions.
"""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    desc,
    explode,
    format_string,
    lit,
    max_by,
    posexplode,
    regexp_extract,
)

from casesift.functions.logistic import (
    COUNTS,
    THRESHOLD,
    confusion_counts,
    f1_percent,
    f1_score,
    classification_metrics,
)
from casesift.functions.text import CASE_PREFIX
from casesift.operators.descent import (
    FULL_RUN_ITERATIONS,
    FULL_RUN_RATE,
    HISTORY_SCHEMA,
    PENALTY,
    RATE_GROWTH,
    RATE_SHRINK,
    SHORT_RUN_ITERATIONS,
    SHORT_RUN_RATE,
    TOLERANCE,
    TrainingRun,
    run_gradient_descent,
    build_training_set,
)
from casesift.operators.features import (
    DICTIONARY_SIZE,
    make_dictionary,
    parse_corpus,
    build_presence_features,
)
from casesift.operators.scoring import score_texts
from casesift.plans.corpus import ingest_corpus
from casesift.plans.evaluation import evaluate_predictions
from casesift.plans.optimum import train_from_features
from casesift.plans.predictions import score_corpus
from casesift.plans.vocabulary import build_feature_table
from casesift.sources.models import (
    ClassifierSettings,
    load_model,
    load_settings,
    weights_to_model,
    save_settings,
)
from casesift.sources.reports import (
    parse_coefficients,
    read_saved_lines,
    top_words_by_weight,
    write_evaluation_report,
    write_training_report,
)
from casesift.sources.storage import (
    ensure_checkpoint_dir,
    latest_version,
    new_version_path,
    fail_if_exists,
    resolve_stage_dir,
)

log = logging.getLogger(__name__)

# Words whose dictionary positions are reported by default.
DEFAULT_WORDS = ("applicant", "and", "attack", "protein", "car")

EVALUATION_SCHEMA = (
    "run_id bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
    "precision double, recall double, f1_pct double"
)


def write_cost_list(history: DataFrame, output_dir: str) -> None:
    """Write one cost per line, excluding the iteration that only detects convergence."""
    costs = (
        history.where(~col("converged"))
        .repartition(1)
        .sortWithinPartitions("iteration")
    )
    costs.select(col("cost").cast("string")).write.text(output_dir)


def report_word_positions(
    spark: SparkSession,
    corpus_path: str,
    output_dir: str,
    words: Sequence[str] = DEFAULT_WORDS,
    dictionary_size: int = DICTIONARY_SIZE,
) -> DataFrame:
    """Build a corpus dictionary and report the positions of ``words``, using -1 for missing words.

    Writes one text file of ``('word', '->', pos)`` lines in alphabetical order and returns its
    parsed contents.
    """
    fail_if_exists(spark, output_dir)
    documents = parse_corpus(spark.read.text(corpus_path), "value")
    dictionary = make_dictionary(documents, dictionary_size)

    requested_words = spark.range(1, numPartitions=1).select(
        explode(array_distinct(lit(list(words)))).alias("word")
    )
    positions = requested_words.join(broadcast(dictionary), "word", "left").fillna(
        {"pos": -1}
    )
    (
        positions.coalesce(1)
        .sortWithinPartitions("word")
        .select(format_string("('%s', '->', %d)", "word", "pos"))
        .write.text(output_dir)
    )

    entry_pattern = r"\A\('(.*)', '->', (-?[0-9]+)\)\z"
    return read_saved_lines(spark, output_dir).select(
        regexp_extract("line_text", entry_pattern, 1).alias("word"),
        regexp_extract("line_text", entry_pattern, 2).cast("int").alias("pos"),
        "line_no",
        col("line_text").alias("report_line"),
    )


def train_classifier(
    spark: SparkSession,
    corpus_path: str,
    report_dir: str,
    cost_dir: str,
    dictionary_size: int = DICTIONARY_SIZE,
    rate: float = FULL_RUN_RATE,
    penalty: float = PENALTY,
    max_iterations: int = FULL_RUN_ITERATIONS,
    tolerance: float = TOLERANCE,
    case_prefix: str = CASE_PREFIX,
    growth: float = RATE_GROWTH,
    shrink: float = RATE_SHRINK,
) -> DataFrame:
    """Train on word-presence features and write the training report and cost history.

    Weights start at zero. The learning rate is multiplied by ``growth`` when the cost decreases and
    by ``shrink`` otherwise. Each iteration logs its cost and step length. Returns one row per
    dictionary word, with the weight read back from the report and the run's metrics.
    """
    fail_if_exists(spark, report_dir, cost_dir)
    documents = parse_corpus(spark.read.text(corpus_path), "value", case_prefix)
    dictionary, examples, n_words, n_docs = build_training_set(
        documents, dictionary_size
    )

    run = TrainingRun(
        np.zeros(n_words),
        n_docs,
        rate,
        penalty,
        growth=growth,
        shrink=shrink,
        tolerance=tolerance,
    )
    run_gradient_descent(examples, [run], max_iterations)

    model = weights_to_model(dictionary, run.weights)
    write_training_report(model, run.final_cost, report_dir, pad_to=dictionary_size)
    write_cost_list(spark.createDataFrame(run.history, HISTORY_SCHEMA), cost_dir)

    saved_weights = parse_coefficients(
        read_saved_lines(spark, report_dir), dictionary_size
    ).select(posexplode("coefficients").alias("pos", "weight"))
    # Long runs amplify rounding errors, so compare costs at the short-run iteration limit.
    early_history = run.history[:SHORT_RUN_ITERATIONS]
    return (
        saved_weights.join(broadcast(dictionary), "pos")
        .join(
            broadcast(top_words_by_weight(model).select("pos", "top_rank")),
            "pos",
            "left",
        )
        .select(
            "pos",
            "word",
            "weight",
            "top_rank",
            lit(n_docs).cast("long").alias("n_docs"),
            lit(run.iterations).alias("iterations"),
            lit(run.converged).alias("converged"),
            lit(run.final_cost).alias("final_cost"),
            lit(early_history[-1].cost if early_history else 0.0).alias("early_cost"),
        )
    )


def evaluate_classifier(
    spark: SparkSession,
    train_path: str,
    report_path: str,
    test_path: str,
    output_dir: str,
    dictionary_size: int = DICTIONARY_SIZE,
    threshold: float = THRESHOLD,
    case_prefix: str = CASE_PREFIX,
) -> DataFrame:
    """Score a test corpus using the latest valid report and write the confusion counts and F1.

    Reports store coefficients without the vocabulary, so the dictionary is rebuilt from the
    training corpus. If no report is valid, writes nothing and returns an empty DataFrame.
    """
    fail_if_exists(spark, output_dir)
    ensure_checkpoint_dir(spark)
    reports = parse_coefficients(read_saved_lines(spark, report_path), dictionary_size)
    latest_report = (
        reports.where(col("problem").isNull()).orderBy(desc("run_id")).first()
    )
    if latest_report is None:
        log.warning("no usable report in %s", report_path)
        return spark.createDataFrame([], EVALUATION_SCHEMA)

    train = parse_corpus(spark.read.text(train_path), "value")
    dictionary = make_dictionary(train, dictionary_size)
    model = weights_to_model(
        dictionary, np.array(latest_report.coefficients)
    ).checkpoint()

    test = parse_corpus(spark.read.text(test_path), "value", case_prefix)
    metrics = (
        score_texts(test, broadcast(model), threshold=threshold)
        .agg(*confusion_counts(col("prediction")))
        .withColumns(classification_metrics())
        .select(
            lit(latest_report.run_id).cast("long").alias("run_id"),
            *COUNTS,
            "precision",
            "recall",
            f1_percent().alias("f1_pct"),
        )
        .checkpoint()
    )
    write_evaluation_report(metrics, output_dir)
    return metrics


def evaluate_saved_classifier(
    spark: SparkSession, run_dir: str, corpus_path: str, output_dir: str
) -> DataFrame:
    """Evaluate a ``train_then_evaluate`` model on a corpus and write the confusion counts and F1.

    The vocabulary, case prefix and threshold are all loaded from ``run_dir``.
    """
    fail_if_exists(spark, output_dir)
    ensure_checkpoint_dir(spark)
    settings = load_settings(spark, run_dir)
    model_version = latest_version(spark, f"{run_dir}/model")
    if not (settings and model_version):
        raise LookupError(f"there is no complete model with its settings in {run_dir}")
    documents = parse_corpus(
        spark.read.text(corpus_path), "value", settings.case_prefix
    )
    scores = score_texts(
        documents, load_model(spark, model_version.path), threshold=settings.threshold
    )
    counts = scores.agg(*confusion_counts(col("prediction"))).checkpoint()
    write_evaluation_report(counts, output_dir)
    return counts


def train_then_evaluate(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    output_dir: str,
    max_iterations: int = SHORT_RUN_ITERATIONS,
    case_prefix: str = CASE_PREFIX,
    dictionary_size: int = DICTIONARY_SIZE,
    penalty: float = PENALTY,
    start_rate: float = SHORT_RUN_RATE,
    growth: float = RATE_GROWTH,
    shrink: float = RATE_SHRINK,
    tolerance: float = TOLERANCE,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Build the dictionary, train, and evaluate the saved model on both corpora.

    The initial learning rate is ``start_rate`` divided by the number of documents. Each stage reads
    the previous stage's output from a versioned table under ``output_dir``, which also holds the
    settings, training report and cost history. Rerunning with the same directory and settings
    skips completed stages and reruns the rest. Different settings require a new directory.
    """
    hyperparams = map(float, (penalty, start_rate, growth, shrink))
    settings = ClassifierSettings(
        case_prefix,
        dictionary_size,
        *hyperparams,
        max_iterations,
        float(tolerance),
        float(threshold),
    )
    if not (saved_settings := load_settings(spark, output_dir)):
        save_settings(spark, output_dir, settings)
    elif saved_settings != settings:
        raise ValueError(
            f"{output_dir} was begun with other settings: {saved_settings}"
        )

    dictionary_table = f"{output_dir}/dictionary"
    feature_table = f"{output_dir}/features"
    history_table = f"{output_dir}/history"
    model_table = f"{output_dir}/model"
    train = parse_corpus(spark.read.text(train_path), "value", case_prefix)

    if not latest_version(spark, dictionary_table):
        make_dictionary(train, dictionary_size).write.parquet(
            new_version_path(dictionary_table)
        )
    dictionary = spark.read.parquet(latest_version(spark, dictionary_table).path)

    if not latest_version(spark, feature_table):
        features = build_presence_features(train, broadcast(dictionary))
        features.write.parquet(new_version_path(feature_table))
    examples = spark.read.parquet(latest_version(spark, feature_table).path)

    if not latest_version(spark, model_table):
        weights = np.zeros(dictionary.count())
        n_docs = examples.count()
        learning_rate = start_rate / max(n_docs, 1)
        run = TrainingRun(
            weights,
            n_docs,
            learning_rate,
            penalty,
            growth=growth,
            shrink=shrink,
            tolerance=tolerance,
        )
        run_gradient_descent(examples, [run], max_iterations)
        history = spark.createDataFrame(run.history, HISTORY_SCHEMA)
        history.repartition(1).write.parquet(new_version_path(history_table))
        write_cost_list(history, new_version_path(f"{output_dir}/costs"))
        model = weights_to_model(dictionary, run.weights)
        report_path = f"{output_dir}/report"
        write_training_report(
            model, run.final_cost, new_version_path(report_path), dictionary_size
        )
        # Write the model last so that it acts as a commit marker for the other three outputs.
        model.write.parquet(new_version_path(model_table))

    count_paths = []
    for corpus, path in {"train": train_path, "test": test_path}.items():
        count_table = f"{output_dir}/{corpus}_counts"
        report_table = f"{output_dir}/{corpus}_report"
        if not latest_version(spark, count_table):
            report_path = new_version_path(report_table)
            counts = evaluate_saved_classifier(spark, output_dir, path, report_path)
            counts.withColumn("corpus", lit(corpus)).write.parquet(
                new_version_path(count_table)
            )
        count_paths.append(latest_version(spark, count_table).path)

    history = spark.read.parquet(latest_version(spark, history_table).path)
    iterations, final_cost = history.agg(
        count("*"), max_by("cost", "iteration")
    ).first()
    return (
        spark.read.parquet(*count_paths)
        .select(
            "corpus",
            lit(iterations).alias("iterations"),
            lit(final_cost).cast("double").alias("final_cost"),
            *COUNTS,
            f1_score().alias("f1"),
        )
        .where(col("iterations") > 0)
    )


def ingest_train_score(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    case_prefix: str = CASE_PREFIX,
) -> DataFrame:
    """Run the pipeline from raw ``train`` and ``test`` corpus files to stored predictions.

    Input files must follow the ``ingest_corpus`` layout. Each stage is a standalone job that reads
    upstream outputs in place under ``output_dir``. Rerunning with the same directory skips
    completed stages and resumes training from its saved progress.
    """
    ingested_dir = f"{output_dir}/ingested"
    progress_dir = f"{output_dir}/progress"
    features_dir, has_features = resolve_stage_dir(
        spark, f"{output_dir}/features", "features"
    )
    if not has_features:
        ingest_corpus(spark, landing_dir, ingested_dir, case_prefix=case_prefix)
        build_feature_table(spark, ingested_dir, features_dir)

    model_dir, has_model = resolve_stage_dir(spark, f"{output_dir}/model")
    if not has_model:
        train_from_features(spark, features_dir, model_dir, progress_dir)

    predictions_dir, has_predictions = resolve_stage_dir(
        spark, f"{output_dir}/predictions"
    )
    evaluation_dir, has_evaluation = resolve_stage_dir(
        spark, f"{output_dir}/evaluation"
    )
    if not has_predictions:
        score_corpus(
            spark,
            ingested_dir,
            predictions_dir,
            model_path=model_dir,
            evaluation_dir=evaluation_dir,
        )
    elif not has_evaluation:
        evaluate_predictions(spark, predictions_dir, evaluation_dir)

    (n_train,) = spark.read.parquet(model_dir).agg(F.max("n_train")).first()
    predictions = spark.read.parquet(predictions_dir).drop("margin")
    return predictions.withColumn("n_train", lit(n_train).cast("long"))
