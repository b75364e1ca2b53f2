"""Model selection and evaluation: hyperparameter sweeps, cross-validation and backtesting.

Each job trains several models in a shared gradient descent loop, so features are computed once
and every iteration is a single pass over them, regardless of the number of models.
"""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    get,
    lit,
    min_by,
    pmod,
    row_number,
    sort_array,
    struct,
    trunc,
    when,
)

from casesift.functions.logistic import (
    COUNTS,
    confusion_counts,
    f1_score,
    log_loss,
    predict,
)
from casesift.functions.text import utc_day
from casesift.ml import CaseClassifier, CaseClassifierModel
from casesift.operators.descent import (
    FULL_RUN_RATE,
    HISTORY_SCHEMA,
    PENALTY,
    TrainingRun,
    run_gradient_descent,
    build_training_set,
)
from casesift.operators.features import (
    DICTIONARY_SIZE,
    DOCUMENT_SALTS,
    encode_words,
    explode_words,
    parse_corpus,
    build_presence_features,
    rank_words,
)
from casesift.operators.lookups import split_by_key
from casesift.operators.scoring import margins_by_run, score_features
from casesift.plans.corpus import read_corpus
from casesift.sources.models import load_model, weights_to_model, collect_weights
from casesift.sources.storage import (
    ensure_checkpoint_dir,
    fail_if_exists,
    new_scratch_path,
)

PENALTIES = (0, 1, 10, 100, 1_000)
CANDIDATE_PENALTIES = (1, 10, 100, 1_000)
DICTIONARY_SIZES = (100, 1_000, 5_000, 20_000, 50_000)

# Candidate initial learning rates, before dividing by the number of documents.
SCALED_RATES = {"low": 0.1, "medium": 1.0, "high": 10.0}

# Maximum number of weekly models trained together, which bounds the weights sent with each pass.
WEEKS_AT_ONCE = 16


def penalty_sweep(
    spark: SparkSession, data_dir: str, penalties: Sequence[int] = PENALTIES
) -> DataFrame:
    """Train with several regularization strengths and compare the models on the test corpus."""
    train = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    test = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    dictionary, examples, n_words, n_docs = build_training_set(train)

    runs = [
        TrainingRun(np.zeros(n_words), n_docs, penalty=penalty) for penalty in penalties
    ]
    run_gradient_descent(examples, runs)

    train_metrics = spark.createDataFrame(
        [
            (
                run_idx,
                run.penalty,
                run.iterations,
                run.final_cost,
                math.hypot(*run.weights),
            )
            for run_idx, run in enumerate(runs)
            if run.history
        ],
        "run int, penalty int, iterations int, final_cost double, weight_norm double",
    )
    test_features = build_presence_features(test, broadcast(dictionary))
    counts = (
        margins_by_run(test_features, [run.weights for run in runs])
        .groupBy("run")
        .agg(*confusion_counts(predict(col("margin"))))
    )
    return (
        train_metrics.join(broadcast(counts), "run", "left")
        .fillna(0, COUNTS)
        .withColumn("f1", f1_score())
        .drop("run")
    )


def start_rate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cost curves for the fixed default learning rate and rates scaled by corpus size.

    The loss is a sum over documents, so with a fixed rate the step size grows with the corpus. On
    a small corpus the first step is small enough to be mistaken for convergence.
    """
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    _, examples, n_words, n_docs = build_training_set(documents)

    rates = {"default": FULL_RUN_RATE}
    rates |= {setting: rate / max(n_docs, 1) for setting, rate in SCALED_RATES.items()}
    runs = {
        setting: TrainingRun(np.zeros(n_words), n_docs, rate=rate)
        for setting, rate in rates.items()
    }
    run_gradient_descent(examples, list(runs.values()))

    return spark.createDataFrame(
        [(setting, *entry) for setting, run in runs.items() for entry in run.history],
        f"setting string, {HISTORY_SCHEMA}",
    ).drop("converged")


def dictionary_size_sweep(
    spark: SparkSession, data_dir: str, sizes: Sequence[int] = DICTIONARY_SIZES
) -> DataFrame:
    """Train with several dictionary sizes and compare the models on the test corpus.

    Each smaller dictionary is a prefix of the largest, so all runs share the same features. A run
    keeps the weights beyond its size at zero and skips documents with no word in its dictionary.
    """
    train = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    test = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    dictionary, examples, n_words, _ = build_training_set(train, max(sizes))

    first_pos = array_min("indices")
    size_filters = [first_pos < size for size in sizes]
    doc_counts = examples.agg(
        *[count_if(condition) for condition in size_filters]
    ).first()
    runs = [
        TrainingRun(np.zeros(n_words), n_docs, trainable=np.arange(n_words) < size)
        for size, n_docs in zip(sizes, doc_counts)
    ]
    run_gradient_descent(
        examples.withColumn("importance", array(*size_filters).cast("array<double>")),
        runs,
    )

    train_metrics = spark.createDataFrame(
        [
            (size, run.n_docs, run.iterations, run.final_cost)
            for size, run in zip(sizes, runs)
            if run.history
        ],
        "dict_size int, n_docs bigint, iterations int, final_cost double",
    )
    features = build_presence_features(test, broadcast(dictionary)).withColumn(
        "first_pos", first_pos
    )
    counts = (
        margins_by_run(features, [run.weights for run in runs])
        .withColumn("dict_size", get(lit(list(sizes)), "run"))
        .where(col("first_pos") < col("dict_size"))
        .groupBy("dict_size")
        .agg(*confusion_counts(predict(col("margin"))))
    )
    return (
        train_metrics.join(broadcast(counts), "dict_size", "left")
        .fillna(0, COUNTS)
        .withColumn("f1", f1_score())
    )


def build_fold_examples(
    texts: DataFrame, n_folds: int, dictionary_size: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each document's ``fold`` and features, and a fold membership bitmask per word position.

    All lines of a document are assigned to the fold of its first line. Each fold's dictionary is
    built from the other folds only.
    """
    if not 2 <= n_folds <= 31:
        raise ValueError(f"cross-validation takes 2 to 31 folds, not {n_folds}")
    spark, folds = texts.sparkSession, range(n_folds)
    ensure_checkpoint_dir(spark)

    # Most lines belong to single-line documents, so their fold follows from their own line ID. Only
    # the rest need a join, which is salted to avoid skew from heavily edited documents.
    # Lines with the same salt have the same default fold.
    salted = texts.withColumn("salt", pmod("line_id", lit(n_folds * DOCUMENT_SALTS)))
    default_fold = col("salt") % n_folds
    first_line_id = F.min("line_id").over(Window.partitionBy("doc_id"))
    fold_overrides = (
        salted.groupBy("doc_id", "salt")
        .agg(F.min("line_id").alias("line_id"))
        .select("doc_id", "salt", pmod(first_line_id, lit(n_folds)).alias("fold"))
        .where(col("fold") != default_fold)
        .checkpoint()
    )
    default_fold_lines, override_candidates = split_by_key(
        salted, fold_overrides.drop("fold")
    )
    lines_with_fold = (
        override_candidates.join(fold_overrides, ["doc_id", "salt"], "left")
        .unionByName(default_fold_lines, allowMissingColumns=True)
        .select(coalesce("fold", default_fold).alias("fold"), "text")
    )
    train_word_counts = (
        explode_words(lines_with_fold)
        .groupBy("word")
        .agg(array(*[count_if(col("fold") != fold) for fold in folds]).alias("counts"))
        .checkpoint()
    )

    # The dictionaries mostly overlap, so the runs share one vocabulary. Bit k of "in_folds" is set
    # if the word is in the dictionary of fold k.
    mask_by_word = {}
    for fold in folds:
        counts = train_word_counts.select(
            "word", col("counts")[fold].alias("occurrences")
        )
        dictionary = rank_words(counts.where(col("occurrences") > 0), dictionary_size)
        for word in dictionary.select("word").toArrow()["word"].to_pylist():
            mask_by_word[word] = mask_by_word.get(word, 0) | 1 << fold
    fold_masks = np.array(list(mask_by_word.values()), dtype=np.int32)
    words = pa.array(list(mask_by_word), pa.string())
    positions = np.arange(len(words), dtype=np.int32)
    vocabulary = spark.createDataFrame(
        pa.table({"word": words, "pos": positions, "in_folds": fold_masks})
    )

    examples = (
        encode_words(texts, broadcast(vocabulary), keep_unknown=True)
        .groupBy("doc_id", "label")
        .agg(
            pmod(F.min("line_id"), lit(n_folds)).cast("int").alias("fold"),
            bit_or("in_folds").alias("in_folds"),
            sort_array(collect_set("pos")).alias("indices"),
        )
        .where(col("in_folds").isNotNull())
        .checkpoint()
    )
    return examples, fold_masks


def cross_validate_penalties(
    texts: DataFrame, penalties: Sequence[float], n_folds: int, dictionary_size: int
) -> tuple[list[TrainingRun], DataFrame]:
    """Fit one model per penalty and fold, and return the runs and their held-out margins.

    Run ``n_folds * p + k`` uses the p-th penalty and holds out fold k. Runs share each data pass.
    """
    examples, fold_masks = build_fold_examples(texts, n_folds, dictionary_size)
    folds = range(n_folds)
    train_filters = [
        (col("fold") != k) & (bit_get("in_folds", lit(k)) == 1) for k in folds
    ]
    doc_counts = examples.agg(
        *[count_if(condition) for condition in train_filters]
    ).first()
    runs = [
        TrainingRun(
            np.zeros(len(fold_masks)),
            doc_counts[k],
            penalty=penalty,
            trainable=fold_masks >> k & 1,
        )
        for penalty in penalties
        for k in folds
    ]
    sample_weights = array(*train_filters * len(penalties)).cast("array<double>")
    run_gradient_descent(examples.withColumn("importance", sample_weights), runs)

    scorable = examples.where(bit_get("in_folds", "fold") == 1)
    margins = margins_by_run(scorable, [run.weights for run in runs])
    return runs, margins.where(col("run") % n_folds == col("fold"))


def cross_validation(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 5,
    dictionary_size: int = DICTIONARY_SIZE,
) -> DataFrame:
    """Evaluate the classifier with k-fold cross-validation on the training corpus.

    All lines of a document are assigned to the fold of its first line. Each fold is scored by a
    model whose dictionary and weights are both fitted on the other folds only. ``data_dir`` may be
    an output directory of ``ingest_corpus`` or ``index_corpus_lines``.
    """
    texts = read_corpus(spark, data_dir, "train", numbered=True)
    runs, held_out = cross_validate_penalties(
        texts, [PENALTY], n_folds, dictionary_size
    )
    train_metrics = spark.createDataFrame(
        [
            (fold, run.n_docs, run.final_cost)
            for fold, run in enumerate(runs)
            if run.history
        ],
        "fold int, n_docs bigint, final_cost double",
    )
    held_out_counts = held_out.groupBy("fold").agg(
        *confusion_counts(predict(col("margin")))
    )
    return (
        train_metrics.join(broadcast(held_out_counts), "fold", "left")
        .fillna(0, COUNTS)
        .withColumn("f1", f1_score())
    )


def select_model_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalties: Sequence[int] = CANDIDATE_PENALTIES,
    n_folds: int = 5,
    dictionary_size: int = DICTIONARY_SIZE,
) -> DataFrame:
    """Select the penalty by cross-validation, then refit, save and test the classifier once.

    Selects the lowest mean held-out loss, rounded to six decimals, breaking ties in favor of the
    stronger penalty. The test corpus is not used for selection. Trial results are written to
    ``<output_dir>/trials`` and the best model to ``<output_dir>/classifier``, which
    ``CaseClassifierModel.load`` reads as a Spark ML stage. The ``chosen`` row of the result holds
    the reloaded classifier's confusion counts on the test corpus.
    """
    output_dir = output_dir or new_scratch_path(spark, "selected-model")
    fail_if_exists(spark, output_dir)
    texts = read_corpus(spark, data_dir, "train", numbered=True)
    penalties = sorted(set(penalties))
    runs, held_out = cross_validate_penalties(
        texts, penalties, n_folds, dictionary_size
    )
    loss = log_loss(col("margin"), col("label"))
    penalty_by_run = lit([run.penalty for run in runs])
    rank_window = Window.orderBy(F.round("cv_loss", 6), desc("penalty"))
    (
        held_out.groupBy(get(penalty_by_run, "run").alias("penalty"))
        .agg(count("*").alias("n_docs"), avg(loss).alias("cv_loss"))
        .withColumn("chosen", row_number().over(rank_window) == 1)
        .write.parquet(f"{output_dir}/trials")
    )
    trials, counts = spark.read.parquet(f"{output_dir}/trials"), dict.fromkeys(COUNTS)

    if best_trial := trials.where("chosen").first():
        estimator = CaseClassifier(
            penalty=best_trial.penalty, dictionarySize=dictionary_size
        )
        estimator.fit(texts).save(f"{output_dir}/classifier")
        classifier = CaseClassifierModel.load(f"{output_dir}/classifier")
        scores = classifier.transform(read_corpus(spark, data_dir, "test"))
        counts = scores.agg(*confusion_counts(col("prediction"))).first().asDict()
    return trials.withColumns(
        {name: when(col("chosen"), lit(n).cast("long")) for name, n in counts.items()}
    )


def holdout_loss_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the test loss after every iteration and save the model from the best iteration.

    The test corpus does not affect training, so the weights from all iterations are recorded and
    then scored together in one pass.
    """
    output_dir = output_dir or new_scratch_path(spark, "best-iteration-model")
    fail_if_exists(spark, output_dir)
    train = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    test = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    dictionary, examples, n_words, n_docs = build_training_set(train)

    run = TrainingRun(np.zeros(n_words), n_docs)
    weights_by_step = []
    run_gradient_descent(
        examples,
        [run],
        after_step=lambda updated_run: weights_by_step.append(updated_run.weights),
    )

    holdout_metrics = (
        margins_by_run(
            build_presence_features(test, broadcast(dictionary)), weights_by_step
        )
        .groupBy((col("run") + 1).alias("iteration"))
        .agg(
            avg(log_loss(col("margin"), col("label"))).alias("holdout_loss"),
            *confusion_counts(predict(col("margin"))),
        )
    )
    curve = (
        spark.range(1, run.iterations + 1, numPartitions=1)
        .select(col("id").cast("int").alias("iteration"))
        .join(broadcast(holdout_metrics), "iteration", "left")
        .fillna(0, COUNTS)
        .checkpoint()
    )

    (best_iteration,) = curve.agg(
        min_by("iteration", struct("holdout_loss", "iteration"))
    ).first()
    if best_iteration is not None:
        weights_to_model(dictionary, weights_by_step[best_iteration - 1]).write.parquet(
            output_dir
        )
    return curve.withColumn("is_best", col("iteration").eqNullSafe(best_iteration))


def weekly_retrain_backtest(
    spark: SparkSession, data_dir: str, weeks_at_once: int = WEEKS_AT_ONCE
) -> DataFrame:
    """Backtest on the feed, scoring each week with a model trained on all previous weeks.

    Each message is a separate example, with the live model's vocabulary as features. The live
    model's error count is included as a baseline.
    """
    ensure_checkpoint_dir(spark)
    live_model = load_model(spark, f"{data_dir}/live_model.parquet")
    n_words = len(collect_weights(live_model))
    messages = parse_corpus(
        spark.read.parquet(f"{data_dir}/feed_lines.parquet")
    ).withColumn("week_start", trunc(utc_day(col("received_at")), "week"))
    examples = build_presence_features(
        messages, live_model, ["message_id", "label", "week_start"]
    ).checkpoint()

    weekly_stats = sorted(
        score_features(examples, live_model)
        .groupBy("week_start")
        .agg(
            count("*").alias("n_examples"),
            count_if(col("prediction") != col("label")).alias("live_errors"),
        )
        .collect()
    )
    train_sizes = list(
        itertools.accumulate((week.n_examples for week in weekly_stats), initial=0)
    )

    results = []
    for offset in range(1, len(weekly_stats), weeks_at_once):
        weeks = weekly_stats[offset : offset + weeks_at_once]
        week_starts = [week.week_start for week in weeks]
        runs = [
            TrainingRun(np.zeros(n_words), n)
            for n in train_sizes[offset : offset + len(weeks)]
        ]
        train_mask = array(*[col("week_start") < start for start in week_starts])
        train_examples = examples.where(col("week_start") < week_starts[-1])
        run_gradient_descent(
            train_examples.withColumn("importance", train_mask.cast("array<double>")),
            runs,
        )

        test_examples = examples.where(col("week_start").isin(week_starts))
        counts = (
            margins_by_run(test_examples, [run.weights for run in runs])
            .where(col("week_start") == get(lit(week_starts), "run"))
            .groupBy("run")
            .agg(*confusion_counts(predict(col("margin"))))
        )
        for run_idx, *confusion in counts.collect():
            week = weeks[run_idx]
            results.append(
                (week.week_start, runs[run_idx].n_docs, *confusion, week.live_errors)
            )

    return spark.createDataFrame(
        results,
        "week_start date, n_train bigint, tp bigint, fp bigint, fn bigint, tn bigint, "
        "live_errors bigint",
    )
