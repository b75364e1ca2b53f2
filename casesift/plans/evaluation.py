"""Evaluate a saved model: confusion counts, thresholds, curves, calibration and uncertainty."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    inline_outer,
    lit,
    min_by,
    rint,
    sort_array,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from casesift.functions.logistic import (
    COUNTS,
    MARGIN_DECIMALS,
    N_BINS,
    THRESHOLD,
    confusion_counts,
    f1_score,
    log_loss,
    predict,
    probability_bin,
    classification_metrics,
    sigmoid,
)
from casesift.operators.features import encode_words, parse_corpus
from casesift.operators.ordering import with_running_totals
from casesift.operators.scoring import score_features, score_texts
from casesift.plans.corpus import read_corpus
from casesift.sources.models import load_model
from casesift.sources.storage import ensure_checkpoint_dir

# Exclusive upper bounds on token count for short and medium documents; the rest are long.
SHORT_TOKENS = 50
MEDIUM_TOKENS = 500

BOOTSTRAP_DRAWS = 20_000
MAX_NEWTON_STEPS = 200


def evaluate_predictions(
    spark: SparkSession, predictions_dir: str, output_dir: str
) -> DataFrame:
    """Write the confusion counts, precision, recall and F1 for the output of ``score_corpus``."""
    counts = spark.read.parquet(predictions_dir).agg(
        *confusion_counts(col("prediction"))
    )
    counts.withColumns(classification_metrics()).write.parquet(output_dir)
    return spark.read.parquet(output_dir)


def evaluate_live_model(
    spark: SparkSession,
    data_dir: str,
    threshold: float = THRESHOLD,
    model_path: str | None = None,
    corpus: str = "test",
    case_prefix: str | None = None,
) -> DataFrame:
    """Evaluate the live model with and without documents that have no in-vocabulary words.

    Such documents are normally ``dropped``. If ``kept``, they have margin 0 (probability 0.5) and
    are all flagged, so the two rows show how dropping them affects the metrics. The model and
    corpus can be overridden as in ``score_corpus``.
    """
    model = load_model(spark, model_path or f"{data_dir}/live_model.parquet")
    documents = read_corpus(spark, data_dir, corpus, case_prefix)
    scores = score_texts(documents, model, keep_empty=True)

    # A null margin yields a null prediction, which is excluded from all four confusion counts.
    margin_by_policy = {"dropped": col("margin"), "kept": zeroifnull("margin")}
    counts = [
        struct(
            lit(name).alias("empty_docs"), *confusion_counts(predict(margin, threshold))
        )
        for name, margin in margin_by_policy.items()
    ]
    n_docs = col("tp") + col("fp") + col("fn") + col("tn")
    return (
        scores.agg(array(*counts).alias("counts"))
        .select(inline("counts"))
        .select("empty_docs", n_docs.alias("n_docs"), *COUNTS)
        .withColumns(classification_metrics())
    )


def evaluation_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and F1 by source, by length and overall for error analysis.

    A document that spans multiple sources is assigned to the source of its first line.
    """
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    features = (
        encode_words(documents, model, keep_unknown=True)
        .groupBy("doc_id", "label")
        .agg(
            min_by("source_name", "line_id").alias("source"),
            count("word").alias("n_tokens"),
            sort_array(collect_set("pos")).alias("indices"),
        )
    )
    length_bucket = (
        when(col("n_tokens") < SHORT_TOKENS, "short")
        .when(col("n_tokens") < MEDIUM_TOKENS, "medium")
        .otherwise("long")
    )
    return (
        score_features(features, model)
        .where(col("n_features") > 0)
        .withColumns({"length": length_bucket, "all": lit("all")})
        .unpivot(
            ["label", "prediction"],
            ["source", "length", "all"],
            "slice_kind",
            "slice_name",
        )
        .groupBy("slice_kind", "slice_name")
        .agg(*confusion_counts(col("prediction")))
        .withColumn("f1", f1_score())
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 at each threshold from 1% to 99%.

    Each document is binned once, by the highest whole-percent threshold it meets. The counts at
    each threshold are cumulative sums over the resulting 101-row histogram.
    """
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))

    # floor(100 * p) can be off by one at a boundary, so compare against the threshold directly.
    nearest_pct = rint(100 * col("probability")).cast("int")
    pct = when(col("probability") >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    histogram = (
        score_texts(documents, model)
        .groupBy(pct.alias("threshold_pct"))
        .agg(
            count_if(col("label") == 1).alias("cases"),
            count_if(col("label") == 0).alias("others"),
        )
    )

    thresholds = spark.range(101, numPartitions=1).select(
        col("id").cast("int").alias("threshold_pct")
    )
    threshold_window = Window.orderBy("threshold_pct")
    flagged_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    unflagged_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        thresholds.join(broadcast(histogram), "threshold_pct", "left")
        .fillna(0)
        .select(
            "threshold_pct",
            F.sum("cases").over(flagged_window).alias("tp"),
            F.sum("others").over(flagged_window).alias("fp"),
            F.sum("cases").over(unflagged_window).alias("fn"),
            F.sum("others").over(unflagged_window).alias("tn"),
        )
        .where(col("threshold_pct").between(1, 99))
        .withColumns(classification_metrics())
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the margin cutoff that maximizes training F1 and evaluate it on train and test."""
    ensure_checkpoint_dir(spark)
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    train = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    test = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    rounded_margin = F.round("margin", MARGIN_DECIMALS)

    margin_counts = (
        score_texts(train, model)
        .groupBy(rounded_margin.alias("margin_cut"))
        .agg(F.sum("label").alias("cases"), F.sum(1 - col("label")).alias("others"))
    )
    curve = with_running_totals(
        margin_counts,
        [],
        [desc("margin_cut")],
        {"tp": col("cases"), "fp": col("others")},
    )
    train_metrics = (
        curve.withColumn("fn", col("tp_total") - col("tp"))
        .withColumn("tn", col("fp_total") - col("fp"))
        .orderBy(f1_score().desc_nulls_last(), desc("margin_cut"))
        .limit(1)
        .select(lit("train").alias("corpus"), "margin_cut", *COUNTS)
        .checkpoint()
    )

    best_cutoff = lit(train_metrics.agg(F.max("margin_cut")).first()[0]).cast("double")
    test_metrics = score_texts(test, model).agg(
        lit("test").alias("corpus"),
        best_cutoff.alias("margin_cut"),
        *confusion_counts((rounded_margin >= best_cutoff).cast("int")),
    )
    return (
        train_metrics.unionByName(test_metrics)
        .where(col("margin_cut").isNotNull())
        .select(
            "corpus",
            "margin_cut",
            sigmoid(col("margin_cut")).alias("threshold"),
            *COUNTS,
            f1_score().alias("f1"),
        )
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall and ROC curves, with one point per distinct margin."""
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    margin_counts = (
        score_texts(documents, model)
        .groupBy(F.round("margin", MARGIN_DECIMALS).alias("margin_cut"))
        .agg(F.sum("label").alias("cases"), F.sum(1 - col("label")).alias("others"))
    )
    curve = with_running_totals(
        margin_counts,
        group_by=[],
        order_by=[desc("margin_cut")],
        amounts={"point_no": lit(1), "tp": col("cases"), "fp": col("others")},
    )
    return curve.select(
        "point_no",
        "margin_cut",
        "tp",
        "fp",
        (col("tp") / (col("tp") + col("fp"))).alias("precision"),
        try_divide("tp", "tp_total").alias("recall"),
        try_divide("fp", "fp_total").alias("false_positive_rate"),
    )


def compute_live_and_trial_margins(
    documents: DataFrame, live: DataFrame, trial: DataFrame
) -> DataFrame:
    """Return ``live`` and ``trial`` margins per document, null if it has no words in that model.

    The text is tokenized only once, but each model uses its own feature indices.
    """
    live = live.withColumnsRenamed({"pos": "live_pos", "weight": "live"})
    trial = trial.withColumnsRenamed({"pos": "trial_pos", "weight": "trial"})
    return (
        encode_words(documents, live, keep_unknown=True)
        .join(trial, "word", "left")
        .groupBy("doc_id", "label")
        .agg(
            sort_array(collect_set("live_pos")).alias("live_pos"),
            sort_array(collect_set("trial_pos")).alias("trial_pos"),
        )
        .select("doc_id", "label", inline_outer(arrays_zip("live_pos", "trial_pos")))
        .join(live.drop("word"), "live_pos", "left")
        .join(trial.drop("word"), "trial_pos", "left")
        .groupBy("doc_id", "label")
        .agg(F.sum("live").alias("live"), F.sum("trial").alias("trial"))
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate live and trial predictions by label; -1 marks an unscored document."""
    live = load_model(spark, f"{data_dir}/live_model.parquet")
    trial = load_model(spark, f"{data_dir}/trial_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    probability_diff = F.abs(sigmoid(col("live")) - sigmoid(col("trial")))
    return (
        compute_live_and_trial_margins(documents, live, trial)
        .groupBy(
            "label",
            coalesce(predict(col("live")), lit(-1)).alias("live_prediction"),
            coalesce(predict(col("trial")), lit(-1)).alias("trial_prediction"),
        )
        .agg(count("*").alias("n_docs"), avg(probability_diff).alias("mean_gap"))
    )


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute threshold-free metrics for both models: mean log loss, ROC AUC and average precision.

    ROC AUC is the fraction of positive-negative pairs that the model ranks correctly. The pairs
    are never materialized: at each margin, a cumulative count gives the number of negatives
    ranked below its positives.
    """
    live = load_model(spark, f"{data_dir}/live_model.parquet")
    trial = load_model(spark, f"{data_dir}/trial_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    margin_stats = (
        compute_live_and_trial_margins(documents, live, trial)
        .unpivot("label", ["live", "trial"], "model", "margin")
        .where(col("margin").isNotNull())
        .groupBy("model", F.round("margin", MARGIN_DECIMALS).alias("margin_cut"))
        .agg(
            F.sum("label").alias("cases"),
            F.sum(1 - col("label")).alias("others"),
            F.sum(log_loss(col("margin"), col("label"))).alias("loss"),
        )
    )
    n_pos = col("cases")
    n_neg = col("others")
    tp = col("tp")
    fp = col("fp")
    curve = with_running_totals(
        margin_stats, ["model"], [desc("margin_cut")], {"tp": n_pos, "fp": n_neg}
    )

    neg_fraction_below = try_divide(col("fp_total") - fp + n_neg / 2, "fp_total")
    metrics = curve.groupBy("model").agg(
        F.sum(n_pos + n_neg).alias("n_docs"),
        (F.sum("loss") / F.sum(n_pos + n_neg)).alias("mean_loss"),
        try_divide(F.sum(n_pos * neg_fraction_below), F.sum(n_pos)).alias("roc_auc"),
        try_divide(F.sum(n_pos * (tp / (tp + fp))), F.sum(n_pos)).alias(
            "average_precision"
        ),
    )
    model_names = spark.range(1, numPartitions=1).select(
        explode(lit(["live", "trial"])).alias("model")
    )
    return model_names.join(broadcast(metrics), "model", "left").fillna({"n_docs": 0})


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean predicted probability with the observed positive rate across ten bins."""
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    bin_stats = (
        score_texts(documents, model)
        .groupBy(probability_bin(col("probability")).alias("band"))
        .agg(
            count("*").alias("n_docs"),
            F.sum("label").alias("n_positive"),
            avg("probability").alias("mean_probability"),
            avg("label").alias("positive_share"),
        )
    )
    bins = spark.range(N_BINS, numPartitions=1).select(
        col("id").cast("int").alias("band")
    )
    return bins.join(broadcast(bin_stats), "band", "left").fillna(
        0, ["n_docs", "n_positive"]
    )


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ``slope * margin + intercept`` on the training corpus and evaluate it on train and test.

    This is Platt scaling with an L2 penalty, ``slope^2 + intercept^2``, which keeps the parameters
    finite when the classes are perfectly separated. Newton's method converges in a few
    aggregations over the checkpointed margins, so the texts are scored only once.
    """
    ensure_checkpoint_dir(spark)
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    train = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    test = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    margin, label = col("margin"), col("label")
    train_scores = score_texts(train, model).select(margin, label).checkpoint()

    def compute_cost_and_derivatives(
        params: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        calibrated_margin = float(params[0]) * margin + float(params[1])
        residual = sigmoid(calibrated_margin) - label
        curvature = sigmoid(calibrated_margin) * sigmoid(-calibrated_margin)
        terms = [log_loss(calibrated_margin, label), residual * margin, residual]
        terms += [curvature * margin * margin, curvature * margin, curvature]
        loss, *gradient, hess_slope, hess_mixed, hess_intercept = train_scores.agg(
            *[zeroifnull(F.sum(term)) for term in terms]
        ).first()
        hessian = np.array([[hess_slope, hess_mixed], [hess_mixed, hess_intercept]])
        return loss + params @ params, gradient + 2 * params, hessian + 2 * np.eye(2)

    params = np.zeros(2)
    cost, gradient, hessian = compute_cost_and_derivatives(params)
    step = np.linalg.solve(hessian, gradient)
    for _ in range(MAX_NEWTON_STEPS):
        # Within this tolerance, cost differences are rounding error and one final step suffices.
        if gradient @ step <= 1e-12 * max(cost, 1.0):
            break
        candidate = compute_cost_and_derivatives(params - step)
        if candidate[0] < cost:
            params = params - step
            cost, gradient, hessian = candidate
            step = np.linalg.solve(hessian, gradient)
        else:
            step = step / 2
    else:
        raise ArithmeticError("the calibration did not converge")
    slope, intercept = (params - step).tolist()

    train_metrics, test_metrics = (
        scores.agg(
            lit(corpus).alias("corpus"),
            lit(slope).alias("slope"),
            lit(intercept).alias("intercept"),
            count("*").alias("n_docs"),
            avg(log_loss(margin, label)).alias("loss_before"),
            avg(log_loss(slope * margin + intercept, label)).alias("loss_after"),
        )
        for corpus, scores in (
            ("train", train_scores),
            ("test", score_texts(test, model)),
        )
    )
    return train_metrics.unionByName(test_metrics)


def f1_confidence_interval(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for precision, recall and F1.

    These metrics depend only on the four confusion counts. Resampling documents with replacement
    is therefore equivalent to sampling the counts from a multinomial distribution, so the corpus
    is read once regardless of the number of bootstrap samples.
    """
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    scores = score_texts(documents, model)
    observed = np.array(scores.agg(*confusion_counts(col("prediction"))).first())

    intervals = []
    if n_docs := observed.sum():
        draws = np.random.default_rng(seed).multinomial(
            n_docs, observed / n_docs, BOOTSTRAP_DRAWS
        )
        tp, fp, fn, _ = np.vstack([observed, draws]).T
        for metric, values in (
            ("precision", tp / np.maximum(tp + fp, 1)),
            ("recall", tp / np.maximum(tp + fn, 1)),
            ("f1", 2 * tp / np.maximum(2 * tp + fp + fn, 1)),
        ):
            bounds = np.quantile(values[1:], [0.025, 0.975], method="inverted_cdf")
            intervals.append((metric, float(values[0]), *bounds.tolist()))
    return spark.createDataFrame(
        intervals,
        "metric string, observed double, lower_bound double, upper_bound double",
    )
