"""Gradient descent training jobs: single steps, full runs, resumable runs and retraining."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from casesift.functions.logistic import confusion_counts, f1_score, log_loss, sigmoid
from casesift.operators.descent import (
    FULL_RUN_RATE,
    HISTORY_SCHEMA,
    PENALTY,
    SHORT_RUN_ITERATIONS,
    IterationRecord,
    TrainingRun,
    run_gradient_descent,
    build_training_set,
)
from casesift.operators.features import (
    DOCUMENT,
    DOCUMENT_SALTS,
    make_dictionary,
    parse_corpus,
    build_presence_features,
)
from casesift.operators.lookups import deduplicate_messages, split_by_key
from casesift.operators.scoring import score_texts
from casesift.sources.models import (
    load_model,
    get_active_model_name,
    weights_to_model,
    put_in_use,
    register_model,
    list_registered_models,
    collect_weights,
)
from casesift.sources.storage import (
    ensure_checkpoint_dir,
    latest_version,
    new_version_path,
    fail_if_exists,
    new_scratch_path,
)


def penalized_cost(
    spark: SparkSession, data_dir: str, penalty: float = PENALTY
) -> DataFrame:
    """Compute the live model's total log loss and L2-regularized cost on the training corpus."""
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    squared_l2_norm = model.agg(F.sum(col("weight") * col("weight"))).scalar()
    return (
        score_texts(documents, model)
        .agg(
            count("*").alias("n_docs"),
            zeroifnull(F.sum(log_loss(col("margin"), col("label")))).alias("loss"),
        )
        .withColumn("penalty_term", penalty * coalesce(squared_l2_norm, lit(0.0)))
        .withColumn("cost", col("loss") + col("penalty_term"))
    )


def gradient_step(
    spark: SparkSession,
    data_dir: str,
    rate: float = FULL_RUN_RATE,
    penalty: float = PENALTY,
) -> DataFrame:
    """Compute each word's gradient and updated weight for one descent step from the live model."""
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))

    # Each document has at most one row per model word, and its rows are already in one partition.
    margin = F.sum("weight").over(Window.partitionBy("doc_id", "label"))
    loss_gradient = (
        build_presence_features(documents, model)
        .select("doc_id", "label", explode("indices").alias("pos"))
        .join(model, "pos")
        .withColumn("residual", sigmoid(margin) - col("label"))
        .groupBy("pos")
        .agg(F.sum("residual").alias("loss_gradient"))
    )
    return (
        model.join(loss_gradient, "pos", "left")
        .fillna({"loss_gradient": 0.0})
        .withColumn("gradient", col("loss_gradient") + 2 * penalty * col("weight"))
        .withColumn("step", -rate * col("gradient"))
        .withColumn("new_weight", col("weight") + col("step"))
        .drop("weight")
    )


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost, learning rate and step length per iteration of a short training run."""
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    _, examples, n_words, n_docs = build_training_set(documents)
    run = TrainingRun(np.zeros(n_words), n_docs)
    run_gradient_descent(examples, [run])
    return spark.createDataFrame(run.history, HISTORY_SCHEMA)


def train_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with balanced class weights, since positive examples are rare."""
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    dictionary, examples, n_words, n_docs = build_training_set(documents)

    n_positive = examples.where(col("label") == 1).count()
    neg_weight, pos_weight = (
        n_docs / (2 * max(n, 1)) for n in (n_docs - n_positive, n_positive)
    )
    class_weight = when(col("label") == 1, pos_weight).otherwise(neg_weight)
    run = TrainingRun(np.zeros(n_words), n_docs)
    run_gradient_descent(examples.withColumn("importance", array(class_weight)), [run])

    return weights_to_model(dictionary, run.weights).withColumns(
        {"iterations": lit(run.iterations), "final_cost": lit(run.final_cost)}
    )


def warm_start_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Continue training the live model on the feed's documents, and save it as a new model.

    The initial learning rate is a tenth of the cold-start rate, as the weights are already close
    to the optimum.
    """
    output_dir = output_dir or new_scratch_path(spark, "warm-start-model")
    fail_if_exists(spark, output_dir)
    ensure_checkpoint_dir(spark)
    live_model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/feed_lines.parquet"))
    examples = build_presence_features(documents, live_model).checkpoint()

    n_docs = examples.count()
    run = TrainingRun(collect_weights(live_model), n_docs, rate=1 / max(n_docs, 1))
    run_gradient_descent(examples, [run])
    weights_to_model(live_model, run.weights).write.parquet(output_dir)

    return (
        spark.read.parquet(output_dir)
        .join(live_model.select("pos", col("weight").alias("old_weight")), "pos")
        .select(
            "pos",
            "word",
            "old_weight",
            "weight",
            lit(run.iterations).alias("iterations"),
        )
    )


def train_with_checkpoints(
    documents: DataFrame,
    output_dir: str,
    max_iterations: int = SHORT_RUN_ITERATIONS,
    halt_after: int | None = None,
    checkpoint_interval: int = 5,
) -> None:
    """Start a training run in ``output_dir``, or resume it from its last complete checkpoint.

    Writes the ``dictionary`` and ``features`` tables, plus a version of ``progress`` every
    ``checkpoint_interval`` iterations. Each version stores the weights, learning rate and history
    in a single row to keep them consistent. A finished run also writes ``history`` and ``model``.
    ``halt_after`` pauses the run after that iteration.
    """
    spark = documents.sparkSession
    dictionary_table = f"{output_dir}/dictionary"
    feature_table = f"{output_dir}/features"
    progress_table = f"{output_dir}/progress"
    history_table = f"{output_dir}/history"
    model_table = f"{output_dir}/model"
    if latest_version(spark, model_table):
        return

    if not latest_version(spark, dictionary_table):
        make_dictionary(documents).write.parquet(new_version_path(dictionary_table))
    dictionary = spark.read.parquet(latest_version(spark, dictionary_table).path)
    if not latest_version(spark, feature_table):
        features = build_presence_features(documents, broadcast(dictionary))
        features.write.parquet(new_version_path(feature_table))
    examples = spark.read.parquet(latest_version(spark, feature_table).path)

    run = TrainingRun(np.zeros(dictionary.count()), examples.count())
    if last_checkpoint := latest_version(spark, progress_table):
        state = spark.read.parquet(last_checkpoint.path).first()
        history = [IterationRecord(**entry.asDict()) for entry in state.history]
        run = TrainingRun(
            np.array(state.weights), run.n_docs, rate=state.rate, history=history
        )

    def save_checkpoint(run: TrainingRun) -> None:
        if run.iterations % checkpoint_interval == 0 or run.iterations == halt_after:
            history = [entry._asdict() for entry in run.history]
            state = pa.table(
                {"weights": [run.weights], "rate": [run.rate], "history": [history]}
            )
            spark.createDataFrame(state).write.parquet(
                new_version_path(progress_table, run.iterations)
            )

    last_iteration = (
        max_iterations if halt_after is None else min(halt_after, max_iterations)
    )
    run_gradient_descent(examples, [run], last_iteration, after_step=save_checkpoint)

    if run.is_finished(max_iterations):
        history = spark.createDataFrame(run.history, HISTORY_SCHEMA)
        history.repartition(1).write.parquet(new_version_path(history_table))
        weights_to_model(dictionary, run.weights).write.parquet(
            new_version_path(model_table)
        )


def resume_training_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    halt_after: int = 10,
) -> DataFrame:
    """Train up to ``halt_after``, resume from the checkpoint, and return the final model."""
    output_dir = output_dir or new_scratch_path(spark, "resumed-training")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    train_with_checkpoints(documents, output_dir, halt_after=halt_after)
    train_with_checkpoints(documents, output_dir)

    history = spark.read.parquet(latest_version(spark, f"{output_dir}/history").path)
    iterations, final_cost = history.agg(
        count("*"), max_by("cost", "iteration")
    ).first()
    return spark.read.parquet(
        latest_version(spark, f"{output_dir}/model").path
    ).withColumns(
        {"iterations": lit(iterations), "final_cost": lit(final_cost).cast("double")}
    )


def train_candidate(train: DataFrame, feed: DataFrame, test: DataFrame) -> DataFrame:
    """Train a model with a new dictionary on the union of the raw corpus and feed lines.

    The feed also contains revisions of test documents, so all test document ids are excluded to
    prevent data leakage. Text is shuffled only for the few lines that may match a test id; all
    other lines are counted and encoded in their input partitions.
    """
    ensure_checkpoint_dir(train.sparkSession)
    corpus_lines = train.select("line_id", "line_text")
    feed_lines = deduplicate_messages(feed.select("message_id", "line_text"))
    # Salt the join key to avoid skew: doc_id alone sends a heavily edited document to one task.
    all_lines = parse_corpus(corpus_lines.union(feed_lines)).withColumn(
        "salt", pmod(xxhash64("line_id"), lit(DOCUMENT_SALTS))
    )
    test_ids = parse_corpus(test).select("doc_id").distinct()
    salted_keys = all_lines.select(*DOCUMENT, "salt").distinct()
    test_keys = salted_keys.join(test_ids, "doc_id", "left_semi").checkpoint()

    non_test, maybe_test = split_by_key(all_lines, test_keys)
    train_lines = non_test.unionByName(
        maybe_test.join(test_keys, ["doc_id", "salt"], "left_anti")
    )
    dictionary = make_dictionary(train_lines).checkpoint()
    examples = (
        build_presence_features(all_lines, broadcast(dictionary))
        .join(test_keys, list(DOCUMENT), "left_anti")
        .drop("doc_id")
        .checkpoint()
    )
    run = TrainingRun(np.zeros(dictionary.count()), examples.count())
    run_gradient_descent(examples, [run])
    return weights_to_model(dictionary, run.weights)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the corpus and feed, and promote the candidate only if it improves F1.

    ``output_dir`` is a model registry. A new registry starts with the live model active; in an
    existing one, the candidate is compared with that registry's active model. Both models stay
    registered regardless of the outcome.
    """
    registry = output_dir or new_scratch_path(spark, "model-registry")
    ensure_checkpoint_dir(spark)
    train = spark.read.parquet(f"{data_dir}/train_lines.parquet")
    feed = spark.read.parquet(f"{data_dir}/feed_lines.parquet")
    test = spark.read.parquet(f"{data_dir}/test_lines.parquet")

    if get_active_model_name(spark, registry) is None:
        if "live" not in list_registered_models(spark, registry):
            register_model(
                load_model(spark, f"{data_dir}/live_model.parquet"), registry, "live"
            )
        put_in_use(spark, registry, "live", "first model")
    model_names = {
        "live": get_active_model_name(spark, registry),
        "candidate": f"candidate-{len(list_registered_models(spark, registry))}",
    }
    register_model(
        train_candidate(train, feed, test), registry, model_names["candidate"]
    )

    model_paths = list_registered_models(spark, registry)
    live_counts, candidate_counts = (
        score_texts(parse_corpus(test), load_model(spark, model_paths[name])).agg(
            lit(role).alias("model"), *confusion_counts(col("prediction"))
        )
        for role, name in model_names.items()
    )
    metrics = (
        live_counts.unionByName(candidate_counts)
        .withColumn("f1", f1_score())
        .checkpoint()
    )

    f1_by_role = {row.model: row.f1 or 0.0 for row in metrics.collect()}
    best_role = "candidate" if f1_by_role["candidate"] > f1_by_role["live"] else "live"
    if best_role == "candidate":
        reason = f"F1 of {f1_by_role['candidate']:.4f} against {f1_by_role['live']:.4f}"
        put_in_use(spark, registry, model_names["candidate"], reason)
    return metrics.withColumn("in_use", col("model") == best_role)
