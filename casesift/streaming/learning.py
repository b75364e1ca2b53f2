"""Update the model from the feed with daily gradient steps or drift-triggered retraining."""

import logging
import threading
from collections import Counter
from collections.abc import Mapping, Sequence
from concurrent.futures import Executor, ThreadPoolExecutor
from datetime import date
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    size,
    sort_array,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from casesift.functions.logistic import (
    COUNTS,
    N_BINS,
    confusion_counts,
    probability_bin,
)
from casesift.functions.text import utc_day
from casesift.operators.descent import sum_over_examples
from casesift.operators.features import DOCUMENT, encode_words, parse_corpus
from casesift.operators.kernels import SparseBatch
from casesift.operators.lookups import filter_seen_deliveries
from casesift.operators.scoring import score_features
from casesift.plans.training import train_candidate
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
    latest_version,
    list_versions,
    new_version_path,
    new_scratch_path,
    versions_newest_first,
    write_with_metrics,
)
from casesift.streaming.feed import (
    FEED_FILES,
    FEED_OPTIONS,
    FEED_SCHEMA,
    AVAILABLE_NOW_TRIGGER,
    deduplicate_stream,
    encode_and_deduplicate_stream,
)

log = logging.getLogger(__name__)

# Drift is detected if either threshold is exceeded: the population stability index of the scores
# (the conventional cutoff), or the rise in out-of-vocabulary (OOV) rate over the test corpus.
MAX_SCORE_DRIFT = 0.25
MAX_UNKNOWN_RISE = 0.02

# Minimum sample size: counts accumulate across batches until this many messages are scored.
MIN_MESSAGES = 50

DECISION_SCHEMA = (
    "batch_id bigint, model string, n_scored bigint, n_judged bigint, f1 double, "
    "score_drift double, unknown_share double, action string, rival string, next_model string, "
    "error string"
)
CARRIED_SCHEMA = "evidence map<string, bigint>, n_needed bigint, retrained_in bigint"


class AdaptationDecision(NamedTuple):
    """A row of the adaptive stream's decision log: model metrics and the action taken.

    ``n_scored`` covers the current batch. The three metrics cover the ``n_judged`` messages since
    the last evaluation, whose counts accumulate in ``evidence`` until the sample size reaches
    ``n_needed``. ``rival`` is the candidate whose training started in batch ``retrained_in`` or,
    during probation, the rollback model.
    """

    batch_id: int = -1
    model: str | None = None
    n_scored: int = 0
    n_judged: int = 0
    f1: float = 0.0
    score_drift: float = 0.0
    unknown_share: float = 0.0
    action: str = "keep"
    rival: str | None = None
    next_model: str | None = None
    error: str | None = None
    evidence: Mapping[str, int] | None = None
    n_needed: int = MIN_MESSAGES
    retrained_in: int | None = None


def residual_sums_and_counts(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return each word's sum of residuals (``probability - label``) and its example count."""

    def aggregate_batch(batch):
        matrix = SparseBatch(batch, len(weights))
        residuals = matrix.losses_and_probabilities(weights)[1] - matrix.labels
        return [matrix.word_sums(residuals), matrix.word_sums(np.ones_like(residuals))]

    return sum_over_examples(
        examples.select("label", "indices"), aggregate_batch, (2, len(weights))
    )


def stream_online_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Update the live model with one descent step per arrival day, using the day's mean gradient.

    Each day's model is written to ``<output_dir>/models``, tagged with that day. A day may span
    several batches, so the model also stores its start-of-day weights and the day's running sums;
    a later batch adds to the sums and recomputes the step. If late data arrives for an earlier day,
    subsequent days are also recomputed from ``<output_dir>/examples``. The result is therefore
    independent of file arrival order.
    """
    output_dir = output_dir or new_scratch_path(spark, "online-training")
    model_table = f"{output_dir}/models"
    example_table = f"{output_dir}/examples"
    live_model = load_model(spark, f"{data_dir}/live_model.parquet")
    initial_model = weights_to_model(
        live_model, collect_weights(live_model)
    ).withColumn("n_examples", lit(0).cast("long"))

    def train_on_batch(messages: DataFrame, batch_id: int) -> None:
        # Partition the examples by day so that each gradient step skips other days' files.
        path = new_version_path(example_table, batch_id, "batch")
        rebalanced_df = messages.withColumn("of_day", col("day")).hint(
            "rebalance", "day"
        )
        rebalanced_df.write.partitionBy("of_day").parquet(path)
        reader = spark.read.schema(messages.schema).option("recursiveFileLookup", True)
        examples = reader.parquet(path)
        (first_day,) = examples.agg(F.min("day")).first()
        if first_day is None:
            return

        # Resume from the most recent model this batch does not invalidate, normally the latest one.
        base_model = initial_model
        base_day = None
        has_late_data = False
        for version in versions_newest_first(spark, model_table, before=batch_id):
            if date.fromisoformat(version.tag) <= first_day:
                base_model = spark.read.parquet(version.path)
                base_day = date.fromisoformat(version.tag)
                break
            has_late_data = True
        if has_late_data:
            previous_paths = [
                v.path for v in versions_newest_first(spark, example_table, batch_id)
            ]
            examples = examples.union(
                reader.parquet(*previous_paths).where(col("day") > first_day)
            )
        model = base_model.toArrow().sort_by("pos").to_pandas()

        for day, n_examples in sorted(examples.groupBy("day").count().collect()):
            if day != base_day:
                model = model.assign(
                    day_start=model["weight"], day_residual=0.0, day_examples=0
                )
            residual_sums, example_counts = residual_sums_and_counts(
                examples.where(col("day") == day), model["day_start"].to_numpy()
            )
            model["n_examples"] += example_counts.astype(np.int64)
            model["day_residual"] += residual_sums
            model["day_examples"] += n_examples
            model["weight"] = (
                model["day_start"] - model["day_residual"] / model["day_examples"]
            )
            spark.createDataFrame(pa.Table.from_pandas(model)).coalesce(
                1
            ).write.parquet(new_version_path(model_table, batch_id, day.isoformat()))

    # No per-trigger limit: it could cause later days to be processed first and then recomputed.
    deliveries = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFileAge", FEED_OPTIONS["maxFileAge"])
        .parquet(f"{data_dir}/{FEED_FILES}")
        .select("message_id", utc_day(col("received_at")).alias("day"), "line_text")
    )
    (
        encode_and_deduplicate_stream(
            parse_corpus(deliveries).drop("doc_id"), live_model, ["indices"]
        )
        .where(size("indices") > 0)
        .writeStream.foreachBatch(train_on_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )

    latest = latest_version(spark, model_table)
    trained_model = spark.read.parquet(latest.path) if latest else initial_model
    return trained_model.select("pos", "word", "weight", "n_examples")


def score_with_coverage(
    texts: DataFrame, model: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Score texts and count all (``n_tokens``) and in-vocabulary (``n_known``) tokens in one pass."""
    features = (
        encode_words(texts, model, keep_unknown=True)
        .groupBy(*keys)
        .agg(
            count("word").alias("n_tokens"),
            count("pos").alias("n_known"),
            sort_array(collect_set("pos")).alias("indices"),
        )
    )
    return score_features(features, model)


def monitoring_counts() -> list[Column]:
    """Return model monitoring aggregates. All are counts, so they are additive across batches."""
    score_bin = probability_bin(col("probability"))
    return [
        count("margin").alias("n_scored"),
        *confusion_counts(col("prediction")),
        *[count_if(score_bin == i).alias(f"band_{i}") for i in range(N_BINS)],
        zeroifnull(F.sum("n_tokens")).alias("n_tokens"),
        zeroifnull(F.sum(col("n_tokens") - col("n_known"))).alias("n_unknown"),
    ]


def compute_f1(counts: Counter, prefix: str = "") -> float:
    tp, fp, fn = (counts[prefix + name] for name in ("tp", "fp", "fn"))
    return 2 * tp / (2 * tp + fp + fn) if tp else 0.0


def compute_oov_rate(counts: Counter) -> float:
    return counts["n_unknown"] / max(counts["n_tokens"], 1)


def compute_score_drift(counts: Counter, baseline: Counter) -> float:
    """Return the population stability index (PSI) of the scores, smoothing each bin count by 0.5."""
    bin_counts = [
        [sample[f"band_{i}"] for i in range(N_BINS)] for sample in (counts, baseline)
    ]
    actual, expected = (row / row.sum() for row in np.add(bin_counts, 0.5))
    return float(np.sum((actual - expected) * np.log(actual / expected)))


def start_adaptive_scoring(
    spark: SparkSession,
    feed_path: str,
    data_dir: str,
    registry: str,
    output_dir: str,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    background: Executor | None = None,
) -> StreamingQuery:
    """Start a streaming query that scores the feed and retrains its model when drift is detected.

    Each batch is scored with the registry's active model and appended to
    ``<output_dir>/predictions``. One action per batch is logged in ``<output_dir>/decisions``:

    ``retrain``
        The feed has drifted from the test corpus. A candidate is trained on the training corpus
        and the messages scored so far, on a ``background`` thread, while the stream keeps running.
    ``promote``, ``reject`` or ``fail``
        Retraining has ended. The candidate is promoted if it has a higher F1 on the test corpus
        than the active model. If training failed or was interrupted, the row records the ``error``.
    ``confirm`` or ``roll back``
        A promoted model has scored enough unseen messages. It is rolled back if the previous model
        has a higher F1 on them, and confirmed otherwise. Until then the action is ``probation``.
    ``keep``
        No change is needed yet.

    Decisions use counts accumulated across batches, so small batches do not delay them. After an
    unsuccessful retraining, the next attempt requires twice as many drifted messages. All of this
    state is persisted in the decision log, so the job can be restarted.
    """
    prediction_table = f"{output_dir}/predictions"
    decision_table = f"{output_dir}/decisions"
    baseline_table = f"{output_dir}/baselines"
    failure_table = f"{output_dir}/failures"
    if get_active_model_name(spark, registry) is None:
        raise LookupError(f"no model is in use in {registry}")
    train_df = spark.read.parquet(f"{data_dir}/train_lines.parquet")
    test_df = spark.read.parquet(f"{data_dir}/test_lines.parquet")
    keys = ["message_id", "doc_id", "label", "received_at"]
    background = background or ThreadPoolExecutor(max_workers=1)
    is_retraining = threading.Event()

    @cache
    def get_model(model_name: str) -> DataFrame:
        return load_model(spark, list_registered_models(spark, registry)[model_name])

    @cache
    def get_baseline(model_name: str) -> Counter:
        """Return a model's monitoring counts on the test corpus, computed once and persisted."""
        paths = {
            version.tag: version.path
            for version in list_versions(spark, baseline_table)
        }
        if model_name not in paths:
            scores = score_with_coverage(
                parse_corpus(test_df), get_model(model_name), DOCUMENT
            )
            paths[model_name] = new_version_path(baseline_table, len(paths), model_name)
            scores.agg(*monitoring_counts()).write.parquet(paths[model_name])
        return Counter(spark.read.parquet(paths[model_name]).first().asDict())

    def retrain(model_name: str, batch_id: int) -> None:
        # Under fair scheduling, a dedicated pool keeps training from blocking the stream.
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", "retraining")
        try:
            # Exclude any unprocessed backlog, since the candidate will be evaluated on it later.
            scored_batches = versions_newest_first(
                spark, prediction_table, before=batch_id + 1
            )
            feed = spark.read.schema(FEED_SCHEMA).parquet(feed_path)
            feed = filter_seen_deliveries(
                feed, [batch.path for batch in scored_batches]
            )
            register_model(
                train_candidate(train_df, feed, test_df), registry, model_name
            )
            get_baseline(model_name)
        except Exception as error:
            log.exception("retraining failed; the model in use stays")
            failure_df = spark.range(1, numPartitions=1).select(
                lit(repr(error)).alias("error")
            )
            failure_df.write.parquet(
                new_version_path(failure_table, batch_id, model_name)
            )
        finally:
            is_retraining.clear()

    def score_batch(
        messages: DataFrame, batch_id: int, previous: AdaptationDecision
    ) -> AdaptationDecision:
        """Write a batch's predictions and return a pending decision with updated metrics."""
        model_name = get_active_model_name(spark, registry)
        path = new_version_path(prediction_table, batch_id, "batch")
        scores = score_with_coverage(messages, get_model(model_name), keys)
        counts = write_with_metrics(
            scores.withColumn("model", lit(model_name)), path, *monitoring_counts()
        )
        running_counts = Counter(counts) + Counter(
            previous.evidence if previous.model == model_name else {}
        )
        return previous._replace(
            batch_id=batch_id,
            model=model_name,
            n_scored=counts["n_scored"],
            n_judged=running_counts["n_scored"],
            f1=compute_f1(running_counts),
            score_drift=compute_score_drift(running_counts, get_baseline(model_name)),
            unknown_share=compute_oov_rate(running_counts),
            action="keep",
            next_model=model_name,
            error=None,
            evidence=running_counts,
        )

    def evaluate_promoted_model(
        current: AdaptationDecision, messages: DataFrame
    ) -> AdaptationDecision:
        scores = score_with_coverage(messages, get_model(current.rival), keys)
        counts = scores.agg(*monitoring_counts()).first()
        running_counts = current.evidence + Counter(
            {f"rival_{name}": counts[name] for name in COUNTS}
        )
        if current.n_judged < MIN_MESSAGES:
            return current._replace(action="probation", evidence=running_counts)
        if compute_f1(running_counts, "rival_") > current.f1:
            return current._replace(
                action="roll back", next_model=current.rival, rival=None, evidence=None
            )
        return current._replace(
            action="confirm", rival=None, evidence=None, n_needed=MIN_MESSAGES
        )

    def evaluate_candidate(current: AdaptationDecision) -> AdaptationDecision:
        if is_retraining.is_set():
            return current
        if all(
            version.tag != current.rival
            for version in list_versions(spark, baseline_table)
        ):
            error = "the job was stopped"
            failure = latest_version(spark, failure_table)
            if failure and failure.number == current.retrained_in:
                error = spark.read.parquet(failure.path).first().error
            return current._replace(action="fail", rival=None, error=error)
        if compute_f1(get_baseline(current.rival)) > compute_f1(
            get_baseline(current.model)
        ):
            return current._replace(
                action="promote", rival=current.model, next_model=current.rival
            )
        return current._replace(action="reject", rival=None)

    def retrain_if_drifted(current: AdaptationDecision) -> AdaptationDecision:
        if current.n_judged < current.n_needed:
            return current
        max_oov_rate = compute_oov_rate(get_baseline(current.model)) + MAX_UNKNOWN_RISE
        if (
            current.score_drift <= MAX_SCORE_DRIFT
            and current.unknown_share <= max_oov_rate
        ):
            return current._replace(evidence=None, n_needed=MIN_MESSAGES)
        candidate_name = f"retrained-{len(list_registered_models(spark, registry))}"
        is_retraining.set()
        background.submit(retrain, candidate_name, current.batch_id)
        return current._replace(
            action="retrain",
            rival=candidate_name,
            evidence=None,
            n_needed=2 * current.n_judged,
            retrained_in=current.batch_id,
        )

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        # Always consume the whole batch, even on replay, so that the state store commits.
        messages.persist().count()
        previous = AdaptationDecision()
        if latest := latest_version(spark, decision_table):
            previous = AdaptationDecision(
                **spark.read.parquet(latest.path).first().asDict()
            )

        decision = previous
        if previous.batch_id < batch_id:
            current = score_batch(messages, batch_id, previous)
            if previous.action in ("promote", "probation"):
                decision = evaluate_promoted_model(current, messages)
            else:
                decision = (
                    evaluate_candidate(current)
                    if current.rival
                    else retrain_if_drifted(current)
                )
            row = decision._replace(evidence=dict(decision.evidence or {}))
            decision_df = spark.createDataFrame(
                [row], f"{DECISION_SCHEMA}, {CARRIED_SCHEMA}"
            )
            decision_df.coalesce(1).write.parquet(
                new_version_path(decision_table, batch_id, "batch")
            )

        # Switch models after logging, so a replay applies the logged decision and never makes another.
        if decision.next_model not in (
            decision.model,
            get_active_model_name(spark, registry),
        ):
            put_in_use(spark, registry, decision.next_model, decision.action)
        messages.unpersist()

    deliveries = (
        spark.readStream.schema(FEED_SCHEMA).options(**FEED_OPTIONS).parquet(feed_path)
    )
    return (
        parse_corpus(
            deduplicate_stream(
                deliveries.select("message_id", "received_at", "line_text")
            )
        )
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
