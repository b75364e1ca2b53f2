"""Full-batch gradient descent for L2-regularized logistic regression.

The cost is the total log loss plus ``penalty`` times the sum of squared weights. Each iteration is
one Spark job over cached examples: tasks aggregate the loss and gradient per partition, and the
driver collects a single dictionary-length vector. Multiple runs can share each pass, so a
hyperparameter sweep or cross-validation costs little more than a single run.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from casesift.operators.features import (
    DICTIONARY_SIZE,
    make_dictionary,
    build_presence_features,
)
from casesift.operators.kernels import SparseBatch
from casesift.sources.storage import ensure_checkpoint_dir, short_lived_shuffles

log = logging.getLogger(__name__)

# Default hyperparameters: L2 regularization strength, the learning rate multipliers (grow when the
# cost decreases, shrink otherwise), and the convergence tolerance on the step norm.
PENALTY = 10.0
RATE_GROWTH = 1.05
RATE_SHRINK = 0.5
TOLERANCE = 0.001

# Full runs start from a fixed, conservative learning rate and allow more iterations.
FULL_RUN_RATE = 1e-7
FULL_RUN_ITERATIONS = 400

# Short runs divide this initial learning rate by the document count to suit any corpus size.
SHORT_RUN_RATE = 10.0
SHORT_RUN_ITERATIONS = 30

# Approximate number of partial sums merged per task during tree aggregation.
SUM_FAN_IN = 64

HISTORY_SCHEMA = "iteration int, cost double, learning_rate double, step_norm double, converged boolean"


class TrainingSet(NamedTuple):
    """A featurized training corpus: its dictionary and one feature row per document."""

    dictionary: DataFrame
    examples: DataFrame
    n_words: int
    n_docs: int


class IterationRecord(NamedTuple):
    """Metrics for one training iteration. The cost is measured before the weight update."""

    iteration: int
    cost: float
    learning_rate: float
    step_norm: float
    converged: bool


@dataclass
class TrainingRun:
    """State of one gradient descent run. Persisting these fields is enough to resume it.

    ``rate`` is the learning rate for the next step and defaults to the short-run rate.
    ``trainable`` can mask out features that are not in this run's dictionary.
    """

    weights: np.ndarray
    n_docs: int
    rate: float | None = None
    penalty: float = PENALTY
    trainable: np.ndarray | bool = True
    growth: float = RATE_GROWTH
    shrink: float = RATE_SHRINK
    tolerance: float = TOLERANCE
    history: list[IterationRecord] = field(default_factory=list)

    def __post_init__(self) -> None:
        if self.rate is None:
            self.rate = SHORT_RUN_RATE / max(self.n_docs, 1)

    @property
    def iterations(self) -> int:
        return len(self.history)

    @property
    def converged(self) -> bool:
        return bool(self.history) and self.history[-1].converged

    @property
    def final_cost(self) -> float:
        """The cost before the last step, or 0 if no steps were taken (e.g. no training data)."""
        return self.history[-1].cost if self.history else 0.0

    def is_finished(self, max_iterations: int) -> bool:
        return self.n_docs == 0 or self.converged or self.iterations >= max_iterations

    def take_step(self, loss: float, loss_gradient: np.ndarray) -> None:
        """Apply one gradient step, then adapt the learning rate. Overshoots are not rolled back."""
        cost = float(loss + self.penalty * np.square(self.weights).sum())
        step = self.rate * (
            loss_gradient * self.trainable + 2 * self.penalty * self.weights
        )
        self.record_step(cost, float(np.sqrt(np.square(step).sum())))
        self.weights = self.weights - step

    def record_step(self, cost: float, step_norm: float) -> None:
        """Record a step with its pre-update cost and current learning rate, then adapt the rate."""
        if not np.isfinite(cost):
            raise FloatingPointError(
                "the descent has diverged; start from a lower rate"
            )
        improved = not self.history or cost < self.history[-1].cost
        self.history.append(
            IterationRecord(
                self.iterations + 1,
                cost,
                self.rate,
                step_norm,
                step_norm < self.tolerance,
            )
        )
        self.rate *= self.growth if improved else self.shrink


def build_training_set(
    documents: DataFrame, dictionary_size: int = DICTIONARY_SIZE
) -> TrainingSet:
    """Build the dictionary and word-presence features from ``doc_id``, ``label`` and ``text``.

    Both are checkpointed, so losing an executor during training only requires re-reading its
    feature partitions instead of making two more passes over the text.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    dictionary_df = make_dictionary(documents, dictionary_size).checkpoint()
    examples_df = (
        build_presence_features(documents, broadcast(dictionary_df))
        .drop("doc_id")
        .checkpoint()
    )
    return TrainingSet(
        dictionary_df, examples_df, dictionary_df.count(), examples_df.count()
    )


def pack_examples(examples_df: DataFrame) -> DataFrame:
    """Serialize each Arrow batch of training columns into one binary ``block`` for caching.

    Scanning cached rows reconverts every index to Arrow, whereas scanning blocks only copies bytes.
    """

    def serialize_batches(batches):
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    columns = [
        c
        for c in ("label", "indices", "values", "importance")
        if c in examples_df.columns
    ]
    return examples_df.select(columns).mapInArrow(serialize_batches, "block binary")


def sum_over_examples(
    examples_df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch of ``examples_df`` and sum the resulting arrays.

    Spark has no vector aggregate, and exploding to one row per feature makes a pass several times
    slower, so each task emits a single vector instead. Executors tree-aggregate these in a
    deterministic order, and the driver collects one vector regardless of corpus size. Accepts
    either plain examples or the output of ``pack_examples``.
    """
    is_packed = examples_df.columns == ["block"]

    def sum_partition(batches):
        if is_packed:
            blocks = (
                block.as_buffer() for batch in batches for block in batch["block"]
            )
            batches = (pa.ipc.open_stream(block).read_next_batch() for block in blocks)
        total = np.zeros(shape)
        for batch in batches:
            total += batch_fn(batch)
        yield pa.record_batch({"total": [total.tobytes()]})

    def merge_partial_sums(batches):
        total = np.zeros(shape)
        for batch in batches:
            for partial_sum in batch["total"]:
                total += np.frombuffer(partial_sum.as_py()).reshape(shape)
        yield pa.record_batch({"total": [total.tobytes()]})

    totals_df = examples_df.mapInArrow(sum_partition, "total binary")
    n_partitions = examples_df.rdd.getNumPartitions()
    with short_lived_shuffles(examples_df.sparkSession):
        while n_partitions > 1:
            n_partitions = math.ceil(n_partitions / SUM_FAN_IN)
            totals_df = (
                totals_df.withColumn("task", spark_partition_id())
                .repartition(n_partitions)
                .sortWithinPartitions("task")
                .mapInArrow(merge_partial_sums, "total binary")
            )
        partial_sums = (
            np.frombuffer(row.total).reshape(shape) for row in totals_df.collect()
        )
    return sum(partial_sums, np.zeros(shape))


def loss_and_gradient(
    examples_df: DataFrame, weights: dict[int, np.ndarray]
) -> dict[int, tuple[float, np.ndarray]]:
    """Compute the total log loss and gradient for each run's weights in one pass over the data."""
    n_words = len(next(iter(weights.values())))

    def aggregate_batch(batch):
        matrix = SparseBatch(batch, n_words)
        if is_weighted := "importance" in batch.column_names:
            importance = (
                batch["importance"].flatten().to_numpy().reshape(batch.num_rows, -1)
            )

        sums = np.empty((len(weights), 1 + n_words))
        for row, (run_idx, run_weights) in zip(sums, weights.items()):
            sample_weights = importance[:, run_idx] if is_weighted else 1.0
            losses, probabilities = matrix.losses_and_probabilities(run_weights)
            row[0] = np.sum(sample_weights * losses)
            row[1:] = matrix.word_sums(sample_weights * (probabilities - matrix.labels))
        return sums

    sums = sum_over_examples(examples_df, aggregate_batch, (len(weights), 1 + n_words))
    return {run_idx: (row[0], row[1:]) for run_idx, row in zip(weights, sums)}


def run_gradient_descent(
    examples_df: DataFrame,
    runs: Sequence[TrainingRun],
    max_iterations: int = SHORT_RUN_ITERATIONS,
    after_step: Callable[[TrainingRun], None] | None = None,
) -> None:
    """Train each run in place until it converges or reaches ``max_iterations`` total iterations.

    ``examples_df`` must have ``label`` and non-empty ``indices``. The optional ``importance`` array
    column holds one sample weight per run; a weight of 0 excludes the example from that run.
    """
    examples_df = pack_examples(examples_df).persist()
    try:
        while active_weights := {
            run_idx: run.weights
            for run_idx, run in enumerate(runs)
            if not run.is_finished(max_iterations)
        }:
            for run_idx, (loss, gradient) in loss_and_gradient(
                examples_df, active_weights
            ).items():
                run = runs[run_idx]
                run.take_step(loss, gradient)
                iteration, cost, _, step_norm, _ = run.history[-1]
                log.info(
                    "run %d, iteration %d: cost %f, step %g",
                    run_idx,
                    iteration,
                    cost,
                    step_norm,
                )
                if after_step:
                    after_step(run)
    finally:
        examples_df.unpersist()
