"""Train to a guaranteed optimality gap, with no learning rate to tune.

On a large corpus, training time is dominated by the number of passes. Gradient descent needs many
because word features are ill-conditioned: the curvature of the cost is thousands of times higher
for a common word than for a rare one. ``minimize`` computes this curvature with the gradient and
uses it as a preconditioner, so it typically converges in a few dozen passes. A corpus with many
duplicates can take far more. Passes are unlimited by default: jobs checkpoint their weights to
``progress_dir`` and resume from there when restarted with the same directory.
"""

import logging
import math
from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from casesift.functions.logistic import predict, sigmoid
from casesift.operators.descent import (
    PENALTY,
    loss_and_gradient,
    pack_examples,
    sum_over_examples,
    build_training_set,
)
from casesift.operators.features import (
    DICTIONARY_SIZE,
    encode_words,
    explode_words,
    make_dictionary,
    parse_corpus,
    build_presence_features,
)
from casesift.operators.kernels import SparseBatch
from casesift.operators.scoring import margins_by_run, score_features
from casesift.sources.models import weights_to_model, collect_weights
from casesift.sources.storage import (
    ensure_checkpoint_dir,
    latest_version,
    new_version_path,
    path_exists,
    fail_if_exists,
    new_scratch_path,
)

log = logging.getLogger(__name__)

# Training stops once the cost is provably within this relative tolerance of the minimum.
COST_TOLERANCE = 0.001
TERM_FREQUENCY_TOLERANCE = 0.01

REMEMBERED_STEPS = 30
SAVE_EVERY = 20

# After this many consecutive passes without a lower cost or gradient norm, training is considered
# stalled by floating-point error.
STALLED_PASSES = 200

# Term frequencies are about 100x smaller than presence features. Their weights must be 100x larger,
# so the L2 penalty is 10,000x smaller.
TERM_FREQUENCY_PENALTY = 0.001

# L1 penalty per training document.
SPARSITY = 0.001

# Allowed violation of a sparse model's optimality conditions, as a fraction of the L1 penalty, and
# the successively tighter MLlib convergence tolerances used to meet it.
SPARSE_SLACK = 0.1
SPARSE_TOLERANCES = (1e-7, 1e-10, 1e-13)


def dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads stall under CPU contention with Spark."""
    return float(np.sum(left * right))


class CostEvaluation(NamedTuple):
    """The cost and its first and second derivatives at one weight vector.

    The Hessian is approximated as ``diag(spread) + curvature * outer(mean, mean)``: the feature
    variances, plus a rank-one term for the co-occurrence of common words. ``max_excess`` is an
    upper bound on the optimality gap (the cost minus its minimum).
    """

    weights: np.ndarray
    cost: float
    gradient: np.ndarray
    curvature: float
    mean: np.ndarray
    spread: np.ndarray
    max_excess: float

    def divide_by_hessian(self, vector: np.ndarray) -> np.ndarray:
        """Apply the inverse of the approximate Hessian using the Sherman-Morrison formula."""
        scaled_mean = self.mean / self.spread
        factor = self.curvature / (1 + self.curvature * dot(scaled_mean, self.mean))
        return vector / self.spread - factor * dot(scaled_mean, vector) * scaled_mean


def evaluate_candidates(
    examples: DataFrame, candidates: Sequence[np.ndarray], penalty: float
) -> list[CostEvaluation]:
    """Evaluate several weight vectors in one pass. Without ``values``, features are binary."""
    n_words = len(candidates[0])

    def compute_batch_sums(batch):
        matrix, sums = SparseBatch(batch, n_words), []
        for weights in candidates:
            losses, probabilities = matrix.losses_and_probabilities(weights)
            gradient = matrix.word_sums(probabilities - matrix.labels)
            # The first and second moments of each feature, weighted by the examples' curvature.
            curvatures = probabilities * (1 - probabilities)
            first_moment = matrix.word_sums(curvatures)
            second_moment = (
                first_moment
                if matrix.values is None
                else matrix.word_sums(curvatures, power=2)
            )
            sums.append(
                np.concatenate(
                    [
                        [losses.sum(), curvatures.sum()],
                        gradient,
                        first_moment,
                        second_moment,
                    ]
                )
            )
        return np.array(sums)

    evaluations = []
    totals = sum_over_examples(
        examples, compute_batch_sums, (len(candidates), 2 + 3 * n_words)
    )
    for weights, total in zip(candidates, totals):
        loss, curvature = total[:2].tolist()
        loss_gradient, first_moment, second_moment = total[2:].reshape(3, n_words)
        gradient = loss_gradient + 2 * penalty * weights
        mean = first_moment / curvature if curvature else first_moment
        evaluations.append(
            CostEvaluation(
                weights=weights,
                cost=loss + penalty * dot(weights, weights),
                gradient=gradient,
                curvature=curvature,
                mean=mean,
                spread=np.maximum(second_moment - first_moment * mean, 0) + 2 * penalty,
                # The L2 penalty makes the cost strongly convex, which bounds the optimality gap.
                max_excess=dot(gradient, gradient) / (4 * penalty),
            )
        )
    return evaluations


def cost_stopping_rule(tolerance: float) -> Callable[[CostEvaluation], bool]:
    """Return a stopping rule that bounds the relative optimality gap by ``tolerance``."""
    return lambda point: point.max_excess <= tolerance * (point.cost - point.max_excess)


def probability_stopping_rule(
    max_error: float, max_words_per_doc: int
) -> Callable[[CostEvaluation], bool]:
    """Return a stopping rule that keeps each probability within ``max_error`` of the optimum's.

    The weights are within |gradient| / (2 * penalty) of the optimum, a margin over k words within
    sqrt(k) times that, and the derivative of the sigmoid is at most 1/4.
    """
    max_gradient_norm = 8 * PENALTY * max_error / math.sqrt(max(max_words_per_doc, 1))
    return lambda point: dot(point.gradient, point.gradient) <= max_gradient_norm**2


def minimize(
    examples: DataFrame,
    n_words: int,
    is_done: Callable[[CostEvaluation], bool],
    penalty: float = PENALTY,
    progress_dir: str | None = None,
    max_passes: float = math.inf,
    step_lengths: Sequence[float] = (1.0,),
) -> tuple[CostEvaluation, int]:
    """Minimize the regularized cost with preconditioned L-BFGS; return the result and pass count.

    Starts from the latest checkpoint in ``progress_dir``, or from zero weights if there is none.
    Each pass runs a line search over all ``step_lengths`` and takes the best. More step lengths
    mean more computation per pass but fewer wasted passes.
    """
    spark = examples.sparkSession
    progress_dir = progress_dir or new_scratch_path(spark, "training-progress")
    log.info("progress is saved in %s", progress_dir)
    initial_weights, passes = np.zeros(n_words), 1
    if checkpoint := latest_version(spark, progress_dir):
        initial_weights = np.array(spark.read.parquet(checkpoint.path).first().weights)
        passes = checkpoint.number + 1
        if len(initial_weights) != n_words:
            raise ValueError(
                f"the progress in {progress_dir} belongs to another dictionary"
            )

    examples = pack_examples(examples).persist()
    try:
        (point,) = evaluate_candidates(examples, [initial_weights], penalty)
        history, scale = deque(maxlen=REMEMBERED_STEPS), 1.0
        best_metrics, last_improved_pass = (
            np.array([point.cost, point.max_excess]),
            passes,
        )
        while not is_done(point) and passes < max_passes:
            direction = search_direction(point, history)
            candidates = [
                point.weights + scale * length * direction for length in step_lengths
            ]
            best = min(
                evaluate_candidates(examples, candidates, penalty),
                key=lambda result: result.cost,
            )
            passes += 1
            log.info(
                "pass %d: cost %s, at most %s too high",
                passes,
                best.cost,
                best.max_excess,
            )

            # Near the minimum, floating-point error can hide a decrease in cost. The cost is
            # convex, so a non-positive directional derivative also confirms the improvement.
            if best.cost < point.cost or dot(best.gradient, direction) <= 0:
                step, gradient_delta = (
                    best.weights - point.weights,
                    best.gradient - point.gradient,
                )
                if dot(step, gradient_delta) > 0:
                    history.append((step, gradient_delta))
                point, scale = best, 1.0
            else:
                scale *= min(step_lengths) / (4 * max(step_lengths))

            if passes % SAVE_EVERY == 0:
                weights_df = spark.createDataFrame(
                    pa.table({"weights": [point.weights]})
                )
                weights_df.write.parquet(new_version_path(progress_dir, passes))
            if np.less([point.cost, point.max_excess], best_metrics).any():
                best_metrics, last_improved_pass = (
                    np.minimum([point.cost, point.max_excess], best_metrics),
                    passes,
                )
            elif passes - last_improved_pass >= STALLED_PASSES:
                raise ArithmeticError(
                    "rounding keeps training from getting closer to the minimum; go on from "
                    f"{progress_dir} with a wider tolerance"
                )
    finally:
        examples.unpersist()
    return point, passes


def search_direction(
    point: CostEvaluation, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over a history of (step, gradient delta) pairs."""
    direction = -point.gradient
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(dot(step, direction) / dot(step, gradient_delta))
        direction = direction - alphas[-1] * gradient_delta
    direction = point.divide_by_hessian(direction)
    if history:
        step, gradient_delta = history[-1]
        direction *= dot(step, gradient_delta) / dot(
            gradient_delta, point.divide_by_hessian(gradient_delta)
        )
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - dot(gradient_delta, direction) / dot(step, gradient_delta)
        ) * step
    return direction


def train_to_optimum(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    progress_dir: str | None = None,
    tolerance: float = COST_TOLERANCE,
) -> DataFrame:
    """Train and save the word-presence model, by default to within 0.1% of its minimum cost."""
    output_dir = output_dir or new_scratch_path(spark, "optimal-model")
    fail_if_exists(spark, output_dir)
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    dictionary, examples, n_words, n_docs = build_training_set(documents)

    optimum, _ = minimize(
        examples, n_words, cost_stopping_rule(tolerance), progress_dir=progress_dir
    )
    weights_to_model(dictionary, optimum.weights).write.parquet(output_dir)
    return spark.read.parquet(output_dir).withColumns(
        {"n_docs": lit(n_docs).cast("long"), "cost": lit(optimum.cost)}
    )


def train_from_features(
    spark: SparkSession,
    features_dir: str,
    output_dir: str,
    progress_dir: str | None = None,
    max_error: float = 0.01,
) -> DataFrame:
    """Train and save a model from the output of ``build_feature_table``, without the corpus.

    The probability of any document, in this corpus or another, is within ``max_error`` of its value
    at the optimum. The model also records ``n_train``, the number of training documents.
    If ``features_dir`` was written by ``update_feature_table``, its latest version is used.
    """
    fail_if_exists(spark, output_dir)
    if path_exists(spark, f"{features_dir}/versions"):
        features_dir = latest_version(spark, f"{features_dir}/versions").path
    dictionary = spark.read.parquet(f"{features_dir}/dictionary")
    examples = spark.read.parquet(f"{features_dir}/features")
    n_words = dictionary.count()

    is_done = probability_stopping_rule(max_error, n_words)
    optimum, _ = minimize(examples, n_words, is_done, progress_dir=progress_dir)
    model = weights_to_model(dictionary, optimum.weights)
    model.withColumn("n_train", lit(examples.count()).cast("long")).write.parquet(
        output_dir
    )
    return spark.read.parquet(output_dir)


def train_in_few_passes(
    spark: SparkSession, data_dir: str, max_passes: int = 10
) -> DataFrame:
    """Approximately minimize the cost in at most ``max_passes`` passes over the training set.

    Training stops early once it has provably achieved 99% of the possible cost reduction from zero
    weights.
    """
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    dictionary, examples, n_words, n_docs = build_training_set(documents)

    cost_at_zero = n_docs * np.log(2)
    point, passes = minimize(
        examples,
        n_words,
        is_done=lambda point: point.max_excess <= 0.01 * (cost_at_zero - point.cost),
        max_passes=max_passes,
        step_lengths=(0.1, 0.4, 1.0, 2.0),
    )
    return weights_to_model(dictionary, point.weights).withColumns(
        {
            "n_docs": lit(n_docs).cast("long"),
            "passes": lit(passes),
            "cost": lit(point.cost),
        }
    )


def train_on_term_frequency(
    spark: SparkSession,
    data_dir: str,
    progress_dir: str | None = None,
    tolerance: float = TERM_FREQUENCY_TOLERANCE,
) -> DataFrame:
    """Train on term frequencies, normalized by each document's number of dictionary tokens."""
    ensure_checkpoint_dir(spark)
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    dictionary = make_dictionary(documents).checkpoint()
    examples = (
        encode_words(documents, broadcast(dictionary))
        .groupBy("doc_id", "label", "pos")
        .agg(count("*").alias("n"))
        .groupBy("doc_id", "label")
        .agg(
            sort_array(collect_list(struct("pos", "n"))).alias("bag"),
            F.sum("n").alias("n_tokens"),
        )
        .select(
            "label",
            col("bag.pos").alias("indices"),
            transform("bag.n", lambda n: n / col("n_tokens")).alias("values"),
        )
        .checkpoint()
    )

    optimum, _ = minimize(
        examples,
        dictionary.count(),
        cost_stopping_rule(tolerance),
        TERM_FREQUENCY_PENALTY,
        progress_dir,
    )
    return weights_to_model(dictionary, optimum.weights).withColumns(
        {"n_docs": lit(examples.count()).cast("long"), "cost": lit(optimum.cost)}
    )


def train_from_label_table(
    spark: SparkSession,
    data_dir: str,
    label_column: str = "quality",
    max_error: float = 0.01,
    progress_dir: str | None = None,
) -> DataFrame:
    """Train on the ``documents`` rows labeled 0 or 1 in ``labels``, then score all rows.

    Training continues until every probability is within ``max_error`` of its value at the optimum.
    """
    ensure_checkpoint_dir(spark)
    labels = (
        spark.read.parquet(f"{data_dir}/labels.parquet")
        .select("doc_id", col(label_column).alias("label"))
        .where(col("label").isin(0, 1))
    )
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    dictionary = make_dictionary(
        documents.join(labels, "doc_id", "left_semi")
    ).checkpoint()
    features = (
        build_presence_features(documents, broadcast(dictionary), ["doc_id"])
        .join(labels, "doc_id", "left")
        .checkpoint()
    )

    max_words_per_doc = features.agg(F.max(size("indices"))).first()[0] or 1
    optimum, _ = minimize(
        features.where(col("label").isNotNull()),
        dictionary.count(),
        probability_stopping_rule(max_error, max_words_per_doc),
        progress_dir=progress_dir,
    )

    model = weights_to_model(dictionary, optimum.weights)
    return score_features(features, broadcast(model)).drop("margin")


def train_without_dictionary(
    spark: SparkSession,
    data_dir: str,
    n_positions: int = DICTIONARY_SIZE,
    progress_dir: str | None = None,
    tolerance: float = COST_TOLERANCE,
) -> DataFrame:
    """Train and score using feature hashing.

    Hash collisions cost a little accuracy. In return, the corpus is read once instead of twice, and
    there is no dictionary to keep in sync with the weights.
    """
    ensure_checkpoint_dir(spark)
    feature_index = pmod(xxhash64("word"), lit(n_positions)).cast("int")
    train, test = (
        explode_words(parse_corpus(spark.read.parquet(f"{data_dir}/{table}.parquet")))
        .groupBy("doc_id", "label")
        .agg(sort_array(collect_set(feature_index)).alias("indices"))
        for table in ("train_lines", "test_lines")
    )

    optimum, _ = minimize(
        train.checkpoint(),
        n_positions,
        cost_stopping_rule(tolerance),
        progress_dir=progress_dir,
    )
    return margins_by_run(test, [optimum.weights]).select(
        "doc_id",
        "label",
        sigmoid(col("margin")).alias("probability"),
        predict(col("margin")).alias("prediction"),
    )


def is_sparse_optimum(examples: DataFrame, weights: np.ndarray, penalty: float) -> bool:
    """Check whether the weights satisfy the L1 optimality (KKT) conditions within tolerance."""
    _, gradient = loss_and_gradient(examples.select("label", "indices"), {0: weights})[
        0
    ]
    violations = np.abs(gradient + penalty * np.sign(weights)) - penalty * (
        weights == 0
    )
    return bool(np.all(violations <= SPARSE_SLACK * penalty))


def train_sparse_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sparsity: float = SPARSITY,
) -> DataFrame:
    """Train a sparse, interpretable model using L1 instead of L2 regularization.

    The model is fitted with MLlib's OWL-QN and saved only once its gradient passes the optimality
    check. The result lists every dictionary word; the saved model contains only words with nonzero
    weights, reindexed from 0.
    """
    output_dir = output_dir or new_scratch_path(spark, "sparse-model")
    fail_if_exists(spark, output_dir)
    ensure_checkpoint_dir(spark)
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    dictionary = make_dictionary(documents).checkpoint()
    examples = (
        encode_words(documents, broadcast(dictionary))
        .groupBy("doc_id", "label")
        .agg(collect_set("word").alias("words"), collect_set("pos").alias("indices"))
        .drop("doc_id")
        .checkpoint()
    )
    n_docs = examples.count()

    # Each document contributes less than 1 to the magnitude of a weight's gradient. A word whose
    # relative document frequency is below ``sparsity`` can never exceed the L1 penalty, so dropping
    # it does not change the optimum.
    vectorizer = CountVectorizer(inputCol="words", outputCol="features", minDF=sparsity)
    vectorizer = vectorizer.fit(examples)

    model = dictionary.select("pos", "word", lit(0.0).alias("weight"))
    if words := vectorizer.vocabulary:
        # MLlib ignores zero-variance features, such as a word in every document. One empty example
        # per class makes all variances nonzero and, with no intercept, does not affect the weights.
        empty_examples = spark.createDataFrame(
            [(0, [], []), (1, [], [])], examples.schema
        ).coalesce(1)
        vectors = vectorizer.transform(examples.unionByName(empty_examples))
        vectors = vectors.select("label", "features").checkpoint()
        regression = LogisticRegression(
            regParam=sparsity * n_docs / (n_docs + 2),
            elasticNetParam=1.0,
            fitIntercept=False,
            standardization=False,
            maxIter=2**31 - 1,
        )
        for tolerance in SPARSE_TOLERANCES:
            coefficients = regression.setTol(tolerance).fit(vectors).coefficients
            fitted_weights = pa.table({"word": words, "weight": coefficients.toArray()})
            model = (
                dictionary.join(
                    broadcast(spark.createDataFrame(fitted_weights)), "word", "left"
                )
                .select("pos", "word", "weight")
                .fillna({"weight": 0.0})
            )
            if is_sparse_optimum(examples, collect_weights(model), sparsity * n_docs):
                break
        else:
            raise ArithmeticError(
                "the sparse model did not reach its optimum; nothing was saved"
            )

    (
        model.where(col("weight") != 0)
        .withColumn("pos", row_number().over(Window.orderBy("pos")) - 1)
        .write.parquet(output_dir)
    )
    return model
