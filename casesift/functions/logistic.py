"""Column expressions for logistic regression and its evaluation metrics.

A document's *margin* is the sum of the weights of its distinct in-vocabulary words. The model has
no intercept.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zip_with,
)

# Minimum probability to classify a document as a case. Cases are rare and a false negative costs
# more than a false positive, so the threshold is below 0.5.
THRESHOLD = 0.3

# Margins are rounded to this many decimals for ranking, so floating-point error cannot break ties.
MARGIN_DECIMALS = 6

N_BINS = 10

# Confusion matrix columns: true positives, false positives, false negatives and true negatives.
COUNTS = ("tp", "fp", "fn", "tn")


def sigmoid(margin: Column) -> Column:
    """Convert a margin to the probability of a case. Overflow in ``exp`` yields 0, never NaN."""
    return 1 / (1 + exp(-margin))


def predict(margin: Column, threshold: float = THRESHOLD) -> Column:
    """Return 1 if the probability is at least ``threshold``, otherwise 0."""
    return (sigmoid(margin) >= threshold).cast("int")


def log_loss(margin: Column, label: Column) -> Column:
    """Compute ``ln(1 + exp(margin)) - label * margin`` without overflow for any finite margin."""
    return greatest(margin, lit(0.0)) - label * margin + log1p(exp(-F.abs(margin)))


def probability_bin(probability: Column) -> Column:
    """Assign a probability to one of ten equal-width bins (0 to 9); 1.0 falls in the last bin."""
    bin_index = floor(probability * N_BINS).cast("int")
    return when(bin_index == N_BINS, N_BINS - 1).otherwise(bin_index)


def bin_proportions(probability: Column) -> Column:
    """Aggregate a group's probabilities into an array of per-bin proportions.

    Additive smoothing of 0.5 per bin keeps the logarithm defined for empty bins.
    """
    bin_index = probability_bin(probability)
    total = count(probability) + 0.5 * N_BINS
    return array(*[(count_if(bin_index == i) + 0.5) / total for i in range(N_BINS)])


def population_stability_index(proportions: Column, baseline: list[float]) -> Column:
    """Compute the PSI of bin proportions against a baseline; 0 if they are equal."""
    terms = zip_with(proportions, lit(baseline), lambda p, q: (p - q) * log(p / q))
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def confusion_counts(prediction: Column) -> list[Column]:
    """Return ``tp``, ``fp``, ``fn`` and ``tn`` aggregates of a 0/1 prediction against ``label``."""
    is_case = col("label") == 1
    is_predicted_case = prediction == 1
    return [
        count_if(is_case & is_predicted_case).alias("tp"),
        count_if(~is_case & is_predicted_case).alias("fp"),
        count_if(is_case & ~is_predicted_case).alias("fn"),
        count_if(~is_case & ~is_predicted_case).alias("tn"),
    ]


def f1_score() -> Column:
    """Compute F1 from the ``tp``, ``fp`` and ``fn`` columns; null without true positives."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return when(tp > 0, 2 * tp / (2 * tp + fp + fn))


def f1_percent() -> Column:
    """Compute F1 as a percentage to two decimals. A single division keeps rounding ties exact."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return when(tp > 0, F.round(200 * tp / (2 * tp + fp + fn), 2))


def classification_metrics() -> dict[str, Column]:
    """Compute ``precision``, ``recall`` and ``f1`` from confusion counts; null where undefined."""
    tp = col("tp")
    return {
        "precision": try_divide(tp, tp + col("fp")),
        "recall": try_divide(tp, tp + col("fn")),
        "f1": f1_score(),
    }
