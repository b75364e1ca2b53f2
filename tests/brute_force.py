"""Test oracles: a reference classifier in plain Python and NumPy, and a DuckDB comparison."""

import re
from collections import Counter
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


class Example(NamedTuple):
    label: int
    words: Counter


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def cut(line):
    """Parse a line into (document id, text), or return None if a required marker is missing."""
    if line is None or not all(marker in line for marker in ('id="', '" url=', '">')):
        return None
    before_url = line.partition('" url=')[0]
    body = line.partition('">')[2]
    return before_url.partition('id="')[2], body[: max(len(body) - len("</doc>"), 0)]


def split_words(text):
    return [word.lower() for word in re.findall("[a-zA-Z]+", text or "")]


def read_parsed_lines(data_dir, table):
    """Return the parsed rows of a line table, deduplicated by line or message id."""
    rows_by_id = {next(iter(row.values())): row for row in read_rows(data_dir, table)}
    return [
        row | {"doc_id": parts[0], "words": split_words(parts[1])}
        for row in rows_by_id.values()
        if (parts := cut(row["line_text"]))
    ]


def merge(lines, key="doc_id", prefix="AU"):
    examples = {}
    for line in lines:
        label = int(line["doc_id"].startswith(prefix))
        examples.setdefault(line[key], Example(label, Counter())).words.update(
            line["words"]
        )
    return examples


def read_documents(data_dir, table, prefix="AU"):
    return list(merge(read_parsed_lines(data_dir, table), prefix=prefix).values())


def dictionary(examples, size=20_000):
    counts = Counter()
    for example in examples:
        counts.update(example.words)
    return sorted(counts, key=lambda word: (-counts[word], word))[:size]


def read_model(data_dir, table="live_model"):
    rows = sorted(read_rows(data_dir, table), key=lambda row: row["pos"])
    return [row["word"] for row in rows], np.array([row["weight"] for row in rows])


def build_feature_matrix(examples, vocabulary, frequencies=False):
    """Return dense features and labels for examples with at least one in-vocabulary word."""
    positions = {word: pos for pos, word in enumerate(vocabulary)}
    examples = [
        example for example in examples if example.words.keys() & positions.keys()
    ]
    x = np.zeros((len(examples), len(vocabulary)))
    for row, example in zip(x, examples):
        for word in example.words.keys() & positions.keys():
            row[positions[word]] = example.words[word] if frequencies else 1
    if frequencies:
        x /= x.sum(axis=1, keepdims=True)
    return x, np.array([example.label for example in examples])


def sigmoid(margins):
    return (1 + np.tanh(margins / 2)) / 2


def log_losses(margins, y):
    return np.logaddexp(0, np.where(y == 1, -margins, margins))


def cost_and_gradient(x, y, weights, penalty=10, factors=1):
    margins = x @ weights
    cost = np.sum(factors * log_losses(margins, y)) + penalty * weights @ weights
    return cost, x.T @ (factors * (sigmoid(margins) - y)) + 2 * penalty * weights


def gradient_descent(
    x, y, rate=None, penalty=10, iterations=30, start=None, factors=1, rates=(1.05, 0.5)
):
    """Run gradient descent and return one row per iteration, including the updated weights."""
    weights = np.zeros(x.shape[1]) if start is None else start
    rate = rate or 10 / len(y)
    history = []
    while len(history) < iterations and not (history and history[-1][3]):
        cost, gradient = cost_and_gradient(x, y, weights, penalty, factors)
        weights = weights - rate * gradient
        step_norm = rate * np.linalg.norm(gradient)
        history.append((cost, rate, step_norm, step_norm < 0.001, weights))
        rate *= rates[1] if len(history) > 1 and cost >= history[-2][0] else rates[0]
    return pd.DataFrame(
        history, columns=["cost", "learning_rate", "step_norm", "converged", "weights"]
    )


def fit_newton(x, y, penalty=10):
    """Return the cost-minimizing weights, using damped Newton steps in the span of the examples."""
    gram = x @ x.T
    weights = np.zeros(x.shape[1])
    for _ in range(100):
        cost, gradient = cost_and_gradient(x, y, weights, penalty)
        if gradient @ gradient < 1e-12 * penalty:
            return weights
        curvature = sigmoid(x @ weights) * sigmoid(-(x @ weights))
        lhs = curvature[:, None] * gram + 2 * penalty * np.eye(len(y))
        step = (gradient - x.T @ np.linalg.solve(lhs, curvature * (x @ gradient))) / (
            2 * penalty
        )
        while cost_and_gradient(x, y, weights - step, penalty)[0] > cost + 1e-9:
            step /= 2
        weights = weights - step
    raise AssertionError("Newton's method did not converge")


def confusion_counts(x, y, weights, threshold=0.3):
    counts = Counter(zip(y, sigmoid(x @ weights) >= threshold))
    return counts[1, True], counts[0, True], counts[1, False], counts[0, False]


def confusion_counts_from_row(row):
    return row.tp, row.fp, row.fn, row.tn


def to_pandas_by_position(model):
    """Convert a Spark DataFrame with one row per word to pandas, sorted by ``pos``."""
    pdf = model.toArrow().sort_by("pos").to_pandas()
    assert pdf["pos"].tolist() == list(range(len(pdf)))
    return pdf


def assert_matches_sql(result, sql, data_dir):
    """Assert that a job's columns, types and rows match the result of a DuckDB query."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.register(path.stem, pq.read_table(path))

    frames = []
    for table in (result.toArrow(), connection.sql(sql).to_arrow_table()):
        sort_fields = sorted(
            table.schema, key=lambda field: pa.types.is_floating(field.type)
        )
        frames.append(
            table.sort_by([(f.name, "ascending") for f in sort_fields]).to_pandas()
        )
    pd.testing.assert_frame_equal(*frames, rtol=1e-9, atol=1e-12)
