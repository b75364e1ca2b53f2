"""Test that a training pass collects one vector to the driver, regardless of partition count."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from casesift.operators import descent
from casesift.plans import optimum


@pytest.fixture
def examples(spark):
    id_col = col("id").cast("int")
    df = spark.range(60, numPartitions=6)
    return df.select((id_col % 2).alias("label"), array(id_col % 3).alias("indices"))


@pytest.fixture
def collected(examples, monkeypatch):
    """Record the size in bytes of the vectors collected to the driver in each pass."""
    original_collect = type(examples).collect
    byte_counts = []

    def spy_collect(df):
        rows = original_collect(df)
        byte_counts.append(sum(len(row.total) for row in rows))
        return rows

    monkeypatch.setattr(type(examples), "collect", spy_collect)
    return byte_counts


def test_optimizer_pass_collects_one_aggregate(examples, collected):
    (evaluation,) = optimum.evaluate_candidates(
        examples, [np.zeros(3)], descent.PENALTY
    )
    assert evaluation.cost == pytest.approx(60 * np.log(2))
    assert collected == [8 * (2 + 3 * 3)]


def test_shared_pass_collects_one_aggregate_per_run(examples, collected):
    runs = [
        descent.TrainingRun(np.zeros(3), 60, penalty=penalty)
        for penalty in (1, 10, 100, 1_000)
    ]
    descent.run_gradient_descent(examples, runs, max_iterations=1)
    assert [run.final_cost for run in runs] == pytest.approx([60 * np.log(2)] * 4)
    assert collected == [8 * 4 * (1 + 3)]
