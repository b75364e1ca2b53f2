"""Tests for confusion counts observed while writing predictions, including on task retry."""

from pyspark import TaskContext
from pyspark.sql.functions import col

from casesift.functions.logistic import confusion_counts
from casesift.plans import evaluation, predictions
from casesift.sources.storage import write_with_metrics


def test_observed_counts_are_correct_after_task_retry(spark, settings, tmp_path):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    marker = tmp_path / "failed"

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 20 and not TaskContext.get().attemptNumber():
                marker.touch()
                raise ConnectionError("made-up outage")
            yield batch

    df = spark.range(600, numPartitions=2).selectExpr(
        "id % 2 AS label", "int(id < 100) AS flag"
    )
    df = df.mapInArrow(fail_first_attempt, df.schema)
    counts = write_with_metrics(df, f"{tmp_path}/rows", *confusion_counts(col("flag")))
    assert marker.exists() and counts == {"tp": 50, "fp": 50, "fn": 250, "tn": 250}


def test_observed_metrics_match_evaluate_predictions(spark, data_dir, tmp_path):
    scores_dir = f"{tmp_path}/scores"
    observed_dir = f"{tmp_path}/observed"
    predictions.score_corpus(spark, data_dir, scores_dir, evaluation_dir=observed_dir)
    expected = evaluation.evaluate_predictions(
        spark, scores_dir, f"{tmp_path}/recounted"
    )
    assert spark.read.parquet(observed_dir).collect() == expected.collect()
