"""Tests for the Spark ML pipeline stages, model selection and model persistence."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Binarizer, SQLTransformer

from casesift.ml import CaseClassifier, CaseClassifierModel, LineParser
from casesift.plans import predictions, selection
from tests import brute_force
from tests.brute_force import (
    confusion_counts,
    confusion_counts_from_row,
    gradient_descent,
    build_feature_matrix,
)


def test_reloaded_pipeline_matches_score_corpus(spark, odd_dir, tmp_path):
    train_df = spark.read.parquet(f"{odd_dir}/train_lines.parquet")
    test_df = spark.read.parquet(f"{odd_dir}/test_lines.parquet")
    classifier = CaseClassifier(
        penalty=1, dictionarySize=40, growth=1.2, maxIter=8, threshold=0.6
    )
    binarizer = Binarizer(threshold=0.5, inputCol="probability", outputCol="is_likely")
    Pipeline(stages=[LineParser(casePrefix="AU1"), classifier, binarizer]).save(
        f"{tmp_path}/unfitted"
    )
    Pipeline.load(f"{tmp_path}/unfitted").fit(train_df).save(f"{tmp_path}/fitted")
    reloaded = PipelineModel.load(f"{tmp_path}/fitted")
    actual = sorted(reloaded.transform(test_df).collect())

    documents = brute_force.read_documents(odd_dir, "train_lines", "AU1")
    words = brute_force.dictionary(documents, 40)
    steps = gradient_descent(
        *build_feature_matrix(documents, words),
        penalty=1,
        iterations=8,
        rates=(1.2, 0.5),
    )
    weights = brute_force.to_pandas_by_position(reloaded.stages[1].weights)["weight"]
    assert weights.tolist() == pytest.approx(steps["weights"].iloc[-1])

    (model_path,) = map(str, tmp_path.glob("fitted/stages/1_*/data"))
    scored = predictions.score_corpus(
        spark, odd_dir, None, 0.6, model_path, case_prefix="AU1"
    )
    assert [row[:-1] for row in actual] == sorted(map(tuple, scored.collect()))
    assert all(row.is_likely == (row.probability > 0.5) for row in actual)

    unlabeled = spark.createDataFrame([(1, words[0])], "doc_id long, text string")
    model = reloaded.stages[1]
    assert model.transform(unlabeled, {model.threshold: 0.0}).first().prediction == 1


def test_model_selection_matches_fitting_each_fold_separately(spark, odd_dir, tmp_path):
    out_dir = f"{tmp_path}/selected"
    rows = sorted(
        selection.select_model_job(
            spark, odd_dir, out_dir, dictionary_size=30
        ).collect()
    )

    lines = brute_force.read_parsed_lines(odd_dir, "train_lines")
    documents = brute_force.merge(lines)
    lines_desc = sorted(lines, key=lambda line: -line["line_id"])
    fold_by_doc_id = {line["doc_id"]: line["line_id"] % 5 for line in lines_desc}

    def fit(examples, penalty):
        words = brute_force.dictionary(examples, 30)
        return (
            words,
            gradient_descent(*build_feature_matrix(examples, words), penalty=penalty)[
                "weights"
            ].iloc[-1],
        )

    for row in rows:
        losses = []
        for fold in range(5):
            train_docs = [d for i, d in documents.items() if fold_by_doc_id[i] != fold]
            words, weights = fit(train_docs, row.penalty)
            x, y = build_feature_matrix(
                [d for i, d in documents.items() if fold_by_doc_id[i] == fold], words
            )
            losses.extend(brute_force.log_losses(x @ weights, y))
        assert (row.n_docs, row.cv_loss) == (
            len(losses),
            pytest.approx(np.mean(losses)),
        )

    best = min(rows, key=lambda row: row.cv_loss)
    assert [row.penalty for row in rows] == [1, 10, 100, 1_000]
    assert all(row.chosen == (row.tp is not None) == (row is best) for row in rows)
    words, weights = fit(list(documents.values()), best.penalty)
    x, y = build_feature_matrix(
        brute_force.read_documents(odd_dir, "test_lines"), words
    )
    assert confusion_counts_from_row(best) == confusion_counts(x, y, weights)

    saved_model = CaseClassifierModel.load(f"{out_dir}/classifier")
    assert saved_model.getOrDefault("penalty") == best.penalty
    positive_filter = SQLTransformer(
        statement="SELECT * FROM __THIS__ WHERE prediction = 1"
    )
    test_df = spark.read.parquet(f"{odd_dir}/test_lines.parquet")
    pipeline = PipelineModel([LineParser(), saved_model, positive_filter])
    assert pipeline.transform(test_df).count() == best.tp + best.fp


def test_model_selection_returns_no_rows_for_empty_vocabulary(spark, wordless_dir):
    assert selection.select_model_job(spark, wordless_dir).collect() == []
