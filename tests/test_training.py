"""Tests comparing the gradient descent jobs with a dense, single-node reference implementation."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose

from casesift.operators.features import parse_corpus
from casesift.plans import selection, training
from casesift.sources.models import (
    load_model,
    get_active_model_name,
    list_registered_models,
)
from casesift.sources.storage import latest_version, new_version_path
from tests import brute_force, tables
from tests.brute_force import (
    to_pandas_by_position,
    confusion_counts,
    confusion_counts_from_row,
    gradient_descent,
    build_feature_matrix,
)

HISTORY_COLUMNS = ["cost", "learning_rate", "step_norm"]

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def train(odd_dir):
    return brute_force.read_documents(odd_dir, "train_lines")


@pytest.fixture(scope="module")
def held_out(odd_dir):
    return brute_force.read_documents(odd_dir, "test_lines")


@pytest.fixture(scope="module")
def words(train):
    return brute_force.dictionary(train)


def assert_model_matches_last_step(model, words, steps):
    assert model["word"].tolist() == words
    assert_allclose(model["weight"], steps["weights"].iloc[-1], atol=1e-10)
    assert set(model["iterations"]) == {len(steps)}


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_training_history(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    documents = brute_force.read_documents(data_dir, "train_lines")
    steps = gradient_descent(
        *build_feature_matrix(documents, brute_force.dictionary(documents))
    )
    history = training.training_history(spark, data_dir).orderBy("iteration").toPandas()
    assert history["iteration"].tolist() == list(range(1, len(steps) + 1))
    assert history["converged"].tolist() == steps["converged"].tolist()
    assert_allclose(history[HISTORY_COLUMNS], steps[HISTORY_COLUMNS], rtol=1e-8)


def test_class_weighted_training(spark, odd_dir, train, words):
    x, y = build_feature_matrix(train, words)
    steps = gradient_descent(x, y, factors=len(y) / (2 * np.bincount(y)[y]))
    model = to_pandas_by_position(training.train_class_weighted(spark, odd_dir))
    assert_model_matches_last_step(model, words, steps)
    assert_allclose(model["final_cost"], steps["cost"].iloc[-1])


def test_warm_start_saves_new_model(spark, odd_dir, tmp_path):
    words, weights = brute_force.read_model(odd_dir)
    x, y = build_feature_matrix(
        brute_force.read_documents(odd_dir, "feed_lines"), words
    )
    model = to_pandas_by_position(
        training.warm_start_training(spark, odd_dir, f"{tmp_path}/model")
    )
    assert_model_matches_last_step(
        model, words, gradient_descent(x, y, rate=1 / len(y), start=weights)
    )
    assert model["old_weight"].tolist() == weights.tolist()
    assert to_pandas_by_position(load_model(spark, f"{tmp_path}/model"))[
        "weight"
    ].equals(model["weight"])


@pytest.mark.parametrize("halt_after", [1, 10, 99])
def test_resumed_run_matches_uninterrupted_run(
    spark, odd_dir, train, words, tmp_path, halt_after
):
    steps = gradient_descent(*build_feature_matrix(train, words))
    model = to_pandas_by_position(
        training.resume_training_job(spark, odd_dir, str(tmp_path), halt_after)
    )
    assert_model_matches_last_step(model, words, steps)
    history_df = spark.read.parquet(latest_version(spark, f"{tmp_path}/history").path)
    assert_allclose(
        history_df.orderBy("iteration").toPandas()[HISTORY_COLUMNS],
        steps[HISTORY_COLUMNS],
    )


def test_resume_works_without_corpus_and_skips_incomplete_checkpoint(
    spark, odd_dir, train, words, tmp_path
):
    documents_df = parse_corpus(spark.read.parquet(f"{odd_dir}/train_lines.parquet"))
    training.train_with_checkpoints(documents_df, str(tmp_path), halt_after=3)
    assert not latest_version(spark, f"{tmp_path}/model")
    # Simulate a partial checkpoint left by an interrupted write.
    tables.write_text(
        f"{new_version_path(f'{tmp_path}/progress', 5)}/part-0.parquet", ["PAR1"]
    )

    training.train_with_checkpoints(documents_df.limit(0), str(tmp_path))
    model = to_pandas_by_position(
        spark.read.parquet(latest_version(spark, f"{tmp_path}/model").path)
    )
    assert_allclose(
        model["weight"],
        gradient_descent(*build_feature_matrix(train, words))["weights"].iloc[-1],
        atol=1e-10,
    )


def test_candidate_is_promoted_only_if_strictly_better(spark, tmp_path):
    weak_model = [("the", 0, -3.0), ("car", 1, 3.0)]
    data_dir = tables.write_tables(
        tmp_path, tables.build_edge_case_tables() | {"live_model": weak_model}
    )
    test_docs = brute_force.merge(brute_force.read_parsed_lines(data_dir, "test_lines"))
    lines = brute_force.read_parsed_lines(data_dir, "train_lines")
    lines += brute_force.read_parsed_lines(data_dir, "feed_lines")
    train_docs = list(
        brute_force.merge(
            row for row in lines if row["doc_id"] not in test_docs
        ).values()
    )
    words = brute_force.dictionary(train_docs)
    weights = gradient_descent(*build_feature_matrix(train_docs, words))[
        "weights"
    ].iloc[-1]

    registry = f"{tmp_path}/registry"
    candidate, live = sorted(
        training.retrain_and_promote(spark, data_dir, registry).collect()
    )
    assert confusion_counts_from_row(candidate) == confusion_counts(
        *build_feature_matrix(test_docs.values(), words), weights
    )
    assert confusion_counts_from_row(live) == confusion_counts(
        *build_feature_matrix(test_docs.values(), ["the", "car"]), [-3.0, 3.0]
    )
    assert (candidate.in_use, live.in_use) == (True, False)
    saved_model_df = load_model(
        spark,
        list_registered_models(spark, registry)[get_active_model_name(spark, registry)],
    )
    assert_allclose(
        to_pandas_by_position(saved_model_df)["weight"], weights, atol=1e-10
    )

    # Retraining on the same data produces the same candidate, and a tie keeps the active model.
    candidate, live = sorted(
        training.retrain_and_promote(spark, data_dir, registry).collect()
    )
    assert (candidate.in_use, live.in_use) == (False, True)
    assert list(list_registered_models(spark, registry)) == [
        "live",
        "candidate-1",
        "candidate-2",
    ]
    assert get_active_model_name(spark, registry) == "candidate-1"


def test_penalty_sweep(spark, odd_dir, train, held_out, words):
    rows = sorted(selection.penalty_sweep(spark, odd_dir).collect())
    assert [row.penalty for row in rows] == [0, 1, 10, 100, 1000]
    for row in rows:
        steps = gradient_descent(
            *build_feature_matrix(train, words), penalty=row.penalty
        )
        last_step = steps.iloc[-1]
        assert row.iterations == len(steps)
        assert row.final_cost == pytest.approx(last_step.cost)
        assert row.weight_norm == pytest.approx(np.linalg.norm(last_step.weights))
        assert confusion_counts_from_row(row) == confusion_counts(
            *build_feature_matrix(held_out, words), last_step.weights
        )


def test_start_rate_sweep(spark, odd_dir, train, words):
    x, y = build_feature_matrix(train, words)
    curves = selection.start_rate_sweep(spark, odd_dir).orderBy("iteration").toPandas()
    learning_rates = {
        "default": 1e-7,
        "low": 0.1 / len(y),
        "medium": 1 / len(y),
        "high": 10 / len(y),
    }
    for setting, rate in learning_rates.items():
        assert_allclose(
            curves[curves["setting"] == setting][HISTORY_COLUMNS],
            gradient_descent(x, y, rate)[HISTORY_COLUMNS],
        )


def test_dictionary_size_sweep(spark, odd_dir, train, held_out, words):
    rows = sorted(
        selection.dictionary_size_sweep(spark, odd_dir, sizes=(1, 20, 5_000)).collect()
    )
    assert [row.dict_size for row in rows] == [1, 20, 5_000]
    for row in rows:
        top_words = words[: row.dict_size]
        x, y = build_feature_matrix(train, top_words)
        steps = gradient_descent(x, y)
        assert (row.n_docs, row.iterations) == (len(y), len(steps))
        assert row.final_cost == pytest.approx(steps["cost"].iloc[-1])
        assert confusion_counts_from_row(row) == confusion_counts(
            *build_feature_matrix(held_out, top_words), steps["weights"].iloc[-1]
        )


@pytest.mark.parametrize("dictionary_size", [40, 20_000])
def test_cross_validation(spark, odd_dir, dictionary_size):
    lines = brute_force.read_parsed_lines(odd_dir, "train_lines")
    lines_desc = sorted(lines, key=lambda row: -row["line_id"])
    fold_by_doc_id = {row["doc_id"]: row["line_id"] % 5 for row in lines_desc}
    documents = brute_force.merge(lines)

    rows = selection.cross_validation(
        spark, odd_dir, dictionary_size=dictionary_size
    ).collect()
    assert sorted(row.fold for row in rows) == [0, 1, 2, 3, 4]
    for row in rows:
        validation_docs = [
            doc
            for doc_id, doc in documents.items()
            if fold_by_doc_id[doc_id] == row.fold
        ]
        train_docs = [
            doc
            for doc_id, doc in documents.items()
            if fold_by_doc_id[doc_id] != row.fold
        ]
        words = brute_force.dictionary(train_docs, dictionary_size)
        x, y = build_feature_matrix(train_docs, words)
        last_step = gradient_descent(x, y).iloc[-1]
        assert (row.n_docs, row.final_cost) == (len(y), pytest.approx(last_step.cost))
        assert confusion_counts_from_row(row) == confusion_counts(
            *build_feature_matrix(validation_docs, words), last_step.weights
        )


def test_holdout_curve_saves_best_model(
    spark, odd_dir, train, held_out, words, tmp_path
):
    steps = gradient_descent(*build_feature_matrix(train, words))
    x, y = build_feature_matrix(held_out, words)
    losses = [
        brute_force.log_losses(x @ weights, y).mean() for weights in steps["weights"]
    ]

    rows = sorted(
        selection.holdout_loss_curve(spark, odd_dir, f"{tmp_path}/best").collect()
    )
    assert [row.holdout_loss for row in rows] == pytest.approx(losses)
    assert [confusion_counts_from_row(row) for row in rows] == [
        confusion_counts(x, y, w) for w in steps["weights"]
    ]
    assert [row.iteration for row in rows if row.is_best] == [np.argmin(losses) + 1]
    saved_model = to_pandas_by_position(load_model(spark, f"{tmp_path}/best"))
    assert_allclose(
        saved_model["weight"], steps["weights"][np.argmin(losses)], atol=1e-10
    )


@pytest.mark.parametrize("weeks_at_once", [2, 16])
def test_weekly_backtest(spark, odd_dir, weeks_at_once):
    words, live_weights = brute_force.read_model(odd_dir)
    docs_by_week = {}
    for message in brute_force.read_parsed_lines(odd_dir, "feed_lines"):
        day = message["received_at"].date()
        week_start = day - timedelta(days=day.weekday())
        docs_by_week.setdefault(week_start, []).extend(
            brute_force.merge([message]).values()
        )

    rows = sorted(
        selection.weekly_retrain_backtest(spark, odd_dir, weeks_at_once).collect()
    )
    assert [row.week_start for row in rows] == sorted(docs_by_week)[1:]
    for row in rows:
        train_docs = [
            doc
            for week, docs in docs_by_week.items()
            if week < row.week_start
            for doc in docs
        ]
        x, y = build_feature_matrix(train_docs, words)
        test_data = build_feature_matrix(docs_by_week[row.week_start], words)
        assert row.n_train == len(y)
        assert confusion_counts_from_row(row) == confusion_counts(
            *test_data, gradient_descent(x, y)["weights"].iloc[-1]
        )
        assert row.live_errors == sum(confusion_counts(*test_data, live_weights)[1:3])


@pytest.mark.parametrize(
    "job",
    [
        training.training_history,
        training.train_class_weighted,
        training.resume_training_job,
        selection.penalty_sweep,
        selection.start_rate_sweep,
        selection.dictionary_size_sweep,
        selection.cross_validation,
        selection.holdout_loss_curve,
        selection.weekly_retrain_backtest,
    ],
)
def test_empty_training_set_returns_no_rows(spark, wordless_dir, job):
    assert job(spark, wordless_dir).collect() == []


def test_empty_training_set_leaves_live_model_unchanged(spark, wordless_dir):
    original_bytes = Path(wordless_dir, "live_model.parquet").read_bytes()
    model = to_pandas_by_position(training.warm_start_training(spark, wordless_dir))
    assert model["weight"].equals(model["old_weight"])
    assert set(model["iterations"]) == {0}
    promotion_df = training.retrain_and_promote(spark, wordless_dir).select(
        "model", "in_use"
    )
    assert dict(promotion_df.collect()) == {"live": True, "candidate": False}
    assert Path(wordless_dir, "live_model.parquet").read_bytes() == original_bytes
