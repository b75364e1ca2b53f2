"""Check jobs with convergence guarantees against Newton's method on dense features."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from casesift.plans import evaluation, optimum
from casesift.sources.models import load_model
from casesift.sources.storage import latest_version
from tests import brute_force, tables
from tests.brute_force import (
    Example,
    to_pandas_by_position,
    cost_and_gradient,
    build_feature_matrix,
    sigmoid,
)


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def problem(corpus_dir):
    """Return the dictionary, features, labels and optimal weights for a training corpus."""
    documents = brute_force.read_documents(corpus_dir, "train_lines")
    words = brute_force.dictionary(documents)
    x, y = build_feature_matrix(documents, words)
    return words, x, y, brute_force.fit_newton(x, y)


def compute_roc_auc(scores, labels):
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return np.mean((np.sign(differences) + 1) / 2)


def assert_is_sparse_optimum(x, y, weights):
    l1_penalty = 0.001 * len(y)
    _, gradient = cost_and_gradient(x, y, weights, penalty=0)
    assert np.all(np.abs(gradient[weights == 0]) <= 1.1 * l1_penalty)
    assert np.all(
        np.abs(gradient + l1_penalty * np.sign(weights))[weights != 0]
        <= 0.1 * l1_penalty
    )


@pytest.mark.parametrize("tolerance", [optimum.COST_TOLERANCE, 1e-4])
def test_training_converges_within_cost_tolerance(
    spark, corpus_dir, problem, tmp_path, tolerance
):
    words, x, y, optimal_weights = problem
    trained = optimum.train_to_optimum(
        spark, corpus_dir, f"{tmp_path}/model", tolerance=tolerance
    )
    model = to_pandas_by_position(trained)
    cost, _ = cost_and_gradient(x, y, model["weight"].to_numpy())
    assert cost <= (1 + tolerance) * cost_and_gradient(x, y, optimal_weights)[0]
    assert_allclose(model["cost"], cost)
    assert set(model["n_docs"]) == {len(y)}
    assert (
        to_pandas_by_position(load_model(spark, f"{tmp_path}/model"))["word"].tolist()
        == words
    )


@pytest.fixture
def copied_corpus(spark, odd_dir, monkeypatch):
    """Simulate a corpus replicated a million times by scaling one copy's sums on each pass."""
    documents = brute_force.read_documents(odd_dir, "train_lines")
    x, y = build_feature_matrix(documents, brute_force.dictionary(documents))
    batch = pa.record_batch({"label": y, "indices": [np.flatnonzero(row) for row in x]})
    monkeypatch.setattr(
        optimum, "sum_over_examples", lambda _, sum_fn, shape: 1e6 * sum_fn(batch)
    )
    return spark.createDataFrame([], "label int, indices array<int>"), x, y


def test_large_corpus_training_resumes_and_converges(spark, copied_corpus, tmp_path):
    examples, x, y = copied_corpus
    args = (examples, x.shape[1], optimum.cost_stopping_rule(0.001), 10, str(tmp_path))
    interrupted, _ = optimum.minimize(*args, max_passes=optimum.SAVE_EVERY)
    assert not optimum.cost_stopping_rule(0.001)(interrupted)
    resumed, _ = optimum.minimize(*args, max_passes=0)
    assert resumed.cost == interrupted.cost

    converged, _ = optimum.minimize(*args)
    cost, gradient = cost_and_gradient(x, y, converged.weights, penalty=1e-5)
    assert gradient @ gradient / 4e-5 <= 0.001 * cost
    with pytest.raises(ValueError, match="another dictionary"):
        optimum.minimize(examples, 3, *args[2:])


def test_unreachable_tolerance_preserves_checkpoint(
    spark, copied_corpus, tmp_path, monkeypatch
):
    monkeypatch.setattr(optimum, "SAVE_EVERY", optimum.STALLED_PASSES)
    examples, x, _ = copied_corpus
    with pytest.raises(ArithmeticError, match="wider tolerance"):
        optimum.minimize(examples, x.shape[1], lambda point: False, 1e7, str(tmp_path))
    assert latest_version(spark, str(tmp_path))


def test_unconverged_sparse_model_is_not_saved(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(optimum, "SPARSE_TOLERANCES", (0.5,))
    with pytest.raises(ArithmeticError, match="nothing was saved"):
        optimum.train_sparse_model(spark, odd_dir, f"{tmp_path}/model")
    assert not (tmp_path / "model").exists()


def test_few_passes_reduce_optimality_gap_by_90_percent(spark, corpus_dir, problem):
    _, x, y, optimal_weights = problem
    min_cost, _ = cost_and_gradient(x, y, optimal_weights)
    model = to_pandas_by_position(optimum.train_in_few_passes(spark, corpus_dir))
    cost, _ = cost_and_gradient(x, y, model["weight"].to_numpy())
    assert cost <= min_cost + 0.1 * (len(y) * np.log(2) - min_cost)
    assert_allclose(model["cost"], cost)
    assert model["passes"].between(1, 10).all()


def test_training_on_term_frequencies(spark, corpus_dir, problem):
    x, y = build_feature_matrix(
        brute_force.read_documents(corpus_dir, "train_lines"),
        problem[0],
        frequencies=True,
    )
    min_cost, _ = cost_and_gradient(x, y, brute_force.fit_newton(x, y, 0.001), 0.001)
    model = to_pandas_by_position(optimum.train_on_term_frequency(spark, corpus_dir))
    cost, _ = cost_and_gradient(x, y, model["weight"].to_numpy(), 0.001)
    assert cost <= 1.01 * min_cost
    assert_allclose(model["cost"], cost)


def test_sparse_model_is_optimal_and_saves_only_nonzero_weights(
    spark, corpus_dir, problem, tmp_path
):
    words, x, y, _ = problem
    model = to_pandas_by_position(
        optimum.train_sparse_model(spark, corpus_dir, f"{tmp_path}/model")
    )
    assert_is_sparse_optimum(x, y, model["weight"].to_numpy())
    nonzero = model[model["weight"] != 0]
    assert 0 < len(nonzero) < len(words)
    saved = to_pandas_by_position(load_model(spark, f"{tmp_path}/model"))
    assert (
        saved[["word", "weight"]].values.tolist()
        == nonzero[["word", "weight"]].values.tolist()
    )


def test_sparse_model_uses_word_present_in_every_document(spark, tmp_path):
    rows = [
        (line_id, None, tables.format_doc_line(line_id, "the")) for line_id in range(30)
    ]
    data_dir = tables.write_tables(tmp_path, {"train_lines": rows})
    weights = to_pandas_by_position(optimum.train_sparse_model(spark, data_dir))[
        "weight"
    ].to_numpy()
    assert_is_sparse_optimum(np.ones((30, 1)), np.zeros(30), weights)


def test_feature_hashing_auc_is_comparable_to_dictionary_auc(
    spark, corpus_dir, problem
):
    words, _, _, optimal_weights = problem
    documents = brute_force.merge(
        brute_force.read_parsed_lines(corpus_dir, "test_lines")
    )
    result = optimum.train_without_dictionary(spark, corpus_dir)
    rows = {row.doc_id: row for row in result.collect()}
    assert rows.keys() == {
        doc_id for doc_id, document in documents.items() if document.words
    }
    assert all(row.prediction == (row.probability >= 0.3) for row in rows.values())

    probability_by_word_set = {}
    for doc_id, row in rows.items():
        word_set = frozenset(documents[doc_id].words)
        assert (
            probability_by_word_set.setdefault(word_set, row.probability)
            == row.probability
        )

    vocab = set(words)
    in_vocab_docs = {
        doc_id: doc for doc_id, doc in documents.items() if doc.words.keys() & vocab
    }
    x, y = build_feature_matrix(in_vocab_docs.values(), words)
    hashing_scores = np.array([rows[doc_id].probability for doc_id in in_vocab_docs])
    assert (
        compute_roc_auc(hashing_scores, y)
        >= compute_roc_auc(x @ optimal_weights, y) - 0.02
    )


def test_label_table_training_scores_labeled_and_unlabeled_rows(spark, corpus_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in brute_force.read_rows(corpus_dir, "labels")
        if row["quality"] in (0, 1)
    }
    texts = {
        row["doc_id"]: row["text"]
        for row in brute_force.read_rows(corpus_dir, "documents")
    }
    documents = {
        doc_id: Example(labels.get(doc_id), Counter(brute_force.split_words(text)))
        for doc_id, text in texts.items()
    }
    labeled = [
        document for document in documents.values() if document.label is not None
    ]
    words = brute_force.dictionary(labeled)
    optimal_weights = brute_force.fit_newton(*build_feature_matrix(labeled, words))

    rows = sorted(optimum.train_from_label_table(spark, corpus_dir).collect())
    x, y = build_feature_matrix(
        [documents[doc_id] for doc_id in sorted(documents)], words
    )
    assert [(row.label, row.n_features) for row in rows] == list(zip(y, x.sum(axis=1)))
    assert_allclose(
        [row.probability for row in rows], sigmoid(x @ optimal_weights), atol=0.01
    )


def test_calibration_finds_optimal_slope_and_intercept(spark, corpus_dir):
    words, weights = brute_force.read_model(corpus_dir)
    margins = {}
    for corpus in ("train", "test"):
        x, y = build_feature_matrix(
            brute_force.read_documents(corpus_dir, f"{corpus}_lines"), words
        )
        margins[corpus] = np.column_stack([x @ weights, np.ones(len(y))]), y

    rows = evaluation.calibrate_probabilities(spark, corpus_dir).collect()
    assert [row.corpus for row in rows] == ["train", "test"]
    for row in rows:
        coeffs = np.array([row.slope, row.intercept])
        assert_allclose(
            cost_and_gradient(*margins["train"], coeffs, penalty=1)[1], 0, atol=1e-6
        )
        x, y = margins[row.corpus]
        assert row.n_docs == len(y)
        assert row.loss_before == pytest.approx(
            brute_force.log_losses(x[:, 0], y).mean()
        )
        assert row.loss_after == pytest.approx(
            brute_force.log_losses(x @ coeffs, y).mean()
        )


@pytest.mark.parametrize(
    "job",
    [
        optimum.train_to_optimum,
        optimum.train_in_few_passes,
        optimum.train_on_term_frequency,
        optimum.train_from_label_table,
        optimum.train_without_dictionary,
        optimum.train_sparse_model,
    ],
)
def test_training_returns_no_rows_for_empty_vocabulary(spark, wordless_dir, job):
    assert job(spark, wordless_dir).collect() == []


def test_calibration_without_documents_returns_zero_coefficients(spark, wordless_dir):
    rows = evaluation.calibrate_probabilities(spark, wordless_dir).collect()
    assert [row[1:] for row in rows] == [(0.0, 0.0, 0, None, None)] * 2
