"""Test that approximate jobs stay within their error bounds of the exact results."""

import math
from collections import Counter

import numpy as np
import pytest

from casesift.plans import evaluation, sketches
from tests import brute_force


def get_exact_word_counts(data_dir):
    lines = brute_force.read_parsed_lines(data_dir, "train_lines")
    return Counter(word for line in lines for word in line["words"])


def test_approx_dictionary_is_exact_on_small_corpus(spark, data_dir):
    counts = get_exact_word_counts(data_dir)
    words = brute_force.dictionary([brute_force.Example(0, counts)])
    assert sorted(
        map(tuple, sketches.approx_dictionary(spark, data_dir).collect())
    ) == [
        (pos, word, counts[word], total)
        for total in [counts.total()]
        for pos, word in enumerate(words)
    ]


@pytest.mark.parametrize("size", [20, 3_000])
def test_lossy_counting_stays_within_error_bound_when_pruning(
    spark, sample_dir, settings, size
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    counts = get_exact_word_counts(sample_dir)
    error_bound = math.ceil(counts.total() / 100)

    result_df = sketches.approx_dictionary(spark, sample_dir, size, tokens_per_miss=100)
    estimates = dict(result_df.select("word", "estimate").collect())
    undercounts = [counts[word] - estimate for word, estimate in estimates.items()]
    assert len(estimates) == size
    assert min(undercounts) >= 0 and 0 < max(undercounts) <= error_bound
    max_excluded_count = max(
        count for word, count in counts.items() if word not in estimates
    )
    assert max_excluded_count <= min(counts[word] for word in estimates) + error_bound


def test_vocabulary_size_is_within_five_percent(spark, data_dir):
    groups = {("all", None): []}
    for line in brute_force.read_parsed_lines(data_dir, "train_lines"):
        groups["all", None].append(line)
        groups.setdefault(("source", line["source_name"]), []).append(line)

    rows = sketches.approx_vocabulary_size(spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(groups.keys())
    for row in rows:
        lines = groups[row.scope, row.source_name]
        words = [word for line in lines for word in line["words"]]
        doc_ids = {line["doc_id"] for line in lines}
        assert row.n_tokens == len(words)
        assert row.distinct_words == pytest.approx(len(set(words)), rel=0.05, abs=2)
        assert row.distinct_docs == pytest.approx(len(doc_ids), rel=0.05, abs=2)


def test_sketch_never_undercounts_and_rarely_exceeds_error_bound(spark, data_dir):
    counts = get_exact_word_counts(data_dir)
    requests = {
        tuple(row.values()) for row in brute_force.read_rows(data_dir, "word_requests")
    }
    rows = sketches.approx_requested_word_counts(spark, data_dir).collect()
    assert {row.word: row.n_requests for row in rows} == Counter(
        word for _, word in requests if word is not None
    )
    overcounts = np.array([row.estimate - counts[row.word] for row in rows])
    assert overcounts.min() >= 0
    assert np.mean(overcounts <= math.ceil(counts.total() / 100_000)) >= 0.99


def test_sketch_has_a_fixed_size(spark, sample_dir, tmp_path):
    counts = get_exact_word_counts(sample_dir)
    result_df = sketches.approx_requested_word_counts(
        spark, sample_dir, f"{tmp_path}/cells", width=64
    )
    assert all(row.estimate >= counts[row.word] for row in result_df.collect())
    assert spark.read.parquet(f"{tmp_path}/cells").count() == sketches.SKETCH_ROWS * 64


def test_margin_quantiles_are_within_rank_error_bound(spark, data_dir):
    words, weights = brute_force.read_model(data_dir)
    x, y = brute_force.build_feature_matrix(
        brute_force.read_documents(data_dir, "train_lines"), words
    )
    rows = sketches.approx_margin_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * len(set(y))
    for row in rows:
        margins = np.sort((x @ weights)[y == row.label])
        ranks = np.flatnonzero(np.isclose(margins, row.margin, rtol=0, atol=1e-9)) + 1
        assert row.n_docs == len(margins)
        assert (
            np.abs(ranks - row.n_docs * row.pct / 100).min() <= 0.001 * row.n_docs + 1
        )


def test_confidence_intervals_match_bootstrap_resampling(spark, data_dir):
    words, weights = brute_force.read_model(data_dir)
    x, y = brute_force.build_feature_matrix(
        brute_force.read_documents(data_dir, "test_lines"), words
    )
    rows = evaluation.f1_confidence_interval(spark, data_dir).collect()
    if len(y) == 0:
        assert rows == []
        return

    sample_indices = np.random.default_rng(5).integers(len(y), size=(5_000, len(y)))
    sample_indices[0] = np.arange(len(y))
    y_true = y[sample_indices] == 1
    y_pred = (brute_force.sigmoid(x @ weights) >= 0.3)[sample_indices]
    true_positives = (y_true & y_pred).sum(axis=1)
    bootstrap_metrics = {
        "precision": true_positives / y_pred.sum(axis=1),
        "recall": true_positives / y_true.sum(axis=1),
        "f1": 2 * true_positives / (y_pred.sum(axis=1) + y_true.sum(axis=1)),
    }
    assert [row.metric for row in rows] == list(bootstrap_metrics)
    for row in rows:
        percentiles = np.percentile(bootstrap_metrics[row.metric], [1, 4, 96, 99])
        assert row.observed == pytest.approx(bootstrap_metrics[row.metric][0])
        assert percentiles[0] <= row.lower_bound <= percentiles[1]
        assert percentiles[2] <= row.upper_bound <= percentiles[3]
