"""Every job whose result SQL can state, on the sample, on odd rows and on wordless corpora."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casesift.plans import (
    corpus,
    evaluation,
    expected_sql,
    feature_table,
    inspection,
    predictions,
    saved_runs,
    training,
    vocabulary,
)
from casesift.streaming import expected_sql as stream_sql
from casesift.streaming import monitoring, scoring
from tests.brute_force import assert_matches_sql

BATCH_JOBS = [
    corpus.valid_lines,
    corpus.parse_lines,
    corpus.tokenize_lines,
    corpus.word_occurrences,
    corpus.corpus_class_profile,
    corpus.merged_id_audit,
    vocabulary.word_counts,
    vocabulary.build_dictionary,
    vocabulary.build_dictionary_by_thresholds,
    feature_table.update_feature_table,
    vocabulary.lookup_requested_words,
    vocabulary.filter_dictionary,
    vocabulary.encode_lines,
    vocabulary.document_bags,
    vocabulary.term_frequencies,
    vocabulary.build_feature_table,
    vocabulary.refresh_dictionary,
    vocabulary.document_coverage,
    vocabulary.dictionary_coverage_curve,
    vocabulary.frequent_unknown_words,
    vocabulary.word_class_association,
    training.penalized_cost,
    training.gradient_step,
    predictions.score_corpus,
    predictions.upsert_predictions,
    predictions.borderline_messages,
    predictions.score_drift_by_day,
    predictions.score_drift_by_word,
    predictions.prediction_changes,
    evaluation.evaluate_live_model,
    evaluation.evaluation_by_slice,
    evaluation.threshold_sweep,
    evaluation.tune_threshold,
    evaluation.precision_recall_curve,
    evaluation.compare_models,
    evaluation.ranking_quality,
    evaluation.calibration_table,
    inspection.top_terms,
    inspection.misclassified_documents,
    inspection.explain_flagged_documents,
    inspection.decisive_words,
    inspection.model_weight_changes,
    inspection.pruned_model_evaluation,
    saved_runs.cost_curve_diagnosis,
    saved_runs.export_model_report,
    saved_runs.saved_report_alignment,
    saved_runs.rank_saved_runs,
]

STREAM_JOBS = [
    scoring.stream_classify_messages,
    scoring.stream_document_scores,
    monitoring.stream_ingest_health,
    monitoring.stream_dictionary,
    monitoring.stream_daily_confusion,
    monitoring.stream_unknown_word_rate,
]


@pytest.fixture(scope="module", params=["sample", "odd", "wordless"])
def comparisons(request, spark):
    """Each batch job's comparison on one set of tables. They are small, so several run at once."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    session = spark.newSession()
    # The odd rows stay spread over all shuffle partitions, as large data would be.
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", request.param != "odd"
    )

    def compare(job):
        sql = getattr(expected_sql, job.__name__.upper())
        assert_matches_sql(job(session, data_dir), sql, data_dir)

    pool = ThreadPoolExecutor(max_workers=4)
    yield {job: pool.submit(compare, job) for job in BATCH_JOBS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_batch_job_matches_its_sql(comparisons, job):
    comparisons[job].result()


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_stream_job_matches_its_sql(spark, data_dir, job):
    sql = getattr(stream_sql, job.__name__.upper())
    assert_matches_sql(job(spark, data_dir), sql, data_dir)
