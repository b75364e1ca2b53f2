"""Tests for streaming jobs across micro-batches, restarts, replays, model swaps and retraining."""

import random
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from casesift.sources.models import (
    load_model,
    get_active_model_name,
    publish_model,
    list_registered_models,
)
from casesift.sources.storage import list_versions
from casesift.streaming import expected_sql, learning, monitoring, scoring
from tests import brute_force, tables
from tests.brute_force import assert_matches_sql, to_pandas_by_position
from tests.test_against_sql import STREAM_JOBS

PROCESSING_TIME_TRIGGER = {"processingTime": "0 seconds"}


class FeedDirectory:
    """A test data directory that simulates a streaming source by adding one feed file at a time."""

    def __init__(self, base_dir, table_rows):
        self.rows = table_rows.pop("feed_lines", [])
        self.data_dir = tables.write_tables(base_dir / "data", table_rows)
        self.path = f"{self.data_dir}/feed_lines.parquet"
        self.output_dir = f"{base_dir}/output"
        self.registry = f"{base_dir}/registry"
        self.files = 0

    def deliver(self, rows):
        self.files += 1
        staging_path = f"{self.path}/_part-{self.files}.parquet"
        tables.write_table(staging_path, "feed_lines", rows)
        Path(staging_path).rename(f"{self.path}/part-{self.files}.parquet")

    def read(self, spark, table):
        versions = list_versions(spark, f"{self.output_dir}/{table}")
        return spark.read.parquet(*[version.path for version in versions])


@pytest.fixture
def feed(tmp_path):
    return FeedDirectory(tmp_path, tables.build_edge_case_tables())


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a job runner that injects a failure between a batch's write and its commit."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise ConnectionError("made-up outage")

        return original_foreach_batch(writer, process_then_fail)

    def run_with_failure(job):
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                job()

    return run_with_failure


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_restart_and_replay_are_idempotent(spark, feed, stop_before_commit, job):
    feed.deliver(feed.rows[0::3])
    job(spark, feed.data_dir, feed.output_dir)
    feed.deliver(feed.rows[1::3])
    stop_before_commit(lambda: job(spark, feed.data_dir, feed.output_dir))
    feed.deliver(feed.rows[2::3] + feed.rows[:20])
    result_df = job(spark, feed.data_dir, feed.output_dir)
    assert_matches_sql(
        result_df, getattr(expected_sql, job.__name__.upper()), feed.data_dir
    )


def test_every_message_is_predicted_or_quarantined(spark, feed):
    feed.deliver(feed.rows)
    predicted = scoring.stream_classify_messages(
        spark, feed.data_dir, feed.output_dir
    ).collect()
    quarantined = feed.read(spark, "quarantine").collect()
    message_ids = sorted(row.message_id for row in predicted + quarantined)
    assert message_ids == sorted({row[0] for row in feed.rows})
    assert {row.reason for row in quarantined} == {
        "malformed",
        "skipped",
        "no model word",
    }


def test_dictionary_accumulates_word_counts_across_batches(spark, feed):
    def update_dictionary(message_id, text):
        feed.deliver(
            [
                (
                    message_id,
                    None,
                    None,
                    tables.FEED_START,
                    tables.format_doc_line("1", text),
                )
            ]
        )
        dictionary_df = monitoring.stream_dictionary(
            spark, feed.data_dir, feed.output_dir, dictionary_size=2
        )
        return dictionary_df.orderBy("pos").collect()

    assert update_dictionary(1, "a a a a b b b c c") == [("a", 4, 0), ("b", 3, 1)]
    assert update_dictionary(2, "c c") == [("a", 4, 0), ("c", 4, 1)]


def compute_daily_training_steps(data_dir):
    """Return the expected weights and example counts after one gradient step per feed day."""
    words, weights = brute_force.read_model(data_dir)
    messages = brute_force.read_parsed_lines(data_dir, "feed_lines")
    n_examples = np.zeros(len(words))
    for day in sorted({message["received_at"].date() for message in messages}):
        day_messages = [
            message for message in messages if message["received_at"].date() == day
        ]
        x, y = brute_force.build_feature_matrix(
            brute_force.merge(day_messages, "message_id").values(), words
        )
        if len(y):
            weights = weights - brute_force.cost_and_gradient(x, y, weights, penalty=0)[
                1
            ] / len(y)
            n_examples += x.sum(axis=0)
    return weights, n_examples


def test_online_training_takes_one_gradient_step_per_day(spark, data_dir):
    weights, n_examples = compute_daily_training_steps(data_dir)
    model = to_pandas_by_position(learning.stream_online_training(spark, data_dir))
    assert_allclose(model["weight"], weights, atol=1e-10)
    assert model["n_examples"].tolist() == n_examples.tolist()


def test_online_training_handles_days_split_across_batches(
    spark, feed, stop_before_commit
):
    def run_training():
        return learning.stream_online_training(spark, feed.data_dir, feed.output_dir)

    sorted_rows = sorted(feed.rows, key=lambda row: row[3])
    feed.deliver(sorted_rows[:125])
    run_training()
    feed.deliver(sorted_rows[125:190])
    stop_before_commit(run_training)
    feed.deliver(sorted_rows[190:] + sorted_rows[:100])
    model = to_pandas_by_position(run_training())

    weights, n_examples = compute_daily_training_steps(feed.data_dir)
    assert_allclose(model["weight"], weights, atol=1e-10)
    assert model["n_examples"].tolist() == n_examples.tolist()
    versions = list_versions(spark, f"{feed.output_dir}/models")
    assert (
        len({version.tag for version in versions})
        == len(tables.FEED_DAY_OFFSETS)
        < len(versions)
    )
    assert load_model(spark, versions[0].path).count() == len(weights)


def test_online_training_recomputes_subsequent_days_on_late_data(
    spark, feed, stop_before_commit
):
    def run_training():
        return learning.stream_online_training(spark, feed.data_dir, feed.output_dir)

    sorted_rows = sorted(feed.rows, key=lambda row: row[3])
    feed.deliver(sorted_rows[150::2])
    run_training()
    feed.deliver(sorted_rows[:150:2])
    stop_before_commit(run_training)
    feed.deliver(sorted_rows[101::2])
    model = to_pandas_by_position(run_training())

    weights, n_examples = compute_daily_training_steps(feed.data_dir)
    assert_allclose(model["weight"], weights, atol=1e-10)
    assert model["n_examples"].tolist() == n_examples.tolist()


def test_document_scoring_rejects_restart_with_different_model(spark, tmp_path):
    feed = FeedDirectory(
        tmp_path, {"live_model": [("court", 0, 4.0), ("car", 1, -4.0)]}
    )
    feed.deliver(make_messages(0, [("1", "court")]))
    scoring.stream_document_scores(spark, feed.data_dir, feed.output_dir)
    tables.write_tables(
        feed.data_dir, {"live_model": [("car", 0, -4.0), ("court", 1, 4.0)]}
    )
    with pytest.raises(ValueError, match="another model"):
        scoring.stream_document_scores(spark, feed.data_dir, feed.output_dir)


def make_messages(first_id, documents, day_offset=0):
    received_at = tables.FEED_START + timedelta(days=day_offset)
    return [
        (
            message_id,
            None,
            received_at,
            received_at,
            tables.format_doc_line(doc_id, text),
        )
        for message_id, (doc_id, text) in enumerate(documents, start=first_id)
    ]


def test_model_swap_applies_to_new_batches_but_not_replays(
    spark, tmp_path, stop_before_commit
):
    feed = FeedDirectory(
        tmp_path, {"live_model": [("car", 0, -2.0)], "trial_model": [("bus", 0, 1.0)]}
    )
    stream_args = (spark, feed.path, feed.registry, feed.output_dir)
    first_batch, second_batch, third_batch = (
        make_messages(n, [("1", "car bus"), ("2", "bus")]) for n in (0, 10, 20)
    )

    publish_model(spark, f"{feed.data_dir}/live_model.parquet", feed.registry, "live")
    feed.deliver(first_batch)
    stop_before_commit(
        lambda: scoring.start_registry_scoring(*stream_args).awaitTermination()
    )
    publish_model(spark, f"{feed.data_dir}/trial_model.parquet", feed.registry, "trial")

    query = scoring.start_registry_scoring(*stream_args, PROCESSING_TIME_TRIGGER)
    try:
        feed.deliver(first_batch + second_batch)
        query.processAllAvailable()
        publish_model(
            spark, f"{feed.data_dir}/live_model.parquet", feed.registry, "third"
        )
        feed.deliver(third_batch)
        query.processAllAvailable()
    finally:
        query.stop()

    scores_df = feed.read(spark, "predictions").select("message_id", "model", "margin")
    assert sorted(scores_df.collect()) == [
        (0, "live", -2.0),
        (10, "trial", 1.0),
        (11, "trial", 1.0),
        (20, "third", -2.0),
    ]


def generate_documents(prefix, count, case_text, non_case_text):
    """Generate alternating non-case and case documents, adding a random stop word to non-cases."""
    rng = random.Random(prefix)
    return [
        (
            (f"AU{prefix}{n}", f"the {case_text}")
            if n % 2
            else (f"{prefix}{n}", f"the {non_case_text} {rng.choice(['and', 'the'])}")
        )
        for n in range(count)
    ]


OLD, NEW = ("court", "car"), ("tribunal", "car")


def make_drifting_feed(spark, base_dir, n_new_test_documents=10):
    """Create a feed for vocabulary drift tests: the live model has "court" but not "tribunal"."""
    corpora = {
        "train_lines": generate_documents("t", 200, *OLD),
        "test_lines": generate_documents("u", 90, *OLD)
        + generate_documents("v", n_new_test_documents, *NEW),
    }
    table_rows = {
        name: [
            (n, None, tables.format_doc_line(*document))
            for n, document in enumerate(documents)
        ]
        for name, documents in corpora.items()
    }
    live_model = [
        ("the", 0, -2.0),
        ("court", 1, 4.0),
        ("car", 2, -1.0),
        ("and", 3, 0.0),
    ]
    feed = FeedDirectory(base_dir, table_rows | {"live_model": live_model})
    publish_model(spark, f"{feed.data_dir}/live_model.parquet", feed.registry, "live")
    return feed


def run_adaptive_scoring(spark, feed):
    stream_args = (spark, feed.path, feed.data_dir, feed.registry, feed.output_dir)
    with ThreadPoolExecutor(max_workers=1) as thread_pool:
        learning.start_adaptive_scoring(
            *stream_args, background=thread_pool
        ).awaitTermination()


def collect_stream_decisions(spark, feed, batches):
    """Stream the batches in order, wait for any retraining after each, and return the decisions."""
    stream_args = (
        spark,
        feed.path,
        feed.data_dir,
        feed.registry,
        feed.output_dir,
        PROCESSING_TIME_TRIGGER,
    )
    Path(feed.path).mkdir(exist_ok=True)
    with ThreadPoolExecutor(max_workers=1) as thread_pool:
        query = learning.start_adaptive_scoring(*stream_args, thread_pool)
        try:
            for documents in batches:
                feed.deliver(make_messages(100 * feed.files, documents))
                query.processAllAvailable()
                thread_pool.submit(lambda: None).result()
        finally:
            query.stop()
    return feed.read(spark, "decisions").orderBy("batch_id").collect()


def test_drift_metrics_accumulate_across_small_batches_and_restarts(spark, tmp_path):
    feed = make_drifting_feed(spark, tmp_path)
    batches = [generate_documents(f"b{batch_id}-", 10, *NEW) for batch_id in range(11)]
    collect_stream_decisions(spark, feed, batches[:3])
    decisions = collect_stream_decisions(spark, feed, batches[3:])
    expected_actions = (
        ["keep"] * 4 + ["retrain", "promote"] + ["probation"] * 4 + ["confirm"]
    )
    assert [row.action for row in decisions] == expected_actions
    assert [row.n_judged for row in decisions] == [
        10,
        20,
        30,
        40,
        50,
        10,
        10,
        20,
        30,
        40,
        50,
    ]


def test_failed_or_rejected_retraining_is_logged_and_backs_off(
    spark, tmp_path, monkeypatch
):
    def fail_training(*corpora):
        raise ConnectionError("made-up outage")

    # The live model makes no errors on this test corpus, so no candidate can outperform it.
    feed = make_drifting_feed(spark, tmp_path, n_new_test_documents=0)
    batches = [
        generate_documents(f"b{batch_id}-", size, *NEW)
        for batch_id, size in enumerate([50, 30, 30, 40, 60, 60])
    ]
    with monkeypatch.context() as patch:
        patch.setattr(learning, "train_candidate", fail_training)
        collect_stream_decisions(spark, feed, batches[:1])
    decisions = collect_stream_decisions(spark, feed, batches[1:])
    expected_actions = ["retrain", "fail", "keep", "retrain", "reject", "keep"]
    assert [row.action for row in decisions] == expected_actions
    assert "made-up outage" in decisions[1].error
    assert get_active_model_name(spark, feed.registry) == "live"


@pytest.mark.parametrize(
    ("last_texts", "last_action", "last_model"),
    [
        (("tribunal", "car"), "confirm", "retrained-1"),
        (("court", "tribunal"), "roll back", "live"),
    ],
)
def test_drift_triggers_retraining_and_probation(
    spark, tmp_path, stop_before_commit, last_texts, last_action, last_model
):
    feed = make_drifting_feed(spark, tmp_path)
    daily_batches = [
        generate_documents("a", 54, *OLD) + generate_documents("z", 6, *NEW),
        generate_documents("b", 60, *NEW),
        generate_documents("c", 60, *NEW),
    ]
    daily_batches += [
        generate_documents("d", 4, *NEW),
        generate_documents("e", 60, *last_texts),
    ]
    for day, documents in enumerate(daily_batches):
        feed.deliver(make_messages(100 * day, documents, day))
        if day == 2:
            stop_before_commit(lambda: run_adaptive_scoring(spark, feed))
        run_adaptive_scoring(spark, feed)

    decisions = feed.read(spark, "decisions").orderBy("batch_id").collect()
    assert [(row.model, row.action) for row in decisions] == [
        ("live", "keep"),
        ("live", "retrain"),
        ("live", "promote"),
        ("retrained-1", "probation"),
        ("retrained-1", last_action),
    ]
    assert get_active_model_name(spark, feed.registry) == last_model
    message_ids = [row.message_id for row in feed.read(spark, "predictions").collect()]
    assert len(message_ids) == len(set(message_ids)) == sum(map(len, daily_batches))


def test_candidate_training_excludes_unprocessed_messages(spark, tmp_path):
    feed = make_drifting_feed(spark, tmp_path)
    pending_tasks = []
    feed.deliver(make_messages(0, generate_documents("a", 60, *NEW)))
    stream_args = (spark, feed.path, feed.data_dir, feed.registry, feed.output_dir)
    stub_pool = SimpleNamespace(submit=lambda *task: pending_tasks.append(task))
    learning.start_adaptive_scoring(
        *stream_args, background=stub_pool
    ).awaitTermination()

    # These messages arrive before training starts, but the stream has not processed them yet.
    feed.deliver(
        make_messages(100, generate_documents("b", 60, "backlog", "backlog"), 1)
    )
    ((retrain, *retrain_args),) = pending_tasks
    retrain(*retrain_args)
    candidate_path = list_registered_models(spark, feed.registry)["retrained-1"]
    words = {row.word for row in spark.read.parquet(candidate_path).collect()}
    assert "tribunal" in words and "backlog" not in words
