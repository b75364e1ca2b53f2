"""Shared folders, versioned tables, upserts and the model registry."""

import math
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error

from casesift.plans import expected_sql, predictions, saved_runs, training, vocabulary
from casesift.sources import models, storage
from casesift.sources.storage import (
    ensure_checkpoint_dir,
    latest_version,
    list_versions,
    new_version_path,
    new_scratch_path,
)
from casesift.streaming import learning, scoring
from tests import tables
from tests.brute_force import assert_matches_sql


def make_fake_session(master, settings):
    """Just enough of a session to stand in for a cluster; it records its checkpoint folders."""
    folders = []
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=folders.append
    )
    return SimpleNamespace(sparkContext=context, conf=settings), folders


def test_scratch_folders_lie_in_the_shared_folder(spark):
    assert new_scratch_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )
    assert new_scratch_path(spark, "job") != new_scratch_path(spark, "job")


def test_cluster_checkpoints_go_to_the_configured_folder():
    session, folders = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
    assert folders == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_a_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(make_fake_session(master, {})[0])


def test_only_the_latest_complete_attempt_counts(spark, tmp_path):
    table = str(tmp_path / "table")
    assert list_versions(spark, table) == []
    first, second, tenth, unfinished = (
        new_version_path(table, n) for n in (2, 2, 10, 10)
    )
    for path in (first, second, tenth):
        spark.range(1).write.parquet(path)
    tables.write_text(
        f"{unfinished}/part-0.parquet", ["made-up remains of a stopped write"]
    )

    assert [version.path for version in list_versions(spark, table)] == [second, tenth]
    assert latest_version(spark, table).path == tenth
    assert latest_version(spark, table, before=10).path == second


def test_table_path_must_not_be_a_pattern(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        list_versions(spark, f"{tmp_path}/run [1]")


def test_tag_must_be_safe_in_a_folder_name():
    with pytest.raises(ValueError, match="tag"):
        new_version_path("table", 0, "../other")


def test_upserts_ignore_order_and_repeats_across_full_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_VERSIONS_PER_READ", 2)
    newer = [("a", 5, "new"), ("a", 4, "mid")]
    older = [("a", 1, "old"), ("c", None, "only")]
    batches = [
        [("a", None, "first"), ("b", None, "first")],
        newer,
        older,
        newer,
        older,
        [],
    ]
    for number, rows in enumerate(batches):
        changes = spark.createDataFrame(rows, "key string, age int, value string")
        storage.upsert(changes, str(tmp_path), number, "key", ["age"])

    paths = storage.get_snapshot_paths(spark, str(tmp_path))
    current = storage.read_upserted(spark, str(tmp_path))
    assert len(paths) == 2
    assert sorted(current.collect()) == [
        ("a", 5, "new"),
        ("b", None, "first"),
        ("c", None, "only"),
    ]


def test_stopped_upsert_job_is_readable_and_can_be_run_again(
    spark, odd_dir, tmp_path, monkeypatch
):
    def stop_in_third_merge(changes, table, number, *rest):
        if number == 3:
            changes = changes.withColumn(
                "margin", raise_error("made-up outage").cast("double")
            )
        storage.upsert(changes, table, number, *rest)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up outage"
    ):
        patch.setattr(predictions, "upsert", stop_in_third_merge)
        predictions.upsert_predictions(spark, odd_dir, str(tmp_path))
    versions = list_versions(spark, str(tmp_path))
    assert [version.number for version in versions] == [0, 1, 2]
    assert (
        spark.read.parquet(*storage.get_snapshot_paths(spark, str(tmp_path))).count()
        > 0
    )

    result = predictions.upsert_predictions(spark, odd_dir, str(tmp_path))
    assert_matches_sql(result, expected_sql.UPSERT_PREDICTIONS, odd_dir)


def test_refresh_counts_every_message_once_however_often_it_runs(
    spark, odd_dir, tmp_path
):
    contents = tables.build_edge_case_tables()
    midweek = tables.FEED_START + timedelta(days=8, hours=12)
    contents["feed_lines"] = [
        row for row in contents["feed_lines"] if row[3] <= midweek
    ]
    output_dir = f"{tmp_path}/output"

    vocabulary.refresh_dictionary(
        spark, tables.write_tables(tmp_path, contents), output_dir
    )
    vocabulary.refresh_dictionary(spark, odd_dir, output_dir)
    result = vocabulary.refresh_dictionary(spark, odd_dir, output_dir)
    assert_matches_sql(result, expected_sql.REFRESH_DICTIONARY, odd_dir)
    assert len(list_versions(spark, f"{output_dir}/dictionary")) == 3


@pytest.mark.parametrize(
    "job", [vocabulary.refresh_dictionary, predictions.upsert_predictions]
)
def test_later_run_takes_up_new_messages_whatever_their_stamps(spark, tmp_path, job):
    def message(message_id, text, hours):
        stamp = tables.FEED_START + timedelta(hours=hours)
        return message_id, None, stamp, stamp, tables.format_doc_line(message_id, text)

    contents = tables.build_edge_case_tables() | {
        "feed_lines": [message(1, "first car", 5)]
    }
    job(spark, tables.write_tables(tmp_path, contents), f"{tmp_path}/output")
    contents["feed_lines"] += [
        message(2, "sametime", 5),
        message(3, "earlier court", 4),
    ]
    contents["feed_lines"] += contents["feed_lines"][:2]
    result = job(spark, tables.write_tables(tmp_path, contents), f"{tmp_path}/output")
    assert_matches_sql(result, getattr(expected_sql, job.__name__.upper()), tmp_path)

    before = sorted(tmp_path.glob("output/**/_SUCCESS"))
    job(spark, str(tmp_path), f"{tmp_path}/output")
    assert sorted(tmp_path.glob("output/**/_SUCCESS")) == before


def test_refresh_stopped_after_its_ids_loses_nothing(
    spark, odd_dir, tmp_path, monkeypatch
):
    def stop_at_second_week(table, number=0, tag="full"):
        if table.endswith("counts") and number == 2:
            raise ConnectionError("made-up outage")
        return new_version_path(table, number, tag)

    monkeypatch.setattr(vocabulary, "MAX_VERSIONS_PER_READ", 2)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(vocabulary, "new_version_path", stop_at_second_week)
        vocabulary.refresh_dictionary(spark, odd_dir, str(tmp_path))
    result = vocabulary.refresh_dictionary(spark, odd_dir, str(tmp_path))
    assert_matches_sql(result, expected_sql.REFRESH_DICTIONARY, odd_dir)


@pytest.mark.parametrize(
    ("second_row", "complaint"),
    [
        (("car", 1, 0.5), "repeated words"),
        (("bus", 0, 0.5), "repeated words or positions"),
        ((None, 1, 0.5), "missing"),
        (("bus", 1, math.nan), "not finite"),
        (("bus", 1, -math.inf), "not finite"),
        (("bus", 1, None), "not finite"),
    ],
)
def test_damaged_model_is_refused(spark, tmp_path, second_row, complaint):
    data_dir = tables.write_tables(
        tmp_path, {"live_model": [("car", 0, 1.0), second_row]}
    )
    with pytest.raises(ValueError, match=complaint):
        predictions.score_corpus(spark, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        predictions.score_corpus,
        saved_runs.export_model_report,
        training.warm_start_training,
        scoring.stream_classify_messages,
        learning.stream_online_training,
    ],
)
def test_model_too_large_to_broadcast_is_refused_by_every_job(
    spark, odd_dir, monkeypatch, job
):
    monkeypatch.setattr(models, "MAX_BROADCAST_WORDS", 10)
    with pytest.raises(ValueError, match="more than 10 words"):
        job(spark, odd_dir)


def test_registry_switches_and_rolls_back(spark, odd_dir, tmp_path):
    registry = str(tmp_path)
    assert models.get_active_model_name(spark, registry) is None
    for name in ("live", "trial"):
        models.publish_model(spark, f"{odd_dir}/{name}_model.parquet", registry, name)
        assert models.get_active_model_name(spark, registry) == name
    models.put_in_use(spark, registry, "live", "rolled back by hand")
    assert models.get_active_model_name(spark, registry) == "live"

    with pytest.raises(FileExistsError):
        models.publish_model(spark, f"{odd_dir}/live_model.parquet", registry, "trial")
    with pytest.raises(LookupError):
        models.put_in_use(spark, registry, "unknown", "a typo")
