"""Test the incremental feature table against a rebuild, across restarts, reruns and compaction."""

from datetime import timedelta

import pytest

from casesift.plans import feature_table, optimum
from casesift.sources.storage import get_snapshot_paths, list_versions
from tests import tables
from tests.tables import FEED_START, format_doc_line


def make_message(message_id, week, doc_id, text):
    return (
        message_id,
        None,
        None,
        FEED_START + timedelta(weeks=week),
        format_doc_line(doc_id, text),
    )


def test_bags_store_one_row_per_line_and_deduplicate_words_in_long_bags(
    spark, tmp_path
):
    words = sorted(set(tables.WORDS))[:40]
    train_rows = [(n, None, format_doc_line(n, " ".join(words * 2))) for n in range(5)]
    train_rows += [
        (n, None, format_doc_line(77, "zz yy " * 500)) for n in range(5, 105)
    ]
    data_dir = tables.write_tables(
        tmp_path / "data", {"train_lines": train_rows, "feed_lines": []}
    )
    features = feature_table.update_feature_table(
        spark, data_dir, f"{tmp_path}/table"
    ).collect()
    expected_short_docs = [
        (str(n), 0, 1, 40, ",".join(map(str, range(2, 42)))) for n in range(5)
    ]
    assert sorted(features) == [*expected_short_docs, ("77", 0, 100, 2, "0,1")]
    (version,) = list_versions(spark, f"{tmp_path}/table/versions")
    assert spark.read.parquet(f"{version.path}/bags").count() <= 5 + 3


def test_merges_per_word_and_per_line_rows_into_one_bag(spark):
    per_word_rows = [
        ("1", 0, word, n, None) for word, n in [(None, 2), ("car", 7), ("rare", 1)]
    ]
    per_line_rows = [("1", 0, None, 1, "the car")]
    bags_df = spark.createDataFrame(
        per_word_rows + per_line_rows, feature_table.BAGS_SCHEMA
    )
    dictionary_df = spark.createDataFrame(
        [("car", 1), ("the", 0)], "word string, pos int"
    )
    assert feature_table.bags_to_features(bags_df, dictionary_df).collect() == [
        ("1", 0, 3, [0, 1])
    ]
