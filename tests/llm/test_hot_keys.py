"""Test that a hot join key (a line or host in a third of all rows) is split across tasks."""

import pytest
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    timestamp_seconds,
    when,
    xxhash64,
)

from casesift.llm import boilerplate, url_lists


@pytest.fixture
def split_joins(spark, settings, monkeypatch):
    """Enable AQE skew handling on small inputs and return a function that counts skew joins."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    df_class = type(spark.range(0))
    checkpointed_dfs = []
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: checkpointed_dfs.append(df) or checkpoint(df)
    )

    def count_skew_joins(result):
        result.collect()
        plans = [
            df._jdf.queryExecution().executedPlan().toString()
            for df in [*checkpointed_dfs, result]
        ]
        return "".join(plans).count("skew=true")

    return count_skew_joins


@pytest.fixture
def rows(spark):
    id_col = col("id")
    key = when(id_col % 3 == 0, 0).otherwise(id_col % 500)
    return spark.range(12_000, numPartitions=6).withColumn("key", key)


def test_hot_line_triggers_skew_join(rows, split_joins):
    occurrences = rows.select("key", xxhash64("id"), "id").toDF(
        "line_hash", "site", "doc_id"
    )
    assert split_joins(boilerplate.find_boilerplate_lines(occurrences)) == 1


def test_hot_host_triggers_two_skew_joins(rows, split_joins):
    host = format_string("h%d.example", "key")
    url = concat_ws("/", host, xxhash64("id"))
    fetched_at = timestamp_seconds("id")
    captures = rows.select(url.alias("url"), fetched_at.alias("fetched_at"))
    entries = rows.select(host, lit("block"), timestamp_seconds(lit(0)), lit(None))
    entries = entries.toDF("rule", "action", "listed_at", "expires_at")
    assert split_joins(url_lists.flag_blocked_captures(captures, entries)) == 2
