"""Tests for the unigram and bigram model, with helpers for reference data and shuffle metrics."""

import os
import uuid
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose
from pyspark.sql.functions import array_join, col, format_string, sequence, translate

from casesift.operators import kernels
from casesift.operators.descent import TrainingRun
from casesift.plans.evaluation import evaluate_predictions
from tests import brute_force
from tests.brute_force import gradient_descent, build_feature_matrix


def load_term_documents(data_dir, table):
    lines = brute_force.read_parsed_lines(data_dir, table)
    for line in lines:
        line["words"] += [" ".join(bigram) for bigram in pairwise(line["words"])]
    return brute_force.merge(lines)


def list_files(directories):
    return {
        f"{dirpath}/{name}"
        for root in directories
        for dirpath, _, filenames in os.walk(root)
        for name in filenames
    }


def write_synthetic_lines(spark, path, range_args, n_words):
    """Write one synthetic line per ID in the range, with no words shared between lines."""
    first_word_id = col("id") * n_words
    digits = array_join(
        sequence(first_word_id, first_word_id + n_words - 1).cast("array<string>"), " "
    )
    text = translate(digits, "0123456789", "abcdefghij")
    line = format_string('<doc id="%d" url="u">%s</doc>', "id", text).alias("line_text")
    spark.range(*range_args).select(col("id").alias("line_id"), line).write.parquet(
        path
    )


@contextmanager
def shuffles_of(spark):
    """Yield a list that is populated on exit with stage metrics for the jobs run in the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    stage_metrics = []
    sc.addJobTag(job_tag)
    try:
        yield stage_metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts old stages from the status store, starting with skipped stages.
    retained_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    stage_metrics += map(jvm_sc.statusStore().lastStageAttempt, retained_stage_ids)


def test_pack_strings_round_trip():
    strings = pa.array(["left out", "", "the court", "a\nb", "\u212a\U0001f600", ""])
    for array_slice in (strings, strings[1:], strings[1:2], strings[:0]):
        assert kernels.unpack_strings(
            pa.scalar(kernels.pack_strings(array_slice))
        ).equals(array_slice)
