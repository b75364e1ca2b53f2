"""Tests for shared expressions and operators, using inputs small enough to verify by hand."""

import math
import random

import numpy as np
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, lit

from casesift.functions.logistic import (
    f1_percent,
    log_loss,
    predict,
    classification_metrics,
    sigmoid,
)
from casesift.functions.text import finite_number, line_status
from casesift.operators import descent
from casesift.operators.descent import (
    TrainingRun,
    run_gradient_descent,
    loss_and_gradient,
    build_training_set,
)
from casesift.operators.features import (
    encode_words,
    explode_words,
    make_dictionary,
    parse_corpus,
    build_presence_features,
)
from casesift.operators.ordering import with_running_totals
from casesift.operators.scoring import score_texts
from casesift.sources.models import load_model
from tests import brute_force
from tests.tables import format_doc_line, write_text

TINY_CORPUS = [
    ("AU1", 1, "Court costs, court orders."),
    ("AU2", 1, "The court: costs!"),
    ("101", 0, "The car and the road"),
    ("102", 0, "The protein and the car"),
]
DOCUMENTS_SCHEMA = "doc_id string, label int, text string"


@pytest.fixture(scope="module")
def tiny(spark):
    return build_training_set(
        spark.createDataFrame(TINY_CORPUS, DOCUMENTS_SCHEMA), dictionary_size=6
    )


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_parse_corpus_extracts_fields_by_position(spark):
    expected = {
        '<doc id="AU1" url="u" title="t">Court costs.</doc>': (
            "AU1",
            1,
            "Court costs.",
        ),
        '<doc id="7" url="u">no closing tag': ("7", 0, "no closi"),
        '<doc id="8" url="u">a">b</doc>': ("8", 0, 'a">b'),
        '<doc id="AU" url="u"></doc>': ("AU", 1, ""),
        '<doc uid="X" id="10" url="u">t</doc>': ('X" id="10', 0, "t"),
        '<doc id="au11" url="u">abc': ("au11", 0, ""),
        '<doc a="1" url="u" id="AU12">t</doc>': ("", 0, "t"),
    }
    lines = spark.createDataFrame(
        [(text, text) for text in expected], ["raw", "line_text"]
    )
    assert {row.raw: row[1:] for row in parse_corpus(lines).collect()} == expected


def test_line_status(spark):
    expected = {
        format_doc_line("1", "x"): "parsed",
        "video url=x": "malformed",
        "plain": "skipped",
    }
    expected |= {'ID="1" url=">': "skipped", None: "skipped"}
    lines = spark.createDataFrame([(text,) for text in expected], "line string")
    assert dict(lines.select("line", line_status(col("line"))).collect()) == expected


LINE_FRAGMENTS = [
    'id="',
    '" url=',
    '">',
    "</doc>",
    "AU",
    " ",
    "Ab",
    "K",
    "İ",
    "\U0001f600",
    "'",
]
LINE_STRATEGY = st.lists(
    st.sampled_from(LINE_FRAGMENTS) | st.text(max_size=3), max_size=8
).flatmap(lambda extra: st.permutations(LINE_FRAGMENTS[:3] + extra).map("".join))


@hypothesis_settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(st.lists(LINE_STRATEGY, min_size=20, max_size=30))
def test_tokenization_matches_python_reference(spark, texts):
    lines = spark.createDataFrame(
        list(enumerate(texts)), "line_id int, line_text string"
    )
    words = explode_words(parse_corpus(lines), mark_lines=True).select(
        "line_id", "doc_id", "word"
    )
    assert [tuple(row) for row in words.collect()] == [
        (line_id, doc_id, word)
        for line_id, (doc_id, text) in enumerate(map(brute_force.cut, texts))
        for word in [None, *brute_force.split_words(text)]
    ]


def test_finite_number_parses_only_finite_decimals(spark):
    expected = {" -4.5e-05 ": -0.000045, "+3": 3.0, ".5": 0.5, "1E3": 1000.0}
    expected |= dict.fromkeys(
        ["nan", "Infinity", "1e999", "1e", "1.5d", "0x1p3", "\t1", "", "1 2"]
    )
    texts = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(texts.select("text", finite_number(col("text"))).collect()) == expected


def test_dictionary_breaks_ties_alphabetically_including_at_cutoff(tiny):
    rows = tiny.dictionary.orderBy("pos").collect()
    assert [row.word for row in rows] == [
        "the",
        "court",
        "and",
        "car",
        "costs",
        "orders",
    ]
    assert [row.occurrences for row in rows] == [5, 3, 2, 2, 2, 1]


def test_dictionary_is_independent_of_shuffle_partition_count(spark, tiny, settings):
    settings({"spark.sql.shuffle.partitions": "300"})
    dictionary = make_dictionary(
        spark.createDataFrame(TINY_CORPUS, DOCUMENTS_SCHEMA), 6
    )
    assert sorted(dictionary.collect()) == sorted(tiny.dictionary.collect())


def test_rejects_dictionary_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="dictionary holds"):
        make_dictionary(spark.createDataFrame(TINY_CORPUS, DOCUMENTS_SCHEMA), 10**9)


def test_presence_features_merge_lines_and_drop_unknown_words(spark, tiny):
    rows = [
        ("a", 0, "car car"),
        ("a", 0, "THE zebra"),
        ("b", 0, "zebra 42"),
        ("c", 0, ""),
    ]
    texts = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    with_empty_docs = build_presence_features(
        texts, tiny.dictionary, ["doc_id"], keep_empty=True
    )
    assert dict(
        build_presence_features(texts, tiny.dictionary, ["doc_id"]).collect()
    ) == {"a": [0, 3]}
    assert dict(with_empty_docs.collect()) == {"a": [0, 3], "b": [], "c": []}


def test_encode_words_handles_hash_collisions(spark, tiny, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", length)
    texts = spark.createDataFrame([("the cat and car",)], "text string")
    encoded = encode_words(texts, tiny.dictionary, keep_unknown=True).select(
        "word", "pos"
    )
    assert encoded.count() == 5
    assert dict(encoded.collect()) == {
        None: None,
        "the": 0,
        "cat": None,
        "and": 2,
        "car": 3,
    }


def test_sigmoid_and_log_loss_are_finite_for_extreme_margins(spark):
    df = spark.createDataFrame(
        [(710.0, 0), (-1e6, 1), (1e6, 1)], "margin double, label int"
    )
    result = df.select(sigmoid(col("margin")), log_loss(col("margin"), col("label")))
    assert [tuple(row) for row in result.collect()] == [
        (1.0, 710.0),
        (0.0, 1e6),
        (1.0, 0.0),
    ]


def test_threshold_is_inclusive(spark):
    assert spark.range(1).select(predict(lit(0.0), threshold=0.5)).first()[0] == 1


def test_classification_metrics(spark):
    cases = [(375, 0, 2), (0, 3, 2), (0, 0, 0), (1, 62, 0)]
    counts = spark.createDataFrame(cases, ["tp", "fp", "fn"])
    metrics = counts.withColumns(classification_metrics()).select(
        "precision", "recall", f1_percent()
    )
    assert [tuple(row) for row in metrics.collect()] == [
        (1.0, 375 / 377, 99.73),
        (0.0, 0.0, None),
        (None, None, None),
        (1 / 63, 1.0, 3.13),
    ]


def test_loss_and_gradient_at_zero(tiny):
    loss, gradient = loss_and_gradient(tiny.examples, {0: np.zeros(6)})[0]
    assert loss == pytest.approx(4 * math.log(2))
    assert gradient == pytest.approx([0.5, -1, 1, 1, -1, -0.5])


def test_gradient_matches_finite_differences(tiny):
    weights = np.random.default_rng(1).normal(size=6)
    perturbed_weights = {pos: weights + 1e-7 * np.eye(6)[pos] for pos in range(6)}
    results = loss_and_gradient(tiny.examples, perturbed_weights | {6: weights})
    loss, gradient = results.pop(6)
    assert [
        (perturbed_loss - loss) / 1e-7 for perturbed_loss, _ in results.values()
    ] == pytest.approx(gradient, abs=1e-5)


def test_tree_aggregation_is_independent_of_depth(tiny, monkeypatch):
    monkeypatch.setattr(descent, "SUM_FAN_IN", 3)
    loss, gradient = loss_and_gradient(tiny.examples.repartition(12), {0: np.zeros(6)})[
        0
    ]
    assert loss == pytest.approx(4 * math.log(2))
    assert gradient == pytest.approx([0.5, -1, 1, 1, -1, -0.5])


def test_descent_stops_after_applying_step_below_tolerance(tiny):
    run = TrainingRun(np.zeros(6), tiny.n_docs, rate=0.05)
    run_gradient_descent(tiny.examples, [run])
    expected = [
        (1, 2.772589, 0.05, 0.106066, False),
        (2, 2.666647, 0.0525, 0.006571, False),
        (3, 2.666283, 0.055125, 0.000794, True),
    ]
    np.testing.assert_allclose(run.history, expected, atol=1e-6)
    expected_weights = [-0.023030, 0.047650, -0.047138, -0.047138, 0.047650, 0.023542]
    assert run.weights == pytest.approx(expected_weights, abs=1e-6)


def test_overshooting_step_is_kept_and_halves_learning_rate(tiny):
    run = TrainingRun(np.zeros(6), tiny.n_docs, rate=0.2)
    run_gradient_descent(tiny.examples, [run], max_iterations=3)
    assert [entry.cost for entry in run.history] == pytest.approx(
        [2.772589, 3.776586, 15.783353]
    )
    assert [entry.learning_rate for entry in run.history] == pytest.approx(
        [0.2, 0.21, 0.105]
    )


def test_retried_task_is_not_double_counted(spark):
    def sum_then_fail_once(batch):
        total = batch["id"].to_numpy().sum(keepdims=True)
        if TaskContext.get().attemptNumber() == 0 and batch["id"][-1].as_py() == 29_999:
            raise ConnectionError("made-up executor loss")
        return total

    numbers = spark.range(30_000, numPartitions=2)
    assert descent.sum_over_examples(numbers, sum_then_fail_once, (1,)) == [
        sum(range(30_000))
    ]


def test_training_recovers_features_from_checkpoint_without_corpus(
    spark, tiny, tmp_path
):
    corpus_file = tmp_path / "corpus.txt"
    write_text(
        corpus_file, [format_doc_line(doc_id, text) for doc_id, _, text in TINY_CORPUS]
    )
    examples = build_training_set(
        parse_corpus(spark.read.text(str(corpus_file)), "value"), 6
    ).examples
    corpus_file.unlink()

    uncached_run, baseline_run = (
        TrainingRun(np.zeros(6), tiny.n_docs, rate=0.05) for _ in range(2)
    )
    run_gradient_descent(
        examples, [uncached_run], after_step=lambda _: spark.catalog.clearCache()
    )
    run_gradient_descent(tiny.examples, [baseline_run])
    assert b"ReliableCheckpointRDD" in examples.rdd.toDebugString()
    np.testing.assert_allclose(uncached_run.weights, baseline_run.weights)


def test_unchanged_cost_halves_learning_rate():
    run = TrainingRun(np.zeros(1), n_docs=1, rate=1.0, penalty=0)
    run.take_step(5.0, np.ones(1))
    run.take_step(5.0, np.ones(1))
    assert run.rate == 1.05 * 0.5


def test_diverged_run_fails():
    with pytest.raises(FloatingPointError):
        TrainingRun(np.zeros(1), n_docs=1).take_step(math.inf, np.ones(1))


def test_running_totals_accumulate_across_partitions(spark, many_partitions):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 9 + ["a", "z"]), place, rng.randrange(5))
        for place in range(400)
    ]
    df = spark.createDataFrame(rows, "name string, place int, amount int")
    result = with_running_totals(
        df, ["name"], [desc("place")], {"so_far": col("amount")}
    )
    assert result.count() == len(rows)
    for row in result.collect():
        group = [(place, amount) for name, place, amount in rows if name == row.name]
        assert row.so_far == sum(
            amount for place, amount in group if place >= row.place
        )
        assert row.so_far_total == sum(amount for _, amount in group)


def test_scoring_tokenizes_once_and_shuffles_once(spark, sample_dir, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    model = load_model(spark, f"{sample_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{sample_dir}/test_lines.parquet"))
    plan = get_physical_plan(score_texts(documents, model), capsys)
    assert plan.count("split(") == 1
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert "partial_collect_set" in plan
    assert "ReadSchema: struct<line_text:string>" in plan
    assert "Python" not in plan


def test_dictionary_uses_top_k_instead_of_global_sort(spark, sample_dir, capsys):
    documents = parse_corpus(spark.read.parquet(f"{sample_dir}/train_lines.parquet"))
    plan = get_physical_plan(make_dictionary(documents), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan
    assert "rangepartitioning" not in plan
