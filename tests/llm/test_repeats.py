"""Test passage deduplication against a brute-force window comparison and check its invariants."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from casesift.llm import repeats
from casesift.llm.words import hash_words
from tests.brute_force import assert_matches_sql


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_remove_repeats(docs, n):
    """Return (doc_id, remaining words, removed word positions) for each row."""
    min_doc_ids, results = {}, []
    tokenized = [(doc_id, split_words(text)) for doc_id, text in docs]
    for doc_id, words in tokenized:
        for start in range(len(words) - n + 1 if doc_id is not None else 0):
            window = tuple(words[start : start + n])
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    for doc_id, words in tokenized:
        removed = set()
        for start in range(len(words) - n + 1 if doc_id is not None else 0):
            if min_doc_ids[tuple(words[start : start + n])] < doc_id:
                removed.update(range(start, start + n))
        results.append(
            (
                doc_id,
                [w for i, w in enumerate(words) if i not in removed],
                sorted(removed),
            )
        )
    return sorted(results, key=repr)


def run_remove_repeats(spark, docs, n, n_partitions=3):
    conflicting_columns = dict.fromkeys(
        ["row", "rank", "names", "doc", "result", "n_words"], lit("mine")
    )
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(
        n_partitions
    )
    rows = repeats.remove_repeats(df.withColumns(conflicting_columns), n).collect()
    results = []
    for row in rows:
        removed = [pos for span in row.removed_spans for pos in range(*span)]
        assert {row[name] for name in conflicting_columns if name != "n_words"} == {
            "mine"
        }
        assert (row.n_removed, row.n_words) == (
            len(removed),
            len(removed) + len(split_words(row.text)),
        )
        results.append((row.doc_id, split_words(row.text), removed))
    assert sorted(results, key=repr) == brute_force_remove_repeats(docs, n)
    return rows


def test_job_matches_reference_sql(spark, sample_dir):
    result = repeats.deduplicated_passages(spark, sample_dir)
    assert_matches_sql(result, repeats.DEDUPLICATED_PASSAGES_SQL, sample_dir)


@pytest.mark.parametrize("n", [1, 4, 13, 40])
def test_matches_brute_force(spark, monkeypatch, n):
    monkeypatch.setattr(repeats, "CHUNK_NAMES", 500)
    rng, docs = random.Random(n), []
    passages = [
        rng.choices("ab", k=60),
        ["x"] * 50,
        ["p", "q"] * 30,
        [f"w{i}" for i in range(90)],
    ]
    for doc_id in rng.sample(range(-100, 100), 150):
        words = []
        for passage in rng.choices(passages, k=3):
            start = rng.randrange(len(passage))
            words += passage[start : start + rng.randrange(2 * n + 9)]
            words += rng.choices(["a", "x", "p", f"own{doc_id}"], k=rng.randrange(3))
        docs.append((doc_id, " ".join(words)))
    run_remove_repeats(spark, docs, n)


def test_edge_case_rows(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    long_text = " ".join(f"é{i}" for i in range(200_000))
    docs = [
        (None, passage),
        (-(2**63), None),
        (2, ""),
        (3, " \t\n"),
        (4, f"{passage} {passage}"),
    ]
    docs += [
        (4, passage),
        (4, passage),
        (5, passage.upper()),
        (6, passage[:-4]),
        (None, passage),
    ]
    docs += [(7, f" first\n\n{passage.replace(' ', chr(9))}\r\n last\xa0word \x1c")] * 2
    docs += [(2**63 - 1, passage), (9, long_text), (10, f"{long_text[100:]} end")]
    docs += [(11, "a " * 9_999)]
    texts = {row.doc_id: row.text for row in run_remove_repeats(spark, docs, 13)}
    assert (texts[-(2**63)], texts[3], texts[2**63 - 1]) == (None, " \t\n", "")
    assert texts[7] == " first\n\nlast\xa0word \x1c"
    assert run_remove_repeats(spark, [], 13) == []


def test_deduplicates_passages_within_task_before_shuffle():
    records = pa.table(
        {
            "shard": [0] * 9,
            "name": [7] * 8 + [8],
            "row": [*range(8), 0],
            "rank": [5, 1, *[3] * 7],
        }
    )
    duplicates, first_occurrences = repeats.resolve_duplicates(records, mutual=False)
    assert first_occurrences.select(["name", "row"]).to_pydict() == {
        "name": [7, 8],
        "row": [1, 0],
    }
    assert duplicates["row"].to_pylist() == [0, *range(2, 8)]


@given(
    st.lists(st.text("abc", max_size=70), min_size=1, max_size=5), st.integers(0, 99)
)
@settings(max_examples=150, deadline=None)
def test_identical_windows_have_same_core_hash_for_any_split(texts, seed):
    splits = list(np.random.default_rng(seed).random((3, repeats.N_CLASSES)) < 0.5)
    texts += [f"c{texts[0][3:]}ab", texts[0][1:]]
    words = hash_words(pa.array([" ".join(text) for text in texts]))
    letters = "".join(texts)
    starts = repeats.window_starts(words, 16)
    core_by_window = {}
    for start, core in zip(
        starts, repeats.hash_window_cores(words, starts, 16, splits)
    ):
        assert core_by_window.setdefault(letters[start : start + 16], core) == core


def test_recompression_shrinks_corpus_and_windows_share_cores(spark):
    rng = random.Random(3)
    texts = [
        " ".join(f"w{rng.randrange(300)}" for _ in range(2_000)) for _ in range(10)
    ]
    splits, n_words = repeats.recompress(
        spark.createDataFrame(zip(texts), "text string"), 4
    )
    words = hash_words(pa.array(texts))
    level = repeats.Level.of_words(words)
    for left_classes in splits:
        run_level, _ = level.name_runs()
        level, _ = run_level.name_pairs(left_classes[run_level.classes])
        assert len(level.names) < 0.76 * len(run_level.names)
    cores = repeats.hash_window_cores(
        words, repeats.window_starts(words, 50), 50, splits
    )
    assert n_words == 20_000 and len(set(cores)) < 0.4 * len(cores)
