"""Test seeded alignment against a reference Smith-Waterman and on injected benchmark copies."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, sequence, transform, when

from casesift.llm import decontamination
from tests.brute_force import read_rows
from tests.test_shuffles import measure_shuffle_bytes


def best_local_score(item, passage):
    best, prev_row = 0, [0] * (len(passage) + 1)
    for word in item:
        row = [0]
        for pos, passage_word in enumerate(passage):
            diagonal = prev_row[pos] + (2 if word == passage_word else -1)
            row.append(max(0, diagonal, prev_row[pos + 1] - 1, row[-1] - 1))
        best, prev_row = max(best, *row), row
    return best


sequences = st.lists(st.integers(1, 4), min_size=1, max_size=25).map(np.array)


@given(st.lists(st.tuples(sequences, sequences), min_size=1, max_size=4))
@settings(max_examples=300, deadline=None)
def test_batched_alignment_matches_reference(pairs):
    alignments = decontamination.smith_waterman(*zip(*pairs))
    for (item, passage), (score, begin, end) in zip(pairs, alignments.T):
        assert score == best_local_score(item, passage)
        assert score == best_local_score(item, passage[begin:end])


def collect_contamination(spark, docs, items):
    conflicting_columns = {
        name: lit("mine") for name in ("words", "seeds", "start", "score")
    }
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumns(
        conflicting_columns
    )
    items = spark.createDataFrame(items, "item_id long, text string").withColumns(
        conflicting_columns
    )
    rows = decontamination.find_contamination(
        docs.coalesce(2), items.coalesce(1)
    ).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row for row in rows}


def test_finds_injected_copies_without_false_positives(spark):
    rng = random.Random(4)

    def random_words(n):
        return [f"w{rng.randrange(10**6)}" for _ in range(n)]

    instruction = "which of the following is".split()
    short_item = "short but all there".split()
    item = instruction + random_words(35)
    long_item = random_words(700)
    frequent_item = random_words(15)
    items = [(1, item), (1, item), (2, long_item), (3, frequent_item), (4, short_item)]
    items += [(10 + i, instruction + random_words(20)) for i in range(20)]

    reworded = ["other" if pos % 4 == 3 else word for pos, word in enumerate(item)]
    edited = item[:12] + random_words(6) + item[12:25] + item[29:]
    docs = [
        (1, random_words(250) + item + random_words(50)),
        (2, random_words(9) + reworded),
        (3, edited + random_words(9)),
        (4, [f"{word.upper()},\n" for word in item]),
        (5, random_words(300_000) + item),
        (6, item + random_words(900) + item),
        (7, random_words(30) + long_item[400:430]),
        (None, item),
        (8, item[:14] + random_words(40)),
        (9, rng.sample(item, len(item)) + short_item),
        (10, short_item[:3] + random_words(1) + short_item[3:]),
    ]
    docs += [
        (100 + i, instruction + random_words(5) + frequent_item) for i in range(300)
    ]
    docs += docs[:1] * 3
    tables = [[(key, " ".join(text)) for key, text in rows] for rows in (docs, items)]
    matches = collect_contamination(
        spark, *[rows + [(50, None), (51, "")] for rows in tables]
    )

    expected = {(doc_id, 1) for doc_id in (1, 2, 3, 4, 5, 6, None)} | {(7, 2), (9, 4)}
    assert matches.keys() == expected | {(100 + i, 3) for i in range(300)}
    assert matches[1, 1][2:] == (80, 1.0, 250, 290)
    assert matches[2, 1].score == best_local_score(item, reworded)
    assert matches[3, 1].score == best_local_score(item, edited)
    assert (matches[5, 1].first_word, matches[6, 1].first_word) == (300_000, 940)
    assert (matches[7, 2].score, matches[7, 2].first_word) == (60, 30)


def test_finds_edited_copies_and_excerpts_regardless_of_frequency(spark):
    # Synthetic data: numbered words, with deliberately edited or truncated copies.
    docs, items, expected = [], [], {}
    for item_id, (is_excerpt, n_docs) in enumerate(product([False, True], [4, 1_000])):
        item = [f"i{item_id}w{pos}" for pos in range(60)]
        reworded = ["other" if pos % 4 == 3 else word for pos, word in enumerate(item)]
        copy = item[20:40] if is_excerpt else reworded
        score = best_local_score(item, copy)
        items.append((item_id, " ".join(item)))
        for doc_id in range(len(docs), len(docs) + n_docs):
            docs.append((doc_id, " ".join([f"d{doc_id}", *copy])))
            expected[doc_id, item_id] = score

    matches = collect_contamination(spark, docs, items)
    assert len(matches) == len(expected)
    assert {pair: row.score for pair, row in matches.items()} == expected


def test_finds_copy_from_single_distant_seed(spark):
    # Synthetic data: after three intact words, gap penalties cancel out the next 70 matches.
    item = [f"w{pos}" for pos in range(110)]
    copy = item[:3]
    for pos, word in enumerate(item[3:]):
        copy += ["other"] * (2 if pos < 70 else 1) + [word]
    matches = collect_contamination(spark, [(1, " ".join(copy))], [(1, " ".join(item))])
    assert matches[1, 1].score == best_local_score(item, copy)


@pytest.mark.parametrize("n_items", [5, 50])
def test_shared_passage_matches_every_item_containing_it(spark, n_items):
    # Synthetic data: one reading passage, followed by a different question in each item.
    passage = [f"w{pos}" for pos in range(80)]
    items = [passage + [f"q{i}w{pos}" for pos in range(9)] for i in range(n_items)]
    reworded = ["other" if pos % 2 else word for pos, word in enumerate(items[1][80:])]
    docs = [passage, passage + reworded, items[2], passage[30:50], passage[30:49]]
    tables = [list(enumerate(map(" ".join, texts))) for texts in (docs, items)]

    matches = collect_contamination(spark, *tables)
    assert len(matches) == 4 * n_items
    for doc_id, item_id in product(range(4), range(n_items)):
        assert matches[doc_id, item_id].score == best_local_score(
            items[item_id], docs[doc_id]
        )


def test_matches_brute_force_with_shared_instruction(spark):
    # Synthetic data: heavily edited copies, often with no seed outside the instruction.
    rng = random.Random(5)
    instruction = "which of the following is".split()
    questions = [
        [f"w{rng.randrange(60)}" for _ in range(rng.randrange(4, 40))]
        for _ in range(20)
    ]
    edited = [
        [w if rng.random() < 0.6 else "other" for w in words]
        for words in questions * 10
    ]
    docs, items = (
        [instruction + words for words in texts] for texts in (edited, questions)
    )
    expected = {
        (doc_id, item_id): score
        for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items))
        if (score := best_local_score(item, doc)) >= max(min(len(item), 40), 16)
    }

    matches = collect_contamination(
        spark, *[list(enumerate(map(" ".join, texts))) for texts in (docs, items)]
    )
    assert len(matches) == len(expected) > 0
    assert {pair: row.score for pair, row in matches.items()} == expected


def test_short_items_and_scripts_without_spaces(spark):
    # Synthetic data.
    items = [
        "What is the capital of Elbonia?",
        "法国的首都是哪一座美丽的城市？",
        "Xyzzy",
        "ก็ดี OK",
    ]
    docs = [
        "Quiz: what is the capital of Elbonia? Answers below.",
        "What is the capital of France?",
        "今天的问题是法国的首都是哪一座美丽的城市，请回答",
        "问题：德国的首都是哪一座古老的城市",
        "say XYZZY twice",
        "นั่นก็ดีok",
    ]
    matches = collect_contamination(
        spark, list(enumerate(docs)), list(enumerate(items))
    )
    assert {pair: row.similarity for pair, row in matches.items()} == {
        (0, 0): 1,
        (2, 1): 1,
        (3, 1): pytest.approx(20 / 28),
        (4, 2): 1,
        (5, 3): 1,
    }


@pytest.mark.parametrize("block_words", [400, decontamination.BLOCK_WORDS])
def test_matches_brute_force_across_edit_rates(spark, monkeypatch, block_words):
    # Synthetic data: skewed word frequencies, with random substitutions, deletions and insertions.
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(decontamination, "STEP_HITS", block_words)
    rng = random.Random(6)

    def random_words(n):
        return [f"w{int(400 ** rng.random())}" for _ in range(n)]

    def apply_edits(item, rate):
        edits = [
            rng.choice([[], random_words(1), [word, *random_words(1)]]) for word in item
        ]
        parts = [
            edit if rng.random() < rate else [word] for word, edit in zip(item, edits)
        ]
        return [word for part in parts for word in part]

    items = [random_words(n) for n in (9, 15, 20, 30, 45, 60, 60, 90, 128)]
    copies = [
        apply_edits(item, rate)
        for item in items
        for rate in (0.1, 0.2, 0.3, 0.4, 0.5, 0.6)
    ]
    for item, stride in product(items, (2, 3)):
        copies.append(
            ["x" if pos % stride == 0 else word for pos, word in enumerate(item)]
        )
    docs = [
        random_words(rng.choice([0, 240])) + copy + random_words(9) for copy in copies
    ]
    expected = {
        (doc_id, item_id): score
        for (doc_id, doc), (item_id, item) in product(enumerate(docs), enumerate(items))
        if (score := best_local_score(item, doc)) >= max(min(len(item), 40), 16)
    }
    matches = collect_contamination(
        spark, *[list(enumerate(map(" ".join, texts))) for texts in (docs, items)]
    )
    assert (
        len(expected) > 35
        and {pair: row.score for pair, row in matches.items()} == expected
    )


def test_shared_instruction_alone_yields_no_candidate_pairs():
    instruction = "answer the following question by choosing one of the four options"
    items = [
        f"{instruction} " + " ".join(f"i{n}w{w}" for w in range(20)) for n in range(200)
    ]
    docs = [f"d{n} {instruction} and so on" for n in range(5_000)] + items[:1]
    segments, words = (
        decontamination.split_words(pa.array(texts)) for texts in (items, docs)
    )
    n_slots = decontamination.COUNT_SLOTS
    counts = np.bincount(words.values % n_slots, minlength=n_slots)
    index = decontamination.index_segments(segments, counts, 0.5)
    seed_filter = np.ones(decontamination.FILTER_SLOTS, bool)
    *_, starts, ends = decontamination.find_seed_hits(words, index, seed_filter)
    assert (ends - starts).sum() < 40
    assert decontamination.find_candidate_passages(words, index, seed_filter)[
        :2
    ].tolist() == [[0], [5_000]]


def test_aligns_documents_with_hot_seed_without_shuffling_them(spark, monkeypatch):
    item = " ".join(f"w{pos}" for pos in range(40))
    id_col = col("id")
    filler = transform(sequence(lit(1), lit(100)), lambda i: F.hex(F.hash(id_col, i)))
    text = concat_ws(" ", filler, when(id_col % 3 == 0, item))
    docs = spark.range(3_000, numPartitions=6).select(
        id_col.alias("doc_id"), text.alias("text")
    )
    items = spark.range(1).select(id_col.alias("item_id"), lit(item).alias("text"))
    assert decontamination.find_contamination(docs, items).count() == 1_000
    # Word counting shuffles one fixed-size table per task, so run it before measuring the join.
    word_counts = decontamination.count_words(docs)
    monkeypatch.setattr(decontamination, "count_words", lambda _: word_counts)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: decontamination.find_contamination(docs, items)
    )
    assert (
        shuffle_bytes
        < measure_shuffle_bytes(spark, lambda: docs.repartition("doc_id")) / 20
    )


@pytest.mark.parametrize("n_docs, n_items", [(0, 1), (1, 0)])
def test_empty_input_returns_no_rows(spark, n_docs, n_items):
    rows = [(1, "one two three four five six seven eight nine")]
    assert collect_contamination(spark, rows * n_docs, rows * n_items) == {}


def test_job_finds_exact_matches_in_sample_data(spark, sample_dir):
    def normalize_text(row):
        return re.sub(r"[\W_]+", " ", f" {row['text'].lower()} ")

    docs = {
        row["doc_id"]: normalize_text(row) for row in read_rows(sample_dir, "documents")
    }
    items = {
        row["item_id"]: normalize_text(row)
        for row in read_rows(sample_dir, "benchmark")
    }
    expected = {
        (d, i) for d, text in docs.items() for i, item in items.items() if item in text
    }
    matches = decontamination.contaminated_documents(spark, sample_dir).collect()
    assert expected and {row[:2] for row in matches if row.similarity == 1} == expected
    for row in matches:
        assert row.score == best_local_score(
            items[row.item_id].split(), docs[row.doc_id].split()
        )
