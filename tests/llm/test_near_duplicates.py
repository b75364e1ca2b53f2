"""Test the grouped prefix join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from casesift.llm import near_duplicates
from tests.brute_force import assert_matches_sql

SCHEMA = "doc_id long, text string, size string, label string, component_id string"


def brute_force_clusters(rows, percent=75, n_words=5, with_links=False):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"\S+", (text or "").encode().lower())
        starts = range(max(len(words) - n_words + 1, 1) if words else 0)
        shingle_sets.append({tuple(words[start : start + n_words]) for start in starts})
    clusters = [{row} for row in range(len(rows))]
    n_links = [0] * len(rows)
    for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2):
        if not x or 100 * len(x & y) < percent * len(x | y):
            continue
        n_links[i] += 1
        n_links[j] += 1
        if j not in clusters[i]:
            merged = clusters[i] | clusters[j]
            for row in merged:
                clusters[row] = merged
    expected = [
        (
            doc_id,
            len(shingles),
            min({rows[row][0] for row in members} - {None}, default=None),
        )
        for (doc_id, _), shingles, members in zip(rows, shingle_sets, clusters)
    ]
    return [(*row, n) for row, n in zip(expected, n_links)] if with_links else expected


def assert_matches_brute_force(spark, rows, **options):
    docs = spark.createDataFrame(
        [(*row, "mine", "mine", "stale") for row in rows], SCHEMA
    )
    actual = near_duplicates.cluster_near_duplicates(
        docs.coalesce(3), **options
    ).collect()
    expected = brute_force_clusters(rows, **options)
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"edit{rng.randrange(10**6)}"]
    return words


def test_job_matches_reference_sql(spark, sample_dir):
    result = near_duplicates.near_duplicate_documents(spark, sample_dir)
    assert_matches_sql(result, near_duplicates.NEAR_DUPLICATE_CLASSES_SQL, sample_dir)


def test_edge_case_rows_chains_and_pairs_at_threshold(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "HOT_OCCURRENCES", 20)
    rng = random.Random(5)
    long_text = [f"w{i}" for i in range(150_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r"),
        (4, "Two\vWords"),
        (5, " two words\n"),
        (6, "two\xa0words"),
        (7, "É"),
        (8, "é"),
        (9, "a b c d e f g h"),
        (10, "a b c d e f g"),
        (11, "a b c d e f"),
        (12, "x " * 500),
        (12, "x " * 500),
        (12, "another text with that id"),
        (None, "x x x x x"),
        (None, "nothing like it"),
        (13, " ".join(long_text)),
        (14, " ".join(apply_random_edits(rng, long_text, 2_000))),
    ]
    # Sliding windows over one text form a chain: each links only to its neighbors.
    texts = [[f"c{i}" for i in range(start, start + 32)] for start in range(0, 120, 4)]
    for group_id in range(8):
        original = [
            f"f{group_id}-{rng.randrange(60)}" for _ in range(rng.randrange(20, 120))
        ]
        texts += [
            apply_random_edits(rng, original[rng.randrange(9) :], rng.randrange(6))
            for _ in range(30)
        ]
    rng.shuffle(texts)
    rows += [(100 + i, " ".join(words)) for i, words in enumerate(texts)]
    assert_matches_brute_force(spark, rows)


def test_large_cluster_without_common_source_merges_before_all_tiles_run(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 12)
    rounds = []
    original_verify = near_duplicates.verify_cell_pairs

    def verify_spy(sets, members, pairs, percent, all_tiles):
        n_tiles = pairs.agg(F.sum(col("a.blocks") * col("b.blocks"))).first()[0]
        rounds.append((all_tiles, n_tiles or 0))
        return original_verify(sets, members, pairs, percent, all_tiles)

    monkeypatch.setattr(near_duplicates, "verify_cell_pairs", verify_spy)
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(24)]
    rows = [(doc_id, " ".join(rng.sample(vocabulary, 16))) for doc_id in range(500)]
    assert_matches_brute_force(spark, rows, percent=60, n_words=1)
    assert not rounds[0][0] and rounds[-1][0]
    assert rounds[-1][1] < rounds[0][1] / 4


def test_links_are_counted_once_across_tiles_and_exact_duplicates(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 12)
    monkeypatch.setattr(near_duplicates, "HOT_OCCURRENCES", 60)
    rng = random.Random(7)
    texts = [[f"c{i}" for i in range(start, start + 32)] for start in range(0, 40, 4)]
    for group_id, n_members in enumerate((150, 40, 5)):
        original = [f"f{group_id}-{i}" for i in range(90)]
        texts += [
            apply_random_edits(rng, original, rng.randrange(4))
            for _ in range(n_members)
        ]
    texts += rng.choices(texts, k=80)
    rows = [(100 + i, " ".join(words)) for i, words in enumerate(texts)]
    rows += [
        (1, None),
        (2, ""),
        (3, ""),
        (4, "alone"),
        (5, "twin"),
        (5, "twin"),
        (None, "Twin"),
    ]
    assert_matches_brute_force(spark, rows, with_links=True)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_empty_input(spark, rows):
    assert_matches_brute_force(spark, rows)


def test_empty_input_with_link_counts(spark):
    assert_matches_brute_force(spark, [], with_links=True)


def test_long_chain_merges_into_one_component(spark):
    nodes = spark.range(5_000, numPartitions=2)
    edges = nodes.select(
        xxhash64("id").alias("high"), xxhash64(col("id") + 1).alias("low")
    )
    merged = near_duplicates.merge_connected_labels(
        nodes.select(xxhash64("id").alias("label")), edges
    )
    assert [row["count"] for row in merged.groupBy("label").count().collect()] == [
        5_000
    ]
