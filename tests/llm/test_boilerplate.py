"""Tests for cross-site boilerplate removal: SQL parity, edge cases and high-frequency lines."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from casesift.llm import boilerplate
from tests.brute_force import assert_matches_sql

SCHEMA = (
    "doc_id long, source string, text string, lines string, cuts int, n_removed string"
)


def test_job_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    result = boilerplate.strip_boilerplate(spark, sample_dir)
    assert_matches_sql(result, boilerplate.STRIPPED_DOCUMENTS_SQL, sample_dir)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("keep_first", [False, True])
def test_handles_edge_cases(spark, keep_first):
    # Each case is (input row, expected text, expected number of removed lines).
    cases = [
        ((1, "a", "menu\nown\n\nlocal"), "own\n\nlocal", 1),
        ((2, "b", " menu\t\r\n\nmenu\nlocal\n"), "\nlocal\n", 2),
        ((3, "c", "menu"), "", 1),
        ((3, "c", "menu"), "", 1),
        ((3, "c", "same id\n\nMenu"), "same id\n\nMenu", 0),
        ((None, "a", "local\nmenu"), "local", 1),
        ((4, None, "local\nmenu"), "local", 1),
        ((5, "a", None), None, 0),
        ((6, "a", ""), "", 0),
        ((7, "a", "menu\nbody\n" * 50_000), "body\n" * 50_000, 50_000),
    ]
    if keep_first:
        cases[0] = (cases[0][0], cases[0][0][2], 0)
    docs = spark.createDataFrame(
        [(*row, "mine", 9, "stale") for row, _, _ in cases], SCHEMA
    )
    result = boilerplate.remove_boilerplate(
        docs.coalesce(2), min_sites=3, keep_first=keep_first
    )
    assert result.columns == [*docs.columns, "n_lines", *["is_reprint"] * keep_first]
    result = result.drop("is_reprint")
    expected = [
        (
            *row[:2],
            text,
            "mine",
            9,
            n_removed,
            0 if text is None else row[2].count("\n") + 1,
        )
        for row, text, n_removed in cases
    ]
    assert sorted(map(tuple, result.collect()), key=repr) == sorted(expected, key=repr)


def test_matches_python_reference(spark):
    rng, sites = random.Random(3), defaultdict(set)

    def make_line():
        return rng.choice(["", "", " "]) + rng.choice(
            ["", f"line {int(300 ** rng.random())}"]
        )

    docs = [
        (n, rng.choice([*"abcdefg", None]), [make_line() for _ in range(9)])
        for n in range(200)
    ]
    for _, site, lines in docs:
        for content in filter(None, map(str.strip, lines)):
            sites[content] |= {site} - {None}
    expected = {
        n: "\n".join(x for x in lines if len(sites[x.strip()]) < 5)
        for n, _, lines in docs
    }
    rows = [(n, site, "\n".join(lines)) for n, site, lines in docs]
    df = spark.createDataFrame(
        rows, "doc_id long, source string, text string"
    ).coalesce(2)
    assert {
        row.doc_id: row.text for row in boilerplate.remove_boilerplate(df).collect()
    } == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA).coalesce(1)
    assert boilerplate.remove_boilerplate(docs).collect() == []


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    # Line n appears on n sites, and no two lines share a site.
    lines = spark.range(1, 1000).select(col("id").alias("line_hash"))
    occurrences = lines.select(
        "line_hash", explode(sequence(lit(1), "line_hash")).alias("doc_id")
    ).withColumn("site", xxhash64("line_hash", "doc_id"))
    result = boilerplate.find_boilerplate_lines(
        occurrences, min_sites=400, sketch_bits=8
    )
    rows = result.select("line_hash", "n_sites", "is_exact").distinct().collect()
    assert sorted(row.line_hash for row in rows) == list(range(400, 1000))
    assert all(row.n_sites == row.line_hash for row in rows if row.is_exact)
    assert any(row.n_sites != row.line_hash for row in rows if not row.is_exact)
