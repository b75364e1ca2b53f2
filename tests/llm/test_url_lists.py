"""Test the as-of join against a per-capture replay of the URL list, and on edge-case inputs."""

import random

from pyspark.sql.functions import lit, sequence, timestamp_seconds, transform, xxhash64

from casesift.llm import url_lists
from tests.test_shuffles import measure_shuffle_bytes


def make_input_dfs(spark, captures, entries):
    captures = spark.createDataFrame(captures, "url string, second long").coalesce(2)
    entries = spark.createDataFrame(
        entries, "rule string, action string, host long, path long"
    )
    time_cols = {
        "listed_at": timestamp_seconds("host"),
        "expires_at": timestamp_seconds("path"),
    }
    return (
        captures.withColumns(
            {"fetched_at": timestamp_seconds("second"), "rule": lit(0)}
        ),
        entries.coalesce(1).withColumns(time_cols),
    )


def collect_block_decisions(spark, captures, entries):
    flagged_df = url_lists.flag_blocked_captures(
        *make_input_dfs(spark, captures, entries)
    )
    return sorted(
        map(tuple, flagged_df.select("url", "second", "blocked", "rule").collect()),
        key=repr,
    )


def test_as_of_join_matches_brute_force_replay(spark):
    rng = random.Random(8)
    # Ordered from least to most specific.
    rules = [
        "a.example",
        "a.example/x",
        "a.example/x/y",
        "b.a.example",
        "b.a.example/x",
    ]
    timestamps = [
        rng.choice([-1, 1]) * int(2 ** rng.uniform(0, 31)) for _ in range(300)
    ]
    entries = [
        (
            rng.choice(rules),
            rng.choice(["allow", "block", "remove"]),
            listed_at,
            rng.choice(
                [None, None, listed_at + 16 ** rng.randrange(6) + rng.randrange(-1, 2)]
            ),
        )
        for listed_at in timestamps
    ]
    boundaries = timestamps + [entry[3] for entry in entries if entry[3] is not None]
    subdomains = ["", "b.", "c.b.", "ab."]
    paths = ["/", "/x/", "/xy/", "/x/y/z/"]
    captures = [
        (f"{rng.choice(subdomains)}a.example{rng.choice(paths)}", boundary + offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]

    expected = []
    for url, second in captures:
        decision = (False, None)
        for rule in (rule for rule in rules if f".{rule}/" in f".{url}"):
            history = [
                (t, a, e is None, e)
                for r, a, t, e in entries
                if r == rule and t <= second
            ]
            _, action, never_expires, expires_at = max(
                history, default=(0, "remove", True, None)
            )
            if action != "remove" and (never_expires or second < expires_at):
                decision = (action == "block", rule)
        expected.append((url, second, *decision))
    assert collect_block_decisions(spark, captures, entries) == sorted(
        expected, key=repr
    )


def test_handles_edge_case_urls_and_entries(spark):
    entries = [("Bad.Example.", "block", 10, None)] * 2 + [
        ("https://bad.example/Fine/", "allow", 10, None),
        ("[::1]", "block", 10, None),
        (None, "block", 10, None),
        ("", "block", 10, None),
        ("bad.example", None, 11, None),
        ("bad.example", "pardon", 11, None),
        ("bad.example", "remove", None, None),
    ]
    # The credentials below are dummy test values.
    cases = [
        (" HTTP://user:secret@WWW.BAD.example.:8080/a?b#c", 20, True, "bad.example"),
        ("//bad.example?/Fine", 20, True, "bad.example"),
        ("bad.example/fine", 20, True, "bad.example"),
        ("bad.example/fine", 20, True, "bad.example"),
        ("http://bad.example//Fine/page", 20, False, "bad.example/Fine"),
        ("http://bad.example/" + "a/" * 200_000, 20, True, "bad.example"),
        ("http://[::1]:80/", 20, True, "[::1]"),
        ("http://bad.example@good.example/bad.example", 20, False, None),
        ("http://notbad.example/", 20, False, None),
        ("http://" + "a." * 100_000 + "example/", 20, False, None),
        ("http://bad.example/", None, False, None),
        ("", 20, False, None),
        (None, 20, False, None),
    ]
    assert collect_block_decisions(
        spark, [case[:2] for case in cases], entries
    ) == sorted(cases, key=repr)


def test_normalizes_urls_and_matches_query_string_rules(spark):
    rules = [
        "a.example/x",
        "xn--bcher-kva.example",
        "münchen.example/é",
        "v.example/watch?v=1",
    ]
    entries = [(rule, "block", 10, None) for rule in rules]
    entries += [
        ("v.example/watch?v=1&ok=%31", "allow", 10, None),
        ("a" * 254, "block", 10, None),
    ]
    idn_host_rule = "xn--bcher-kva.example"
    idn_path_rule = "xn--mnchen-3ya.example/%C3%A9"
    cases = {
        "http://a.example/%78": (True, "a.example/x"),
        "http://a.example/y/../x": (True, "a.example/x"),
        "http://a.example/./y/%2e%2E/../x/z": (True, "a.example/x"),
        "http:\\\\%41.example\\x": (True, "a.example/x"),
        "http://a.exam\tple/x?q=a b": (True, "a.example/x"),
        "http://" + "sub." * 100 + "a.example/x": (True, "a.example/x"),
        "http://a.example/x/../y": (False, None),
        "http://a.example/x%2Fy": (False, None),
        "http://a.example/%2578": (False, None),
        "http://BÜCHER.example/": (True, idn_host_rule),
        "http://www.b%C3%BCcher。example/": (True, idn_host_rule),
        "http://xn--mnchen-3ya.example/%c3%a9/1": (True, idn_path_rule),
        "http://v.example/watch?v=1": (True, "v.example/watch?v=1"),
        "http://v.example/watch?t=5&v=%31#end": (True, "v.example/watch?v=1"),
        "http://v.example/watch?v=1&t=5&ok=1": (False, "v.example/watch?ok=1&v=1"),
        "http://v.example/watch?v=12": (False, None),
        "http://v.example/watch": (False, None),
        "http://v.example/watch/later?v=1": (False, None),
        "http://" + "a" * 300: (False, None),
        "http://%ff..é%/%": (False, None),
    }
    actual = collect_block_decisions(spark, [(url, 20) for url in cases], entries)
    assert {url: tuple(decision) for url, _, *decision in actual} == cases


def test_unmatched_pages_are_not_shuffled(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    urls = [(f"http://h{i % 100}.example/{i}", 20) for i in range(1_000)]
    captures_df, entries_df = make_input_dfs(
        spark, urls, [("h7.example", "block", 10, None)]
    )
    page_col = transform(sequence(lit(1), lit(300)), lambda i: xxhash64("url", i))
    pages_df = captures_df.withColumn("page", page_col)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: url_lists.flag_blocked_captures(pages_df, entries_df)
    )
    assert shuffle_bytes < 1_000 * 300 * 8 / 10


def test_handles_empty_inputs(spark):
    assert collect_block_decisions(spark, [], [("a.example", "block", 0, None)]) == []
    assert collect_block_decisions(spark, [("a.example", 1)], []) == [
        ("a.example", 1, False, None)
    ]


def test_job_keeps_captures_not_blocked_at_fetch_time(spark, tmp_path):
    captures = [("http://a.example/", second) for second in (9, 10, 19, 20)]
    paths = [str(tmp_path / name) for name in ("captures", "list")]
    for df, path in zip(
        make_input_dfs(spark, captures, [("a.example", "block", 10, 20)]), paths
    ):
        df.write.parquet(path)
    assert sorted(
        row.second for row in url_lists.filter_crawl(spark, *paths).collect()
    ) == [9, 20]
