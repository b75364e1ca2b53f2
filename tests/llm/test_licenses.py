"""Test license detection on held-out notices and edge-case rows."""

import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from casesift.llm import licenses
from casesift.llm.words import hash_ngrams, hash_words
from tests.brute_force import read_rows

# Synthetic data: notices worded differently from the templates, and text that mentions licenses.
UNSEEN = [
    ("This project is distributed under the MIT license; see LICENSE.txt.", "MIT"),
    (
        "# Copyright 2031 Example Ltd. Available under the Apache License, version 2.0",
        "Apache",
    ),
    (
        "Our code is released under the GNU General Public License version 2 or later.",
        "GPL",
    ),
    (
        "The library comes under the GNU Lesser General Public License, version 2.1.",
        "LGPL",
    ),
    (
        "The server is released under the GNU Affero General Public License version 3.",
        "AGPL",
    ),
    ("Photo by A. Nobody, licensed under CC BY-SA 3.0", "CC-BY-SA"),
    ("THESE NOTES ARE LICENSED UNDER CC-BY-NC-SA 3.0!", "CC-BY-NC"),
    (
        "This work is under the Creative Commons Attribution 4.0 International License.",
        "CC-BY",
    ),
    ("(c) 2031 Example Ltd, all rights reserved worldwide", "proprietary"),
    ("// SPDX-License-Identifier: MPL-2.0", "MPL"),
    ("They studied at MIT and later lost their license to practise.", None),
    ("The general public has rights, and some land is reserved for all.", None),
    ("Licensed under the Example Fair Use License, Version 7.", None),
    ("Apache helicopters were built under license.", None),
]


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return licenses.fit_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))


def confirmed(spark, texts, model):
    docs = spark.createDataFrame(
        [(text, "stale") for text in texts], "text string, notices string"
    )
    rows = licenses.scan_licenses(
        docs.coalesce(1).withColumn("family", lit(1)), model
    ).collect()
    assert [(row.text, row.family) for row in rows] == [(text, 1) for text in texts]
    return [[notice[:2] for notice in row.notices if notice.confirmed] for row in rows]


def test_classifies_held_out_notices(spark, model):
    expected = [[(0, family)] if family else [] for _, family in UNSEEN]
    assert confirmed(spark, [text for text, _ in UNSEEN], model) == expected


def families(model, texts, min_probability=0.5):
    detected = licenses.find_notices(
        pa.array(texts), model, min_probability, licenses.MIN_SIMILARITY
    )
    return [
        {n["family"]: n["probability"] for n in notices}
        for notices in detected.to_pylist()
    ]


def test_wrapped_notices_are_confirmed(spark, model):
    longest = {
        f: max(licenses.TEMPLATES[f], key=len) for f in ("MIT", "BSD", "GPL", "LGPL")
    }
    texts = [
        textwrap.fill(text, width, initial_indent=" * ", subsequent_indent=" * ")
        for width in (72, 25)
        for text in longest.values()
    ]
    detected = confirmed(spark, texts, model)
    assert [[family for _, family in notices] for notices in detected] == [
        [f] for f in longest
    ] * 2


def test_short_negated_dual_and_unknown_license_notices(model):
    # Synthetic data.
    cases = {
        "License: MIT": {"MIT"},
        "Released under GPLv3.": {"GPL"},
        "This work is not licensed under the MIT License.": set(),
        "This work is not\nlicensed under the MIT License.": set(),
        "Licensed under the MIT License or the Apache License, Version 2.0.": {
            "MIT",
            "Apache",
        },
        "Code is licensed under GPLv2. Text is available under CC BY-SA.": {
            "GPL",
            "CC-BY-SA",
        },
        "Licensed under the Eclipse Public License, Version 2.0.": {"unknown"},
        "Licensed under the Example Fair Use License, Version 7.": {"unknown"},
        "Nothing to see here.": set(),
    }
    assert [set(detected) for detected in families(model, list(cases))] == list(
        cases.values()
    )


def test_precision_recall_and_calibration_on_held_out_notices(model):
    # Synthetic data: none of these sentence templates appear in the training set.
    grants = [
        "All examples in this book are released under {}.",
        "Everything in this repository is licensed under {} unless marked.",
        "The font may be redistributed under the terms of {}.",
        "Map tiles are made available to you under {}.",
        "Code licence - {}",
        "I am publishing these notes under {}.",
    ]
    mentions = [
        "These photos are not licensed under {}.",
        "The plugin was never released under {}.",
        "A lawyer gave a talk about {} yesterday.",
        "Is {} a good choice?",
        "Our fork is no longer distributed under {}.",
        "The history of {} goes back many years.",
    ]
    labeled_names = [
        (name, family) for family, names in licenses.NAMES.items() for name in names
    ]
    labeled_names += [
        (f"the {name} License", "unknown")
        for name in ("Sleepycat", "Academic Free", "PHP")
    ]
    cases = [
        (template.format(n), f, template in grants)
        for template in grants + mentions
        for n, f in labeled_names
    ]
    detected = families(model, [text for text, _, _ in cases], min_probability=0.01)

    probs = np.array(
        [[row.get(family, 0) for family in model.families] for row in detected]
    )
    labels = np.array(
        [[is_grant and f == g for g in model.families] for _, f, is_grant in cases]
    )
    precision = labels[probs >= 0.5].mean()
    recall = (probs[labels] >= 0.5).mean()
    mask = (probs >= 0.01) | labels
    bins = np.minimum(10 * probs[mask], 9).astype(int)
    calibration_error = (
        np.abs(np.bincount(bins, probs[mask] - labels[mask])).sum() / mask.sum()
    )
    print(
        f"precision {precision:.3f}, recall {recall:.3f}, calibration error {calibration_error:.3f}"
    )
    assert precision > 0.9 and recall > 0.9 and calibration_error < 0.1


def test_scan_matches_reference_sentence_scoring(model):
    rng = random.Random(1)
    ngram_to_row = {ngram: row for row, ngram in enumerate(model.ngrams.tolist())}
    vocabulary = re.findall(r"[a-z0-9]+", " ".join(text for text, _ in UNSEEN).lower())
    starts = [rng.randrange(len(vocabulary)) for _ in range(300)]
    texts = [
        " ".join(vocabulary[start : start + rng.randint(1, 20)]) for start in starts
    ]

    for text, detected in zip(texts, families(model, texts, min_probability=0.2)):
        words = hash_words(pa.array([text]))
        features = {
            int(value) for n in (1, 2, 3) for value in hash_ngrams(words, n).values
        }
        features.add(~int(words.values[0]))
        rows = [ngram_to_row[ngram] for ngram in features if ngram in ngram_to_row]
        grant_prob, *name_probs = 1 / (
            1 + np.exp(-model.weights[[*rows, -1]].sum(axis=0, dtype=float))
        )
        probs = [
            grant_prob * np.prod([1 - p for p in name_probs]),
            *(grant_prob * p for p in name_probs),
        ]
        assert detected == pytest.approx(
            {f: p for f, p in zip(model.families, probs) if p >= 0.2}
        )


def test_background_sample_reaches_end_of_long_paragraph(spark):
    text = " ".join(["opening"] * 5_000 + [f"late{i}" for i in range(50_000)])
    docs = spark.createDataFrame([(text,), (None,), ("",)], "text string").coalesce(1)
    model = licenses.fit_licenses(docs, max_background=200)
    tail_unigrams = hash_ngrams(hash_words(pa.array([text[-50_000:]])), 1).values
    assert np.isin(tail_unigrams, model.ngrams).any()


def test_edge_case_rows(spark, model):
    two_notices = "Intro\n\nAll rights reserved.\r\nLicensed under the MIT License.\n"
    long_line = (
        "the cat is in a hat of straw " * 100_000
        + "All rights reserved. "
        + "so on " * 9
    )
    texts = [
        None,
        "",
        "\n\n",
        two_notices,
        two_notices,
        long_line,
        "the end\n" * 100_000 + "All rights reserved.",
    ]
    both_matches = [(2, "proprietary"), (3, "MIT")]
    expected = [
        [],
        [],
        [],
        both_matches,
        both_matches,
        [(0, "proprietary")],
        [(100_000, "proprietary")],
    ]
    assert confirmed(spark, texts, model) == expected
    assert confirmed(spark, [None], model) == [[]]


def test_custom_templates_and_empty_input(spark):
    templates = {
        "house": ["Shared under the house rules."],
        "MIT": licenses.TEMPLATES["MIT"],
    }
    model = licenses.fit_licenses(
        spark.createDataFrame([], "text string").coalesce(1), templates
    )
    assert confirmed(spark, ["Shared under the house rules", "x"], model) == [
        [(0, "house")],
        [],
    ]
    assert confirmed(spark, [], model) == []


def test_job_finds_notices_in_sample_data(spark, sample_dir):
    phrases = {
        "GNU General Public License": "GPL",
        "All rights reserved": "proprietary",
        "CC BY-NC": "CC-BY-NC",
        "the MIT License": "MIT",
        "the Apache License": "Apache",
    }
    docs = read_rows(sample_dir, "documents")
    expected = {
        (row["doc_id"], line_number, family)
        for row in docs
        for line_number, line in enumerate(row["text"].split("\n"))
        for phrase, family in phrases.items()
        if phrase in line
    }
    actual = licenses.document_licenses(spark, sample_dir).collect()
    assert {row.doc_id for row in actual} == {row["doc_id"] for row in docs}
    assert expected and {row[:3] for row in actual if row.confirmed} == expected
    assert all(row.probability > 0.9 for row in actual if row.confirmed)
