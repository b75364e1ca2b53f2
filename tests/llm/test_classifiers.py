"""Tests for toxicity scoring and language identification: held-out accuracy and edge cases."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    concat_ws,
    lit,
    sequence,
    transform,
    when,
)

from casesift.llm import language, toxicity
from casesift.llm.words import hash_words

DOCS = "doc_id long, text string"
LABELS = "doc_id long, toxic int"


def test_toxicity_on_held_out_documents(spark, sample_dir):
    scores = toxicity.document_toxicity(spark, sample_dir).toPandas()
    assert len(scores) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert scores["held_out"].tolist() == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scores["doc_id"]
    ]
    assert scores["score"].between(0, 1).all()
    assert (scores["predicted"] == (scores["score"] >= 0.3)).all()

    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").toPandas()
    held_out = scores[scores["held_out"]].merge(labels)
    toxic, clean = (
        held_out["score"][held_out["toxic"] == label].to_numpy() for label in (1, 0)
    )
    assert np.greater.outer(toxic, clean).mean() > 0.95
    assert (held_out["predicted"] == held_out["toxic"]).mean() > 0.94


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    # Synthetic XOR data: no word is toxic on its own, and only two of the four pairs are toxic.
    rng = random.Random(2)
    rows = []
    for doc_id in range(2_400):
        word = rng.choice(["pests", "cull"])
        target = rng.choice(["elves", "weeds"])
        words = [word, target, *(f"w{rng.randrange(200)}" for _ in range(12))]
        rows.append(
            (doc_id, " ".join(words), int((word == "pests") == (target == "elves")))
        )
    docs = spark.createDataFrame(rows, f"{DOCS}, toxic int").coalesce(2)
    is_test = col("doc_id") >= 2_000

    accuracy = {}
    for n_factors in (0, toxicity.N_FACTORS):
        model = toxicity.fit_toxicity(docs, docs.where(~is_test), n_factors=n_factors)
        scored = toxicity.score_toxicity(docs.where(is_test), model).collect()
        accuracy[n_factors] = np.mean([row.predicted == row.toxic for row in scored])
    assert accuracy[0] < 0.65
    assert accuracy[toxicity.N_FACTORS] > 0.98


def test_learns_interactions_among_thousands_of_more_frequent_terms(spark):
    # Synthetic data: four words that are only predictive in pairs, plus 3,000 more frequent words.
    pair_labels = {
        f"{word} {target}": int((word == "pests") == (target == "elves"))
        for word, target in product(["pests", "cull"], ["elves", "weeds"])
    }
    filler = " ".join(f"w{i}" for i in range(3_000))
    texts = list(pair_labels.items()) * 50 + [(filler, 0), (filler, 1)] * 55
    rows = [
        (doc_id, f"{text} d{doc_id}", toxic)
        for doc_id, (text, toxic) in enumerate(texts)
    ]
    docs = spark.createDataFrame(rows, f"{DOCS}, toxic int").coalesce(2)

    model = toxicity.fit_toxicity(docs, docs)
    test_docs = spark.createDataFrame(
        [(text,) for text in pair_labels], "text string"
    ).coalesce(1)
    scored = toxicity.score_toxicity(test_docs, model).collect()
    assert {row.text: row.predicted for row in scored} == pair_labels
    assert np.count_nonzero(model.scales) == pytest.approx(
        4 + 3_000 + len(rows), rel=0.01
    )


def reference_probability(features, parameters):
    """Compute the factorization machine probability naively from a list of (row, value) pairs."""
    margin = sum(parameters[row, 0] * x for row, x in features)
    for (row, x), (other_row, y) in combinations(features, 2):
        margin += parameters[row, 1:] @ parameters[other_row, 1:] * x * y
    return 1 / (1 + math.exp(-margin))


def test_scores_match_naive_pairwise_reference(spark):
    rng = np.random.default_rng(3)
    scales = rng.random(2**20)
    parameters = rng.normal(0, 0.3, (toxicity.N_ROWS, 4))
    texts = ["", "One one, TWO!", "interesting interests inter", "é ü 12 " * 70]

    def hash_term(word):
        return int(hash_words(pa.array([word])).values[0]) % 2**31

    expected = []
    for text in texts:
        words = re.findall(r"\w+", text.lower())
        counts = Counter(
            map(hash_term, words + [word[:5] for word in words if len(word) > 5])
        )
        norm = math.sqrt(1 + len(words) / 100)
        features = [(2**17, math.log(norm)), (2**17 + 1, 1)] + [
            (t % 2**17, scales[t >> 11] * (1 + math.log(n)) / norm)
            for t, n in counts.items()
        ]
        expected.append(reference_probability(features, parameters))
    docs = spark.createDataFrame(zip(texts), "text string").coalesce(1)
    scored = toxicity.score_toxicity(
        docs, toxicity.ToxicityModel(scales, parameters)
    ).collect()
    assert [row.score for row in scored] == pytest.approx(expected, rel=1e-5)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(4)
    parameters = rng.normal(0, 0.5, (6, 4))
    toxic = np.array([1, 0])
    x = toxicity.Features(
        rng.normal(size=7), np.array([0, 3, 5, 3, 3, 1, 0]), np.array([3, 4])
    )

    def loss(params):
        indices = np.split(np.arange(7), [3])
        probs = [
            reference_probability([*zip(x.rows[i], x.values[i])], params)
            for i in indices
        ]
        return -np.mean(np.log(np.where(toxic, probs, np.subtract(1, probs))))

    active_rows, counts, gradients = toxicity.loss_gradient(x, toxic, parameters)
    assert dict(zip(active_rows, counts)) == {0: 2, 1: 1, 3: 3, 5: 1}
    for (index, column), gradient in np.ndenumerate(gradients):
        step = np.zeros_like(parameters)
        step[active_rows[index], column] = 1e-6
        assert gradient == pytest.approx(
            (loss(parameters + step) - loss(parameters - step)) / 2e-6
        )


def test_long_high_cardinality_texts_increase_shards_but_not_model_size(
    spark, monkeypatch
):
    # Synthetic data: "grunk" is a placeholder insult, appended to a sequence of unique words.
    monkeypatch.setattr(toxicity, "SHARD_BYTES", 1 << 20)
    doc_id = col("id")
    words = transform(sequence(lit(1), lit(1_000)), lambda i: F.hex(F.hash(doc_id, i)))
    is_toxic = doc_id % 4 == 0
    text = concat_ws(" ", words, when(is_toxic, "grunk"))
    docs = (
        spark.range(900).select(doc_id, text, is_toxic).toDF("doc_id", "text", "toxic")
    )
    is_train = col("doc_id") < 700

    assert toxicity.sample_shards(docs, docs.where(is_train), 1_000)[1] > 5
    model = toxicity.fit_toxicity(docs, docs.where(is_train))
    assert sum(array.nbytes for array in model) < 7_000_000
    scored = (
        toxicity.score_toxicity(docs.where(~is_train), model).drop("text").collect()
    )
    assert all(row.predicted == row.toxic for row in scored)


def test_toxicity_handles_edge_cases(spark):
    # Synthetic data: "grunk" is a placeholder insult.
    rows = [
        (i, f"you {'grunk' if i % 4 == 0 else 'friend'} number {i}") for i in range(80)
    ]
    edge_rows = [
        (80, None),
        (81, ""),
        (None, "GRUNK!"),
        *rows[:1] * 30,
        (1, "you friend " * 400_000),
    ]
    labels = [(i, int(i % 4 == 0)) for i in range(82)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = spark.createDataFrame(rows + edge_rows, DOCS).coalesce(2)
    docs = docs.withColumns(
        {name: lit("mine") for name in ("score", "toxic", "counted")}
    )
    labels = spark.createDataFrame(labels, LABELS).coalesce(1)

    model = toxicity.fit_toxicity(docs, labels, max_examples=70)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert [(row.doc_id, row.text) for row in scored] == rows + edge_rows
    assert [row.predicted for row in scored] == [
        "grunk" in str(row.text).lower() for row in scored
    ]
    assert scored[80].score == scored[81].score and scored[80].toxic == "mine"
    at_threshold = toxicity.score_toxicity(
        docs.limit(1), model, threshold=scored[0].score - 1e-12
    )
    assert at_threshold.first().predicted == 1

    refit_model = toxicity.fit_toxicity(docs.repartition(3), labels, max_examples=70)
    assert all(
        np.array_equal(expected, actual) for expected, actual in zip(model, refit_model)
    )


def test_toxicity_predicts_non_toxic_without_training_data(spark):
    empty_df = spark.createDataFrame([], f"{DOCS}, toxic int").coalesce(1)
    model = toxicity.fit_toxicity(empty_df, empty_df)
    assert toxicity.score_toxicity(empty_df, model).collect() == []
    row = toxicity.score_toxicity(
        spark.range(1).select(lit("any").alias("text")), model
    ).first()
    assert (row.score, row.predicted) == (pytest.approx(0.1), 0)


def test_language_on_held_out_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").toPandas()
    result = (
        language.document_languages(spark, sample_dir)
        .toPandas()
        .merge(docs, validate="1:1")
    )
    assert len(result) == len(docs) and result["score"].between(0, 1).all()
    assert (result["rejected"] == (result["score"] < 0.5)).all()
    held_out = result[result["held_out"]]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.98
    assert held_out["rejected"].mean() < 0.05


def test_language_training_is_robust_to_long_shared_header(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    is_test = col("doc_id") % 4 == 0
    header = "All texts of this site begin like this. " * 25
    train_docs = docs.where(~is_test).withColumn("text", concat(lit(header), "text"))
    result = language.identify_language(
        docs.where(is_test), language.fit_dictionaries(train_docs)
    )
    assert (
        result.agg(avg((col("best_lang") == col("lang")).cast("int"))).first()[0] > 0.98
    )
    small_dicts = language.fit_dictionaries(docs, max_snippets=3)
    assert len(small_dicts) == 4 and all(
        0 < len(content) < 3_000 for content in small_dicts.values()
    )


def test_language_matches_python_compression_reference(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").where(
        col("doc_id") % 10 == 0
    )
    dictionaries = language.fit_dictionaries(docs, max_snippets=20)
    compressors = {
        lang: language.make_compressor(text) for lang, text in dictionaries.items()
    }
    for row in language.identify_language(
        docs.where("text RLIKE '[a-z]'"), dictionaries
    ).collect():
        normalized = re.sub(r"[\W_]+", " ", row.text.lower()).lstrip().encode()
        sizes = Counter()
        for start, lang in product(range(0, len(normalized), 1_024), dictionaries):
            block = b" " + normalized[start : start + 1_024] + bytes(32)
            frame = compressors[lang].compress(block)
            dict_type = zstandard.DICT_TYPE_RAWCONTENT
            zstd_dict = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type)
            assert (
                zstandard.ZstdDecompressor(zstd_dict).decompress(frame, 2_000) == block
            )
            sizes[lang] += len(frame)
        best, second, *_ = sorted(sizes, key=sizes.get)
        assert (row.best_lang, row.margin) == (best, 1 - sizes[best] / sizes[second])


def test_language_handles_edge_cases(spark):
    english = "the weather is fine and the children are playing in the garden"
    german = "das wetter ist schön und die kinder spielen draußen im garten"
    examples = [("en", english)] * 3 + [
        ("de", german),
        ("de", None),
        ("fr", "42"),
        (None, "hola"),
    ]
    examples = spark.createDataFrame(examples, "lang string, text string").coalesce(1)
    dictionaries = language.fit_dictionaries(examples.withColumn("excerpt", lit(1)))
    assert list(dictionaries.items()) == [
        ("de", german.encode()),
        ("en", english.encode()),
    ]

    cases = [
        (None, "und", "und"),
        ("", "und", "und"),
        ("12 + 34 😀", "und", "und"),
        ("語", "de", "und"),
        ("THE CHILDREN ARE PLAYING", "en", "en"),
        ("THE CHILDREN ARE PLAYING", "en", "en"),
        (f"{english} " * 1_000 + f"{german} " * 60_000, "de", "de"),
    ]
    docs = spark.createDataFrame(
        cases, "text string, lang string, margin string"
    ).coalesce(1)
    rows = language.identify_language(docs, dictionaries).collect()
    assert [(row.text, row.best_lang, row.language) for row in rows] == cases
    assert [row.margin > 0 for row in rows] == [
        expected != "und" for _, _, expected in cases
    ]

    tied_row = language.identify_language(
        docs, dict(reversed(dictionaries.items()))
    ).collect()[3]
    assert (tied_row.best_lang, tied_row.margin) == ("en", 0)
    en_only = language.identify_language(docs, {"en": b"a"}).collect()
    assert [(row.language, row.margin) for row in en_only] == [("und", 0)] * 3 + [
        ("en", 1)
    ] * 4
    assert language.fit_dictionaries(examples.limit(0)) == {}
    assert {
        row.best_lang for row in language.identify_language(docs, {}).collect()
    } == {"und"}
    assert language.identify_language(docs.limit(0), dictionaries).collect() == []
