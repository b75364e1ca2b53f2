"""Test the corpus pipeline end to end on synthetic cases and edge-case rows."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string"
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]
CONFLICTING_COLUMNS = [
    "doc",
    "score",
    "predicted",
    "n_removed",
    "component_id",
    "decoded",
    "is_reprint",
]


def run_pipeline(spark, data_dir, docs, labels, items):
    """Run the pipeline and return the output rows of each stage."""
    documents = spark.createDataFrame(docs, DOCUMENTS).withColumns(
        {
            "n_chars": length("text").cast("long"),
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("mine")),
        }
    )
    tables = {
        "documents": documents,
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{data_dir}/{name}.parquet")

    result = corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}") for name in STAGE_NAMES[:-1]
    ]
    assert all(stage_df.dtypes == documents.dtypes for stage_df in stage_dfs)
    return [stage_df.collect() for stage_df in [*stage_dfs, result]]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(10)

    def random_text(n_words=60):
        return " ".join(f"w{rng.randrange(400)}" for _ in range(n_words))

    # Synthetic data: "grunk" is a placeholder for a toxic word.
    toxic_ids = {*range(0, 200, 5), 200}
    docs = [
        (n, random_text() + " grunk" * (n in toxic_ids), "en", f"site{n % 7}")
        for n in range(201)
    ]
    labels = [(n, int(n in toxic_ids)) for n in range(200)]
    article = random_text()
    reprint = random_text()
    item = random_text(30)
    docs += [
        (300 + n, f"{random_text()}\nShare this page", "en", f"site{n}")
        for n in range(6)
    ]
    docs += [(400 + n, reprint, "en", f"site{n}") for n in range(6)]
    docs += [
        (doc_id, f"{article} w{doc_id}", "en", "site0") for doc_id in (501, 500, None)
    ]
    docs += [
        (doc_id, f"{random_text()} {item} {random_text()}", "en", "site0")
        for doc_id in (600, None)
    ]
    docs += [
        (700, None, None, None),
        (701, "", "en", None),
        (None, random_text(), None, "site0"),
    ]
    docs += [docs[1], (600, random_text(200_000), "en", "site0")]

    stages = run_pipeline(
        spark, tmp_path, docs, labels, [(1, item), (2, None), (3, "w7")]
    )
    removed_ids_by_stage = [toxic_ids, range(401, 406), [1, 501, None], [600, None], []]
    expected = [doc[0] for doc in docs]
    for rows, removed_ids in zip(stages, removed_ids_by_stage):
        for doc_id in removed_ids:
            expected.remove(doc_id)
        assert sorted((row.doc_id for row in rows), key=str) == sorted(
            expected, key=str
        )
        assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}

    assert [row.doc_id for row in stages[1] if "Share" in str(row.text)] == [300]
    assert all(
        row.n_chars == len(row.text) for row in stages[1] if row.text is not None
    )
    assert not any(item in str(row.text) for row in stages[3])
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) for row in stages[4]
    )
    assert {row.doc_id for row in stages[4] if row.n_tokens == 0} == {700, 701}


def test_deduplicates_edited_reprints_and_keeps_short_pages(spark):
    # Synthetic data: an article edited and credited by eight sites, and a long cookie notice.
    article = [" ".join(f"p{line}w{word}" for word in range(30)) for line in range(10)]
    notice = "This site uses cookies. " * 20
    rows = [
        (
            n,
            "\n".join(
                [
                    *article[:n],
                    f"{article[n]} too",
                    *article[n + 1 :],
                    f"Credit: site {n}",
                ]
            ),
        )
        for n in range(8)
    ]
    rows += [(10, f"{'An essay. ' * 200}\n{notice}")]
    rows += [(n, f"Short page {n}\n{notice}") for n in range(11, 18)]
    rows += [(20, "\n".join([*article, "A long reply. " * 200]))]
    docs = spark.createDataFrame(
        [(n, text, "en", f"site{n}") for n, text in rows], DOCUMENTS
    )
    docs = docs.withColumn("n_chars", length("text").cast("long")).coalesce(2)
    output_rows = corpus_pipeline.drop_boilerplate(spark, docs, "").collect()
    assert sorted(row.doc_id for row in output_rows) == [0, *range(10, 18), 20]
    assert min(output_rows).text == rows[0][1]


def test_empty_tables_pass_through_and_results_are_not_overwritten(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, [], [], []) == [[]] * len(STAGE_NAMES)
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
