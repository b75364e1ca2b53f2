"""From raw documents to token ids that are fit for training.

Each stage takes the Spark session, the previous stage's output and the data directory, which also
contains ``labels.parquet`` and ``benchmark.parquet``. Every stage except the last preserves its
input columns, including extra columns with arbitrary names. All stages accept empty input.

    spark-submit --py-files casesift.zip corpus_pipeline.py <data folder> <output folder>
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    md5,
    size,
    struct,
    unhex,
    when,
)

from casesift.llm.boilerplate import remove_boilerplate
from casesift.llm.decontamination import MATCH, find_contamination
from casesift.llm.near_duplicates import cluster_near_duplicates
from casesift.llm.tokens import encode_texts
from casesift.llm.toxicity import HELD_OUT_FOLD, N_FOLDS, fit_toxicity, score_toxicity
from casesift.operators.lookups import split_by_key
from casesift.sources.storage import fail_if_exists, new_scratch_path

MIN_LEAKED_WORDS = 4


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training folds and drop documents predicted to be toxic.

    Null and empty texts are kept because they have no content to classify. Texts are never
    truncated for training or scoring. Duplicate rows get the same prediction, and rows with a null
    id are scored but excluded from training.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    fold = crc32(col("doc_id").cast("string")) % N_FOLDS
    model = fit_toxicity(docs, labels.where(fold != HELD_OUT_FOLD))
    # Pack the input columns into a struct to avoid name collisions. Later stages do the same.
    return (
        score_toxicity(docs.select(struct("*").alias("doc"), "text"), model)
        .where((col("predicted") == 0) | col("text").isNull() | (col("text") == ""))
        .select("doc.*")
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and update ``n_chars``.

    Each shared line is kept in the first document that contains it, so one copy of a widely
    reprinted article is retained. The stripped copies would no longer match it as near duplicates,
    so they are dropped here. A document counts as a reprint if the removed lines make up at least
    75% of its bytes and at least 50% of a single document that retains them. Documents left with
    no content are also dropped, but those that were already null or blank are kept.

    Texts are never truncated. A line is kept or removed consistently across rows with the same id,
    duplicate rows do not increase the source count, and a row with a null id never counts as a
    line's first occurrence.
    """
    without_text = struct("*").withField("text", lit(""))
    packed = docs.select(without_text.alias("doc"), "doc_id", "source", "text")
    is_changed = col("n_removed") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("doc.n_chars"))
    updated_doc = (
        col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        remove_boilerplate(packed, keep_first=True)
        .where(~is_changed | (col("text").rlike(r"\S") & ~col("is_reprint")))
        .select(updated_doc.alias("doc"))
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null ids sort last, ties are broken by the smaller text checksum, and rows with the same id and
    text are deduplicated. Texts without words are never considered near duplicates, and texts are
    never truncated.
    """
    doc_key = struct(
        isnull("doc_id").alias("no_id"), "doc_id", unhex(md5("text")).alias("checksum")
    )
    clusters = cluster_near_duplicates(docs.select(doc_key.alias("doc_id"), "text"))
    is_copy = (col("doc_id") != col("component_id")).alias("is_copy")
    key_counts = clusters.groupBy("doc_id", is_copy).count()
    duplicate_keys = key_counts.where(col("is_copy") | (col("count") > 1)).checkpoint()

    # Shuffle only the texts that are candidates for removal.
    keyed_docs = docs.select(doc_key.alias("doc_id"), struct("*").alias("doc"))
    unmatched, candidates = split_by_key(keyed_docs, duplicate_keys.select("doc_id"))
    keys_to_drop = duplicate_keys.where(col("is_copy"))
    deduplicated = candidates.dropDuplicates(["doc_id"]).join(
        keys_to_drop, "doc_id", "left_anti"
    )
    return unmatched.unionByName(deduplicated).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or edited copy of a benchmark item.

    Each row is evaluated on its own text, even if its id is null or duplicated. Null and empty
    texts are kept, and texts are never truncated. Items shorter than ``MIN_LEAKED_WORDS`` words
    are treated as common phrases and ignored.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    doc_key = concat_ws(":", col("doc_id").cast("string"), md5("text")).alias("doc_id")
    hits = find_contamination(docs.select(doc_key, "text"), benchmark)
    hits = (
        hits.where(col("score") >= MATCH * MIN_LEAKED_WORDS)
        .select("doc_id")
        .checkpoint()
    )
    unmatched, candidates = split_by_key(
        docs.select(doc_key, struct("*").alias("doc")), hits
    )
    return unmatched.unionByName(candidates.join(hits, "doc_id", "left_anti")).select(
        "doc.*"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, using BPE ranks in ``$TOKENIZER_DIR``.

    ``round_trip`` indicates whether the ids decode to the original text. All rows are kept, null
    and empty texts produce no tokens, and texts are never truncated. An input column with the same
    name as one of the three new columns is overwritten.
    """
    ranks_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    passthrough_fields = struct("*").dropFields(
        "text", "token_ids", "n_tokens", "round_trip"
    )
    packed = docs.select(passthrough_fields.alias("doc"), "text")
    original_bytes = coalesce("text", lit("")).cast("binary")
    return encode_texts(packed, ranks_path, round_trip=True).select(
        "doc.*",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == original_bytes).alias("round_trip"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents.parquet`` and return the final stage's output.

    Each stage's output is written to ``<output_dir>/<name>`` and read back, so losing an executor
    only requires recomputing part of one stage. ``output_dir`` defaults to a new directory under
    ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    fail_if_exists(spark, *[f"{output_dir}/{name}" for name, _ in STAGES])
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), arguments.data_dir, arguments.output_dir)
