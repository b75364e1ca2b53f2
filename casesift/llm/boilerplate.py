"""Remove boilerplate lines shared across many sites, such as cookie notices and share buttons.

Boilerplate is detected by distinct site count rather than frequency: a line repeated a million
times on one site is kept. Only built-in DataFrame functions are used, so no Python runs on the
executors.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from casesift.operators.lookups import split_by_key
from casesift.sources.storage import ensure_checkpoint_dir

MIN_SITES = 5

# A HyperLogLog sketch has up to 2^12 registers, giving a standard error of 1.6%. Nearly all lines
# appear on only a few sites, and their sketches take about a dozen bytes.
SKETCH_BITS = 12

# An estimate within this many standard errors of the threshold is replaced by an exact count.
DOUBT = 6

# A text is a reprint if the removed lines make up at least REPRINT_LOSS of its bytes and cover at
# least ORIGINAL_SHARE of a single document that retains them.
REPRINT_LOSS, ORIGINAL_SHARE = 0.75, 0.5

# DuckDB reference query equivalent to ``strip_boilerplate``.
STRIPPED_DOCUMENTS_SQL = f"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content FROM lines
), boilerplate AS (
    SELECT content, true AS goes FROM trimmed WHERE content <> '' GROUP BY content
    HAVING count(DISTINCT source) >= {MIN_SITES}
), stripped AS (
    SELECT doc_id, count(*) AS n_lines, count(goes) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') AS text
    FROM trimmed LEFT JOIN boilerplate USING (content) GROUP BY doc_id
)
SELECT doc_id, stripped.text, coalesce(n_lines, 0)::INTEGER AS n_lines,
       coalesce(n_removed, 0)::INTEGER AS n_removed
FROM documents LEFT JOIN stripped USING (doc_id)
"""


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Filter (``line_hash``, ``site``, ``doc_id``) rows to lines on at least ``min_sites`` sites.

    Adds each line's ``n_sites``, an ``is_exact`` flag for that count, and its ``first_doc_id``.
    Each task shuffles one HyperLogLog sketch per line, so a very common line costs no more than a
    rare one. Only lines whose estimate is within the error bound of the threshold are counted
    exactly, and each of those has about ``min_sites`` sites.
    """
    if min_sites < 2:
        raise ValueError(f"a line is shared by at least 2 sites, not {min_sites}")
    ensure_checkpoint_dir(occurrences.sparkSession)
    error_bound = math.ceil(DOUBT * 1.04 / math.sqrt(2**sketch_bits) * min_sites)
    n_sites = col("n_sites")

    estimates = (
        occurrences.groupBy("line_hash")
        .agg(
            hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("n_sites"),
            F.min("doc_id").alias("first_doc_id"),
        )
        .where(n_sites >= min_sites - error_bound)
        .withColumn("is_exact", n_sites <= min_sites + error_bound)
        .checkpoint()
    )
    candidates = split_by_key(occurrences, estimates.select("line_hash"))[
        1
    ].checkpoint()
    near_threshold = estimates.where(col("is_exact"))
    exact_counts = (
        split_by_key(candidates, near_threshold.select("line_hash"))[1]
        .select("line_hash", "site")
        .distinct()
        .join(near_threshold, "line_hash")
        .groupBy("line_hash", "first_doc_id", "is_exact")
        .agg(count("site").alias("n_sites"))
        .where(n_sites >= min_sites)
    )
    # Checkpoint to hide the aggregation's partitioning from the planner. Otherwise adaptive query
    # execution cannot split the skewed partition of a line that appears on many pages.
    boilerplate_lines = (
        estimates.where(~col("is_exact")).unionByName(exact_counts).checkpoint()
    )
    return candidates.join(boilerplate_lines, "line_hash")


def aggregate_removals_by_owner(matches: DataFrame) -> DataFrame:
    """Collect each row's lines to remove, and the largest fraction of any one owner they cover.

    A line's owner is the document with the smallest id that contains it. Owners keep their lines.
    """
    shared_bytes = aggregate("lines", lit(0), lambda acc, line: acc + line["n_bytes"])
    return (
        matches.where(~col("doc_id.id").eqNullSafe(col("first_doc_id.id")))
        .groupBy("row_key", "first_doc_id")
        .agg(collect_set(struct("line_no", "n_bytes")).alias("lines"))
        .groupBy("row_key")
        .agg(
            flatten(collect_list("lines.line_no")).alias("cuts"),
            F.max(shared_bytes / col("first_doc_id.n_bytes")).alias("held_share"),
        )
    )


def remove_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites from ``text``.

    Adds ``n_lines`` (the original line count) and ``n_removed``. Lines are split on line feeds and
    compared after trimming spaces, tabs and carriage returns; blank lines are always kept.
    With ``keep_first``, each line is retained in its owner, the document with the smallest
    ``doc_id`` that contains it, so a widely syndicated article is not lost from the corpus. An
    added ``is_reprint`` column then flags the other copies: texts whose removed lines make up at
    least 75% of their bytes and cover at least half of a single owner. A short page with a long
    cookie notice is not a reprint, provided the notice is less than half of its owner.

    All rows are preserved, including duplicates and rows with a null id. A null text stays null and
    has zero lines, and a text that is entirely boilerplate becomes empty. A null site is excluded
    from site counts, but its documents are still cleaned.
    """
    # Wrap the input columns in a struct to avoid name collisions with intermediate columns.
    rows = docs.select(struct("*").alias("doc"))
    doc = col("doc")
    composite_key = concat_ws(":", doc["doc_id"].cast("string"), md5(doc["text"]))
    rows = rows.withColumn("row_key", unhex(md5(composite_key)))

    site = doc[site_column]
    doc_ref = doc["doc_id"]
    if keep_first:
        # Pack the document size with its id so the owner's size is available for each line.
        doc_size = octet_length(doc["text"]).alias("n_bytes")
        doc_ref = when(doc_ref.isNotNull(), struct(doc_ref.alias("id"), doc_size))
    trimmed_line = btrim(col("line"), lit(" \t\r"))
    occurrences = (
        rows.select(
            "row_key",
            doc_ref.alias("doc_id"),
            when(site.isNotNull(), xxhash64(site)).alias("site"),
            posexplode(split(doc["text"], "\n")).alias("line_no", "line"),
        )
        .where(trimmed_line != "")
        .withColumn("line_hash", unhex(md5(trimmed_line)))
        .withColumns({"n_bytes": octet_length("line") + 1} if keep_first else {})
        .drop("line")
    )
    matches = find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    if keep_first:
        removals = aggregate_removals_by_owner(matches).checkpoint()
    else:
        removals = (
            matches.groupBy("row_key")
            .agg(collect_set("line_no").alias("cuts"))
            .checkpoint()
        )

    lines = col("lines")
    retained_line_nos = array_except(sequence(lit(0), size(lines) - 1), "cuts")
    stripped = array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )
    cleaned_doc = (
        doc.withField(
            "text", when(col("cuts").isNull(), doc["text"]).otherwise(stripped)
        )
        .withField("n_lines", coalesce(array_size(lines), lit(0)))
        .withField("n_removed", coalesce(array_size("cuts"), lit(0)))
    )
    if keep_first:
        is_stub = octet_length(stripped) <= (1 - REPRINT_LOSS) * octet_length(
            doc["text"]
        )
        is_reprint = when(col("held_share") >= ORIGINAL_SHARE, is_stub).otherwise(False)
        cleaned_doc = cleaned_doc.withField("is_reprint", is_reprint)
    # Only documents that may have lines to remove are shuffled for the join.
    unchanged_rows, candidate_rows = split_by_key(rows, removals.select("row_key"))
    return (
        candidate_rows.join(removals, "row_key", "left")
        .unionByName(unchanged_rows, allowMissingColumns=True)
        # Wrap the split in a generator so it is evaluated once per text, not per retained line.
        .withColumn("lines", explode(array(split(doc["text"], "\n"))))
        .select(cleaned_doc.alias("doc"))
        .select("doc.*")
    )


def strip_boilerplate(
    spark: SparkSession, data_dir: str, min_sites: int = MIN_SITES
) -> DataFrame:
    """Remove lines shared by many sources from each document, and count the removed lines."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source", "text"
    )
    return remove_boilerplate(docs, min_sites=min_sites).drop("source")
