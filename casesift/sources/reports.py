"""Read, parse and write the plain-text reports of training and evaluation runs.

A training report has eleven lines::

    1     a caption
    2-6   the five largest weights, as ('word', weight, pos)
    8     ('Final Cost:', cost)
    10    a caption
    11    every coefficient from position 0, as [w0, w1, ...]

Lines 7 and 9 are empty. Report size depends on the dictionary rather than the corpus, so each
report is a single file that is written and read in full.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    concat_ws,
    count_if,
    desc,
    exists,
    format_string,
    isnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    row_number,
    size,
    split,
    substring,
    transform,
    when,
    zeroifnull,
)

from casesift.functions.logistic import f1_percent
from casesift.functions.text import DECIMAL_PATTERN, finite_number
from casesift.operators.features import DICTIONARY_SIZE
from casesift.sources.models import collect_weights

TOP_WORDS = 5

RUN_FOLDER_PATTERN = r"/run_id=(-?[0-9]{1,19})/[^/]*$"

# Fixed captions in the training report.
TOP_WORDS_CAPTION = "Words that point most strongly to a case:"
COST_CAPTION = "Final Cost:"
COEFFICIENTS_CAPTION = "Coefficients by dictionary position:"

# Fixed captions in the evaluation report.
F1_CAPTION = "F1 score for classifier ="
COUNT_CAPTIONS = {
    "tp": "Number of True Positives",
    "fp": "Number of False Positives",
    "fn": "Number of False Negatives",
    "tn": "Number of True Negatives",
}

# Reports written by Python 2 format words as u'word'. Spaces around numbers are ignored.
TOP_WORD_LINE_PATTERN = (
    rf"\A\(u?'([a-z]+)', *({DECIMAL_PATTERN}) *, *([0-9]{{1,9}}) *\)\z"
)
COST_LINE_PATTERN = rf"\A\('{COST_CAPTION}', ({DECIMAL_PATTERN})\)\z"


def read_saved_files(spark: SparkSession, path: str) -> DataFrame:
    """Read reports or cost lists, one file per run, as ``run_id`` and an array of ``lines``.

    ``path`` is a directory partitioned by ``run_id=<number>``, or the file or directory of a single
    run, which defaults to run 0. Whole-file reads preserve line order without a shuffle, while
    multiple files are still read in parallel. Raises ``ValueError`` if two files map to the same
    run, as their lines would be mixed together.
    """
    raw_files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    file_by_run = {}
    for file in raw_files.inputFiles():
        run_id = int(match[1]) if (match := re.search(RUN_FOLDER_PATTERN, file)) else 0
        if file_by_run.setdefault(run_id, file) != file:
            raise ValueError(
                f"{file_by_run[run_id]} and {file} would both be run {run_id}; name a single file, "
                "or give each file a folder of its own, as in run_id=1/ and run_id=2/"
            )
    raw_run_id = regexp_extract("_metadata.file_path", RUN_FOLDER_PATTERN, 1)
    return raw_files.select(
        zeroifnull(raw_run_id.try_cast("long")).alias("run_id"),
        split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n").alias("lines"),
    )


def read_saved_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read saved files as one row per line: ``run_id``, 1-based ``line_no`` and ``line_text``."""
    return (
        read_saved_files(spark, path)
        .select("run_id", posexplode_outer("lines").alias("place", "line_text"))
        .select("run_id", (col("place") + 1).alias("line_no"), "line_text")
    )


def parse_coefficients(
    report_lines: DataFrame, expected_size: int = DICTIONARY_SIZE
) -> DataFrame:
    """Parse each run's ``coefficients``, reporting any validation error in ``problem``.

    The coefficient line is identified by its opening bracket, so extra blank lines are tolerated.
    A report is valid (``problem`` is null) if it has exactly one such line, which is not truncated
    and contains ``expected_size`` finite numbers.
    """
    is_coefficient_line = col("line_text").startswith("[")
    line = col("line")
    raw_coefficients = split(substring(line, 2, length(line) - 2), ",")
    validation_error = (
        when(col("n_lines") == 0, "no coefficient line")
        .when(col("n_lines") > 1, "several coefficient lines")
        .when(~line.endswith("]"), "coefficient line is cut off")
        .when(size("coefficients") != expected_size, "wrong number of coefficients")
        .when(exists("coefficients", isnull), "a coefficient is not a finite number")
    )
    return (
        report_lines.groupBy("run_id")
        .agg(
            count_if(is_coefficient_line).alias("n_lines"),
            F.max(when(is_coefficient_line, col("line_text"))).alias("line"),
        )
        .withColumn("coefficients", transform(raw_coefficients, finite_number))
        .select("run_id", "coefficients", validation_error.alias("problem"))
    )


def parse_top_words(report_lines: DataFrame) -> DataFrame:
    """Parse ``word``, ``weight`` and ``pos`` from report lines 2 to 6, skipping malformed lines."""
    word, weight, pos = (
        regexp_extract("line_text", TOP_WORD_LINE_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        report_lines.where(col("line_no").between(2, 1 + TOP_WORDS))
        .select(
            "run_id",
            "line_no",
            word.alias("word"),
            finite_number(weight).alias("weight"),
            pos.try_cast("int").alias("pos"),
        )
        .where(col("weight").isNotNull())
    )


def top_words_by_weight(model: DataFrame, top_n: int = TOP_WORDS) -> DataFrame:
    """Return the top words by signed weight with their ``top_rank``, breaking ties by position."""
    sort_order = [desc("weight"), asc("pos")]
    return (
        model.orderBy(*sort_order)
        .limit(top_n)
        .withColumn("top_rank", row_number().over(Window.orderBy(*sort_order)))
    )


def write_training_report(
    model: DataFrame, cost: float, output_dir: str, pad_to: int = 0
) -> None:
    """Write the eleven-line report as a single file, with floats that round-trip exactly.

    The coefficients are zero-padded to length ``pad_to``, so a corpus with fewer distinct words
    than the dictionary size still produces a report of the expected length.
    """
    top_word_lines = [
        repr((row.word, row.weight, row.pos))
        for row in top_words_by_weight(model).orderBy("top_rank").collect()
    ]
    weights = collect_weights(model)
    lines = [
        TOP_WORDS_CAPTION,
        *top_word_lines,
        *[""] * (TOP_WORDS - len(top_word_lines)),
        "",
        repr((COST_CAPTION, float(cost))),
        "",
        COEFFICIENTS_CAPTION,
        repr(np.pad(weights, (0, max(pad_to - len(weights), 0))).tolist()),
    ]
    model.sparkSession.createDataFrame(
        pa.table({"value": ["\n".join(lines)]})
    ).write.text(output_dir)


def write_evaluation_report(counts: DataFrame, output_dir: str) -> None:
    """Write one row of confusion counts as a six-line file: F1, a blank line, TP, FP, FN, TN."""
    f1_pct = f1_percent()
    f1_line = when(f1_pct.isNull(), f"('{F1_CAPTION}', 'N/A')").otherwise(
        format_string(f"('{F1_CAPTION}', %s, '%%')", f1_pct)
    )
    count_lines = [
        format_string(f"('{caption}', %d)", name)
        for name, caption in COUNT_CAPTIONS.items()
    ]
    report = counts.select(concat_ws("\n", f1_line, lit(""), *count_lines))
    report.coalesce(1).write.text(output_dir)
