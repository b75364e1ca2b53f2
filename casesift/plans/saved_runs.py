"""Import and analyze the text reports and cost logs of previous training runs."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    floor,
    from_json,
    last,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    row_number,
    struct,
    trim,
    when,
    zeroifnull,
)

from casesift.functions.logistic import (
    COUNTS,
    confusion_counts,
    f1_score,
    log_loss,
    predict,
)
from casesift.functions.text import finite_number
from casesift.operators.descent import PENALTY
from casesift.operators.features import (
    DICTIONARY_SIZE,
    MAX_BROADCAST_WORDS,
    make_dictionary,
    parse_corpus,
    build_presence_features,
)
from casesift.operators.scoring import score_texts
from casesift.sources.models import load_model, collect_weights
from casesift.sources.reports import (
    COST_LINE_PATTERN,
    parse_coefficients,
    parse_top_words,
    read_saved_files,
    read_saved_lines,
    write_training_report,
)
from casesift.sources.storage import (
    ensure_checkpoint_dir,
    latest_version,
    new_version_path,
    fail_if_exists,
    new_scratch_path,
)

LINES_PER_BLOCK = 10_000
RUNS_PER_BROADCAST = MAX_BROADCAST_WORDS // DICTIONARY_SIZE


def load_cost_curves(
    spark: SparkSession, costs_path: str, output_dir: str
) -> DataFrame:
    """Load cost logs (one text file per run) into a single table of cost by run and iteration.

    Iterations are zero-based. Blank lines are skipped; a line that is not a finite number counts
    as an iteration with a null cost. A log has one short line per iteration, so each file is read
    whole and its lines are numbered without a shuffle.
    """
    non_blank_lines = F.filter("lines", lambda line: trim(line) != "")
    curves = (
        read_saved_files(spark, costs_path)
        .select("run_id", posexplode(non_blank_lines).alias("iteration", "line"))
        .select("run_id", "iteration", finite_number(col("line")).alias("cost"))
    )
    curves.write.parquet(output_dir)
    return spark.read.schema(curves.schema).parquet(output_dir)


def cost_curve_diagnosis(
    spark: SparkSession, data_dir: str, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Summarize each saved cost curve with its first, last and best cost and its setback count.

    A setback is a cost that is not lower than the previous valid cost. Curves are aggregated per
    block of lines and then per run, so no run has to fit into a single task.
    """
    cost = col("cost")
    block_window = Window.partitionBy("run_id", "block").orderBy("line_no")
    iterations = (
        spark.read.parquet(f"{data_dir}/cost_lines.parquet")
        .where(trim("line_text") != "")
        .withColumn("block", floor(col("line_no") / lines_per_block))
        .withColumn("cost", finite_number(col("line_text")))
        .select(
            "run_id",
            "block",
            "cost",
            when(cost.isNotNull(), row_number().over(block_window) - 1).alias("place"),
            last(cost, ignorenulls=True)
            .over(block_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("cost_before"),
        )
    )

    prior_blocks_window = (
        Window.partitionBy("run_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_stats = (
        iterations.groupBy("run_id", "block")
        .agg(
            count("*").alias("n_iterations"),
            count_if(cost.isNull()).alias("n_unreadable"),
            min_by(cost, "place").alias("first_cost"),
            max_by(cost, "place").alias("last_cost"),
            F.min(when(cost.isNotNull(), struct("cost", "place"))).alias("best"),
            count_if(cost >= col("cost_before")).alias("n_setbacks"),
        )
        .withColumn(
            "offset", zeroifnull(F.sum("n_iterations").over(prior_blocks_window))
        )
        .withColumn(
            "cost_before", last("last_cost", ignorenulls=True).over(prior_blocks_window)
        )
    )

    has_cost = col("best").isNotNull()
    best_iteration = (col("offset") + col("best.place")).cast("int").alias("iteration")
    best = F.min(when(has_cost, struct("best.cost", best_iteration)))
    starts_with_setback = col("first_cost") >= col("cost_before")
    return block_stats.groupBy("run_id").agg(
        F.sum("n_iterations").cast("int").alias("n_iterations"),
        F.sum("n_unreadable").cast("int").alias("n_unreadable"),
        min_by("first_cost", when(has_cost, col("block"))).alias("first_cost"),
        max_by("last_cost", when(has_cost, col("block"))).alias("last_cost"),
        best["cost"].alias("best_cost"),
        best["iteration"].alias("best_iteration"),
        (F.sum("n_setbacks") + count_if(starts_with_setback))
        .cast("int")
        .alias("n_setbacks"),
    )


def import_saved_models(
    spark: SparkSession,
    reports_path: str,
    train_table: str,
    output_dir: str,
    dictionary_size: int = DICTIONARY_SIZE,
) -> DataFrame:
    """Map the coefficients in text reports to words and upsert them into a single models table.

    Coefficients are stored by position only, so words come from the training table's current
    dictionary. Valid reports are written to ``<output_dir>/models`` and the errors of invalid ones
    to ``<output_dir>/quarantine``. Both tables are versioned: an import replaces the rows of the
    runs it reads and retains all other rows.
    """
    ensure_checkpoint_dir(spark)
    report_lines = read_saved_lines(spark, reports_path)
    reports = parse_coefficients(report_lines, dictionary_size).checkpoint()
    dictionary = make_dictionary(
        parse_corpus(spark.read.parquet(train_table)), dictionary_size
    )

    models = (
        reports.where(col("problem").isNull())
        .select("run_id", posexplode("coefficients").alias("pos", "weight"))
        .join(broadcast(dictionary), "pos")
        .select("run_id", "pos", "word", "weight")
    )
    quarantine = reports.where(col("problem").isNotNull()).select("run_id", "problem")

    for table_name, df in (("quarantine", quarantine), ("models", models)):
        next_version = 0
        if previous := latest_version(spark, f"{output_dir}/{table_name}"):
            next_version = previous.number + 1
            existing = spark.read.schema(df.schema).parquet(previous.path)
            df = df.unionByName(existing.join(reports, "run_id", "left_anti"))
        df.write.parquet(new_version_path(f"{output_dir}/{table_name}", next_version))

    return spark.read.parquet(latest_version(spark, f"{output_dir}/models").path)


def export_model_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the live model and its training cost as a text report and return the parsed report."""
    output_dir = output_dir or new_scratch_path(spark, "model-report")
    fail_if_exists(spark, output_dir)
    model = load_model(spark, f"{data_dir}/live_model.parquet")
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))

    scores = score_texts(documents, model)
    (loss,) = scores.agg(
        zeroifnull(F.sum(log_loss(col("margin"), col("label"))))
    ).first()
    write_training_report(
        model, loss + PENALTY * np.square(collect_weights(model)).sum(), output_dir
    )

    lines = read_saved_lines(spark, output_dir)
    line = col("line_text")
    top_words = parse_top_words(lines).select(
        lit("top").alias("item"),
        (col("line_no") - 1).alias("idx"),
        "line_no",
        "word",
        "pos",
        col("weight").alias("amount"),
    )
    cost = lines.where(line.rlike(COST_LINE_PATTERN)).select(
        lit("cost").alias("item"),
        lit(0).alias("idx"),
        "line_no",
        finite_number(regexp_extract(line, COST_LINE_PATTERN, 1)).alias("amount"),
    )
    coefficients = (
        lines.where(line.startswith("["))
        .select(
            "line_no",
            posexplode(from_json(line, "array<double>")).alias("pos", "amount"),
        )
        .withColumns({"item": lit("coefficient"), "idx": col("pos")})
    )
    return top_words.unionByName(cost, allowMissingColumns=True).unionByName(
        coefficients, allowMissingColumns=True
    )


def saved_report_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the positions of each report's top five words against the current dictionary.

    These are the only words stored in a report. If their positions have changed, the report's
    other coefficients also map to the wrong words.
    """
    ensure_checkpoint_dir(spark)
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    dictionary = broadcast(make_dictionary(documents).checkpoint())
    position_by_word = dictionary.select("word", col("pos").alias("current_pos"))
    word_by_position = dictionary.select(
        col("pos").alias("saved_pos"), col("word").alias("word_at_saved_pos")
    )
    return (
        parse_top_words(spark.read.parquet(f"{data_dir}/report_lines.parquet"))
        .withColumnRenamed("pos", "saved_pos")
        .join(position_by_word, "word", "left")
        .join(word_by_position, "saved_pos", "left")
        .fillna({"current_pos": -1})
        .select(
            "run_id", "line_no", "word", "saved_pos", "current_pos", "word_at_saved_pos"
        )
        .withColumn("aligned", col("current_pos") == col("saved_pos"))
    )


def rank_saved_runs(
    spark: SparkSession, data_dir: str, runs_per_broadcast: int = RUNS_PER_BROADCAST
) -> DataFrame:
    """Evaluate every valid report on the test corpus and rank the runs by F1.

    Test features are computed once. Models are scored in fixed-size batches to keep the broadcast
    size bounded regardless of the number of runs.
    """
    ensure_checkpoint_dir(spark)
    train = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    test = parse_corpus(spark.read.parquet(f"{data_dir}/test_lines.parquet"))
    features = build_presence_features(
        test, broadcast(make_dictionary(train))
    ).checkpoint()
    reports = (
        parse_coefficients(spark.read.parquet(f"{data_dir}/report_lines.parquet"))
        .checkpoint()
        .where(col("problem").isNull())
    )
    runs = reports.select(
        "run_id", row_number().over(Window.orderBy("run_id")).alias("place")
    )

    # Initialize every run with zero counts so it is ranked even if no document is scored.
    counts = runs.select(
        "run_id", *[lit(0).cast("long").alias(name) for name in COUNTS]
    )
    for start in range(1, runs.count() + 1, runs_per_broadcast):
        run_batch = runs.where(
            col("place").between(start, start + runs_per_broadcast - 1)
        )
        models = reports.join(broadcast(run_batch), "run_id").select(
            "run_id", posexplode("coefficients").alias("pos", "weight")
        )
        counts = counts.unionByName(
            features.select("doc_id", "label", explode("indices").alias("pos"))
            .join(broadcast(models), "pos")
            .groupBy("doc_id", "label", "run_id")
            .agg(F.sum("weight").alias("margin"))
            .groupBy("run_id")
            .agg(*confusion_counts(predict(col("margin"))))
            .checkpoint()
        )

    rank_window = Window.orderBy(desc_nulls_last("f1"), desc("run_id"))
    return (
        counts.groupBy("run_id")
        .agg(*[F.sum(name).alias(name) for name in COUNTS])
        .withColumn("f1", f1_score())
        .withColumn("run_rank", row_number().over(rank_window))
    )
