"""Jobs that ingest, parse, tokenize and profile raw corpus lines."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    isnull,
    lit,
    lower,
    posexplode,
    raise_error,
    regexp_extract_all,
    size,
    split,
    when,
)

from casesift.functions.text import (
    CASE_PREFIX,
    WORD_PATTERN,
    WORD_SEPARATOR_PATTERN,
    extract_document_fields,
    line_status,
)
from casesift.operators.features import (
    encode_words,
    explode_words,
    make_dictionary,
    parse_corpus,
)
from casesift.operators.lookups import deduplicate_messages, split_by_key
from casesift.sources.lines import (
    PLACES_SCHEMA,
    number_places,
    read_numbered_lines,
    with_places,
)
from casesift.sources.storage import ensure_checkpoint_dir, path_exists, fail_if_exists

LANDING_SCHEMA = "value string, corpus string, source_name string"
LINES_SCHEMA = (
    "corpus string, source_name string, doc_id string, label int, text string, "
    "line_text string, status string"
)
PLACE_SCHEMA = (
    "file string, line_id bigint, line_no bigint, byte_offset bigint, n_bytes bigint"
)


def fields_by_status(case_prefix: str) -> list[Column]:
    """Build id, label and text columns for ``parsed`` rows, and a raw line column for the rest."""
    line = col("value")
    is_parsed = col("status") == "parsed"
    fields = extract_document_fields(line, case_prefix).items()
    parsed_columns = [when(is_parsed, column).alias(name) for name, column in fields]
    return [*parsed_columns, when(~is_parsed, line).alias("line_text")]


def ingest_corpus(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    strict: bool = False,
    case_prefix: str = CASE_PREFIX,
) -> DataFrame:
    """Incrementally ingest corpus files into a table, recording a status for every line.

    Reads text files from ``<landing_dir>/corpus=<name>/source_name=<name>/`` and writes them in one
    pass to ``<output_dir>/lines``, partitioned by status: ``parsed`` holds id, label and text,
    while ``malformed`` and ``skipped`` quarantine the raw line. With ``strict``, a malformed line
    fails the load instead, and none of the load's rows are committed.

    Runs as a stream with an ``availableNow`` trigger. The checkpoint tracks processed files, so the
    job can run on a schedule without loading a file twice. Each row records its source file and
    position, which ``read_loaded_lines`` converts to a line number.

    Returns the table's line, document and positive-label counts by corpus, source and status.
    """
    line = col("value")
    status = line_status(line)
    if strict:
        parse_error = raise_error(
            format_string("malformed corpus line: %s, in %s", line, "file")
        )
        status = when(status == "malformed", parse_error).otherwise(status)
    (
        spark.readStream.schema(LANDING_SCHEMA)
        # By default, Spark ignores files more than a week older than the newest one.
        .option("maxFileAge", "36500d")
        .text(landing_dir)
        .transform(with_places)
        .withColumn("status", status)
        .select("*", *fields_by_status(case_prefix))
        .drop("value")
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{output_dir}/lines")
        .awaitTermination()
    )

    return (
        spark.read.schema(LINES_SCHEMA)
        .parquet(f"{output_dir}/lines")
        .groupBy("corpus", "source_name", "status", "doc_id", "label")
        .agg(count("*").alias("n_lines"))
        .groupBy("corpus", "source_name", "status")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("doc_id").alias("n_documents"),
            count_if(col("label") == 1).alias("n_positive"),
        )
    )


def index_corpus_lines(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    case_prefix: str = CASE_PREFIX,
) -> DataFrame:
    """Load corpus files like ``ingest_corpus``, recording each line's position in its source file.

    ``<output_dir>/lines`` has the same layout and feeds the same downstream jobs. Both parsed and
    quarantined lines include ``file``, ``line_no``, ``byte_offset``, ``n_bytes`` and a ``line_id``
    that is sequential within the corpus. Only a line feed is treated as a line terminator.
    """
    fail_if_exists(spark, f"{output_dir}/lines")
    lines = read_numbered_lines(spark, landing_dir, LANDING_SCHEMA, scope=["corpus"])
    (
        lines.withColumn("status", line_status(col("value")))
        .select("*", *fields_by_status(case_prefix))
        .drop("value")
        .write.partitionBy("status")
        .parquet(f"{output_dir}/lines")
    )
    indexed_lines = spark.read.schema(f"{PLACE_SCHEMA}, {LINES_SCHEMA}").parquet(
        f"{output_dir}/lines"
    )
    return indexed_lines.select(
        "corpus",
        "source_name",
        "file",
        "line_no",
        "byte_offset",
        "n_bytes",
        "status",
        "doc_id",
    )


def read_loaded_lines(spark: SparkSession, loaded_dir: str) -> DataFrame:
    """Read all lines written by ``ingest_corpus`` or ``index_corpus_lines``, with line numbers.

    Both provide ``file``, ``line_no`` and ``line_id``. ``byte_offset`` and ``n_bytes`` are null for
    ``ingest_corpus``, which also treats a carriage return as a line terminator.
    """
    table_path = f"{loaded_dir}/lines"
    if not path_exists(spark, f"{table_path}/_spark_metadata"):
        return spark.read.schema(f"{PLACE_SCHEMA}, {LINES_SCHEMA}").parquet(table_path)
    lines = spark.read.schema(f"{PLACES_SCHEMA}, {LINES_SCHEMA}").parquet(table_path)
    null_columns = dict.fromkeys(["byte_offset", "n_bytes"], lit(None).cast("long"))
    return (
        number_places(lines, scope=["corpus"])
        .drop("loaded_at")
        .withColumns(null_columns)
    )


def quarantined_lines(spark: SparkSession, loaded_dir: str) -> DataFrame:
    """Return unparsed lines with their source file and line number so they can be fixed.

    ``loaded_dir`` is an output directory of ``ingest_corpus`` or ``index_corpus_lines``. The text
    of parsed lines is not read.
    """
    return (
        read_loaded_lines(spark, loaded_dir)
        .where(col("status") != "parsed")
        .select("corpus", "source_name", "file", "line_no", "status", "line_text")
    )


def locate_misclassified_lines(
    spark: SparkSession, loaded_dir: str, predictions_dir: str, corpus: str = "test"
) -> DataFrame:
    """Return the source file and position of every line of each misclassified document.

    ``loaded_dir`` is an output directory of ``ingest_corpus`` or ``index_corpus_lines``, and
    ``predictions_dir`` is an output directory of ``score_corpus``. No text columns are read.
    """
    misclassified = spark.read.parquet(predictions_dir).where(
        col("prediction") != col("label")
    )
    return (
        read_loaded_lines(spark, loaded_dir)
        .where((col("status") == "parsed") & (col("corpus") == corpus))
        .select("doc_id", "source_name", "file", "line_no", "byte_offset", "n_bytes")
        .join(misclassified.select("doc_id", "label", "probability"), "doc_id")
    )


def read_corpus(
    spark: SparkSession,
    data_dir: str,
    corpus: str,
    case_prefix: str | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Read the ``doc_id``, ``label`` and ``text`` of each parsed line in the given corpus.

    ``data_dir`` either contains ``<corpus>_lines.parquet`` or is an output directory of
    ``ingest_corpus`` or ``index_corpus_lines``. If ``case_prefix`` is set, documents are relabeled
    according to whether their id starts with it. ``numbered`` adds ``line_id``.
    """
    raw_table = f"{data_dir}/{corpus}_lines.parquet"
    ingested_table = f"{data_dir}/lines"
    if path_exists(spark, ingested_table) and not path_exists(spark, raw_table):
        if numbered:
            lines = read_loaded_lines(spark, data_dir)
        else:
            lines = spark.read.schema(LINES_SCHEMA).parquet(ingested_table)
        texts = lines.where((col("status") == "parsed") & (col("corpus") == corpus))
    else:
        texts = parse_corpus(spark.read.parquet(raw_table))
    if case_prefix is not None:
        texts = texts.withColumn(
            "label", col("doc_id").startswith(case_prefix).cast("int")
        )
    return texts.select(*["line_id"] * numbered, "doc_id", "label", "text")


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training lines with their parse status, excluding skipped non-document lines."""
    return (
        spark.read.parquet(f"{data_dir}/train_lines.parquet")
        .select("line_id", line_status(col("line_text")).alias("status"), "line_text")
        .where(col("status") != "skipped")
    )


def parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each training line that has all three markers into id, label and text."""
    lines = spark.read.parquet(f"{data_dir}/train_lines.parquet")
    return parse_corpus(lines).select("line_id", "doc_id", "label", "text")


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each training line into space-separated lowercase words, preserving order."""
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    return documents.withColumn(
        "words", regexp_extract_all("text", lit(WORD_PATTERN), 0)
    ).select(
        "line_id",
        "doc_id",
        size("words").alias("n_tokens"),
        lower(array_join("words", " ")).alias("tokens"),
    )


def word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word occurrence in the training corpus, for ad hoc analysis."""
    documents = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    return explode_words(documents).select("line_id", "doc_id", "word")


def corpus_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare class balance, document length and vocabulary across training, test and feed."""
    train = spark.read.parquet(f"{data_dir}/train_lines.parquet")
    test = spark.read.parquet(f"{data_dir}/test_lines.parquet")
    feed = deduplicate_messages(spark.read.parquet(f"{data_dir}/feed_lines.parquet"))
    texts = parse_corpus(
        train.select(lit("train").alias("corpus"), "line_text")
        .unionByName(test.select(lit("test").alias("corpus"), "line_text"))
        .unionByName(feed.select(lit("feed").alias("corpus"), "line_text"))
    )

    # Count words and documents in a single pass. Padding the text with spaces makes the first and
    # last tokens empty, so the position of the last token gives the line's word count.
    tokens = split(concat(lit(" "), "text", lit(" ")), WORD_SEPARATOR_PATTERN)
    is_line_end = col("piece") == ""
    counts = (
        texts.select(
            "corpus", "label", "doc_id", posexplode(tokens).alias("place", "piece")
        )
        .where(col("place") > 0)
        .groupBy("corpus", "label", lower("piece"), when(is_line_end, col("doc_id")))
        .agg(
            count_if(is_line_end).alias("n_lines"),
            F.sum(when(is_line_end, col("place") - 1)).alias("length"),
        )
    )

    # Compute the exact median from a histogram of document lengths. It stays small: T tokens in
    # total allow fewer than sqrt(2T) + 1 distinct lengths. Word rows have a null length.
    length_histogram = counts.groupBy("corpus", "label", "length").agg(
        count("length").alias("n_documents"),
        F.sum("n_lines").alias("n_lines"),
        count_if(isnull("length")).alias("n_words"),
    )
    class_window = Window.partitionBy("corpus", "label")
    cumulative_docs = F.sum("n_documents").over(class_window.orderBy("length"))
    return (
        length_histogram.withColumn(
            "is_upper_half",
            2 * cumulative_docs >= F.sum("n_documents").over(class_window),
        )
        .groupBy("corpus", "label")
        .agg(
            F.sum("n_documents").alias("n_documents"),
            F.sum("n_lines").alias("n_lines"),
            F.sum(col("length") * col("n_documents")).alias("n_tokens"),
            F.sum("n_words").alias("n_words"),
            F.min(when(col("is_upper_half"), col("length"))).alias("median_tokens"),
            F.max("length").alias("max_tokens"),
        )
    )


def merged_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit document ids that appear on multiple lines, which training merges into one example.

    Comparing the merged document's feature count with the largest per-line feature count shows
    whether the lines are harmless duplicates or different texts with an id collision.
    """
    ensure_checkpoint_dir(spark)
    texts = parse_corpus(spark.read.parquet(f"{data_dir}/train_lines.parquet"))
    duplicate_ids = (
        texts.groupBy("doc_id", "label")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("source_name").alias("n_sources"),
        )
        .where(col("n_lines") > 1)
        .checkpoint()
    )
    _, candidate_lines = split_by_key(texts, duplicate_ids.select("doc_id"))
    feature_counts = (
        encode_words(candidate_lines, broadcast(make_dictionary(texts)))
        .groupBy("doc_id", "line_id")
        .agg(collect_set("pos").alias("indices"))
        .select("doc_id", size("indices").alias("line_features"), "indices")
        .withColumn("pos", explode("indices"))
        .groupBy("doc_id")
        .agg(
            size(collect_set("pos")).alias("merged_features"),
            F.max("line_features").alias("widest_line_features"),
        )
    )
    return duplicate_ids.join(feature_counts, "doc_id", "left").fillna(
        0, ["merged_features", "widest_line_features"]
    )
