"""Parse and tokenize raw lines, then build a dictionary and sparse word-presence features.

Raw text is never shuffled. Lines are tokenized map-side and joined to a broadcast dictionary, so
only partial counts or sets of feature indices are shuffled. Very large documents and very
frequent words therefore do not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    length,
    lit,
    lower,
    posexplode,
    row_number,
    sort_array,
    split,
    when,
    xxhash64,
)

from casesift.functions.text import (
    CASE_PREFIX,
    WORD_SEPARATOR_PATTERN,
    extract_document_fields,
    has_markers,
)
from casesift.operators.lookups import split_by_key
from casesift.sources.storage import ensure_checkpoint_dir

DICTIONARY_SIZE = 20_000

# Maximum size of a dictionary or model that is broadcast or held on the driver as a weight vector.
MAX_BROADCAST_WORDS = 1_000_000

# Maximum number of partitions whose local top-k results are merged by the final task.
TOP_WORDS_FAN_IN = 256

# Document key columns. The label is derived from the ID and is included only to pass it through.
DOCUMENT = ("doc_id", "label")

# Number of salt buckets for a document's lines when a job joins them by ID.
DOCUMENT_SALTS = 16_384


def parse_corpus(
    lines_df: DataFrame, input_col: str = "line_text", case_prefix: str = CASE_PREFIX
) -> DataFrame:
    """Replace the raw line with ``doc_id``, ``label`` and ``text``, dropping malformed lines."""
    line = col(input_col)
    fields = extract_document_fields(line, case_prefix)
    return lines_df.where(has_markers(line)).withColumns(fields).drop(input_col)


def split_by_length(df: DataFrame, max_length: int) -> tuple[DataFrame, DataFrame, int]:
    """Return the lines of short documents, the lines of long documents, and the total length.

    Short documents have at most ``max_length`` characters and can be processed whole. Long ones
    are rare, since each is a sizeable share of the corpus, so they are separated map-side. A hash
    collision may classify a short document as long, but its lines always stay together.
    """
    ensure_checkpoint_dir(df.sparkSession)
    line_length = coalesce(length("text"), lit(0)) + 1
    lengths_df = (
        df.groupBy("doc_id").agg(F.sum(line_length).alias("length")).checkpoint()
    )
    long_ids_df = (
        lengths_df.where(col("length") > max_length).select("doc_id").checkpoint()
    )
    return (
        *split_by_key(df, long_ids_df),
        lengths_df.agg(F.sum("length")).first()[0] or 0,
    )


def explode_words(df: DataFrame, mark_lines: bool = False) -> DataFrame:
    """Tokenize ``text`` and replace it with a ``word`` column, one row per occurrence.

    Words are lowercased after tokenization because lowercasing first would convert a few
    non-ASCII characters, such as the Kelvin sign, to ASCII letters.

    With ``mark_lines``, each text also emits exactly one sentinel row with a null word. A single
    aggregation can then count both lines and words, including lines that contain no words.
    """
    other_cols = [name for name in df.columns if name != "text"]
    token = col("piece")
    if not mark_lines:
        return (
            df.select(
                *other_cols,
                explode(split("text", WORD_SEPARATOR_PATTERN)).alias("piece"),
            )
            .where(token != "")
            .select(*other_cols, lower(token).alias("word"))
        )
    # Prepend a space so the first token is empty and can serve as the sentinel.
    tokens = split(concat(lit(" "), "text"), WORD_SEPARATOR_PATTERN)
    return (
        df.select(*other_cols, posexplode(tokens).alias("place", "piece"))
        .where((token != "") | (col("place") == 0))
        .select(*other_cols, when(token != "", lower(token)).alias("word"))
    )


def rank_words(counts_df: DataFrame, size: int = DICTIONARY_SIZE) -> DataFrame:
    """Select the top ``size`` words by ``occurrences`` and assign a zero-based index in ``pos``.

    Ties are broken alphabetically, including at the cutoff, so indices are deterministic.
    The result has at most ``size`` rows and is always safe to broadcast.
    """
    if not 0 < size <= MAX_BROADCAST_WORDS:
        raise ValueError(
            f"a dictionary holds 1 to {MAX_BROADCAST_WORDS} words, not {size}"
        )
    # Top-k sends each partition's top k rows to a single task, so cap the partition count.
    conf = counts_df.sparkSession.conf
    n_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if int(n_partitions or conf.get("spark.sql.shuffle.partitions")) > TOP_WORDS_FAN_IN:
        counts_df = counts_df.repartition(TOP_WORDS_FAN_IN)
    by_frequency = [desc("occurrences"), asc("word")]
    return (
        counts_df.orderBy(*by_frequency)
        .limit(size)
        .withColumn("pos", row_number().over(Window.orderBy(*by_frequency)) - 1)
    )


def make_dictionary(df: DataFrame, size: int = DICTIONARY_SIZE) -> DataFrame:
    """Return the most frequent words in ``text`` as ``word``, ``occurrences`` and ``pos``."""
    words_df = explode_words(df.select("text"))
    return rank_words(
        words_df.groupBy("word").agg(count("*").alias("occurrences")), size
    )


def encode_words(
    df: DataFrame, vocabulary_df: DataFrame, keep_unknown: bool = False
) -> DataFrame:
    """Explode ``text`` to one row per in-vocabulary token, adding the vocabulary's columns.

    With ``keep_unknown``, out-of-vocabulary words are retained with nulls in those columns, and
    each text emits one sentinel row with a null ``word`` (see ``explode_words``).

    The caller knows the size of ``vocabulary_df`` and is responsible for the broadcast hint.
    """
    word, vocab_word = col("word"), col("entry")
    # Spark probes a hash table several times faster on a single numeric key than on a string key.
    # Strings are still compared, but with a range predicate to keep them out of the join key.
    join_cond = (xxhash64(word) == xxhash64(vocab_word)) & word.between(
        vocab_word, vocab_word
    )
    lookup_df = vocabulary_df.withColumnRenamed("word", "entry")
    return (
        explode_words(df, mark_lines=keep_unknown)
        .join(lookup_df, join_cond, "left" if keep_unknown else "inner")
        .drop("entry")
    )


def build_presence_features(
    df: DataFrame,
    vocabulary_df: DataFrame,
    key_cols: Sequence[str] = DOCUMENT,
    keep_empty: bool = False,
) -> DataFrame:
    """Group texts by ``key_cols`` and collect their sorted, distinct word indices in ``indices``.

    Out-of-vocabulary words are ignored, and documents with no known words are dropped unless
    ``keep_empty`` is set. Indices are deduplicated, so each array is bounded by the vocabulary
    size regardless of document length.
    """
    return (
        encode_words(
            df.select(*key_cols, "text"), vocabulary_df, keep_unknown=keep_empty
        )
        .groupBy(*key_cols)
        .agg(sort_array(collect_set("pos")).alias("indices"))
    )
