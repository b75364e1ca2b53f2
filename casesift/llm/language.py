"""Compression-based language identification.

Each language is represented by plain sample text, which zstandard uses as a raw-content dictionary.
A text is compressed once with each dictionary. The language with the smallest output is predicted,
unless its margin over the second best is too small.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    arrow_udf,
    col,
    collect_list,
    crc32,
    create_map,
    desc,
    explode_outer,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from casesift.llm.words import iter_slices, normalize_text

# Documents are assigned to folds by the CRC-32 of their id; one fold is held out from training.
N_FOLDS, HELD_OUT_FOLD = 4, 2
UNDETERMINED = "und"
LETTER = r"\p{L}"

# These limit the data collected and broadcast to 512 dictionaries of at most 128 kB each.
MAX_LANGUAGES = 512
DICTIONARY_BYTES = 128 << 10

# Texts are split into snippets at line breaks and every SNIPPET_CHARACTERS characters. Each
# dictionary is built from at most MAX_SNIPPETS snippets.
SNIPPET_CHARACTERS, MAX_SNIPPETS = 500, 2_000

# Compress in independent blocks; otherwise a long text would act as its own dictionary.
BLOCK_BYTES = 1_024

# zstandard stores very short inputs uncompressed with any dictionary. Padding forces compression.
PADDING = bytes(32)

# Minimum relative reduction in compressed size of the best language over the second best.
MIN_MARGIN = 0.02


def fit_dictionaries(
    examples: DataFrame, max_snippets: int = MAX_SNIPPETS
) -> dict[str, bytes]:
    """Build one dictionary per ``lang`` from a sample of at most ``max_snippets`` snippets.

    Each text is split into snippets without truncation. Snippets are deduplicated and sampled in
    hash order until the dictionary is full, so a header shared by all texts is included at most
    once. Rows with a null language or no letters are skipped. Languages are ordered by descending
    snippet count.
    """
    text_snippets = regexp_extract_all(
        "text", lit(rf"[^\n]{{1,{SNIPPET_CHARACTERS}}}"), 0
    )
    snippets = (
        examples.where(col("lang").isNotNull())
        .select("lang", explode_outer(text_snippets).alias("snippet"))
        .where(col("snippet").rlike(LETTER))
    )
    counts = (
        snippets.groupBy("lang")
        .agg(approx_count_distinct("snippet").alias("n_snippets"))
        .orderBy(desc("n_snippets"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"the examples name more than {MAX_LANGUAGES} languages")
    if not counts:
        return {}

    # Downsample by hash first, so even a dominant language keeps only a few times the sample size.
    n_snippets = create_map([lit(value) for row in counts for value in row])[
        col("lang")
    ]
    sample_key = pmod(xxhash64("snippet"), lit(2**40)) / 2**40
    sample_window = Window.partitionBy("lang").orderBy(sample_key, "snippet")
    cumulative_bytes = F.sum(octet_length("snippet") + 1).over(sample_window)
    sorted_snippets = sort_array(collect_list(struct("place", "snippet")))
    samples = (
        snippets.where(sample_key * n_snippets < 3 * max_snippets + 30)
        .distinct()
        .withColumns(
            {"place": row_number().over(sample_window), "n_bytes": cumulative_bytes}
        )
        .where((col("place") <= max_snippets) & (col("n_bytes") <= DICTIONARY_BYTES))
        .groupBy("lang")
        .agg(array_join(sorted_snippets["snippet"], " ").alias("content"))
        .toArrow()
    )
    normalized = normalize_text(samples["content"].combine_chunks()).cast(pa.binary())
    dictionaries = dict(zip(samples["lang"].to_pylist(), normalized.to_pylist()))
    return {lang: dictionaries[lang] for lang, _ in counts if lang in dictionaries}


def make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with a short minimum match length and minimal frame headers."""
    params = zstandard.ZstdCompressionParameters.from_level(
        6, dict_size=DICTIONARY_BYTES, min_match=4, write_content_size=False
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``best_lang``, its ``margin`` from 0 to 1, and the accepted ``language``.

    The margin is the fraction of bytes the best dictionary saves over the second best, or 1 if
    there is only one. Below ``min_margin``, the prediction is rejected and ``language`` is ``und``.
    Ties resolve to the earlier dictionary, with margin 0. Case and punctuation are ignored, and
    long texts are not truncated. Both language columns are ``und``, with margin 0, if the text is
    null or has no letters, or if there are no dictionaries.
    """
    if sum(map(len, dictionaries.values())) > MAX_LANGUAGES * DICTIONARY_BYTES:
        raise ValueError("the dictionaries are too large to broadcast")
    languages = list(dictionaries)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        list(dictionaries.values())
    )

    @arrow_udf("lang string, margin double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            make_compressor(dictionary).compress for dictionary in broadcast_dicts.value
        ]

        def classify_text(text: bytes | None) -> tuple[str, float]:
            if text is None or not compressors:
                return UNDETERMINED, 0.0
            starts = range(0, max(len(text), 1), BLOCK_BYTES)
            blocks = [
                b" " + text[start : start + BLOCK_BYTES] + PADDING for start in starts
            ]
            sizes = [sum(map(len, map(compress, blocks))) for compress in compressors]
            best_size, second_best_size, *_ = sorted([*sizes, np.inf])
            return languages[sizes.index(best_size)], 1 - best_size / second_best_size

        result_type = pa.struct([("lang", pa.string()), ("margin", pa.float64())])
        for texts in iter_slices(batches):
            normalized = pc.if_else(
                pc.match_substring_regex(texts, LETTER), normalize_text(texts), None
            )
            yield pa.array(
                map(classify_text, normalized.cast(pa.binary()).to_pylist()),
                result_type,
            )

    pred = predict_language("text")
    accepted_lang = when(pred["margin"] >= min_margin, pred["lang"]).otherwise(
        UNDETERMINED
    )
    return docs.withColumns(
        {"best_lang": pred["lang"], "margin": pred["margin"], "language": accepted_lang}
    )


def document_languages(
    spark: SparkSession,
    data_dir: str,
    min_margin: float = MIN_MARGIN,
    max_snippets: int = MAX_SNIPPETS,
) -> DataFrame:
    """Train on three quarters of the documents and predict the language of every document.

    ``lang_pred`` is the top prediction, and ``rejected`` flags a margin too small to be reliable.
    ``score`` increases with the margin from 0 towards 1, and is 0.5 at the default threshold.
    ``max_snippets`` limits the sample used to build each language's dictionary.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    dictionaries = fit_dictionaries(docs.where(~is_held_out), max_snippets)
    return identify_language(
        docs.select("doc_id", "text"), dictionaries, min_margin
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        (col("margin") / (col("margin") + MIN_MARGIN)).alias("score"),
        (col("language") == UNDETERMINED).alias("rejected"),
    )
