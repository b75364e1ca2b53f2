"""Filter and deduplicate text tables by key without a full shuffle.

A join or ``dropDuplicates`` shuffles every text even if only 2% of rows are affected. These
helpers first find the affected keys on a narrow projection, then build a bitmap filter from them.
The bitmap is bounded in size, so it is always safe to broadcast, and it lets most rows bypass the
shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from casesift.sources.storage import ensure_checkpoint_dir

# Up to about a million 64-bit buckets. With 25 million keys, 70% of non-matching rows still skip
# the join. Far beyond that the bitmap saturates and all rows fall back to the exact join.
BITMAP_BITS = 1 << 26


def split_by_key(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into definite non-matches for ``keys`` and candidates that need an exact join."""
    bit_index = pmod(xxhash64(*keys.columns), lit(BITMAP_BITS)).cast("int")
    bucket = shiftright(bit_index, 6)
    bit_offset = bit_index % 64
    mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    bitmap_df = broadcast(
        keys.groupBy(bucket.alias("cell")).agg(bit_or(mask).alias("bits"))
    )
    is_set = (bucket == col("cell")) & (bit_get("bits", bit_offset) == 1)
    return rows.join(bitmap_df, is_set, "left_anti"), rows.join(
        bitmap_df, is_set, "left_semi"
    )


def deduplicate_messages(df: DataFrame) -> DataFrame:
    """Deduplicate a feed by ``message_id``, shuffling full rows only for possible duplicates."""
    ensure_checkpoint_dir(df.sparkSession)
    duplicate_ids_df = (
        df.groupBy("message_id").count().where(col("count") > 1).select("message_id")
    )
    unique_df, candidates_df = split_by_key(df, duplicate_ids_df.checkpoint())
    return unique_df.unionByName(candidates_df.dropDuplicates(["message_id"]))


def filter_unseen_deliveries(df: DataFrame, seen_paths: Sequence[str]) -> DataFrame:
    """Return feed rows whose ``message_id`` is not in any table at ``seen_paths``.

    Uses IDs instead of timestamps because files can arrive out of order and timestamps can tie.
    """
    if not seen_paths:
        return df
    ensure_checkpoint_dir(df.sparkSession)
    seen_df = df.sparkSession.read.schema("message_id bigint").parquet(*seen_paths)
    arrivals_df = df.groupBy("message_id").agg(
        F.min("received_at").alias("received_at")
    )
    unseen_df = arrivals_df.join(seen_df, "message_id", "left_anti").checkpoint()

    # The timestamp filter is only an optimization: predicate pushdown skips the text in old files.
    (min_micros,) = unseen_df.agg(unix_micros(F.min("received_at"))).first()
    recent_df = df.where(
        col("received_at") >= timestamp_micros(lit(min_micros).cast("long"))
    )
    _, candidates_df = split_by_key(recent_df, unseen_df.select("message_id"))
    return candidates_df.join(unseen_df, "message_id", "left_semi")


def filter_seen_deliveries(df: DataFrame, seen_paths: Sequence[str]) -> DataFrame:
    """Return feed rows whose ``message_id`` is in any table at ``seen_paths``.

    Most rows are expected to match, so only the texts of potentially unseen rows are shuffled.
    """
    ensure_checkpoint_dir(df.sparkSession)
    seen_df = df.sparkSession.read.schema("message_id bigint").parquet(*seen_paths)
    unseen_df = (
        df.select("message_id")
        .distinct()
        .join(seen_df, "message_id", "left_anti")
        .checkpoint()
    )
    confirmed_seen_df, candidates_df = split_by_key(df, unseen_df)
    return confirmed_seen_df.unionByName(
        candidates_df.join(unseen_df, "message_id", "left_anti")
    )
