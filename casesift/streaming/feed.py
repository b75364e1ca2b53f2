"""The feed that all streaming jobs read, and the removal of its redeliveries.

The feed is a growing set of Parquet files with one row per delivery. Rows that share a
``message_id`` are copies of one message.

Every streaming job keeps its progress in ``<output_dir>/checkpoint`` and writes each micro-batch
as the table version with that batch's number. A batch that is replayed after a stop writes the
same version again from the same inputs, so nothing is lost or counted twice.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from casesift.operators.kernels import split_words

FEED_SCHEMA = (
    "message_id bigint, source_name string, published_at timestamp, received_at timestamp, "
    "line_text string"
)

# A pattern, because it must match the table whether that is one file or a folder of files.
FEED_FILES = "feed_lines.{parquet}"

FEED_OPTIONS = {
    # By default a file is ignored if it is a week older than the newest one.
    "maxFileAge": "36500d",
    # A backlog is worked off in steps, so that a stop loses little work.
    "maxBytesPerTrigger": 256 * 2**30,
}

# The default trigger. Pass {"processingTime": "1 minute"} to keep a job running instead.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

# What a message's text can be reduced to: the ascending positions of its model words, their summed
# weights (null without any), its tokens, and those of its tokens that the model knows.
ENCODED_COLUMN_TYPES = {
    "indices": "array<int>",
    "margin": "double",
    "n_tokens": "bigint",
    "n_known": "bigint",
}


def deduplicate_stream(deliveries: DataFrame) -> DataFrame:
    """Keep each message of a stream once, however late or however often it is delivered again.

    Nothing limits how late a copy may come, so there is no watermark and every id stays in the
    state. That is one number per message, and on a large feed it belongs in the RocksDB state
    store, which the command line selects.
    """

    # A streaming dropDuplicates has no map-side step, and would send all copies from a sender that
    # is stuck in a retry loop to one task. Thinning each Arrow batch first prevents that.
    def drop_nearby_copies(batches):
        for batch in batches:
            _, first_rows = np.unique(batch["message_id"].to_numpy(), return_index=True)
            yield batch.take(first_rows)

    thinned = deliveries.mapInArrow(drop_nearby_copies, deliveries.schema)
    return thinned.dropDuplicates(["message_id"])


def encode_and_deduplicate_stream(
    deliveries: DataFrame, model: DataFrame, figures: Sequence[str]
) -> DataFrame:
    """Like ``first_deliveries``, but with ``text`` replaced by some ``FIGURES`` before the shuffle.

    A stream cannot group words back into messages ahead of its ``dropDuplicates``, so this is done
    within each Arrow batch. The model comes from ``load_model``, which has checked its size.
    """
    entries = model.toArrow().sort_by("pos")
    model_words = entries["word"].combine_chunks()
    n_words = max(len(entries), 1)
    positions = entries["pos"].to_numpy()
    weights = entries["weight"].to_numpy()

    def encode(batches):
        for batch in batches:
            _, first_rows = np.unique(batch["message_id"].to_numpy(), return_index=True)
            batch = batch.take(first_rows)
            words, rows = split_words(batch["text"])
            places = pc.index_in(words, value_set=model_words).fill_null(-1).to_numpy()
            known = np.sort((rows * n_words + places)[places >= 0])
            holders, places = np.divmod(known[np.diff(known, prepend=-1) > 0], n_words)
            offsets = np.searchsorted(holders, np.arange(len(batch) + 1))
            margins = np.bincount(holders, weights[places], len(batch))
            found = {
                "indices": pa.ListArray.from_arrays(offsets, positions[places]),
                "margin": pa.array(margins, pa.float64(), mask=np.diff(offsets) == 0),
                "n_tokens": np.bincount(rows, minlength=len(batch)),
                "n_known": np.bincount(known // n_words, minlength=len(batch)),
            }
            others = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch(others | {name: found[name] for name in figures})

    columns = deliveries.drop("text").dtypes + [
        (name, ENCODED_COLUMN_TYPES[name]) for name in figures
    ]
    schema = ", ".join(f"{name} {kind}" for name, kind in columns)
    return deliveries.mapInArrow(encode, schema).dropDuplicates(["message_id"])
