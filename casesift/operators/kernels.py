"""Executor-side Arrow and NumPy kernels shared across jobs."""

import math
import string
import sys
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Translation table that lowercases ASCII letters and maps all other bytes to spaces.
LETTERS_ONLY = bytes(
    b if chr(b) in string.ascii_letters else ord(" ") for b in range(256)
).lower()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts like ``explode_words``, returning the words and their source row indices."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    buffers = [None, offsets, pa.py_buffer(data.to_pybytes().translate(LETTERS_ONLY))]
    cleaned = pa.Array.from_buffers(
        texts.type, len(texts), buffers, offset=texts.offset
    )
    tokens = pc.ascii_split_whitespace(cleaned)
    words = tokens.flatten()
    row_indices = tokens.value_parent_indices()
    is_word = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(is_word), row_indices.filter(is_word).to_numpy()


class SparseBatch:
    """Sparse matrix of examples with ``label``, non-empty ``indices`` and optional ``values``."""

    def __init__(self, batch: pa.RecordBatch, n_words: int):
        self.n_words = n_words
        self.labels = batch["label"].to_numpy()
        self.lengths = batch["indices"].value_lengths().to_numpy()
        self.indices = batch["indices"].flatten().to_numpy().astype(np.intp)
        has_values = "values" in batch.column_names
        self.values = batch["values"].flatten().to_numpy() if has_values else None

    def losses_and_probabilities(
        self, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-example log loss and probability without overflow for any finite margin."""
        terms = weights[self.indices]
        if self.values is not None:
            terms *= self.values
        margins = np.add.reduceat(terms, np.cumsum(self.lengths) - self.lengths)
        return np.logaddexp(0, margins) - self.labels * margins, np.exp(
            -np.logaddexp(0, -margins)
        )

    def word_sums(self, row_weights: np.ndarray, power: int = 1) -> np.ndarray:
        """Sum ``row_weight * feature_value ** power`` over all examples for each word."""
        terms = np.repeat(row_weights, self.lengths)
        if self.values is not None:
            terms *= self.values**power
        return np.bincount(self.indices, terms, self.n_words)


# Schema for messages between wide-model partitions: receiver key, sender, vector and partial sums.
MESSAGE_SCHEMA = "key int, sender int, vector binary, sums array<double>"

# Sentinel sender ID for the message that carries a partition's own state.
STATE_SENDER = -1


def get_routing(partition: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Return a partition's destination ``peers``, in ascending order, and their slice ``sizes``."""
    return partition["peers"].values.to_numpy(), partition["sizes"].values.to_numpy()


def build_messages(
    sender: int, peers: Sequence, sizes: Sequence, vector: np.ndarray, sums: list
) -> pa.Table:
    """Split a vector into one message per peer. Only the first message includes ``sums``."""
    chunks = np.split(vector, np.cumsum(sizes)[:-1])
    return pa.table(
        {
            "key": pa.array(peers, pa.int32()),
            "sender": np.full(len(peers), sender, np.int32),
            "vector": pa.array([chunk.tobytes() for chunk in chunks], pa.binary()),
            "sums": pa.array([sums] + [[]] * (len(peers) - 1), pa.list_(pa.float64())),
        }
    )


def build_residual_messages(
    shard: pa.StructScalar, coefficients: np.ndarray, margins: np.ndarray, sums: list
) -> pa.Table:
    """Build a document shard's messages: state and sums to itself, and residuals to each tile."""
    key = shard["key"].as_py()
    indices = unpack_int32(shard["places"])
    state = build_messages(
        STATE_SENDER, [key], [2 * len(margins)], np.append(coefficients, margins), sums
    )
    residuals = np.exp(-np.logaddexp(0, -margins)) - unpack_int32(shard["labels"])
    return pa.concat_tables(
        [state, build_messages(key, *get_routing(shard), residuals[indices], [])]
    )


def concat_messages(messages: pa.Table) -> tuple[np.ndarray, float]:
    """Return the message vectors concatenated in sender order, and the total of their sums."""
    messages = messages.sort_by("sender")
    vector = np.frombuffer(b"".join(messages["vector"].to_pylist()))
    return vector, math.fsum(pc.list_flatten(messages["sums"]).to_pylist())


def unpack_int32(packed: pa.BinaryScalar) -> np.ndarray:
    """Decode a binary value as int32s. Binary transfers to tasks much faster than arrays do."""
    return np.frombuffer(packed.as_buffer(), np.int32)


def pack_strings(strings: pa.Array) -> bytes:
    """Serialize and compress strings. Stores lengths, which compress much better than offsets."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), "")
    lengths = pc.binary_length(strings).to_numpy().tobytes()
    sink = pa.BufferOutputStream()
    table = pa.table({"joined": joined, "lengths": [lengths]})
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_strings(packed: pa.BinaryScalar) -> pa.Array:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(packed.as_buffer(), options=options).read_next_batch()
    offsets = np.append(0, np.cumsum(unpack_int32(batch["lengths"][0]))).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), batch["joined"][0].as_buffer()]
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, buffers)


def distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (row, column) pairs and return them in ascending order."""
    pairs = np.sort(rows.astype(np.int64) << 32 | columns)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def add_split_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's index and byte offset within its input split, which a task reads in order."""
    current_split, n_lines, n_bytes = None, 0, 0
    for batch in batches:
        splits = batch["split"].to_numpy()
        for start, stop in pairwise(
            [0, *np.flatnonzero(np.diff(splits)) + 1, len(batch)]
        ):
            if splits[start] != current_split:
                current_split = splits[start]
                n_lines = 0
                n_bytes = 0
            chunk = batch.slice(start, stop - start)
            sizes = pc.binary_length(chunk["value"]).to_numpy().astype(np.int64) + 1
            chunk = chunk.append_column(
                "place", pa.array(n_lines + np.arange(len(chunk)))
            )
            yield chunk.append_column(
                "offset", pa.array(n_bytes + np.cumsum(sizes) - sizes)
            )
            n_lines = n_lines + len(chunk)
            n_bytes = n_bytes + sizes.sum()
