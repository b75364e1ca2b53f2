"""Vectorized word and n-gram hashing for Arrow text batches, using flat NumPy arrays.

A Python call per word is too slow for tasks that scan a whole corpus. Each batch is instead
treated as a single byte array, then tokenized and hashed with vectorized NumPy operations.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Bytes of text a task processes at a time. Intermediate arrays use about 20x this much memory.
SLICE_BYTES = 2 << 20

WORD_CHARACTER = regex.compile(r"[\p{L}\p{M}\p{N}]")

# Lookup tables: UTF-8 character width by leading byte, and bitmasks for the low 0 to 8 bytes.
CHARACTER_BYTES = np.repeat([1, 2, 3, 4], [0xC0, 0x20, 0x10, 0x10])
CELL_MASKS = np.array([256**width - 1 for width in range(9)], np.uint64)

# An odd multiplier with well-mixed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)


class Hashes(NamedTuple):
    """Ragged array of 64-bit hashes: text i maps to ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The source row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def where(self, mask: np.ndarray) -> "Hashes":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Hashes(self.values[indices], np.searchsorted(indices, self.offsets))


def release_memory() -> None:
    """Return unused Arrow and NumPy memory to the OS so reused workers do not retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(
    batches: Iterable[Batch], n_bytes: int = SLICE_BYTES
) -> Iterator[Batch]:
    """Split string arrays, or record batches with a ``text`` column, into size-bounded slices.

    Texts are never split, so a slice can exceed ``n_bytes`` by at most the length of one text.
    """
    release_memory()
    for batch in batches:
        texts = batch["text"] if isinstance(batch, pa.RecordBatch) else batch
        end_offsets = np.cumsum(
            pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(end_offsets // n_bytes, prepend=-1))
        for start, stop in pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)
            # Arrow's pool retains freed memory; release it so NumPy can use it for the next slice.
            pa.default_memory_pool().release_unused()
    release_memory()


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and row offsets, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from bytes and offsets. Inverse of ``texts_to_bytes``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    lengths = stops - starts
    return np.repeat(stops - np.cumsum(lengths), lengths) + np.arange(lengths.sum())


def read_cells(data: np.ndarray, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Read chunks of 1 to 8 bytes as little-endian integers."""
    padded = np.append(data, np.zeros(8, np.uint8))
    sliding_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return sliding_windows[starts] & CELL_MASKS[widths]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and collapse each run of non-alphanumeric characters to one space."""
    data, offsets = texts_to_bytes(pc.utf8_lower(texts))
    in_word = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    in_word |= (data >= ord("0")) & (data <= ord("9"))

    starts = np.flatnonzero(data >= 0xC0)
    widths = CHARACTER_BYTES[data[starts]]
    chars = read_cells(data, starts, widths)
    separators = [
        c for c in np.unique(chars) if not WORD_CHARACTER.match(c.tobytes().decode())
    ]
    is_separator = np.isin(chars, separators)
    for byte_idx in range(4):
        in_word[starts[is_separator & (widths > byte_idx)] + byte_idx] = False

    keep = in_word | np.roll(in_word, 1)
    text_starts = offsets[offsets < len(data)]
    keep[text_starts] = in_word[text_starts]
    cleaned = np.maximum(data * in_word, ord(" "))
    return bytes_to_texts(
        cleaned[keep], offsets - np.searchsorted(np.flatnonzero(~keep), offsets)
    )


def hash_words(texts: pa.Array, max_characters: int | None = None) -> Hashes:
    """Tokenize on ASCII whitespace and hash each word in order. Null texts yield no hashes.

    If ``max_characters`` is set, only that prefix of each word is hashed, as crude stemming.
    """
    texts = texts.cast(pa.string())
    data, offsets = texts_to_bytes(pc.binary_join_element_wise(texts, "", " "))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    if max_characters:
        word_ends, stops = stops, starts
        for _ in range(max_characters):
            stops = np.minimum(stops + CHARACTER_BYTES[data[stops]], word_ends)

    # Read each word in 8-byte cells, mixing each cell with its distance from the end of the word.
    n_cells = (stops - starts + 7) >> 3
    first_cells = np.cumsum(n_cells) - n_cells
    cell_starts = np.repeat(starts - 8 * first_cells, n_cells) + np.arange(
        0, 8 * n_cells.sum(), 8
    )
    bytes_left = np.repeat(stops, n_cells) - cell_starts
    cells = mix64(
        read_cells(data, cell_starts, np.minimum(bytes_left, 8))
        + bytes_left.view(np.uint64) * GOLDEN_GAMMA
    )
    hashes = np.diff(
        np.cumsum(cells.view(np.int64))[first_cells + n_cells - 1], prepend=0
    )
    return Hashes(hashes, np.searchsorted(starts, offsets))


def hash_ngrams(words: Hashes, n: int, keep_short: bool = False) -> Hashes:
    """Hash the word n-grams of each text, in order.

    A text with 1 to ``n - 1`` words yields no hashes unless ``keep_short`` is set, in which case
    it yields a single hash of all its words.
    """
    words_left = np.repeat(words.offsets[1:], words.lengths) - np.arange(
        len(words.values)
    )
    values = words.values.view(np.uint64)
    ngrams = values.copy()
    for shift in range(1, n):
        ngrams ^= ngrams >> np.uint64(32)
        ngrams *= GOLDEN_GAMMA
        ngrams[:-shift] += values[shift:] * (words_left[:-shift] > shift)
    keep = words_left >= n
    if keep_short:
        keep[words.offsets[:-1][words.lengths > 0]] = True
    return Hashes(mix64(ngrams).view(np.int64), words.offsets).where(keep)


def count_distinct(hashes: Hashes) -> tuple[Hashes, np.ndarray]:
    """Return each text's distinct hashes in ascending order, with their occurrence counts."""
    values = hashes.values.copy()
    for start, stop in pairwise(hashes.offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[hashes.offsets[:-1][hashes.lengths > 0]] = True
    counts = np.diff(np.flatnonzero(is_first), append=len(values))
    return Hashes(values, hashes.offsets).where(is_first), counts


def lookup_indices(values: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``lookup_table``, or -1 if it is missing."""
    return (
        pc.index_in(values, value_set=pa.array(lookup_table)).fill_null(-1).to_numpy()
    )
