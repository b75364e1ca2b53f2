"""Byte-pair encoding (BPE) with a pretrained vocabulary: token counting, encoding and decoding.

All three operators are narrow transformations and need no shuffle. The vocabulary file is read
on the driver and broadcast; its size is fixed and validated.
"""

import base64
import json
import os
import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    sha2,
    size,
)
from tokenizers import Tokenizer

from casesift.llm.words import (
    bytes_to_texts,
    iter_slices,
    concat_ranges,
    texts_to_bytes,
)

# Pre-tokenization pattern for byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
BEGINS_SPACE = np.isin(np.arange(256), [*b"\t\n\v\f\r ", 0xC2, 0xE1, 0xE2, 0xE3])

CONTEXT_TOKENS = 2048
MAX_VOCABULARY = 1_000_000
NO_MERGE = MAX_VOCABULARY

# Maximum entries in a worker's token count cache, to bound its memory usage.
CACHED_WORDS = 600_000

# Bytes of text encoded per batch. Encoding uses roughly 30x this much memory.
ENCODED_BYTES = 1 << 20

# Leaf sizes of the encoding and decoding trees.
LEAF_BYTES = 8
LEAF_TOKENS = 512

# Unsupported tokenizer options that would affect the token count.
MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
ADDED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def merge_pairs(symbols: list, pair_ranks: dict[tuple, int]) -> int:
    """Apply BPE merges, lowest rank first and leftmost on ties, and return the number of merges.

    Uses a doubly linked list of symbols and a heap of candidate pairs, so a word of n symbols
    takes O(n log n). A merge extends the left symbol in place and sets the right one to None.
    Stale heap entries are skipped when popped.
    """
    end, get_rank = len(symbols), pair_ranks.get
    ranks = map(get_rank, pairwise(symbols))
    heap = [(rank, left) for left, rank in enumerate(ranks) if rank is not None]
    heapify(heap)
    prev_links = list(range(-1, end))
    next_links = list(range(1, end + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_links[left]
        if right == end or get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        n_merges += 1
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        if (
            prev_idx >= 0
            and (rank := get_rank((symbols[prev_idx], merged))) is not None
        ):
            heappush(heap, (rank, prev_idx))
        if (
            next_idx < end
            and (rank := get_rank((merged, symbols[next_idx]))) is not None
        ):
            heappush(heap, (rank, left))
    return n_merges


def count_tokens(
    docs: DataFrame, tokenizer_path: str, column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, each text's token count under a BPE tokenizer in ``tokenizers`` format.

    Texts are split into words by the tokenizer's own normalizer and pre-tokenizer. A word's count
    is its initial symbols minus its merges, so token ids are never looked up or stored. A special
    token in the text counts as one, and none are added. Null and empty texts count as 0, and texts
    are never truncated.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    added = config["added_tokens"]
    unsupported = [name for name in MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name for name in ADDED_TOKEN_OPTIONS if any(token[name] for token in added)
    ]
    if "merges" not in model or unsupported:
        raise ValueError(
            f"{tokenizer_path} is not a plain BPE tokenizer: {unsupported}"
        )
    if len(model["merges"]) > MAX_VOCABULARY:
        raise ValueError(f"{tokenizer_path} has more than {MAX_VOCABULARY} merges")

    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    sc = docs.sparkSession.sparkContext
    ranks_bc = sc.broadcast({pair: rank for rank, pair in enumerate(merges)})
    # Workers reuse broadcast values across tasks, so a cache stored in this dict persists too.
    worker_state = sc.broadcast({})
    word_suffix = model.get("end_of_word_suffix") or ""
    alphabet = {
        symbol
        for symbol in model["vocab"]
        if len(symbol.removesuffix(word_suffix)) == 1
    }
    special_tokens = sorted(
        (token["content"] for token in added), key=len, reverse=True
    )
    special_pattern = regex.compile(
        "|".join(map(regex.escape, special_tokens)) or "(?!)"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    # If whitespace is only a delimiter, the chunks it separates can be counted independently.
    drops_whitespace = not pre_tokenizer.pre_tokenize_str(" \t\n\v\f\r") and not any(
        regex.search(r"\s", token) for token in special_tokens
    )

    @arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pair_ranks = ranks_bc.value

        @lru_cache(CACHED_WORDS)
        def count_word(word: str) -> int:
            symbols = [
                sym for sym in (*word[:-1], word[-1] + word_suffix) if sym in alphabet
            ]
            return len(symbols) - merge_pairs(symbols, pair_ranks)

        def count_text(text: str) -> int:
            parts = special_pattern.split(text)
            total = len(parts) - 1
            for part in map(normalizer.normalize_str, parts) if normalizer else parts:
                for word, _ in pre_tokenizer.pre_tokenize_str(part):
                    total += count_word(word)
            return total

        count_chunk = worker_state.value.setdefault(
            "cache", lru_cache(CACHED_WORDS)(count_text)
        )
        for texts in iter_slices(batch.fill_null("") for batch in batches):
            if not drops_whitespace:
                yield pa.array(map(count_text, texts.to_pylist()), pa.int64())
                continue
            chunks = pc.ascii_split_whitespace(texts)
            encoded = chunks.flatten().dictionary_encode()
            unique_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
            counts = np.fromiter(map(count_chunk, unique_chunks), np.int64)
            prefix_sums = np.append(0, np.cumsum(counts[encoded.indices.to_numpy()]))
            yield pa.array(np.diff(prefix_sums[chunks.offsets.to_numpy()]))

    return docs.withColumn("n_tokens", count_tokens_udf(column))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``tiktoken`` rank file, with one base64 token and its rank (token id) per line."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: it lacks a single byte"
        )
    if not all(0 <= rank < MAX_VOCABULARY for rank in ranks.values()):
        raise ValueError(f"{path} has ranks outside 0 to {MAX_VOCABULARY - 1}")
    return ranks


def rank_pairs(ranks: dict[bytes, int]) -> dict[tuple[bytes, bytes], int]:
    """Map every mergeable pair of tokens to the rank of the merged token."""
    return {
        (token[:split], token[split:]): rank
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    }


class TreeEncoder:
    """Vectorized BPE encoder that processes each word as a binary tree over its bytes.

    Encodings form a monoid: two adjacent spans encode to the ``join`` of their encodings. Leaves
    are therefore encoded independently, then joined bottom-up into whole words.
    The state is one array, ``tokens``, with each token's id at its first byte and -1 elsewhere.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.spellings = pa.array(ranks.keys())
        self.ids = pa.array(ranks.values())
        pairs = [
            (ranks[a] << 32 | ranks[b], rank)
            for (a, b), rank in rank_pairs(ranks).items()
        ]
        self.pair_keys, self.merged_ids = np.array(
            [*sorted(pairs), (1 << 62, NO_MERGE)]
        ).T.copy()
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        # Built lazily: only very long words need the bytes-keyed pairs, which use 10x the memory.
        self.pair_ranks = None

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids. A word found in the vocabulary maps to that one token."""
        data, offsets = texts_to_bytes(words)
        lengths = np.diff(offsets)
        # The extra element is a sentinel marking the end of the last token.
        tokens = np.zeros(len(data) + 1, np.int64)
        pos_in_word = concat_ranges(np.zeros_like(lengths), lengths)
        leaves = np.flatnonzero(pos_in_word % LEAF_BYTES == 0)
        pos_in_word = pos_in_word[leaves]
        word_ends = offsets[np.searchsorted(offsets, leaves, "right")]
        self.encode_windows(
            data, tokens, leaves, np.minimum(leaves + LEAF_BYTES, word_ends)
        )

        span_size = LEAF_BYTES
        while span_size < lengths.max(initial=0):
            is_split = pos_in_word % (2 * span_size) == span_size
            splits = leaves[is_split]
            ends = np.minimum(splits + span_size, word_ends[is_split])
            self.join(data, tokens, splits - span_size, splits, ends)
            span_size *= 2

        word_ids = (
            self.ids.take(pc.index_in(words, self.spellings)).fill_null(-1).to_numpy()
        )
        tokens[:-1][np.repeat(word_ids >= 0, lengths)] = -1
        tokens[offsets[:-1][word_ids >= 0]] = word_ids[word_ids >= 0]
        starts = np.flatnonzero(tokens[:-1] >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets), np.int32(tokens[starts])
        )

    def join(self, data, tokens, starts, splits, ends) -> None:
        """Join adjacent encoded spans by re-encoding an expanding window around each split point.

        A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is:
        the first merge across a boundary would also occur for that pair in isolation. So once
        re-encoding leaves a window's first and last tokens unchanged, every pair inside and
        outside the window is valid, and no token outside it can change.
        """
        radius = np.ones_like(splits)
        while len(splits):
            bounds = np.flatnonzero(tokens >= 0)
            first = bounds[
                np.searchsorted(bounds, np.maximum(splits - radius, starts), "right")
                - 1
            ]
            stop_idx = np.searchsorted(bounds, np.minimum(splits + radius, ends))
            last, stop = bounds[stop_idx - 1], bounds[stop_idx]
            first_token = tokens[first]
            last_token = tokens[last]
            self.encode_windows(data, tokens, first, stop)
            changed = (first > starts) & (tokens[first] != first_token)
            changed |= (stop < ends) & (tokens[last] != last_token)
            starts, splits, ends, radius = (
                a[changed] for a in (starts, splits, ends, stop - first)
            )

    def encode_windows(self, data, tokens, starts, stops) -> None:
        """Encode byte windows from scratch, merging each one's lowest-ranked pair per iteration."""
        indices = concat_ranges(starts, stops)
        lengths = stops - starts
        # The vectorized loop is quadratic, so huge windows (one repeated letter) use the heap.
        if np.square(lengths).sum() > 256 * lengths.sum():
            for start, stop in zip(starts, stops):
                symbols = [bytes([byte]) for byte in data[start:stop].tolist()]
                self.pair_ranks = self.pair_ranks or rank_pairs(self.ranks)
                merge_pairs(symbols, self.pair_ranks)
                tokens[start:stop] = [self.ranks.get(symbol, -1) for symbol in symbols]
            return

        tokens[indices] = self.byte_ids[data[indices]]
        # Merge rank of each symbol with its successor; -1 means it needs a lookup.
        ranks = np.full(len(indices), -1)
        while len(indices):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = NO_MERGE
            stale = np.flatnonzero(ranks < 0)
            keys = tokens[indices[stale]] << 32 | tokens[indices[stale + 1]]
            slots = np.searchsorted(self.pair_keys, keys)
            ranks[stale] = np.where(
                self.pair_keys[slots] == keys, self.merged_ids[slots], NO_MERGE
            )

            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), ends - lengths
            )
            can_merge = best_pairs >> 32 < NO_MERGE
            left = best_pairs[can_merge] & 0xFFFFFFFF
            tokens[indices[left]], tokens[indices[left + 1]] = ranks[left], -1
            ranks[left] = ranks[left - 1] = -1
            is_active = np.repeat(can_merge, lengths)
            is_active[left + 1] = False
            indices = indices[is_active]
            ranks = ranks[is_active]
            lengths = lengths[can_merge] - 1


def pinned_split_pattern() -> str:
    """Return ``SPLIT_PATTERN`` with its character classes expanded to the ranges tiktoken uses.

    Each regex engine ships its own Unicode version. A character that is a letter in one and
    unassigned in another would be split, and therefore encoded, differently.
    """
    all_chars = "".join(
        chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    def expand_class(name: str) -> str:
        probe = tiktoken.Encoding(
            name, pat_str=name, mergeable_ranks=byte_ranks, special_tokens={}
        )
        code_points = np.array(
            [*map(ord, bytes(probe.encode_ordinary(all_chars)).decode())]
        )
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)

    letter, digit, space = map(expand_class, (r"\p{L}", r"\p{N}", r"\s"))
    classes = {
        r"[^\s\p{L}\p{N}]": f"[^{space}{letter}{digit}]",
        r"\p{L}": f"[{letter}]",
        r"\p{N}": f"[{digit}]",
        r"\s": f"[{space}]",
        r"\S": f"[^{space}]",
    }
    return re.sub(
        "|".join(map(re.escape, classes)),
        lambda match: classes[match[0]],
        SPLIT_PATTERN,
    )


def split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the space before each word, where a ``SPLIT_PATTERN`` match always starts.

    Returns the chunks and each text's offset into them.
    """
    data, offsets = texts_to_bytes(texts)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[: max(len(data) - 1, 0)] = (data[:-1] == ord(" ")) & ~BEGINS_SPACE[
        data[1:]
    ]
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    return bytes_to_texts(data, splits), np.searchsorted(splits, offsets)


def encode_batch(texts: pa.Array, encoder: TreeEncoder, pattern: str) -> pa.ListArray:
    """Return the token ids of each text.

    No token spans two matches of ``SPLIT_PATTERN``, so the encoded matches can be concatenated.
    Chunks are deduplicated before matching, and matches are deduplicated before encoding.
    """
    chunks, offsets = split_before_words(texts)
    chunks = chunks.dictionary_encode()
    unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
    matches = pa.array(
        map(re.compile(pattern).findall, unique_chunks), pa.list_(pa.string())
    )
    words = matches.flatten().dictionary_encode()
    ids = encoder.encode(words.dictionary).take(words.indices)
    ids = pa.ListArray.from_arrays(ids.offsets.take(matches.offsets), ids.values)
    ids = ids.take(chunks.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)


def decode_batch(id_lists: pa.ListArray, ranks: dict[bytes, int]) -> pa.BinaryArray:
    """Recursively decode each list of ids to bytes, or to null if an id is not in ``ranks``."""
    # All unknown ids map to the slot after the highest id, which stays None.
    unknown_id = max(ranks.values()) + 1
    id_to_bytes = np.full(unknown_id + 1, None)
    id_to_bytes[list(ranks.values())] = np.array(list(ranks), object)

    def decode(ids: np.ndarray) -> bytes | None:
        if len(ids) <= LEAF_TOKENS:
            leaf = id_to_bytes[ids].tolist()
            return b"".join(leaf) if all(leaf) else None
        left = decode(ids[: len(ids) // 2])
        right = decode(ids[len(ids) // 2 :])
        return left + right if left and right else None

    all_ids = id_lists.flatten().fill_null(unknown_id).to_numpy().clip(-1, unknown_id)
    ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    texts = [decode(all_ids[start:end]) for start, end in pairwise([0, *ends])]
    return pa.array(
        texts, pa.binary(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
    )


def encode_texts(
    docs: DataFrame, ranks_path: str, column: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids``, the byte-level BPE encoding of each text, without special tokens.

    With ``round_trip``, the same task also decodes the ids into ``decoded``. Null and empty
    texts produce an empty list, and texts and words are never truncated.
    """
    encoder = TreeEncoder(read_ranks(ranks_path))
    pattern = pinned_split_pattern()

    @arrow_udf("token_ids array<int>, decoded binary")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches, ENCODED_BYTES):
            ids = encode_batch(texts, encoder, pattern)
            decoded = (
                decode_batch(ids, encoder.ranks)
                if round_trip
                else pa.nulls(len(ids), "binary")
            )
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    encoded = encode_udf(column)
    output_cols = ["token_ids", "decoded"] if round_trip else ["token_ids"]
    return docs.withColumns({name: encoded[name] for name in output_cols})


def decode_ids(
    docs: DataFrame, ranks_path: str, column: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the bytes decoded from each list of token ids.

    The result is binary because a partial encoding may not be valid UTF-8. It is empty for an
    empty list, and null if the list is null or contains a null or out-of-vocabulary id.
    """
    ranks_bc = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return decode_batch(id_lists, ranks_bc.value)

    return docs.withColumn("decoded", decode_udf(column))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str = "",
    limit: int = CONTEXT_TOKENS,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window.

    The tokenizer is ``word_bpe_49k.json`` in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return count_tokens(docs.select("doc_id", "text"), path).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def document_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Encode and decode each document, and return checksums of the ids and the decoded bytes.

    The rank file is ``byte_bpe_50k.tiktoken`` in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``.
    ``ids_sha256`` is computed over the space-separated decimal ids.
    """
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_string = concat_ws(" ", col("token_ids").cast("array<string>"))
    return encode_texts(docs, path, round_trip=True).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
