"""Test token counts and byte-level BPE encoding against Hugging Face tokenizers and tiktoken."""

import hashlib
import json
import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casesift.llm import tokens
from tests.brute_force import read_rows

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
RANKS_PATH = f"{TOKENIZER_DIR}/byte_bpe_50k.tiktoken"

# Synthetic data: unusual whitespace, mixed scripts, special tokens and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "It's  they'LL\t\r\n\n  we've 1234567 ... ?! \x00\x1c\x1f\x85\xa0  end  ",
    "ΟΔΟΣ İstanbul STRAẞE é K ́ 中文 한국어 👩‍👩‍👧 ½ ٣",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "repeated row",
    "repeated row",
    " " + "a" * 20_001 + "=" * 9_999 + " " * 3_001 + "x",
    "".join(random.Random(1).choices("etaoinshré", k=30_000)),
    "many short words " * 60_000,
    " ".join(
        f"a{chr(code)}1" for code in range(1, 0x2FFFF, 7) if not 0xD800 <= code < 0xE000
    ),
]


def load_tiktoken_encoding(path):
    ranks = tokens.read_ranks(path)
    return tiktoken.Encoding(
        "test", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(text, "stale", "stale", "stale", None) for text in EDGE_CASE_TEXTS]
    schema = (
        "text string, n_tokens string, token_ids string, decoded string, doc_id long"
    )
    return spark.createDataFrame(rows, schema).coalesce(2)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_counts_match_huggingface_on_edge_cases(odd_docs, name):
    reference = Tokenizer.from_file(f"{TOKENIZER_DIR}/{name}")
    counts_df = tokens.count_tokens(odd_docs, f"{TOKENIZER_DIR}/{name}")
    assert counts_df.columns == odd_docs.columns
    expected = [
        len(reference.encode(text or "", add_special_tokens=False))
        for text in EDGE_CASE_TEXTS
    ]
    assert [row.n_tokens for row in counts_df.collect()] == expected


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(odd_docs, name):
    path = f"{TOKENIZER_DIR}/{name}"
    reference = load_tiktoken_encoding(path)
    rows = tokens.decode_ids(tokens.encode_texts(odd_docs, path), path).collect()
    assert [row.text for row in rows] == EDGE_CASE_TEXTS
    assert all(
        row.token_ids == reference.encode_ordinary(row.text or "") for row in rows
    )
    assert all(row.decoded == (row.text or "").encode() for row in rows)


def test_jobs_match_reference_tokenizers_on_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    tokenizer = Tokenizer.from_file(f"{TOKENIZER_DIR}/word_bpe_49k.json")
    encoder = load_tiktoken_encoding(RANKS_PATH)
    counts, round_trips = [], []
    for doc_id, text in texts.items():
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        counts.append((doc_id, len(text.encode()), n_tokens, n_tokens > 2048))
        ids = encoder.encode_ordinary(text)
        digests = [
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        ]
        round_trips.append((doc_id, len(ids), *digests))
    assert sorted(tokens.document_token_counts(spark, sample_dir).collect()) == sorted(
        counts
    )
    assert sorted(tokens.document_round_trips(spark, sample_dir).collect()) == sorted(
        round_trips
    )


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [
        None,
        [],
        [64, None],
        [-7],
        [50256],
        [64] * 2000 + [10**9],
        [64, 65],
        [127],
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    decoded = [row.decoded for row in tokens.decode_ids(df, RANKS_PATH).collect()]
    assert decoded == [None, b"", None, None, None, None, b"ab", b"\xc3"]


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no bytes"])
def test_empty_input(spark, texts):
    docs = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    counts_df = tokens.count_tokens(docs, f"{TOKENIZER_DIR}/word_bpe_49k.json")
    rows = tokens.decode_ids(
        tokens.encode_texts(counts_df, RANKS_PATH), RANKS_PATH
    ).collect()
    assert rows == [(text, 0, [], b"") for text in texts]


def test_rejects_unsupported_tokenizer_options(spark, tmp_path):
    config = json.loads(
        Tokenizer.from_file(f"{TOKENIZER_DIR}/word_bpe_49k.json").to_str()
    )
    config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte_fallback"):
        tokens.count_tokens(
            spark.createDataFrame([], "text string"), str(tmp_path / "other.json")
        )


def naive_bpe_encode(word, ranks):
    parts = [word] if word in ranks else [bytes([byte]) for byte in word]
    while merges := [
        (ranks[a + b], i) for i, (a, b) in enumerate(pairwise(parts)) if a + b in ranks
    ]:
        pos = min(merges)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


repetitive_texts = st.builds(
    lambda prefix, unit, n: prefix + unit * n, *[st.text("ab")] * 2, st.integers(0, 40)
)
vocabularies = st.lists(
    st.text("ab", min_size=2, max_size=6).map(str.encode), unique=True
)


@given(vocabularies, st.lists(repetitive_texts, max_size=4))
@settings(max_examples=300, deadline=None)
def test_tree_encoder_matches_naive_bpe_for_any_ranks(vocabulary, words):
    single_bytes = [bytes([byte]) for byte in range(256)]
    ranks = {token: rank for rank, token in enumerate(single_bytes + vocabulary)}
    encoded = tokens.TreeEncoder(ranks).encode(pa.array(words, pa.string()))
    assert encoded.to_pylist() == [
        naive_bpe_encode(word.encode(), ranks) for word in words
    ]


def test_pretokenization_matches_tiktoken_across_code_points():
    codes = [code for code in range(0x110000) if not 0xD800 <= code < 0xE000]
    # Only sample the rest: planes between these ranges are unassigned, later ones are private use.
    codes = [c for c in codes if c < 0x40000 or 0xE0000 <= c < 0xE1000 or c % 97 == 0]
    texts = [
        "".join(f"ab{chr(c)}'s 1{chr(c)} " for c in codes[offset::64])
        for offset in range(64)
    ]
    encoder = tokens.TreeEncoder(tokens.read_ranks(RANKS_PATH))
    reference = load_tiktoken_encoding(RANKS_PATH)
    pattern = tokens.pinned_split_pattern()
    for text in texts:
        actual = (
            tokens.encode_batch(pa.array([text]), encoder, pattern).flatten().to_numpy()
        )
        assert actual.tolist() == reference.encode_ordinary(text)
