"""Test vectorized tokenization and hashing against a pure Python reference."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from casesift.llm import words

text = st.text("aAb1 \t\v\r\n\x00\x1c.éÉ́\xa0—語😀𝒜", max_size=40) | st.text(
    max_size=20
)
batches = st.lists(st.none() | text, min_size=1, max_size=8)


def hashes_to_lists(hashes):
    return pa.ListArray.from_arrays(hashes.offsets, hashes.values).to_pylist()


def assert_hashes_match_items_one_to_one(hashes, items):
    assert hashes.lengths.tolist() == list(map(len, items))
    pairs = set(zip(hashes.values.tolist(), sum(items, [])))
    assert len(pairs) == len(dict(pairs)) == len({item for _, item in pairs})


@given(batches)
@settings(deadline=None)
def test_normalize_text_keeps_letters_and_digits(texts):
    array = pa.array(["not in the slice", *texts], pa.string())[1:]
    lowercased = pc.utf8_lower(array).fill_null("").to_pylist()
    expected = [
        regex.sub(r"[^\p{L}\p{M}\p{N}]+", " ", text).lstrip(" ") for text in lowercased
    ]
    assert words.normalize_text(array).to_pylist() == expected


@given(batches, st.integers(1, 4))
@settings(deadline=None)
def test_hashes_words_stems_and_ngrams(texts, n):
    array = pa.array(texts * 2, pa.string())
    tokens = [regex.findall(r"[^ \t-\r]+", text or "") for text in texts * 2]
    hashes = words.hash_words(array)
    assert_hashes_match_items_one_to_one(hashes, tokens)
    stems = [[word[:n] for word in row] for row in tokens]
    assert_hashes_match_items_one_to_one(words.hash_words(array, n), stems)

    ngrams = [
        [tuple(row[i : i + n]) for i in range(len(row) - n + 1)] for row in tokens
    ]
    assert_hashes_match_items_one_to_one(words.hash_ngrams(hashes, n), ngrams)
    ngrams_with_short = [
        row_ngrams or [tuple(row)] * bool(row)
        for row_ngrams, row in zip(ngrams, tokens)
    ]
    assert_hashes_match_items_one_to_one(
        words.hash_ngrams(hashes, n, keep_short=True), ngrams_with_short
    )

    distinct, counts = words.count_distinct(hashes)
    expected = [sorted(Counter(row).items()) for row in hashes_to_lists(hashes)]
    assert list(zip(distinct.values, counts)) == sum(expected, [])
    assert distinct.lengths.tolist() == list(map(len, expected))


def test_slices_are_bounded_and_never_split_a_text():
    texts = ["abcd", None, "abcd", "x" * 50, "", *["abcd"] * 9]
    batches = [pa.array(texts), pa.array([], pa.string())]
    slices = [chunk.to_pylist() for chunk in words.iter_slices(batches, 10)]
    assert sum(slices, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) < 10 for chunk in slices)
