"""Detect license notices in documents at the paragraph level.

Notices are usually line-wrapped, so a paragraph continues until a line break coincides with a
sentence boundary. Paragraphs are split into *passages*: sentences, or overlapping windows of very
long sentences. Sparse logistic regressions over binary word n-gram features predict whether a
passage grants a license and whether it mentions each license family. A family's probability is the
product of the two, so a paragraph can match several licenses, while one that only denies or
discusses a license matches none. A grant that mentions no known family is labeled ``unknown``.

Probabilities are calibrated on held-out sentence templates. Each prediction is then compared with
its family's standard notices and names, and is ``confirmed`` only if the passage contains most of
the n-grams of one of them.

The model size is bounded. Scanning processes each full text without a shuffle.
"""

import math
import random
import string
from collections.abc import Iterator, Mapping, Sequence
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, inline_outer, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from casesift.llm.license_wordings import (
    COMMON_WORDS,
    GRANTS,
    HARD_NEGATIVES,
    MENTIONS,
    NAMES,
    TEMPLATES,
    UNLISTED_NAMES,
    VERSIONS,
)
from casesift.llm.words import (
    Hashes,
    count_distinct,
    bytes_to_texts,
    hash_ngrams,
    hash_words,
    iter_slices,
    lookup_indices,
    normalize_text,
    concat_ranges,
    texts_to_bytes,
)

# Labels for a notice with an unrecognized family and for a document with no notice.
UNKNOWN, NO_LICENSE = "unknown", "none"

MAX_NGRAM = 3
PASSAGE_WORDS = 64
CONTINUES_SENTENCE = np.isin(
    np.arange(256), [*(string.ascii_lowercase + string.digits).encode()]
)

# Maximum number of background passages to train on. With the passage length, bounds the model size.
MAX_BACKGROUND = 4_000
MAX_FEATURES = 1_000_000

# Oversample each standard notice until its copies total this many characters. Short notices have
# few n-grams, so they need more examples in varied contexts.
TEMPLATE_CHARACTERS = 10_000

EPOCHS = 10
BATCH_SIZE = 64
RATE = 2.5
PENALTY = 1e-5

# Initial value of AdaGrad's squared-gradient accumulator. Prevents overfitting to rare words.
FIRST_SQUARES = 1e-2

# Hold out every Nth sentence template for calibration.
CALIBRATION_EVERY = 5

# Smaller weights are rounded up to this value when computing an upper bound on a margin.
SMALL_WEIGHT = 0.01

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

NOTICE = pa.struct(
    {
        "line": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)


class LicenseModel(NamedTuple):
    """Classifier with one row of weights per n-gram, followed by a row of biases.

    Column 0 predicts a license grant, and the other columns predict the families. ``templates``
    holds the n-grams of each family's standard notices and names as row indices into ``weights``.
    """

    families: list[str]
    ngrams: np.ndarray
    weights: np.ndarray
    templates: list[list[np.ndarray]]


class Passages(NamedTuple):
    """Word hashes for a batch of texts, with passages stored as word index ranges.

    ``lines`` and ``paragraphs`` hold the word offsets of line and paragraph boundaries.
    ``first_lines`` holds the index of each text's first line.
    """

    words: Hashes
    starts: np.ndarray
    stops: np.ndarray
    lines: np.ndarray
    paragraphs: np.ndarray
    first_lines: np.ndarray


def split_passages(texts: pa.Array) -> Passages:
    """Split texts into sentences, and long sentences into overlapping windows.

    A sentence ends at a blank line or at ``.!?`` followed by whitespace, except when a single
    space is followed by an ASCII digit or lowercase letter.
    """
    data, offsets = texts_to_bytes(texts)
    padded = np.append(data, np.uint8([0, 0]))
    punct_idx = np.flatnonzero(
        (data == ord(".")) | (data == ord("!")) | (data == ord("?"))
    )
    continues = CONTINUES_SENTENCE[padded[punct_idx + 2]]
    is_end = (padded[punct_idx + 1] < ord(" ")) | (
        (padded[punct_idx + 1] == ord(" ")) & ~continues
    )
    sentence_ends = punct_idx[is_end] + 1
    line_ends = np.flatnonzero(data == ord("\n")) + 1

    boundaries = np.unique(np.concatenate([offsets, sentence_ends, line_ends]))
    segments = hash_words(normalize_text(bytes_to_texts(data, boundaries)))
    text_starts, sentence_stops, lines = (
        segments.offsets[np.searchsorted(boundaries, byte_offsets)]
        for byte_offsets in (offsets, sentence_ends, line_ends)
    )
    blank_lines = lines[1:][lines[1:] == lines[:-1]]
    sentences = np.unique(np.concatenate([text_starts, sentence_stops, blank_lines]))

    stride = PASSAGE_WORDS // 2
    n_passages = np.maximum((np.diff(sentences) - 1) // stride, 1)
    starts = sentences[:-1].repeat(n_passages) + stride * concat_ranges(
        0 * n_passages, n_passages
    )
    stops = np.minimum(starts + PASSAGE_WORDS, sentences[1:].repeat(n_passages))
    paragraphs = np.union1d(text_starts, np.intersect1d(sentences, lines))
    first_lines = np.searchsorted(line_ends, offsets, "right")
    return Passages(
        Hashes(segments.values, text_starts),
        starts,
        stops,
        lines,
        paragraphs,
        first_lines,
    )


def gather_word_ranges(
    words: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Hashes:
    return Hashes(
        words[concat_ranges(starts, stops)], np.append(0, np.cumsum(stops - starts))
    )


def distinct_ngrams(words: Hashes, with_opening: bool = True) -> Hashes:
    """Return each passage's distinct n-grams of 1 to ``MAX_NGRAM`` words.

    If ``with_opening`` is set, also include the passage's first word as a separate feature.
    """
    parts = [hash_ngrams(words, n + 1) for n in range(MAX_NGRAM)]
    has_words = (words.lengths > 0) & with_opening
    parts.append(
        Hashes(~words.values[words.offsets[:-1][has_words]], np.cumsum([0, *has_words]))
    )
    order = np.argsort(np.concatenate([part.rows for part in parts]), kind="stable")
    values = np.concatenate([part.values for part in parts])[order]
    return count_distinct(Hashes(values, sum(part.offsets for part in parts)))[0]


def lookup_ngram_indices(ngrams: np.ndarray, vocab: np.ndarray) -> np.ndarray:
    """Return each n-gram's index in the sorted vocabulary, or -1 if it is missing."""
    indices = np.minimum(np.searchsorted(vocab, ngrams), len(vocab) - 1)
    return np.where(vocab[indices] == ngrams, indices, -1)


def extract_feature_indices(
    words: Hashes, vocab: np.ndarray, with_opening: bool = True
) -> Hashes:
    """Return the weight row indices of each passage's in-vocabulary n-grams."""
    ngrams = distinct_ngrams(words, with_opening)
    indices = lookup_ngram_indices(ngrams.values, vocab)
    return ngrams._replace(values=indices).where(indices >= 0)


def compute_margins(x: Hashes, weights: np.ndarray) -> np.ndarray:
    prefix_sums = np.cumsum(
        np.vstack([0 * weights[:1], weights[x.values]]), axis=0, dtype=float
    )
    return np.diff(prefix_sums[x.offsets], axis=0) + weights[-1]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def family_probabilities(margins: np.ndarray) -> np.ndarray:
    """Return each passage's probability per license family, with ``unknown`` in column 0."""
    grant_probs, mention_probs = np.hsplit(sigmoid(margins), [1])
    return grant_probs * np.column_stack(
        [np.prod(1 - mention_probs, axis=1), mention_probs]
    )


def hash_sentences(sentences: Sequence[str]) -> list[list[int]]:
    words = hash_words(normalize_text(pa.array(sentences, pa.string())))
    return [part.tolist() for part in np.split(words.values, words.offsets[1:-1])]


def as_hashes(passages: Sequence[Sequence[int]]) -> Hashes:
    values = np.array([word for passage in passages for word in passage], np.int64)
    return Hashes(values, np.cumsum([0, *map(len, passages)]))


def generate_training_examples(
    templates: Mapping[str, Sequence[str]], names: Mapping[str, Sequence[str]]
) -> list[tuple[str, int, set[int]]]:
    """Generate (sentence, template ID, labels) tuples. Label 0 is a grant; others are families."""
    rng = random.Random(0)
    family_ids = {family: i for i, family in enumerate(templates, 1)}
    labeled_names = [
        (name, {family_ids[f]}) for f in names if f in family_ids for name in names[f]
    ]
    labeled_names += [(name, set()) for name in UNLISTED_NAMES]

    def make_fake_license() -> tuple[str, set[int]]:
        words = (
            "".join(rng.choices("aeioubdgklmnprst", k=7))
            for _ in range(rng.randint(1, 3))
        )
        return f"the {' '.join(words)} {rng.choice(['', 'Public '])}License", set()

    examples = []
    for template_id, template in enumerate(GRANTS + MENTIONS):
        pairs = [rng.sample(labeled_names, 2) for _ in range(10)]
        dual_licenses = [
            (f"{a} {rng.choice(['and', 'or'])} {b}", x | y)
            for (a, x), (b, y) in pairs
            if x and y
        ]
        grant_label = {0} if template in GRANTS else set()
        for name, labels in (
            labeled_names + dual_licenses + [make_fake_license() for _ in range(8)]
        ):
            name = name.removeprefix("the ") if rng.random() < 0.25 else name
            name += rng.choice(VERSIONS) if rng.random() < 0.3 else ""
            examples.append((template.format(name), template_id, labels | grant_label))
    verbatim = [
        (text, {0, family_ids[family]})
        for family in templates
        for text in templates[family]
    ]
    verbatim += [(text, set()) for text in HARD_NEGATIVES]
    # Never hold out standard notices, since the same text is expected at inference time.
    for text, labels in verbatim:
        examples += [(text, -1, labels)] * math.ceil(
            TEMPLATE_CHARACTERS / max(len(text), 20)
        )
    return examples


def fit_regressions(
    x: Hashes, y: np.ndarray, train_idx: np.ndarray, n_ngrams: int
) -> np.ndarray:
    """Fit one L2-regularized logistic regression per label on ``train_idx`` using AdaGrad."""
    weights = np.zeros((n_ngrams + 1, y.shape[1]), np.float32)
    weights[-1] = -3
    sum_sq_grads = np.full_like(weights, FIRST_SQUARES)
    rng = np.random.default_rng(0)
    order = np.concatenate([rng.permutation(train_idx) for _ in range(EPOCHS)])
    for batch in np.array_split(order, max(len(order) // BATCH_SIZE, 1)):
        features = gather_word_ranges(x.values, x.offsets[batch], x.offsets[batch + 1])
        active_idx, columns = np.unique(
            np.append(features.values, n_ngrams), return_inverse=True
        )
        inputs = np.zeros((len(batch), len(active_idx)), np.float32)
        inputs[features.rows, columns[:-1]] = inputs[:, -1] = 1
        residuals = sigmoid(inputs @ weights[active_idx]) - y[batch]
        grads = inputs.T @ residuals / len(batch) + PENALTY * weights[active_idx]
        sum_sq_grads[active_idx] += np.square(grads)
        weights[active_idx] -= RATE * grads / np.sqrt(sum_sq_grads[active_idx])
    return weights


def calibrate(margins: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """Grid-search the Platt scaling parameters (scale, offset) that minimize log loss.

    A family with only standard notices has no held-out positives and is left uncalibrated.
    """
    if not truth.any():
        return 1.0, 0.0
    targets = np.where(
        truth, (truth.sum() + 1) / (truth.sum() + 2), 1 / ((1 - truth).sum() + 2)
    )

    def log_loss(params: tuple[float, float]) -> float:
        scaled = params[0] * margins + params[1]
        return np.sum(np.logaddexp(0, scaled) - targets * scaled)

    grid = [
        (s, offset)
        for s in np.geomspace(0.5, 2, 9)
        for offset in np.linspace(-1.5, 1.5, 7)
    ]
    return min(grid, key=log_loss)


def fit_classifier(
    background: list[list[int]],
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    names: Mapping[str, Sequence[str]] = NAMES,
) -> LicenseModel:
    """Train and calibrate a classifier on generated examples and hashed ``background`` passages."""
    rng, (sentences, template_ids, labels) = random.Random(1), zip(
        *generate_training_examples(templates, names)
    )
    references = [
        hash_sentences([*templates[family], *names.get(family, ())])
        for family in templates
    ]

    # The corpus also contains notices, so exclude background passages that closely match a
    # standard notice or license name.
    ref_ngrams = distinct_ngrams(
        as_hashes([words for family in references for words in family]), False
    )
    ref_ngrams = [
        set(part.tolist())
        for part in np.split(ref_ngrams.values, ref_ngrams.offsets[1:-1])
    ]
    bg_ngrams = distinct_ngrams(as_hashes(background))
    background = [
        passage
        for passage, ngrams in zip(
            background, np.split(bg_ngrams.values, bg_ngrams.offsets[1:-1])
        )
        if (ngram_set := set(ngrams.tolist()))
        and all(len(ref & ngram_set) < MIN_SIMILARITY * len(ref) for ref in ref_ngrams)
    ]

    (stop_words,) = hash_sentences([COMMON_WORDS])

    def add_random_context(words: list[int]) -> list[int]:
        context = rng.choice(background) if background and rng.random() < 0.6 else []
        if rng.random() < 0.3:
            context = rng.sample(stop_words, rng.randint(1, len(stop_words) // 2))
        insert_idx = rng.randint(0, len(context))
        return context[:insert_idx] + words + context[insert_idx:]

    passages = as_hashes(
        [*map(add_random_context, hash_sentences(sentences)), *background]
    )
    vocab = np.unique(
        np.append(distinct_ngrams(passages).values, [*set().union(*ref_ngrams)])
    )
    if len(vocab) > MAX_FEATURES:
        raise ValueError(
            f"the examples have more than {MAX_FEATURES} different n-grams"
        )
    x = extract_feature_indices(passages, vocab)
    y = np.zeros((len(passages.lengths), 1 + len(templates)), np.float32)
    for row, row_labels in zip(y, labels):
        row[list(row_labels)] = 1

    # Fit the calibration on held-out templates, then apply it to a model trained on all examples.
    is_holdout = (
        np.append(template_ids, np.arange(len(background))) % CALIBRATION_EVERY == 0
    )
    margins = compute_margins(
        x, fit_regressions(x, y, np.flatnonzero(~is_holdout), len(vocab))
    )
    scales, offsets = zip(*map(calibrate, margins[is_holdout].T, y[is_holdout].T))
    weights = fit_regressions(x, y, np.arange(len(y)), len(vocab)) * np.float32(scales)
    weights[-1] += offsets

    ref_features = [
        extract_feature_indices(as_hashes(family), vocab, with_opening=False)
        for family in references
    ]
    ref_indices = [
        [part for part in np.split(f.values, f.offsets[1:-1]) if len(part)]
        for f in ref_features
    ]
    return LicenseModel([UNKNOWN, *templates], vocab, weights, [[], *ref_indices])


def fit_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    names: Mapping[str, Sequence[str]] = NAMES,
    max_background: int = MAX_BACKGROUND,
) -> LicenseModel:
    """Train on each family's ``templates`` and ``names``, using corpus passages as negatives.

    Up to ``max_background`` distinct passages are sampled by hash from anywhere in the texts,
    without truncation. Null and empty texts yield no passages. If there are no documents, the only
    negatives are the sentences that merely mention a license or resemble a notice.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_slices(batches):
            passages = split_passages(batch["text"])
            words = gather_word_ranges(
                passages.words.values, passages.starts, passages.stops
            )
            yield pa.record_batch(
                {"words": pa.ListArray.from_arrays(words.offsets, words.values)}
            )

    # Downsample by hash to about max_background documents before splitting them into passages.
    hash_fraction = pmod(xxhash64("text"), lit(2**40)) / 2**40
    sampled_docs = docs.select("text").where(
        hash_fraction * docs.count() < max_background
    )
    distinct_passages = sampled_docs.mapInArrow(
        extract_passages, "words array<long>"
    ).distinct()
    sample = (
        distinct_passages.orderBy(xxhash64("words")).limit(max_background).toArrow()
    )
    return fit_classifier(sample["words"].to_pylist(), templates, names)


def find_notices(
    texts: pa.Array, model: LicenseModel, min_probability: float, min_similarity: float
) -> pa.Array:
    """Return a list per text, with one ``NOTICE`` per paragraph and detected license family."""
    passages = split_passages(texts)
    all_words = Hashes(passages.words.values, np.array([0, len(passages.words.values)]))
    ngrams_by_size = [hash_ngrams(all_words, n + 1).values for n in range(MAX_NGRAM)]

    # A family's probability never exceeds the grant probability. Compute an upper bound on the
    # grant margin from the few high-weight n-grams, so most passages skip the full feature lookup.
    high_weight_idx = np.flatnonzero(model.weights[:-1, 0] > SMALL_WEIGHT)
    weight_bounds = np.append(model.weights[high_weight_idx, 0], SMALL_WEIGHT)
    totals = np.zeros(len(all_words.values) + 1)
    for ngrams in ngrams_by_size:
        totals[1 : len(ngrams) + 1] += weight_bounds[
            lookup_indices(ngrams, model.ngrams[high_weight_idx])
        ]
    totals = np.cumsum(totals)
    margin_bounds = (
        totals[passages.stops] - totals[passages.starts] + model.weights[-1, 0]
    )
    margin_bounds += weight_bounds[
        lookup_indices(
            ~all_words.values[passages.starts], model.ngrams[high_weight_idx]
        )
    ]
    is_candidate = sigmoid(margin_bounds + 1e-6) >= min_probability
    starts = passages.starts[is_candidate]
    stops = passages.stops[is_candidate]

    x = extract_feature_indices(
        gather_word_ranges(all_words.values, starts, stops), model.ngrams
    )
    probabilities = family_probabilities(compute_margins(x, model.weights))
    best = {}
    for passage, family in np.argwhere(probabilities >= min_probability):
        start, features = (
            starts[passage],
            x.values[x.offsets[passage] : x.offsets[passage + 1]],
        )
        similarities = [
            np.isin(template, features).mean() for template in model.templates[family]
        ]
        rows = lookup_ngram_indices(
            ngrams_by_size[0][start : stops[passage]], model.ngrams
        )
        top_word_idx = (
            start + np.where(rows >= 0, model.weights[rows, family], -np.inf).argmax()
        )
        text_idx = np.searchsorted(passages.words.offsets, start, "right") - 1
        notice = {
            "line": np.searchsorted(passages.lines, top_word_idx, "right")
            - passages.first_lines[text_idx],
            "family": model.families[family],
            "probability": probabilities[passage, family],
            "similarity": max(similarities, default=0.0),
            "confirmed": bool(max(similarities, default=0.0) >= min_similarity),
        }
        key = (text_idx, np.searchsorted(passages.paragraphs, start, "right"), family)
        best[key] = max(
            best.get(key, notice), notice, key=itemgetter("confirmed", "probability")
        )

    notices = [[] for _ in range(len(texts))]
    for (text_idx, _, _), notice in sorted(best.items(), key=lambda entry: entry[0]):
        notices[text_idx].append(notice)
    return pa.array(notices, pa.list_(NOTICE))


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Add a ``notices`` column with one entry per license family in each paragraph of ``text``.

    Each entry has the zero-based ``line`` of its highest-weighted word, the ``family``, its
    ``probability``, the ``similarity`` (the highest fraction of n-grams that the passage contains
    from any one of the family's standard notices or names), and a ``confirmed`` flag for reaching
    ``min_similarity``. The entry comes from the paragraph's top-ranked passage, with ties going to
    the first. The ``unknown`` family is never confirmed. Null and empty texts yield an empty list,
    and long texts are not truncated.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf(from_arrow_type(pa.list_(NOTICE)))
    def find_notices_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_slices(batches):
            yield find_notices(
                texts,
                LicenseModel(*broadcast_model.value),
                min_probability,
                min_similarity,
            )

    return docs.withColumn("notices", find_notices_udf("text"))


def document_licenses(
    spark: SparkSession,
    data_dir: str,
    min_probability: float = MIN_PROBABILITY,
    max_background: int = MAX_BACKGROUND,
) -> DataFrame:
    """Return one row per license notice, or a single ``none`` row for a document without any."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return (
        scan_licenses(
            docs, fit_licenses(docs, max_background=max_background), min_probability
        )
        .select("doc_id", inline_outer("notices"))
        .fillna({"family": NO_LICENSE, "confirmed": False})
    )
