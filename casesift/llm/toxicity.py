"""Score texts for toxicity with a factorization machine over hashed terms.

A linear model sums one weight per term, so it cannot learn interactions, such as an insult and a
group name being far more toxic together than apart. A factorization machine also learns a short
latent vector per term, and adds the dot products of all pairs of terms in the text:

    margin = sum_i w_i x_i + sum_(i<j) (v_i . v_j) x_i x_j

The last sum is half of ``|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2``, so the cost is linear rather
than quadratic in the number of terms.

Every term is hashed into two fixed-size tables, so the model takes 7 MB regardless of vocabulary
size. One table holds weights and latent vectors, the other the scale of the feature ``x``. They use
different hash bits to limit the impact of collisions: a harmless word that shares an insult's
weight keeps its own small scale, and one that shares an insult's scale keeps its own small weight.

Training examples stay sharded on the executors. In each round, every shard runs gradient descent
from the global model, and the updates are tree-aggregated and averaged. Scoring needs no shuffle.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from casesift.llm.sums import sum_arrays
from casesift.llm.words import (
    Hashes,
    count_distinct,
    hash_words,
    iter_slices,
    normalize_text,
    concat_ranges,
)
from casesift.sources.storage import ensure_checkpoint_dir

# Folds are assigned by the CRC-32 of the document id. The held-out fold is excluded from training.
N_FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.3

MAX_EXAMPLES = 20_000
STEM_LETTERS = 5

# The high bits of a term's hash index the scale table, and the low bits the parameter table.
HASH_BITS, SCALE_BITS, ROW_BITS = 31, 20, 17

# Two extra parameter rows, for the text length feature and the bias term.
LENGTH_ROW, CONSTANT_ROW, N_ROWS = range(2**ROW_BITS, 2**ROW_BITS + 3)
N_FACTORS = 8

# Target bytes of text per shard. A round's steps are divided among the shards, but each runs at
# least one epoch, so the amount of training scales with the sample size.
SHARD_BYTES = 8 << 20
ROUNDS, STEPS_PER_ROUND, BATCH_SIZE = 4, 200, 128
WEIGHT_RATE, FACTOR_RATE = 0.5, 0.3
WEIGHT_PENALTY, FACTOR_PENALTY = 0.1, 0.5

TERM_COUNTS = "terms array<int>, counts array<int>, length long"


class ToxicityModel(NamedTuple):
    """Feature ``scales`` and ``parameters``, whose rows hold a weight followed by the factors."""

    scales: np.ndarray
    parameters: np.ndarray


class Features(NamedTuple):
    """Sparse features for a batch of texts: flat values, parameter rows, and count per text."""

    values: np.ndarray
    rows: np.ndarray
    sizes: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def take(self, text_indices: np.ndarray) -> "Features":
        starts = self.starts[text_indices]
        sizes = self.sizes[text_indices]
        indices = concat_ranges(starts, starts + sizes)
        return Features(self.values[indices], self.rows[indices], sizes)


def count_terms(texts: pa.Array) -> pa.StructArray:
    """Return each text's hashed term frequencies in the ``TERM_COUNTS`` schema.

    Terms are words plus the stems of longer words, which cover inflections and compounds.
    """
    normalized = normalize_text(texts)
    words = hash_words(normalized)
    stems = hash_words(normalized, STEM_LETTERS)
    hashes = np.column_stack([words.values, stems.values]).ravel() & (2**HASH_BITS - 1)
    is_term = np.ones(len(hashes), bool)
    is_term[1::2] = stems.values != words.values
    terms = Hashes(hashes.astype(np.int32), 2 * words.offsets).where(is_term)
    terms, counts = count_distinct(terms)
    lists = [
        pa.ListArray.from_arrays(terms.offsets, a)
        for a in (terms.values, np.int32(counts))
    ]
    return pa.StructArray.from_arrays(
        [*lists, words.lengths], ["terms", "counts", "length"]
    )


def build_features(term_counts: pa.StructArray, scales: np.ndarray) -> Features:
    """Build each text's features: one per term, one for its length, and a bias term.

    Term frequency is log-scaled, and long texts are downweighted as they hit more terms by chance.
    """
    terms, counts = (
        term_counts.field(name).flatten().to_numpy() for name in ("terms", "counts")
    )
    sizes = term_counts.field("terms").value_lengths().to_numpy()
    norms = np.sqrt(1 + term_counts.field("length").to_numpy() / 100)
    values = (
        scales[terms >> HASH_BITS - SCALE_BITS]
        * (1 + np.log(counts))
        / norms.repeat(sizes)
    )

    ends = np.cumsum(sizes).repeat(2)
    length_and_bias = np.column_stack([np.log(norms), np.ones(len(sizes))]).ravel()
    rows = np.insert(
        terms & 2**ROW_BITS - 1, ends, [LENGTH_ROW, CONSTANT_ROW] * len(sizes)
    )
    return Features(
        np.insert(values, ends, length_and_bias).astype(np.float32), rows, sizes + 2
    )


def forward(
    x: Features, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the probabilities, each feature's parameter-value products, and their per-text sums."""
    products = np.ascontiguousarray(parameters.take(x.rows, axis=0).T) * x.values
    sums = np.add.reduceat(products, x.starts, axis=1, dtype=float)
    sum_of_squares = np.add.reduceat(
        np.square(products[1:]).sum(axis=0), x.starts, dtype=float
    )
    margins = sums[0] + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2
    return 0.5 + 0.5 * np.tanh(margins / 2), products, sums


def loss_gradient(
    x: Features, y: np.ndarray, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the active parameter rows, their usage counts, and their mean log loss gradients."""
    probabilities, products, sums = forward(x, parameters)
    encoded = pa.array(x.rows).dictionary_encode()
    active_rows = np.intp(encoded.dictionary)
    indices = np.intp(encoded.indices)
    weight_grads = ((probabilities - y) / len(y)).repeat(x.sizes) * x.values
    grads = [np.bincount(indices, weight_grads)]
    for product, total in zip(products[1:], sums[1:]):
        grads.append(
            np.bincount(indices, weight_grads * (total.repeat(x.sizes) - product))
        )
    return active_rows, np.bincount(indices), np.column_stack(grads)


def train_on_shard(
    x: Features,
    y: np.ndarray,
    state: np.ndarray,
    n_steps: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run AdaGrad on the L2-regularized log loss, and return each row's delta and a 0/1 used flag.

    Each row of ``state`` holds the parameters, the accumulated squared gradients of the weight and
    the factors, and the number of examples that use the row. The row's penalty is divided among
    those examples, so a step only needs to update the rows in its own mini-batch.
    """
    used_rows, local_rows = np.unique(x.rows, return_inverse=True)
    x = x._replace(rows=local_rows)
    initial = state[used_rows]
    parameters = initial[:, :-3].copy()
    grad_sq = initial[:, -3:-1].copy()
    doc_freq = initial[:, -1]
    is_factor = np.minimum(np.arange(parameters.shape[1]), 1)
    learning_rates = np.float32([WEIGHT_RATE, FACTOR_RATE])[is_factor]
    penalties = np.float32([WEIGHT_PENALTY, FACTOR_PENALTY])[is_factor]

    n_epochs = math.ceil(n_steps * BATCH_SIZE / len(y))
    order = np.concatenate([rng.permutation(len(y)) for _ in range(n_epochs)])
    for batch in order[: n_steps * BATCH_SIZE].reshape(n_steps, BATCH_SIZE):
        active_rows, counts, grads = loss_gradient(x.take(batch), y[batch], parameters)
        values = parameters[active_rows]
        accum = grad_sq[active_rows]
        grads += (
            (counts / (BATCH_SIZE * doc_freq[active_rows]))[:, None]
            * penalties
            * values
        )
        accum[:, 0] += np.square(grads[:, 0])
        accum[:, 1] += np.square(grads[:, 1:]).sum(axis=1) / max(is_factor.sum(), 1)
        grad_sq[active_rows] = accum
        parameters[active_rows] = (
            values - learning_rates * grads / np.sqrt(accum)[:, is_factor]
        )

    delta = np.zeros_like(state)
    delta[used_rows, :-1], delta[used_rows, -1] = (
        np.hstack([parameters, grad_sq]) - initial[:, :-1],
        1,
    )
    return delta


def sample_shards(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, int]:
    """Return a sample's term counts as one serialized ``block`` per ``shard``, and the shard count."""
    texts = docs.select("doc_id", "text").dropna().withColumn("key", xxhash64("text"))
    labeled = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .checkpoint()
    )
    # Prefilter by hash so that all tasks combined send only about twice the sample size.
    id_hash = pmod(xxhash64("doc_id"), lit(2**40)) / 2**40
    candidates = labeled.where(id_hash * labeled.count() < 2 * max_examples)
    sample = (
        texts.join(
            broadcast(candidates.orderBy(id_hash, "doc_id").limit(max_examples)),
            "doc_id",
        )
        .groupBy("key", "toxic")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.max(octet_length("text")).alias("n_bytes"),
        )
        .orderBy("key", "toxic")
        .limit(max_examples)
        .checkpoint()
    )
    n_shards = max(
        math.ceil((sample.agg(F.sum("n_bytes")).first()[0] or 0) / SHARD_BYTES), 1
    )

    def deduplicate_and_count(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in iter_slices(batches):
            keys, first_indices = np.unique(batch["key"].to_numpy(), return_index=True)
            is_new = ~np.isin(keys, seen)
            seen = np.union1d(seen, keys)
            if len(batch := batch.take(first_indices[is_new])):
                term_counts = count_terms(batch["text"])
                yield batch.drop_columns("text").append_column("counted", term_counts)

    def pack_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard = shard.take(np.unique(shard["key"].to_numpy(), return_index=True)[1])
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, shard.schema, options=options) as writer:
            writer.write_table(shard)
        return pa.table(
            {"shard": [key[0].as_py()], "block": [sink.getvalue().to_pybytes()]}
        )

    shards = (
        texts.join(broadcast(sample), ["doc_id", "key"])
        .select(xxhash64("key", "toxic").alias("key"), "toxic", "text")
        .mapInArrow(
            deduplicate_and_count, f"key long, toxic int, counted struct<{TERM_COUNTS}>"
        )
        .groupBy(pmod("key", lit(n_shards)).alias("shard"))
        .applyInArrow(pack_shard, "shard long, block binary")
    )
    return shards.checkpoint(), n_shards


def unpack_shards(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.StructArray, np.ndarray]]:
    """Deserialize each shard and yield its id, term counts and labels."""
    for batch in batches:
        for shard_id, block in zip(batch["shard"].to_pylist(), batch["block"]):
            shard = pa.ipc.open_stream(block.as_buffer()).read_all()
            yield shard_id, shard["counted"].combine_chunks(), shard["toxic"].to_numpy()


def count_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield each shard's clean and toxic counts per scale bucket, then per parameter row."""
    for _, term_counts, y in unpack_shards(batches):
        terms = term_counts.field("terms")
        labels = y[terms.value_parent_indices()]
        terms = terms.flatten().to_numpy()
        counts = np.zeros((2**SCALE_BITS + N_ROWS, 2), np.int32)
        np.add.at(counts, (terms >> HASH_BITS - SCALE_BITS, labels), 1)
        np.add.at(counts[2**SCALE_BITS :], (terms & 2**ROW_BITS - 1, labels), 1)
        counts[-2:] = np.bincount(y, minlength=2)
        yield counts


def compute_term_scales(n_clean: np.ndarray, n_toxic: np.ndarray) -> np.ndarray:
    """Compute the feature scale of each hash bucket, or 0 for buckets unseen in training.

    The scale is based on a lower confidence bound on how much a term raises the log odds of
    toxicity. This lets a few examples give an insult a large weight, while regularization keeps
    the weights of thousands of neutral terms near zero.
    """
    prior = (int(n_toxic.sum()) + 1) / (int(n_toxic.sum()) + int(n_clean.sum()) + 2)
    # Smooth with five pseudocounts at the prior rate to keep the odds of rare terms finite.
    toxic = np.float32(n_toxic) + 5 * prior
    clean = np.float32(n_clean) + 5 * (1 - prior)
    log_odds_ratio = np.log(toxic / clean) - math.log(prior / (1 - prior))
    lower_bound = np.maximum(log_odds_ratio - 1.645 * np.sqrt(1 / toxic + 1 / clean), 0)
    return np.float16((0.2 + lower_bound) * (n_clean + n_toxic > 0))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_factors: int = N_FACTORS,
) -> ToxicityModel:
    """Fit a model to ``labels``, which has ``doc_id`` and a 0/1 column ``toxic``.

    Trains on at most ``max_examples`` labeled documents, sampled by a hash of their id, so the
    result is deterministic. Texts are never truncated, whatever their length or vocabulary; they
    only add shards. Rows with a null id or text, or any other label, are ignored. An id with
    both labels counts as toxic, and duplicate texts count once. With no examples, all scores
    are 0.1.
    """
    sc = docs.sparkSession.sparkContext
    ensure_checkpoint_dir(docs.sparkSession)
    labels = labels.where(col("toxic").cast("int").isin(0, 1))
    shards, n_shards = sample_shards(docs, labels, max_examples)
    counts = sum_arrays(shards, count_uses, (2**SCALE_BITS + N_ROWS, 2), np.int32)
    scales = compute_term_scales(*counts[: 2**SCALE_BITS].T)
    doc_freq = counts[2**SCALE_BITS :].sum(axis=1)
    n_clean, n_toxic = counts[-1]

    state = np.zeros((N_ROWS, n_factors + 4), np.float32)
    state[CONSTANT_ROW, 0] = math.log((n_toxic + 0.1) / (n_clean + 0.9))
    used_rows = np.flatnonzero(doc_freq[:LENGTH_ROW])
    noise = np.random.default_rng(0).standard_normal(
        (len(used_rows), n_factors), np.float32
    )
    state[used_rows, 1:-3] = 0.05 * noise
    state[:, -3:-1], state[:, -1] = 1e-3, doc_freq

    for round_idx in range(ROUNDS if n_clean + n_toxic else 0):
        model_bc = sc.broadcast((scales, state))

        def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            for shard_id, term_counts, y in unpack_shards(batches):
                n_steps = math.ceil(
                    max(STEPS_PER_ROUND / n_shards, len(y) / BATCH_SIZE)
                )
                x = build_features(term_counts, model_bc.value[0])
                seed = [round_idx, shard_id]
                yield train_on_shard(
                    x, y, model_bc.value[1], n_steps, np.random.default_rng(seed)
                )

        # Average each row only over the shards that use it, to avoid diluting rare terms' updates.
        delta_sum = sum_arrays(shards, compute_deltas, state.shape, np.float32)
        state[:, :-1] += delta_sum[:, :-1] / np.maximum(delta_sum[:, -1:], 1)
        model_bc.destroy()
    return ToxicityModel(scales, state[:, :-3].copy())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and 0/1 ``predicted``.

    A score equal to the threshold is predicted toxic. Null and empty texts are scored as having
    no terms, and texts are never truncated.
    """
    # Broadcast a plain tuple: pickle references classes by name, and executors may lack this package.
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scales, parameters = model_bc.value
        for texts in iter_slices(batches):
            yield pa.array(
                forward(build_features(count_terms(texts), scales), parameters)[0]
            )

    # Marked non-deterministic only to stop Spark re-evaluating the UDF for a downstream filter.
    scored = docs.withColumn("score", score_udf.asNondeterministic()("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def document_toxicity(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Train a toxicity model on three quarters of the labels, and score every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(HELD_OUT_FOLD)
    model = fit_toxicity(docs, labels.where(~held_out), max_examples)
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
