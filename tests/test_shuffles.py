"""Check that jobs looking up a few lines by ID avoid shuffling most of the corpus text."""

import random

import pytest

from casesift.operators import lookups
from casesift.plans import selection, sketches, training, vocabulary
from tests import tables

N_LINES, PADDING_DIGITS = 1_000, 2_000


@pytest.fixture(scope="module")
def padded_dir(tmp_path_factory):
    """Write two-word lines padded with random digits that only inflate shuffles of raw text."""
    rng = random.Random(9)

    def make_line(index):
        doc_id = 77 if index % 50 == 0 else f"{'AU' * (index % 2)}{index}"
        digits = "".join(rng.choices("0123456789", k=PADDING_DIGITS))
        return tables.format_doc_line(
            doc_id, f"the {'court' if index % 2 else 'car'} {digits}"
        )

    feed = [
        (n, None, None, tables.FEED_START, make_line(n))
        for n in range(N_LINES, 2 * N_LINES)
    ]
    contents = {
        "train_lines": [(n * 7 // 3, None, make_line(n)) for n in range(N_LINES)],
        "test_lines": [(n, None, make_line(n)) for n in range(20)],
        "feed_lines": feed + feed[:20],
        "live_model": [("court", 0, 1.0)],
    }
    return tables.write_tables(tmp_path_factory.mktemp("padded"), contents)


def measure_shuffle_bytes(spark, job):
    def get_total_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    job().collect()
    return get_total_shuffle_bytes() - bytes_before


@pytest.mark.parametrize(
    "job",
    [
        training.retrain_and_promote,
        selection.cross_validation,
        vocabulary.refresh_dictionary,
    ],
)
def test_most_corpus_text_is_not_shuffled(spark, padded_dir, settings, job):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    corpus = spark.read.parquet(f"{padded_dir}/train_lines.parquet")
    full_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: corpus.repartition("line_id")
    )
    assert full_shuffle_bytes > N_LINES * PADDING_DIGITS / 2
    assert (
        measure_shuffle_bytes(spark, lambda: job(spark, padded_dir))
        < full_shuffle_bytes / 4
    )


def test_sketch_shuffles_far_less_than_exact_counting(spark, sample_dir):
    exact_bytes = measure_shuffle_bytes(
        spark, lambda: vocabulary.build_dictionary(spark, sample_dir)
    )
    sketch_bytes = measure_shuffle_bytes(
        spark,
        lambda: sketches.approx_requested_word_counts(
            spark, sample_dir, width=64
        ).limit(0),
    )
    assert 0 < sketch_bytes < exact_bytes / 20


@pytest.mark.parametrize("bits", [64, lookups.BITMAP_BITS])
def test_deduplication_is_correct_even_with_saturated_bitmap(
    spark, odd_dir, monkeypatch, bits
):
    monkeypatch.setattr(lookups, "BITMAP_BITS", bits)
    feed = spark.read.parquet(f"{odd_dir}/feed_lines.parquet")
    assert sorted(lookups.deduplicate_messages(feed).collect()) == sorted(
        set(feed.collect())
    )
