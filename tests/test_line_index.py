"""Check line numbers and byte offsets against the raw files, regardless of input splits."""

import gzip
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from casesift.plans import corpus, predictions, selection
from tests import brute_force, tables
from tests.tables import write_text

# Synthetic test data, including deliberately malformed content.
SAMPLE_FILES = {
    "plain.txt": b"".join(
        b"line %d %s\n" % (n, b"x" * (n * 7 % 300)) for n in range(60)
    ),
    "odd.txt": "\n\na\r\nb\rc\né\u0085 😀\n".encode() + b"\xff\xfe\n\nno line feed",
    "marked.txt": b"\xef\xbb\xbffirst\n" + b"more\n" * 90,
    "empty.txt": b"",
    "packed.txt.gz": b"one\ntwo\n" * 99,
}


def test_indexed_corpus_is_usable_by_downstream_jobs(spark, odd_dir, tmp_path):
    corpora = {}
    for name in ("train", "test"):
        texts = [
            row["line_text"] for row in brute_force.read_rows(odd_dir, f"{name}_lines")
        ]
        write_text(
            f"{tmp_path}/landing/corpus={name}/source_name=a/lines.txt", texts[:70]
        )
        write_text(
            f"{tmp_path}/landing/corpus={name}/source_name=b/lines.txt", texts[70:]
        )
        corpora[f"{name}_lines"] = [
            (line_id, None, text) for line_id, text in enumerate(texts, 1)
        ]
    index_dir = f"{tmp_path}/index"
    corpus.index_corpus_lines(spark, f"{tmp_path}/landing", index_dir)

    def read_source_line(row):
        content = Path(unquote(urlparse(row.file).path)).read_bytes()
        line = content[row.byte_offset :][: row.n_bytes]
        assert line == content.split(b"\n")[row.line_no - 1]
        return line.decode()

    quarantined = (
        spark.read.parquet(f"{index_dir}/lines").where("status != 'parsed'").collect()
    )
    assert quarantined and all(
        read_source_line(row) == row.line_text for row in quarantined
    )

    numbered_dir = tables.write_tables(tmp_path / "tables", corpora)
    actual = selection.cross_validation(spark, index_dir).collect()
    expected = selection.cross_validation(spark, numbered_dir).collect()
    assert [*map(pytest.approx, sorted(actual))] == sorted(map(tuple, expected))

    model = f"{odd_dir}/live_model.parquet"
    scores = predictions.score_corpus(
        spark, index_dir, f"{tmp_path}/scores", model_path=model
    )
    error_ids = {row.doc_id for row in scores.collect() if row.prediction != row.label}
    located = corpus.locate_misclassified_lines(
        spark, index_dir, f"{tmp_path}/scores"
    ).collect()
    assert (
        error_ids
        and {brute_force.cut(read_source_line(row))[0] for row in located} == error_ids
    )


def test_ingestion_quarantines_bad_lines_and_supports_cross_validation(
    spark, odd_dir, tmp_path
):
    texts = [row["line_text"] for row in brute_force.read_rows(odd_dir, "train_lines")]
    ingested_dir = f"{tmp_path}/loaded"
    for name, batch in (("b", texts[:70]), ("a", texts[70:])):
        write_text(
            f"{tmp_path}/landing/corpus=train/source_name={name}/lines.txt", batch
        )
        corpus.ingest_corpus(spark, f"{tmp_path}/landing", ingested_dir)

    quarantined = corpus.quarantined_lines(spark, ingested_dir).collect()
    assert len(quarantined) == sum(brute_force.cut(text) is None for text in texts) > 0
    for row in quarantined:
        content = Path(unquote(urlparse(row.file).path)).read_bytes()
        assert content.split(b"\n")[row.line_no - 1].decode() == row.line_text

    numbered = {
        "train_lines": [(line_id, None, text) for line_id, text in enumerate(texts, 1)]
    }
    actual = selection.cross_validation(spark, ingested_dir).collect()
    expected = selection.cross_validation(
        spark, tables.write_tables(tmp_path / "t", numbered)
    )
    assert [*map(pytest.approx, sorted(actual))] == sorted(
        map(tuple, expected.collect())
    )
