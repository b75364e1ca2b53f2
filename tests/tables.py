"""Small input tables for tests. All data is synthetic, including the malformed records."""

import itertools
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
LINES_SCHEMA = {
    "line_id": pa.int64(),
    "source_name": pa.string(),
    "line_text": pa.string(),
}
MODEL_SCHEMA = {"word": pa.string(), "pos": pa.int32(), "weight": pa.float64()}
SAVED_OUTPUT_SCHEMA = {
    "run_id": pa.int64(),
    "line_no": pa.int32(),
    "line_text": pa.string(),
}
TABLE_SCHEMAS = {
    "train_lines": LINES_SCHEMA,
    "test_lines": LINES_SCHEMA,
    "feed_lines": {
        "message_id": pa.int64(),
        "source_name": pa.string(),
        "published_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
        "line_text": pa.string(),
    },
    "word_requests": {"request_id": pa.int64(), "word": pa.string()},
    "live_model": MODEL_SCHEMA,
    "trial_model": MODEL_SCHEMA,
    "report_lines": SAVED_OUTPUT_SCHEMA,
    "cost_lines": SAVED_OUTPUT_SCHEMA,
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
}

FEED_START = datetime(2025, 3, 8, tzinfo=timezone.utc)
FEED_DAY_OFFSETS = (0, 1, 2, 8, 9, 17)
SOURCES = ["crawl", "crawl", "bulletin", "007", "a b/c%41", "", None]
WORDS = ["the", "and", "car"] + [
    "".join(syllables)
    for syllables in itertools.product(["ba", "ko", "mi", "tu", "zel"], repeat=3)
]
COURT_CASE_WORDS = ["court", "costs", "orders", "applicant"]

EDGE_CASE_LINES = [
    None,
    "",
    "   ",
    "plain text",
    "video url=x",
    "<doc id=\"12\" url='u'>single quotes</doc>",
    '<DOC ID="13" URL="u">upper-case markers</DOC>',
    '<doc id="7" url="u">the car has no closing tag',
    '<doc id="8" url="u">car">and</doc>  ',
    '<doc id="9" url="u"></doc>',
    '<doc id="AU9" url="u">1234 ...</doc>',
    '<doc id="11" url="u">abc',
    '<doc revid="X" id="10" url="u">the court</doc>',
    '<doc a="1" url="u" id="AU12">costs swapped</doc>',
    '<doc id="" url="u">orders</doc>',
    '<doc id=" AU14" url="u">court costs</doc>',
    '<doc id="au15" url="u">costs COURT court</doc>',
    '<doc id="AU16" url="u">onlyrare wordshere</doc>',
    '<doc id="17" url="u">overflow</doc>',
    '<doc id="AU18" url="u">underflow</doc>',
    '<doc id="\U0001f600" url="u">Café DON’T a1b_c &amp; car\U0001f600</doc',
    '<doc id="19" url="u">Kelvin İx car\u0085and the court\tx</doc>',
    '<doc id="20" url="u">glued</doc><doc id="AU21" url="u">court</doc>',
]


def format_doc_line(doc_id, text):
    return (
        f'<doc id="{doc_id}" url="https://example.org/{doc_id}" title="t">{text}</doc>'
    )


def generate_random_lines(rng, count, first_id):
    """Generate lines with skewed IDs: about a third share one hot key, and some others repeat."""
    lines = []
    for _ in range(count):
        numeric_id = first_id + rng.randrange(2 * count)
        is_case = numeric_id % 3 == 0
        words = rng.choices(
            WORDS, [1 / rank for rank in range(1, len(WORDS) + 1)], k=12
        )
        if rng.random() < (0.85 if is_case else 0.1):
            words += rng.sample(COURT_CASE_WORDS, 2)
        doc_id = (
            "77"
            if rng.random() < 1 / 3
            else f"AU{numeric_id}" if is_case else str(numeric_id)
        )
        lines.append(
            format_doc_line(
                doc_id, " ".join(words * rng.choice([1, 1, 5])).capitalize()
            )
        )
    return lines


def generate_corpus_rows(rng, count, first_id):
    lines = generate_random_lines(rng, count, first_id) + EDGE_CASE_LINES
    lines += rng.sample(lines, 10)
    rng.shuffle(lines)
    return [
        (3 * index - 20, rng.choice(SOURCES), text) for index, text in enumerate(lines)
    ]


def generate_feed_rows(rng, count):
    """Generate messages with ties, gaps, late arrivals, null timestamps and one redelivered many times."""
    lines = generate_random_lines(rng, count, first_id=1_100) + EDGE_CASE_LINES
    rng.shuffle(lines)
    rows = []
    for message_id, text in enumerate(lines, start=-3):
        received_at = FEED_START + timedelta(
            days=rng.choice(FEED_DAY_OFFSETS), hours=rng.randrange(48) / 2
        )
        delay = rng.choice([0, 0, 0, 3_600, 3_600.000001, -60, 400_000, None])
        published_at = None if delay is None else received_at - timedelta(seconds=delay)
        rows.append((message_id, rng.choice(SOURCES), published_at, received_at, text))
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=timezone.utc)
    rows.append(
        (9_000, None, before_epoch, FEED_START, format_doc_line("77", "court costs"))
    )
    rows += rng.sample(rows, 15) + [rows[-1]] * (count // 2)
    rng.shuffle(rows)
    return rows


def generate_model_rows(rng):
    weights = {word: rng.gauss(-0.15, 0.25) for word in rng.sample(WORDS, 90)}
    weights |= {"court": 1.25, "costs": 1.25, "orders": 1.25, "neverused": 2.0}
    weights |= {"overflow": 800.0, "underflow": -800.0}
    words = rng.sample(list(weights), len(weights))
    return [(word, pos, weights[word]) for pos, word in enumerate(words)]


def generate_report_rows(rng):
    def make_coefficients_line(count=20_000, last="-4.5e-05"):
        return f"[{', '.join(repr(rng.gauss(-0.1, 0.5)) for _ in range(count - 1))},  {last} ]"

    top_terms = ["('the', 0.5, 0)", "(u'court', 1e-3, 1)", "('gone', -2, 999999999)"]
    top_terms += ["('Car', 0.5, 2)", "('car', 1e999, 2)"]
    header = ["caption", *top_terms, "", "('Final Cost:', 1.5)", "", "caption"]
    reports = {
        -1: [*header, make_coefficients_line()],
        2: [*header, "", make_coefficients_line()],
        3: ["caption", "('the', 0.5, 0) ", "('the', nan, 0)", "('the', 1, 0123456789)"],
        4: [*header, make_coefficients_line(), "[1.0]"],
        9: [
            "caption",
            "('car',0.5 , 12 )",
            "('and',  1  ,2)",
            "( 'the', 1, 0)",
            "('the' , 1, 0)",
        ],
        5: [*header, make_coefficients_line()[:-1]],
        6: [*header, make_coefficients_line(19_999)],
        7: [*header, make_coefficients_line(last="nan")],
        8: [*header, make_coefficients_line(last="1e999")],
    }
    return [
        (run_id, n, text)
        for run_id, lines in reports.items()
        for n, text in enumerate(lines, 1)
    ]


def generate_cost_rows(rng):
    cost_logs = {
        1: [
            "9.5",
            "",
            " 7 ",
            "7.0",
            "nan",
            "8e0",
            "  ",
            "inf",
            "+.5",
            "0.5",
            "1.5d",
            "cost 3",
        ],
        2: ["nan", "\t", "1e", "1e999", "2\u0085"],
        3: ["", " "],
        -4: [repr(rng.uniform(1, 9)) if rng.random() < 0.6 else "x" for _ in range(60)],
    }
    rows = [
        (run_id, 2 * n, text)
        for run_id, lines in cost_logs.items()
        for n, text in enumerate(lines, 1)
    ]
    return rng.sample(rows, len(rows))


def build_edge_case_tables():
    rng = random.Random(7)
    requested_words = [
        None,
        "",
        " car",
        "Car",
        "café",
        "the car",
        "zzz",
        "car",
        "car",
        *WORDS[:40],
    ]
    texts = [None, "", "42", *generate_random_lines(rng, 80, first_id=0)]
    return {
        "train_lines": generate_corpus_rows(rng, 240, first_id=100),
        "test_lines": generate_corpus_rows(rng, 120, first_id=1_000),
        "feed_lines": generate_feed_rows(rng, 150),
        "word_requests": [(rng.randrange(6), word) for word in requested_words * 2],
        "live_model": generate_model_rows(rng),
        "trial_model": generate_model_rows(rng),
        "report_lines": generate_report_rows(rng),
        "cost_lines": generate_cost_rows(rng),
        "documents": list(enumerate(texts + texts[:10])),
        "labels": [
            (doc_id, rng.choice([0, 1, 1, 2, None])) for doc_id in range(-2, 70)
        ],
    }


def build_tables_without_words():
    """Build tables whose corpora contain no words, leaving nothing to train on or score."""
    lines = [
        None,
        "video url=x",
        format_doc_line("AU1", "123"),
        format_doc_line("2", ""),
    ]
    return build_edge_case_tables() | {
        "train_lines": [(line_id, "crawl", text) for line_id, text in enumerate(lines)],
        "test_lines": [],
        "feed_lines": [
            (n, None, FEED_START, FEED_START, text) for n, text in enumerate(lines)
        ],
        "cost_lines": [],
        "documents": [(1, None), (2, "42")],
    }


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])), path)


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        write_table(f"{data_dir}/{name}.parquet", name, rows)
    return str(data_dir)


def write_text(path, lines):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    Path(path).write_text(
        "".join(f"{text or ''}\n" for text in lines), encoding="utf-8"
    )
    return str(path)


def read_text(output_dir):
    """Return the lines of the single part file in a Spark output directory."""
    (part_file,) = Path(output_dir).glob("part-*")
    return part_file.read_text().split("\n")[:-1]
