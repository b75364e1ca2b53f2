"""Column expressions for parsing corpus lines, serialized numbers and feed timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    instr,
    length,
    substring,
    unix_seconds,
    when,
)

# Field markers in a corpus line, <doc id="ID" url="URL" title="TITLE">TEXT</doc>,
# and the id prefix that labels a document as a court case.
ID_START = 'id="'
ID_END = '" url='
TEXT_START = '">'
CLOSING_TAG = "</doc>"
CASE_PREFIX = "AU"

# A word is a run of ASCII letters; every other character is a separator.
WORD_PATTERN = "[a-zA-Z]+"
WORD_SEPARATOR_PATTERN = "[^a-zA-Z]+"

# A serialized number: a decimal with an optional sign, fraction and exponent.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

SECONDS_PER_DAY = 24 * 60 * 60


def has_markers(line: Column) -> Column:
    """Check that a line contains the three markers needed to extract id and text, in any order."""
    return line.contains(ID_START) & line.contains(ID_END) & line.contains(TEXT_START)


def line_status(line: Column) -> Column:
    """Classify a line as ``parsed``, ``malformed`` (a document missing a marker) or ``skipped``."""
    return (
        when(has_markers(line), "parsed")
        .when(line.contains("id") & line.contains("url="), "malformed")
        .otherwise("skipped")
    )


def extract_document_fields(
    line: Column, case_prefix: str = CASE_PREFIX
) -> dict[str, Column]:
    """Extract ``doc_id``, ``label`` and ``text`` from a line that has all three markers.

    The line is sliced by position rather than parsed as XML: the first occurrence of each marker
    is used, entities are not decoded, and the last six characters are dropped even if they are not
    the closing tag. Out-of-order markers or a text that is too short yield an empty string.
    """
    id_pos = instr(line, ID_START) + len(ID_START)
    text_pos = instr(line, TEXT_START) + len(TEXT_START)
    doc_id = substring(line, id_pos, instr(line, ID_END) - id_pos)
    return {
        "doc_id": doc_id,
        "label": doc_id.startswith(case_prefix).cast("int"),
        "text": substring(
            line, text_pos, length(line) - len(CLOSING_TAG) - text_pos + 1
        ),
    }


def finite_number(text: Column) -> Column:
    """Parse a finite decimal as a double, ignoring surrounding spaces; null for anything else.

    A plain cast is too lenient: it also accepts ``nan``, ``inf``, ``1.5d`` and hexadecimal.
    """
    value = when(text.rlike(rf"\A *{DECIMAL_PATTERN} *\z"), text).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
