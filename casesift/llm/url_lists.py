"""Match each crawled URL against the blocklist and allowlist as of its fetch time.

Domain ownership changes: a former malware domain may now belong to a school, so applying today's
list to an old crawl gives both false positives and false negatives. Timestamped list entries are
converted to validity intervals, and an as-of join finds the entries in effect at each fetch.

A plain join on the host would pair every capture with the full history of its rules. Instead, this
is a bucketed range join. Each interval uses the smallest bucket width of 1, 16, 256, ... seconds
that is at least its duration, so it spans at most two buckets (``cell``). A rule's intervals never
overlap, so a bucket holds at most 18. A capture probes one bucket per width that its host uses.
"""

import re
import string
from collections.abc import Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_sort,
    arrow_udf,
    btrim,
    call_function,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    get,
    isnull,
    lead,
    least,
    length,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    right,
    sequence,
    size,
    split,
    struct,
    timestamp_seconds,
    transform,
    when,
)

from casesift.operators.lookups import split_by_key
from casesift.sources.storage import ensure_checkpoint_dir

# An optional scheme, optional credentials, the host, an optional port, the path and the query.
URL_PARTS = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?(?:\?([^#\s]*))?"
)

# Only URLs with an escape, a backslash, a dot segment or an unusual character need normalization.
NEEDS_RESPELLING = r"[%\\]|/\.|[^!-~]"

# Characters that are equivalent to their percent-encoded form (RFC 3986, section 2.3).
UNRESERVED = f"{string.ascii_letters}{string.digits}-._~"

# Longer hostnames cannot be registered, so they never appear in a rule.
MAX_HOST_LENGTH = 253

RULE = ("host", "path", "parameters")

HOUR, MONTH = 3_600, 30 * 86_400

# Bucket width grows by LEVEL_BITS bits per level. At OPEN_LEVEL it exceeds every timestamp.
LEVEL_BITS, OPEN_LEVEL = 4, 12


def ascii_label(label: str) -> str:
    """Encode a host label as Punycode, or return it unchanged if it cannot be encoded."""
    try:
        return label.encode("idna").decode()
    except UnicodeError:
        return label


def normalize_url(url: str) -> str:
    """Return the host, path and query of a URL in canonical form."""

    def normalize_escape(match: re.Match) -> str:
        character = chr(int(match[1], 16))
        return character if character in UNRESERVED else match[0].upper()

    def percent_encode(part: str) -> str:
        return re.sub(
            "%([0-9A-Fa-f]{2})", normalize_escape, quote(part, safe=string.punctuation)
        )

    # Browsers strip tabs and newlines, and treat a backslash before the query as a slash.
    base_url, separator, query = re.sub(r"[\t\r\n]", "", url.strip()).partition("?")
    url = f"{base_url.replace(chr(92), '/')}{separator}{query}".replace(" ", "%20")
    host, path, query = re.match(URL_PARTS, url, re.ASCII).groups("")
    host = ".".join(map(ascii_label, re.split("[.\u3002\uff0e\uff61]", unquote(host))))
    segments = []
    for segment in percent_encode(path).split("/"):
        if segment == "..":
            del segments[-1:]
        elif segment != ".":
            segments.append(segment)
    return f"//{quote(host, safe='[]:')}/{'/'.join(segments)}?{percent_encode(query)}"


def with_url_parts(rows: DataFrame, url: Column) -> DataFrame:
    """Parse a URL or rule and add ``host`` (null if missing), ``path`` segments and ``parameters``.

    An overlong host is truncated to its suffix, the only part that a rule can match.
    """

    @arrow_udf("string")
    def normalize_udf(urls: pa.Array) -> pa.Array:
        return pa.array(
            [url and normalize_url(url) for url in urls.to_pylist()], pa.string()
        )

    normalized_url = coalesce(
        normalize_udf(when(url.rlike(NEEDS_RESPELLING), url)), url
    )
    host, path, query = (
        regexp_extract(normalized_url, URL_PARTS, group) for group in (1, 2, 3)
    )
    host = right(btrim(lower(host), lit(".")), lit(MAX_HOST_LENGTH + 1))
    parameters = array_sort(array_distinct(array_remove(split(query, "&"), "")))
    return rows.withColumns(
        {
            "host": nullif(host, lit("")),
            "path": array_remove(split(path, "/"), ""),
            "parameters": parameters,
        }
    )


def with_replaced_at(
    changes: DataFrame, periods: Sequence[int] = (HOUR, MONTH)
) -> DataFrame:
    """Add ``replaced_at``, the next ``valid_from`` of the same rule.

    To avoid skew, the window runs within each hour, then across the hours of a month, then across
    months. Even a rule that changes every second never needs its full history in one task.
    """
    if not periods:
        rule_window = Window.partitionBy(*RULE).orderBy("valid_from")
        return changes.withColumn("replaced_at", lead("valid_from").over(rule_window))
    slot = floor(col("valid_from") / periods[0])
    keys = [*RULE, "slot"]
    bucketed = changes.withColumn("slot", slot)
    earliest = bucketed.groupBy(keys).agg(F.min("valid_from").alias("valid_from"))
    next_slots = (
        with_replaced_at(earliest, periods[1:])
        .withColumn("slot", slot)
        .drop("valid_from")
    )
    next_in_slot = lead("valid_from").over(
        Window.partitionBy(keys).orderBy("valid_from")
    )
    joined = bucketed.join(next_slots, keys)
    return joined.withColumn("replaced_at", coalesce(next_in_slot, "replaced_at"))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert a list's change log to parsed rules with ``action``, ``valid_from`` and ``valid_to``.

    An entry has a ``rule`` (a host with an optional path and query), an ``action`` (``block``,
    ``allow`` or ``remove``), ``listed_at`` and ``expires_at``. It is valid from its listing time
    (inclusive) until its expiry or the rule's next entry (exclusive); ``valid_to`` is null if there
    is neither. Times are whole epoch seconds. For a rule's entries in the same second, precedence
    is ``remove``, ``block``, ``allow``, then the latest expiry. Entries with a missing or overlong
    host, no listing time or an unknown action are ignored.
    """
    start = col("listed_at").cast("timestamp").cast("long")
    expiry = col("expires_at").cast("timestamp").cast("long")
    changes = (
        with_url_parts(
            entries.withColumns({"valid_from": start, "expiry": expiry}), col("rule")
        )
        .where((length("host") <= MAX_HOST_LENGTH) & col("valid_from").isNotNull())
        .where(col("action").isin("allow", "block", "remove"))
        .groupBy(*RULE, "valid_from")
        .agg(F.max(struct("action", isnull("expiry"), "expiry")).alias("entry"))
    )
    return (
        with_replaced_at(changes)
        .withColumn("valid_to", least("replaced_at", "entry.expiry"))
        .select(*RULE, "entry.action", "valid_from", "valid_to")
        .where(col("action") != "remove")
        .where(col("valid_to").isNull() | (col("valid_to") > col("valid_from")))
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the best-matching entry, if any, for each ``url`` and ``fetched_at``.

    The entry supplies ``rule``, ``action``, ``valid_from`` and ``valid_to``. A rule matches its
    host and all subdomains, and its path and all subpaths. A rule with a query matches only its
    exact path, and only if the URL has all its parameters, in any order. Among active rules, the
    longest host takes precedence, then the longest path, then the most parameters. Scheme, port and
    fragment are ignored. Escapes, dot segments and internationalized hosts are normalized first.
    See ``build_validity_intervals`` for ``entries``.

    All captures are returned, including duplicates and overlong URLs. If a capture has no host or
    timestamp, or the list is empty, it matches no rule and is not blocked.
    """
    ensure_checkpoint_dir(captures.sparkSession)
    valid_from = col("valid_from")
    valid_to = col("valid_to")
    fetch_ts = col("second")
    width = F.pow(2, LEVEL_BITS * col("level"))

    level = coalesce(ceil(log2(valid_to - valid_from) / LEVEL_BITS), lit(OPEN_LEVEL))
    last_bucket = coalesce(floor((valid_to - 1) / width), lit(0))
    intervals = (
        build_validity_intervals(entries)
        # A rule with a query uses its first parameter as part of the join key.
        .withColumns({"level": level, "probe": coalesce(get("parameters", 0), lit(""))})
        .withColumn("cell", explode(sequence(floor(valid_from / width), last_bucket)))
        .checkpoint()
    )
    depth = size("path").alias("depth")
    has_query = (col("probe") != "").alias("has_query")
    host_index = intervals.select("host", depth, has_query, "level").distinct()

    # Nest the input columns in a struct to avoid name collisions with intermediate columns.
    fetched_at = col("fetched_at").cast("timestamp").cast("long").alias("second")
    rows = captures.select(
        struct("url", fetched_at).alias("fetch"), struct("*").alias("capture")
    )
    host_suffixes = transform(
        sequence(lit(1), size(split("host", r"\."))),
        lambda n_labels: call_function("substring_index", "host", lit("."), -n_labels),
    )
    query_probes = when(size("path") == col("depth"), col("offered"))
    probes = when(col("has_query"), query_probes).otherwise(array(lit("")))
    query = nullif(array_join("parameters", "&"), lit(""))
    entry = struct(
        length("host"),
        size("path"),
        size("parameters"),
        concat_ws("?", concat_ws("/", "host", "path"), query).alias("rule"),
        "action",
        timestamp_seconds(valid_from).alias("valid_from"),
        timestamp_seconds(valid_to).alias("valid_to"),
    )
    # None of these joins reuses an upstream partitioning, so AQE can split a skewed host.
    best_matches = (
        with_url_parts(rows.select("fetch", "fetch.second"), col("fetch.url"))
        .withColumnRenamed("parameters", "offered")
        .withColumn("host", explode(host_suffixes))
        .join(host_index, "host")
        .where(size("path") >= col("depth"))
        .withColumn("probe", explode(probes))
        .withColumns(
            {"path": F.slice("path", 1, col("depth")), "cell": floor(fetch_ts / width)}
        )
        .join(intervals, ["host", "path", "probe", "level", "cell"])
        .where(size(array_except("parameters", "offered")) == 0)
        .where((valid_from <= fetch_ts) & (valid_to.isNull() | (fetch_ts < valid_to)))
        .groupBy("fetch")
        .agg(F.max(entry).alias("entry"))
        .checkpoint()
    )

    flagged = col("capture").withField(
        "blocked", col("entry.action").eqNullSafe("block")
    )
    for name in ("rule", "action", "valid_from", "valid_to"):
        flagged = flagged.withField(name, col("entry")[name])
    # Shuffle only the captures that may match a rule; the rest bypass the join.
    unmatched, candidates = split_by_key(rows, best_matches.select("fetch"))
    return (
        candidates.join(best_matches, "fetch", "left")
        .unionByName(unmatched, allowMissingColumns=True)
        .select(flagged.alias("capture"))
        .select("capture.*")
    )


def filter_crawl(spark: SparkSession, captures_path: str, list_path: str) -> DataFrame:
    """Return the captures that were not blocked by the URL list at their fetch time."""
    flagged = flag_blocked_captures(
        spark.read.parquet(captures_path), spark.read.parquet(list_path)
    )
    return flagged.where(~col("blocked")).drop("blocked")
