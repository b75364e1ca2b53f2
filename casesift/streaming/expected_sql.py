"""DuckDB reference queries for each streaming job's expected output after processing the feed."""

from casesift.plans.expected_sql import (
    F1,
    FEED,
    MESSAGE_SCORES,
    PUBLISHED_DAY,
    confusion_counts_sql,
    top_words_cte,
    scoring_ctes,
)

STREAM_CLASSIFY_MESSAGES = f"""
WITH {MESSAGE_SCORES}
SELECT message_id, doc_id, published_at, margin, probability, prediction FROM messages
"""

STREAM_DOCUMENT_SCORES = f"""
WITH {FEED}, {scoring_ctes("scores", "feed_tokens")}
SELECT doc_id, n_messages, n_features, margin, probability, prediction
FROM scores JOIN (SELECT doc_id, count(*) AS n_messages FROM feed GROUP BY doc_id) USING (doc_id)
"""

STREAM_INGEST_HEALTH = """
WITH messages AS (
    SELECT published_at, received_at, count(*) AS copies,
           CASE WHEN contains(line_text, 'id="') AND contains(line_text, '" url=')
                     AND contains(line_text, '">') THEN 'parsed'
                WHEN contains(line_text, 'id') AND contains(line_text, 'url=') THEN 'malformed'
                ELSE 'skipped' END AS status
    FROM feed_lines GROUP BY message_id, published_at, received_at, line_text
)
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS hour_start,
       CAST(sum(copies) AS BIGINT) AS n_deliveries, count(*) AS n_messages,
       count(*) FILTER (status = 'parsed') AS n_parsed,
       count(*) FILTER (status = 'malformed') AS n_malformed,
       count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (epoch_us(received_at) - epoch_us(published_at) > 3600000000) AS n_late,
       count(*) FILTER (published_at IS NULL) AS n_undated
FROM messages GROUP BY hour_start
"""

STREAM_DICTIONARY = f"""
WITH {FEED}, {top_words_cte("dictionary", "feed_tokens")} SELECT word, occurrences, pos FROM dictionary
"""

STREAM_DAILY_CONFUSION = f"""
WITH {MESSAGE_SCORES}
SELECT {PUBLISHED_DAY} AS published_day, {confusion_counts_sql()}, {F1}
FROM messages WHERE published_at IS NOT NULL GROUP BY published_day
"""

STREAM_UNKNOWN_WORD_RATE = f"""
WITH {FEED},
unknown AS (
    SELECT message_id, count(*) AS n FROM feed_tokens ANTI JOIN live_model USING (word) GROUP BY 1
),
windows AS (
    SELECT to_timestamp((floor(epoch(published_at) / 21600) - unnest(range(4))) * 21600)
               AS window_start,
           len(words) AS tokens, coalesce(n, 0) AS unknown_tokens
    FROM feed LEFT JOIN unknown USING (message_id) WHERE published_at IS NOT NULL
)
SELECT window_start, count(*) AS n_messages, CAST(sum(tokens) AS BIGINT) AS n_tokens,
       CAST(sum(unknown_tokens) AS BIGINT) AS n_unknown,
       n_unknown / nullif(n_tokens, 0) AS unknown_share
FROM windows GROUP BY window_start
"""
