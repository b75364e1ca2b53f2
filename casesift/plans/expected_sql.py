"""Reference implementations of the batch jobs in DuckDB SQL over the input tables.

The queries favor readability over performance. Tests compare each job's output with its query.
"""


def parsed(name: str, table: str) -> str:
    """Build the CTEs ``<name>`` (parsed lines) and ``<name>_tokens`` from a table of raw lines."""
    return f"""
{name} AS (
    SELECT * EXCLUDE (line_text, id_from, id_to, text_from),
           substr(line_text, id_from, greatest(id_to - id_from, 0)) AS doc_id,
           CAST(starts_with(doc_id, 'AU') AS INTEGER) AS label,
           substr(line_text, text_from, greatest(length(line_text) - text_from - 5, 0)) AS text,
           list_transform(regexp_extract_all(text, '[a-zA-Z]+'), lambda w: lower(w)) AS words
    FROM (
        SELECT DISTINCT *,
               strpos(line_text, 'id="') + 4 AS id_from,
               strpos(line_text, '" url=') AS id_to,
               strpos(line_text, '">') + 2 AS text_from
        FROM {table}
    )
    WHERE id_from > 4 AND id_to > 0 AND text_from > 2
),
{name}_tokens AS (SELECT * EXCLUDE (text, words), unnest(words) AS word FROM {name})"""


def top_words_cte(name: str, tokens: str, size: int = 20_000) -> str:
    """Build a CTE that selects the ``size`` most frequent words from a token table."""
    return f"""
{name} AS (
    SELECT word, count(*) AS occurrences,
           CAST(row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS INTEGER) AS pos
    FROM {tokens} GROUP BY word QUALIFY pos < {size}
)"""


def scoring_ctes(
    name: str, tokens: str, model: str = "live_model", keys: str = "doc_id, label"
) -> str:
    """Build the CTEs ``<name>_words`` (distinct in-vocabulary words) and ``<name>`` (scores)."""
    return f"""
{name}_words AS (SELECT DISTINCT {keys}, word, pos, weight FROM {tokens} JOIN {model} USING (word)),
{name} AS (
    SELECT {keys}, CAST(count(*) AS INTEGER) AS n_features, sum(weight ORDER BY pos) AS margin,
           1 / (1 + exp(least(-margin, 700))) AS probability,
           CAST(probability >= 0.3 AS INTEGER) AS prediction,
           greatest(margin, 0) - label * margin + ln(1 + exp(-abs(margin))) AS loss,
           round(margin, 6) + 0.0 AS rounded,
           CAST(least(floor(10 * probability), 9) AS INTEGER) AS band
    FROM {name}_words GROUP BY {keys}
)"""


def confusion_counts_sql(predicate: str = "prediction = 1") -> str:
    """Build SQL for the four confusion counts; ``predicate`` identifies predicted positives."""
    return f"""
    count(*) FILTER (label = 1 AND ({predicate})) AS tp,
    count(*) FILTER (label = 0 AND ({predicate})) AS fp,
    count(*) FILTER (label = 1 AND NOT ({predicate})) AS fn,
    count(*) FILTER (label = 0 AND NOT ({predicate})) AS tn"""


def number(text: str) -> str:
    """Build SQL that casts ``text`` to a double, or yields null if it is not a finite decimal."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({text} AS DOUBLE)"
    is_decimal = f"regexp_full_match({text}, '{pattern}')"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


MESSAGE = "message_id, doc_id, label, published_at, received_at"
FLAGS = "1 / (1 + exp(least(-({}), 700))) >= 0.3"
PRECISION_RECALL = (
    "tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall"
)
F1 = "CASE WHEN tp > 0 THEN 2 * tp / (2 * tp + fp + fn) END AS f1"
RECEIVED_DAY = "CAST(make_timestamp(epoch_us(received_at)) AS DATE)"
PUBLISHED_DAY = "CAST(make_timestamp(epoch_us(published_at)) AS DATE)"

TRAIN = parsed("train", "train_lines")
TEST = parsed("test", "test_lines")
FEED = parsed("feed", "feed_lines")
DICTIONARY = f"{TRAIN}, {top_words_cte('dictionary', 'train_tokens')}"
TRAIN_SCORES = f"{TRAIN}, {scoring_ctes('train_scores', 'train_tokens')}"
TEST_SCORES = f"{TEST}, {scoring_ctes('scores', 'test_tokens')}"
MESSAGE_SCORES = f"{FEED}, {scoring_ctes('messages', 'feed_tokens', keys=MESSAGE)}"

SAVED_MODELS = f"""{DICTIONARY},
coefficient_lines AS (
    SELECT run_id, string_split(max(line_text)[2:-2], ',') AS entries
    FROM report_lines WHERE starts_with(line_text, '[')
    GROUP BY run_id HAVING count(*) = 1 AND ends_with(max(line_text), ']')
),
coefficients AS (
    SELECT run_id, CAST(place - 1 AS INTEGER) AS pos, {number("entry")} AS weight
    FROM (
        SELECT run_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
        FROM coefficient_lines WHERE len(entries) = 20000
    )
    QUALIFY count(weight) OVER (PARTITION BY run_id) = 20000
),
saved_models AS (SELECT run_id, pos, word, weight FROM coefficients JOIN dictionary USING (pos))"""

SAVED_RUN_COUNTS = f"""{SAVED_MODELS}, {TEST},
{scoring_ctes("scores", "test_tokens", "saved_models", "run_id, doc_id, label")},
run_counts AS (
    SELECT run_id, {confusion_counts_sql()}
    FROM (SELECT DISTINCT run_id FROM coefficients) LEFT JOIN scores USING (run_id) GROUP BY run_id
)"""

COST_CURVES = f"""
curves AS (
    SELECT run_id,
           CAST(row_number() OVER (PARTITION BY run_id ORDER BY line_no) - 1 AS INTEGER)
               AS iteration,
           {number("line_text")} AS cost
    FROM cost_lines WHERE trim(line_text, ' ') <> ''
)"""

# Corpus

VALID_LINES = f"""
WITH {TRAIN}
SELECT line_id, CASE WHEN doc_id IS NULL THEN 'malformed' ELSE 'parsed' END AS status, line_text
FROM train_lines LEFT JOIN train USING (line_id)
WHERE contains(line_text, 'id') AND contains(line_text, 'url=')
"""

WORD_OCCURRENCES = f"WITH {TRAIN} SELECT line_id, doc_id, word FROM train_tokens"

PARSE_LINES = f"WITH {TRAIN} SELECT line_id, doc_id, label, text FROM train"

TOKENIZE_LINES = f"""
WITH {TRAIN}
SELECT line_id, doc_id, CAST(len(words) AS INTEGER) AS n_tokens,
       coalesce(array_to_string(words, ' '), '') AS tokens
FROM train
"""

CORPUS_CLASS_PROFILE = f"""
WITH {TRAIN}, {TEST}, {FEED},
lines AS (
    SELECT 'train' AS corpus, label, doc_id, words FROM train
    UNION ALL SELECT 'test', label, doc_id, words FROM test
    UNION ALL SELECT 'feed', label, doc_id, words FROM feed
),
docs AS (
    SELECT corpus, label, count(*) AS n_lines, flatten(list(words)) AS words
    FROM lines GROUP BY corpus, label, doc_id
)
SELECT corpus, label, count(*) AS n_documents, CAST(sum(n_lines) AS BIGINT) AS n_lines,
       CAST(sum(len(words)) AS BIGINT) AS n_tokens,
       len(list_distinct(flatten(list(words)))) AS n_words,
       list_sort(list(len(words)))[(count(*) + 1) // 2] AS median_tokens,
       max(len(words)) AS max_tokens
FROM docs GROUP BY corpus, label
"""

MERGED_ID_AUDIT = f"""
WITH {DICTIONARY},
known AS (SELECT DISTINCT doc_id, line_id, pos FROM train_tokens JOIN dictionary USING (word)),
merged AS (SELECT doc_id, count(DISTINCT pos) AS merged_width FROM known GROUP BY doc_id),
single AS (SELECT line_id, count(*) AS line_width FROM known GROUP BY line_id)
SELECT doc_id, label, count(*) AS n_lines, count(DISTINCT source_name) AS n_sources,
       CAST(coalesce(max(merged_width), 0) AS INTEGER) AS merged_features,
       CAST(coalesce(max(line_width), 0) AS INTEGER) AS widest_line_features
FROM train LEFT JOIN merged USING (doc_id) LEFT JOIN single USING (line_id)
GROUP BY doc_id, label HAVING count(*) > 1
"""

# Vocabulary

WORD_COUNTS = f"""
WITH {TRAIN}
SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS n_documents
FROM train_tokens GROUP BY word
"""

BUILD_DICTIONARY = f"WITH {DICTIONARY} SELECT word, occurrences, pos FROM dictionary"

LOOKUP_REQUESTED_WORDS = f"""
WITH {DICTIONARY}
SELECT DISTINCT request_id, word, coalesce(pos, -1) AS pos
FROM word_requests LEFT JOIN dictionary USING (word) WHERE word IS NOT NULL
"""

FILTER_DICTIONARY = f"""
WITH {DICTIONARY}
SELECT word, occurrences, pos FROM dictionary WHERE word IN (SELECT word FROM word_requests)
"""

ENCODE_LINES = f"""
WITH {DICTIONARY}, {TEST}
SELECT line_id, doc_id, CAST(count(*) AS INTEGER) AS n_known,
       string_agg(CAST(pos AS VARCHAR), ',' ORDER BY pos) AS positions
FROM test_tokens JOIN dictionary USING (word) GROUP BY line_id, doc_id
"""

DOCUMENT_BAGS = f"""
WITH {DICTIONARY}
SELECT doc_id, CAST(sum(n) AS BIGINT) AS n_known,
       string_agg(pos || ':' || n, ' ' ORDER BY pos) AS bag
FROM (SELECT doc_id, pos, count(*) AS n FROM train_tokens JOIN dictionary USING (word) GROUP BY ALL)
GROUP BY doc_id
"""

TERM_FREQUENCIES = f"""
WITH {DICTIONARY}
SELECT doc_id, pos, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY doc_id) AS tf
FROM train_tokens JOIN dictionary USING (word) GROUP BY doc_id, pos
"""

BUILD_FEATURE_TABLE = f"""
WITH {DICTIONARY}
SELECT doc_id, label, CAST(count(*) AS INTEGER) AS n_features,
       string_agg(CAST(pos AS VARCHAR), ',' ORDER BY pos) AS indices
FROM (SELECT DISTINCT doc_id, label, pos FROM train_tokens JOIN dictionary USING (word))
GROUP BY doc_id, label
"""

BUILD_DICTIONARY_BY_THRESHOLDS = BUILD_DICTIONARY

UPDATE_FEATURE_TABLE = f"""
WITH {TRAIN}, {FEED},
all_lines AS (
    SELECT doc_id, label, words FROM train UNION ALL SELECT doc_id, label, words FROM feed
),
all_tokens AS (SELECT doc_id, unnest(words) AS word FROM all_lines),
{top_words_cte("refreshed", "all_tokens")}
SELECT doc_id, label, n_lines, CAST(count(*) AS INTEGER) AS n_features,
       string_agg(CAST(pos AS VARCHAR), ',' ORDER BY pos) AS indices
FROM (SELECT DISTINCT doc_id, pos FROM all_tokens JOIN refreshed USING (word))
JOIN (SELECT doc_id, label, count(*) AS n_lines FROM all_lines GROUP BY ALL) USING (doc_id)
GROUP BY doc_id, label, n_lines
"""

REFRESH_DICTIONARY = f"""
WITH {DICTIONARY}, {FEED},
all_tokens AS (
    SELECT word, true AS is_old FROM train_tokens UNION ALL SELECT word, false FROM feed_tokens
),
{top_words_cte("refreshed", "all_tokens")}
SELECT word, count(*) FILTER (is_old) AS old_count, count(*) AS new_count,
       coalesce(dictionary.pos, -1) AS old_pos, coalesce(refreshed.pos, -1) AS new_pos
FROM all_tokens LEFT JOIN dictionary USING (word) LEFT JOIN refreshed USING (word)
WHERE dictionary.pos IS NOT NULL OR refreshed.pos IS NOT NULL
GROUP BY word, dictionary.pos, refreshed.pos
"""

DOCUMENT_COVERAGE = f"""
WITH {DICTIONARY}, {TEST}
SELECT doc_id, label, count(word) AS n_tokens, count(pos) AS known_tokens,
       count(DISTINCT word) FILTER (pos IS NULL) AS unknown_words,
       count(pos) / nullif(count(word), 0) AS coverage, count(pos) = 0 AS dropped
FROM (SELECT DISTINCT doc_id, label FROM test)
LEFT JOIN test_tokens USING (doc_id, label) LEFT JOIN dictionary USING (word)
GROUP BY doc_id, label
"""

DICTIONARY_COVERAGE_CURVE = f"""
WITH {TRAIN}, {TEST}, {top_words_cte("ranking", "train_tokens", 2**31 - 1)},
encoded AS (SELECT doc_id, pos FROM test_tokens LEFT JOIN ranking USING (word)),
sizes AS (
    SELECT dict_size, (SELECT min(occurrences) FROM ranking WHERE pos < dict_size) AS min_count
    FROM unnest([100, 1000, 5000, 10000, 20000, 50000, 100000]) AS t(dict_size)
)
SELECT dict_size,
       (SELECT CAST(count(*) AS INTEGER) FROM ranking WHERE pos < dict_size) AS n_words,
       min_count,
       (SELECT count(*) FROM ranking WHERE pos >= dict_size AND occurrences = min_count)
           AS tied_out,
       (SELECT sum(occurrences) FROM ranking WHERE pos < dict_size)
           / (SELECT sum(occurrences) FROM ranking) AS train_coverage,
       (SELECT count(*) FROM encoded WHERE pos < dict_size)
           / (SELECT nullif(count(*), 0) FROM encoded) AS test_coverage,
       (SELECT count(DISTINCT doc_id) FROM test)
           - (SELECT count(DISTINCT doc_id) FROM encoded WHERE pos < dict_size) AS test_docs_lost
FROM sizes
"""

FREQUENT_UNKNOWN_WORDS = f"""
WITH {FEED}
SELECT word, CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS word_rank,
       count(*) AS occurrences, count(DISTINCT doc_id) AS n_documents,
       min(received_at) AS first_received
FROM feed_tokens ANTI JOIN live_model USING (word) GROUP BY word QUALIFY word_rank <= 1000
"""

WORD_CLASS_ASSOCIATION = f"""
WITH {DICTIONARY},
known AS (SELECT DISTINCT doc_id, label, pos, word FROM train_tokens JOIN dictionary USING (word)),
tables AS (
    SELECT pos, word,
           count(*) FILTER (label = 1) AS positive_docs,
           count(*) FILTER (label = 0) AS negative_docs,
           CAST(positive_docs AS DOUBLE) AS a, CAST(negative_docs AS DOUBLE) AS b,
           (SELECT count(DISTINCT doc_id) FROM known WHERE label = 1) - a AS c,
           (SELECT count(DISTINCT doc_id) FROM known WHERE label = 0) - b AS d
    FROM known GROUP BY pos, word
)
SELECT pos, word, positive_docs, negative_docs,
       (a + b + c + d) * pow(a * d - b * c, 2)
           / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square,
       ln((a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5))) AS log_odds_ratio
FROM tables
"""

# Training

PENALIZED_COST = f"""
WITH {TRAIN_SCORES}
SELECT *, loss + penalty_term AS cost
FROM (
    SELECT count(*) AS n_docs, coalesce(sum(loss), 0) AS loss,
           (SELECT 10 * sum(weight * weight) FROM live_model) AS penalty_term
    FROM train_scores
)
"""

GRADIENT_STEP = f"""
WITH {TRAIN_SCORES},
sums AS (
    SELECT pos, sum(probability - label) AS residuals
    FROM train_scores_words JOIN train_scores USING (doc_id, label) GROUP BY pos
)
SELECT pos, word, coalesce(residuals, 0) AS loss_gradient, loss_gradient + 20 * weight AS gradient,
       -1e-7 * gradient AS step, weight + step AS new_weight
FROM live_model LEFT JOIN sums USING (pos)
"""

# Predictions

SCORE_CORPUS = f"""
WITH {TEST_SCORES} SELECT doc_id, label, n_features, margin, probability, prediction FROM scores
"""

UPSERT_PREDICTIONS = f"""
WITH {TEST_SCORES}, {MESSAGE_SCORES},
versions AS (
    SELECT doc_id, message_id, published_at, margin, probability, prediction
    FROM feed LEFT JOIN (SELECT message_id, margin, probability, prediction FROM messages)
    USING (message_id)
    UNION ALL
    SELECT DISTINCT doc_id, NULL, NULL, margin, probability, prediction
    FROM test LEFT JOIN scores USING (doc_id)
)
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY doc_id ORDER BY published_at DESC NULLS LAST, message_id DESC NULLS LAST
) = 1
"""

BORDERLINE_MESSAGES = f"""
WITH {MESSAGE_SCORES}
SELECT {RECEIVED_DAY} AS received_day,
       CAST(row_number() OVER (
           PARTITION BY received_day ORDER BY round(abs(margin - ln(3 / 7)), 6), message_id
       ) AS INTEGER) AS day_rank,
       message_id, doc_id, probability, prediction
FROM messages QUALIFY day_rank <= 10
"""

SCORE_DRIFT_BY_DAY = f"""
WITH {TEST_SCORES}, {MESSAGE_SCORES},
days AS (
    SELECT {PUBLISHED_DAY} AS published_day, count(*) AS n_messages,
           avg(prediction) AS flagged_share, list(band) AS bands, unnest(range(10)) AS each_band
    FROM messages WHERE published_at IS NOT NULL GROUP BY published_day
),
shares AS (
    SELECT published_day, n_messages, flagged_share,
           (len(list_filter(bands, lambda x: x = each_band)) + 0.5) / (n_messages + 5) AS d,
           ((SELECT count(*) FROM scores WHERE band = each_band) + 0.5)
               / (SELECT count(*) + 5 FROM scores) AS b
    FROM days
)
SELECT published_day, n_messages, flagged_share, sum((d - b) * ln(d / b)) AS drift
FROM shares GROUP BY ALL
"""

SCORE_DRIFT_BY_WORD = f"""
WITH {TEST_SCORES}, {MESSAGE_SCORES}
SELECT word, weight,
       count(*) FILTER (NOT in_feed) / (SELECT nullif(count(*), 0) FROM scores) AS test_share,
       count(*) FILTER (in_feed) / (SELECT nullif(count(*), 0) FROM messages) AS feed_share,
       weight * (
           count(*) FILTER (in_feed) / (SELECT nullif(count(*), 0) FROM messages)
           - count(*) FILTER (NOT in_feed) / (SELECT nullif(count(*), 0) FROM scores)
       ) AS margin_shift
FROM (
    SELECT word, weight, false AS in_feed FROM scores_words
    UNION ALL SELECT word, weight, true FROM messages_words
)
GROUP BY word, weight
"""

PREDICTION_CHANGES = f"""
WITH {MESSAGE_SCORES}
SELECT message_id, doc_id, row_number() OVER revisions AS revision_no,
       lag(message_id) OVER revisions AS previous_message_id,
       lag(margin) OVER revisions AS previous_margin, margin, prediction
FROM messages
WINDOW revisions AS (PARTITION BY doc_id ORDER BY published_at NULLS FIRST, message_id)
QUALIFY prediction <> lag(prediction) OVER revisions
"""

# Evaluation

EVALUATE_LIVE_MODEL = f"""
WITH {TEST_SCORES},
counts AS (
    SELECT 'dropped' AS empty_docs, count(*) AS n_docs, {confusion_counts_sql()} FROM scores
    UNION ALL
    SELECT 'kept', count(*), {confusion_counts_sql("coalesce(prediction, 1) = 1")}
    FROM (SELECT DISTINCT doc_id, label FROM test) LEFT JOIN scores USING (doc_id, label)
)
SELECT *, {PRECISION_RECALL}, {F1} FROM counts
"""

EVALUATION_BY_SLICE = f"""
WITH {TEST_SCORES},
docs AS (
    SELECT doc_id, first(source_name ORDER BY line_id) AS source, sum(len(words)) AS n_tokens
    FROM test GROUP BY doc_id
),
slices AS (
    SELECT label, prediction, unnest(['source', 'length', 'all']) AS slice_kind,
           unnest([
               source,
               CASE WHEN n_tokens < 50 THEN 'short' WHEN n_tokens < 500 THEN 'medium'
                    ELSE 'long' END,
               'all'
           ]) AS slice_name
    FROM scores JOIN docs USING (doc_id)
)
SELECT slice_kind, slice_name, {confusion_counts_sql()}, {F1} FROM slices GROUP BY slice_kind, slice_name
"""

THRESHOLD_SWEEP = f"""
WITH {TEST_SCORES},
trials AS (SELECT label, probability, unnest(range(1, 100)) AS pct FROM scores)
SELECT CAST(pct AS INTEGER) AS threshold_pct, {confusion_counts_sql("probability >= pct / 100")},
       {PRECISION_RECALL}, {F1}
FROM range(1, 100) AS t(pct) LEFT JOIN trials USING (pct) GROUP BY pct
"""

TUNE_THRESHOLD = f"""
WITH {TRAIN_SCORES}, {TEST_SCORES},
best AS (
    SELECT rounded AS margin_cut, unnest(['train', 'test']) AS corpus
    FROM (
        SELECT rounded, sum(label) OVER (ORDER BY rounded DESC) AS tp,
               count(*) OVER (ORDER BY rounded DESC) AS n_flagged, sum(label) OVER () AS n_cases
        FROM train_scores
        ORDER BY 2 * tp / (n_flagged + n_cases) DESC, rounded DESC
        LIMIT 1
    )
),
both_corpora AS (
    SELECT 'train' AS corpus, label, rounded FROM train_scores
    UNION ALL SELECT 'test', label, rounded FROM scores
)
SELECT corpus, margin_cut, 1 / (1 + exp(least(-margin_cut, 700))) AS threshold,
       {confusion_counts_sql("rounded >= margin_cut")}, {F1}
FROM best LEFT JOIN both_corpora USING (corpus) GROUP BY corpus, margin_cut
"""

PRECISION_RECALL_CURVE = f"""
WITH {TEST_SCORES}
SELECT DISTINCT dense_rank() OVER flagged AS point_no, rounded AS margin_cut,
       CAST(sum(label) OVER flagged AS BIGINT) AS tp,
       CAST(sum(1 - label) OVER flagged AS BIGINT) AS fp,
       tp / (tp + fp) AS precision, tp / nullif(sum(label) OVER (), 0) AS recall,
       fp / nullif(sum(1 - label) OVER (), 0) AS false_positive_rate
FROM scores WINDOW flagged AS (ORDER BY rounded DESC)
"""

RANKING_QUALITY = f"""
WITH {TEST_SCORES}, {scoring_ctes("trial_scores", "test_tokens", "trial_model")},
places AS (
    SELECT model, label, loss,
           avg(label) OVER (PARTITION BY model ORDER BY rounded DESC) AS precision_here,
           (sum(1 - label) OVER (PARTITION BY model ORDER BY rounded)
               - sum(1 - label) OVER (PARTITION BY model, rounded) / 2)
               / nullif(sum(1 - label) OVER (PARTITION BY model), 0) AS share_beaten
    FROM (SELECT 'live' AS model, * FROM scores UNION ALL SELECT 'trial', * FROM trial_scores)
)
SELECT model, count(label) AS n_docs, avg(loss) AS mean_loss,
       avg(share_beaten) FILTER (label = 1) AS roc_auc,
       avg(precision_here) FILTER (label = 1) AS average_precision
FROM unnest(['live', 'trial']) AS t(model) LEFT JOIN places USING (model) GROUP BY model
"""

COMPARE_MODELS = f"""
WITH {TEST_SCORES}, {scoring_ctes("trial", "test_tokens", "trial_model")}
SELECT label, coalesce(scores.prediction, -1) AS live_prediction,
       coalesce(trial.prediction, -1) AS trial_prediction, count(*) AS n_docs,
       avg(abs(scores.probability - trial.probability)) AS mean_gap
FROM (SELECT DISTINCT doc_id, label FROM test)
LEFT JOIN scores USING (doc_id, label) LEFT JOIN trial USING (doc_id, label)
GROUP BY ALL
"""

CALIBRATION_TABLE = f"""
WITH {TEST_SCORES}
SELECT CAST(band AS INTEGER) AS band, count(label) AS n_docs,
       count(*) FILTER (label = 1) AS n_positive, avg(probability) AS mean_probability,
       avg(label) AS positive_share
FROM range(10) AS t(band) LEFT JOIN scores USING (band) GROUP BY 1
"""

# Inspection

TOP_TERMS = f"""
WITH {TRAIN},
strongest AS (
    SELECT CAST(row_number() OVER (ORDER BY weight DESC, pos) AS INTEGER) AS top_rank, *
    FROM live_model QUALIFY top_rank <= 5
)
SELECT top_rank, word, pos, weight, count(DISTINCT doc_id) FILTER (label = 1) AS positive_docs,
       count(DISTINCT doc_id) FILTER (label = 0) AS negative_docs
FROM strongest LEFT JOIN train_tokens USING (word) GROUP BY ALL
"""

MISCLASSIFIED_DOCUMENTS = f"""
WITH {TEST_SCORES}
SELECT doc_id, CASE label WHEN 0 THEN 'fp' ELSE 'fn' END AS error_kind,
       row_number() OVER (
           PARTITION BY label ORDER BY CASE label WHEN 0 THEN -rounded ELSE rounded END, doc_id
       ) AS error_rank,
       margin, probability, n_features, first_line_id
FROM scores JOIN (SELECT doc_id, min(line_id) AS first_line_id FROM test GROUP BY doc_id)
USING (doc_id)
WHERE prediction <> label
"""

EXPLAIN_FLAGGED_DOCUMENTS = f"""
WITH {TEST_SCORES}
SELECT doc_id,
       CAST(row_number() OVER (PARTITION BY doc_id ORDER BY weight DESC, word) AS INTEGER)
           AS word_rank,
       word, weight, margin, weight / sum(weight) OVER (PARTITION BY doc_id) AS push_share
FROM scores_words JOIN scores USING (doc_id, label)
WHERE prediction = 1 AND weight > 0 QUALIFY word_rank <= 5
"""

DECISIVE_WORDS = f"""
WITH {TEST_SCORES},
trials AS (
    SELECT word, prediction = label AS was_right,
           CAST({FLAGS.format("margin - weight")} AS INTEGER) = label AS is_right
    FROM scores_words JOIN scores USING (doc_id, label)
)
SELECT word, count(*) AS n_docs, count(*) FILTER (was_right AND NOT is_right) AS n_broken,
       count(*) FILTER (is_right AND NOT was_right) AS n_mended
FROM trials GROUP BY word HAVING n_broken + n_mended > 0
"""

MODEL_WEIGHT_CHANGES = f"""
WITH {TEST}
SELECT word, live.weight AS live_weight, trial.weight AS trial_weight, n_docs,
       (coalesce(trial.weight, 0) - coalesce(live.weight, 0)) * n_docs AS impact
FROM live_model AS live FULL JOIN trial_model AS trial USING (word)
JOIN (SELECT word, count(DISTINCT doc_id) AS n_docs FROM test_tokens GROUP BY word) USING (word)
"""

PRUNED_MODEL_EVALUATION = f"""
WITH {TEST_SCORES},
places AS (
    SELECT word, row_number() OVER (ORDER BY abs(weight) DESC, pos) AS place FROM live_model
),
trials AS (
    SELECT *, unnest([10, 100, 1000, 5000, 20000]) AS kept_words
    FROM scores_words JOIN places USING (word)
),
pruned AS (
    SELECT kept_words, label, prediction,
           {FLAGS.format("coalesce(sum(weight) FILTER (place <= kept_words), 0)")} AS is_flagged
    FROM trials JOIN scores USING (doc_id, label) GROUP BY kept_words, doc_id, label, prediction
)
SELECT kept_words, {confusion_counts_sql("is_flagged")}, {F1},
       count(*) FILTER (is_flagged <> (prediction = 1)) AS n_changed
FROM unnest([10, 100, 1000, 5000, 20000]) AS t(kept_words) LEFT JOIN pruned USING (kept_words)
GROUP BY kept_words
"""

# Saved runs

COST_CURVE_DIAGNOSIS = f"""
WITH {COST_CURVES},
readable AS (
    SELECT run_id, iteration,
           cost >= lag(cost) OVER (PARTITION BY run_id ORDER BY iteration) AS rose
    FROM curves WHERE cost IS NOT NULL
)
SELECT run_id, CAST(count(*) AS INTEGER) AS n_iterations,
       CAST(count(*) - count(cost) AS INTEGER) AS n_unreadable,
       first(cost ORDER BY iteration) FILTER (cost IS NOT NULL) AS first_cost,
       last(cost ORDER BY iteration) FILTER (cost IS NOT NULL) AS last_cost,
       min(cost) AS best_cost,
       first(iteration ORDER BY cost, iteration) FILTER (cost IS NOT NULL) AS best_iteration,
       CAST(count(*) FILTER (rose) AS INTEGER) AS n_setbacks
FROM curves LEFT JOIN readable USING (run_id, iteration) GROUP BY run_id
"""

EXPORT_MODEL_REPORT = f"""
SELECT 'top' AS item, CAST(row_number() OVER (ORDER BY weight DESC, pos) AS INTEGER) AS idx,
       idx + 1 AS line_no, word, pos, weight AS amount
FROM live_model QUALIFY idx <= 5
UNION ALL SELECT 'cost', 0, 8, NULL, NULL, cost FROM ({PENALIZED_COST})
UNION ALL SELECT 'coefficient', pos, 11, NULL, pos, weight FROM live_model
"""

SAVED_REPORT_ALIGNMENT = rf"""
WITH {DICTIONARY},
entries AS (
    SELECT run_id, line_no, unnest(regexp_extract(
        line_text, '^\(u?''([a-z]+)'', *([^ ]+) *, *([0-9]{{1,9}}) *\)$',
        ['word', 'weight', 'digits']
    ))
    FROM report_lines WHERE line_no BETWEEN 2 AND 6
)
SELECT run_id, line_no, entries.word, TRY_CAST(digits AS INTEGER) AS saved_pos,
       coalesce(by_word.pos, -1) AS current_pos, by_position.word AS word_at_saved_pos,
       current_pos = saved_pos AS aligned
FROM entries
LEFT JOIN dictionary AS by_word ON by_word.word = entries.word
LEFT JOIN dictionary AS by_position ON by_position.pos = TRY_CAST(digits AS INTEGER)
WHERE {number("weight")} IS NOT NULL
"""

RANK_SAVED_RUNS = f"""
WITH {SAVED_RUN_COUNTS}
SELECT *, CAST(row_number() OVER (ORDER BY f1 DESC NULLS LAST, run_id DESC) AS INTEGER) AS run_rank
FROM (SELECT *, {F1} FROM run_counts)
"""
