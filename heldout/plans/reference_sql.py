"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

The tables are visible as views under their own names. The statements are
written independently of the Spark plans (the model uses window functions
instead of joins) and serve as test oracles. Approximate queries have none.

DuckDB differs from Spark in two places handled here: it upper-cases ``ß``
to ``ẞ`` (Spark gives ``SS``), and it has no Java-style ``%.12f``, so twelve
decimals are printed through a DECIMAL(38, 12) cast.
"""

from __future__ import annotations

TAB = "chr(9)"

# Raw records with their n-gram (text before the first tab), tokens and the no-fields flag.
_RAW = f"""
rec AS (
  SELECT *, split_part(value, {TAB}, 1) AS ngram,
         (length(value) > 0 AND rtrim(value, {TAB}) = '') AS no_fields
  FROM ngram_lines
),
tok AS (SELECT *, string_split(rtrim(ngram, ' '), ' ') AS tokens FROM rec)"""

_STOP_LIST = "coalesce((SELECT list(word) FROM stop_words WHERE word IS NOT NULL), [])"

# Kept records: not only tabs, at least three tokens, no stop-word token.
_KEPT = _RAW + f""",
kept AS (
  SELECT shard, key, written_at, shard || ':' || CAST(key AS VARCHAR) AS record_id, ngram, tokens
  FROM tok
  WHERE NOT no_fields AND len(tokens) >= 3 AND NOT list_has_any(tokens, {_STOP_LIST})
)"""


def _fold(seed: int, rid: str = "record_id") -> str:
    return f"(('0x' || substr(md5('{seed}:' || {rid}), 1, 8))::BIGINT % 2)"


_COUNTS = _KEPT + f""",
folded AS (SELECT record_id, ngram, {_fold(42)} AS fold FROM kept),
counts AS (
  SELECT ngram, count(*) FILTER (WHERE fold = 0) AS c0, count(*) FILTER (WHERE fold = 1) AS c1
  FROM folded GROUP BY ngram
)"""

# The deleted estimate from a ``counts`` relation, by window functions.
_MODEL = """,
model AS (
  SELECT ngram, c0, c1,
         count(*) OVER (PARTITION BY c0) AS nr0, sum(c1) OVER (PARTITION BY c0) AS tr01,
         count(*) OVER (PARTITION BY c1) AS nr1, sum(c0) OVER (PARTITION BY c1) AS tr10,
         sum(c0 + c1) OVER () AS n
  FROM counts
),
prob AS (
  SELECT ngram, c0, c1, nr0, nr1, tr01, tr10, n,
         (tr01 + tr10)::DOUBLE / (n::DOUBLE * (nr0 + nr1)::DOUBLE) AS probability,
         string_split(rtrim(ngram, ' '), ' ') AS toks
  FROM model
)"""


def _twelve(p: str) -> str:
    return f"CAST(CAST(CAST({p} AS VARCHAR) AS DECIMAL(38, 12)) AS VARCHAR)"


_REPORT_SELECT = f"""
SELECT ngram, array_to_string(toks[1:3], ' ') AS report_ngram, probability,
       {_twelve('probability')} AS probability_text,
       row_number() OVER (ORDER BY array_to_string(toks[1:2], ' '), probability DESC, ngram) AS position
FROM prob"""

TRIGRAM_MODEL = "WITH " + _COUNTS + _MODEL + _REPORT_SELECT

FOLD_COUNTS = "WITH " + _COUNTS + "\nSELECT ngram, c0, c1 FROM counts"

CORPUS_TOTAL = "WITH " + _KEPT + "\nSELECT count(*)::BIGINT AS n FROM kept"

COUNT_OF_COUNTS = "WITH " + _COUNTS + """,
r0 AS (SELECT c0 AS r, count(*) AS nr0, sum(c1) AS tr01 FROM counts GROUP BY c0),
r1 AS (SELECT c1 AS r, count(*) AS nr1, sum(c0) AS tr10 FROM counts GROUP BY c1)
SELECT coalesce(r0.r, r1.r) AS r, coalesce(nr0, 0)::BIGINT AS nr0, coalesce(tr01, 0)::BIGINT AS tr01,
       coalesce(nr1, 0)::BIGINT AS nr1, coalesce(tr10, 0)::BIGINT AS tr10
FROM r0 FULL JOIN r1 ON r0.r = r1.r"""

ADJUSTED_COUNTS = f"""
SELECT r, nr0, nr1, tr01, tr10, (tr01 + tr10)::DOUBLE / (nr0 + nr1)::DOUBLE AS adjusted_count,
       CASE WHEN r > 0 THEN (tr01 + tr10)::DOUBLE / (nr0 + nr1)::DOUBLE / r END AS discount
FROM ({COUNT_OF_COUNTS})"""

# Saved fold-count lines: valid when fields 2 and 3 are digit runs fitting BIGINT.
_SAVED_FIELDS = f"""
parsed AS (
  SELECT value, string_split(value, {TAB}) AS f FROM count_lines
),
checked AS (
  SELECT value, f,
         len(f) >= 3 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
           AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AS valid
  FROM parsed
)"""

PARSE_SAVED_COUNTS = "WITH " + _SAVED_FIELDS + """
SELECT value, CASE WHEN valid THEN f[1] END AS ngram, CASE WHEN valid THEN CAST(f[2] AS BIGINT) END AS c0,
       CASE WHEN valid THEN CAST(f[3] AS BIGINT) END AS c1, coalesce(valid, false) AS valid
FROM checked"""

_SAVED_COUNTS = _SAVED_FIELDS + """,
counts AS (
  SELECT f[1] AS ngram, sum(CAST(f[2] AS BIGINT))::BIGINT AS c0, sum(CAST(f[3] AS BIGINT))::BIGINT AS c1
  FROM checked WHERE valid GROUP BY f[1]
)"""

UNPIVOT_CONTRIBUTIONS = "WITH " + _SAVED_COUNTS + """
SELECT ngram, 'NR0' AS param, c0 AS r, 1::BIGINT AS contribution FROM counts
UNION ALL SELECT ngram, 'NR1', c1, 1 FROM counts
UNION ALL SELECT ngram, 'TR01', c0, c1 FROM counts
UNION ALL SELECT ngram, 'TR10', c1, c0 FROM counts"""

WIDE_PARAMETERS = "WITH " + _SAVED_COUNTS + _MODEL + """
SELECT ngram, c0, c1, nr0::BIGINT AS nr0, nr1::BIGINT AS nr1, tr01::BIGINT AS tr01, tr10::BIGINT AS tr10, n::BIGINT AS n
FROM prob"""

DELETED_ESTIMATE = "WITH " + _SAVED_COUNTS + _MODEL + "\nSELECT ngram, c0, c1, probability FROM prob"

CLASS_PARAMETERS_STEP = "WITH " + _SAVED_COUNTS + _MODEL + """
SELECT ngram, 'NR0' AS param, nr0::BIGINT AS value FROM prob
UNION ALL SELECT ngram, 'NR1', nr1 FROM prob
UNION ALL SELECT ngram, 'TR01', tr01 FROM prob
UNION ALL SELECT ngram, 'TR10', tr10 FROM prob"""

_RESUME_COUNTS = f"""
parsed AS (SELECT value, string_split(value, {TAB}) AS f FROM count_lines),
checked AS (
  SELECT value, f,
         len(f) >= 3 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
           AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
           AND len(string_split(rtrim(f[1], ' '), ' ')) >= 3 AS valid
  FROM parsed
),
counts AS (
  SELECT f[1] AS ngram, sum(CAST(f[2] AS BIGINT))::BIGINT AS c0, sum(CAST(f[3] AS BIGINT))::BIGINT AS c1
  FROM checked WHERE valid GROUP BY f[1]
)"""

RESUME_FROM_COUNTS = "WITH " + _RESUME_COUNTS + _MODEL + _REPORT_SELECT

_PARAMS = f"""
parsed AS (SELECT value, string_split(value, {TAB}) AS f FROM param_lines),
checked AS (
  SELECT value, f,
         len(f) >= 3 AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL AS valid
  FROM parsed
),
wide AS (
  SELECT f[1] AS ngram,
         coalesce(max(CAST(f[3] AS BIGINT)) FILTER (WHERE f[2] = 'NR0'), 0)::BIGINT AS nr0,
         coalesce(max(CAST(f[3] AS BIGINT)) FILTER (WHERE f[2] = 'NR1'), 0)::BIGINT AS nr1,
         coalesce(max(CAST(f[3] AS BIGINT)) FILTER (WHERE f[2] = 'TR01'), 0)::BIGINT AS tr01,
         coalesce(max(CAST(f[3] AS BIGINT)) FILTER (WHERE f[2] = 'TR10'), 0)::BIGINT AS tr10
  FROM checked WHERE valid GROUP BY f[1]
),
total AS (SELECT CAST(value AS BIGINT) AS n FROM total_lines WHERE regexp_full_match(value, '[0-9]+'))"""

PARSE_SAVED_PARAMETERS = "WITH " + _PARAMS + """
SELECT value, CASE WHEN valid THEN f[1] END AS ngram, CASE WHEN valid THEN f[2] END AS param,
       CASE WHEN valid THEN CAST(f[3] AS BIGINT) END AS param_value, coalesce(valid, false) AS valid
FROM checked"""

PIVOT_PARAMETERS = "WITH " + _PARAMS + "\nSELECT ngram, nr0, nr1, tr01, tr10 FROM wide"

PROBABILITY_STEP = "WITH " + _PARAMS + """
SELECT ngram, CASE WHEN nr0 + nr1 <> 0 THEN (tr01 + tr10)::DOUBLE / ((SELECT n FROM total)::DOUBLE * (nr0 + nr1)::DOUBLE) END
       AS probability
FROM wide"""

RESUME_FROM_PARAMETERS = "WITH " + _PARAMS + """,
prob AS (
  SELECT ngram, (tr01 + tr10)::DOUBLE / ((SELECT n FROM total)::DOUBLE * (nr0 + nr1)::DOUBLE) AS probability,
         string_split(rtrim(ngram, ' '), ' ') AS toks
  FROM wide WHERE nr0 + nr1 <> 0 AND len(string_split(rtrim(ngram, ' '), ' ')) >= 3
)""" + _REPORT_SELECT

_PROB_LINES = f"""
parsed AS (SELECT value, string_split(value, {TAB}) AS f FROM probability_lines),
checked AS (
  SELECT value, f,
         len(f) >= 2 AND (regexp_full_match(f[2], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                          OR f[2] IN ('NaN', 'Infinity', '-Infinity')) AS valid
  FROM parsed
)"""

PARSE_SAVED_PROBABILITIES = "WITH " + _PROB_LINES + """
SELECT value, CASE WHEN valid THEN f[1] END AS ngram, CASE WHEN valid THEN CAST(f[2] AS DOUBLE) END AS probability,
       coalesce(valid, false) AS valid
FROM checked"""

SORT_REPORT_STEP = "WITH " + _PROB_LINES + """,
rows AS (
  SELECT string_split(rtrim(f[1], ' '), ' ') AS toks, CAST(f[2] AS DOUBLE) AS probability
  FROM checked WHERE valid AND len(string_split(rtrim(f[1], ' '), ' ')) >= 3
)
SELECT array_to_string(toks[1:3], ' ') AS report_ngram, probability,
       CASE WHEN isnan(probability) THEN 'NaN' WHEN probability = 'Infinity'::DOUBLE THEN 'Infinity'
            WHEN probability = '-Infinity'::DOUBLE THEN '-Infinity' ELSE """ + _twelve("probability") + """ END
         AS probability_text,
       row_number() OVER (ORDER BY array_to_string(toks[1:2], ' '), probability DESC, array_to_string(toks[1:3], ' '))
         AS position
FROM rows"""

_USABLE_SAVED = "WITH " + _PROB_LINES + """,
usable AS (
  SELECT f[1] AS ngram, CAST(f[2] AS DOUBLE) AS probability, string_split(rtrim(f[1], ' '), ' ') AS toks
  FROM checked
  WHERE valid AND len(string_split(rtrim(f[1], ' '), ' ')) >= 3 AND NOT isnan(CAST(f[2] AS DOUBLE))
    AND NOT isinf(CAST(f[2] AS DOUBLE))
)"""

TOP_CONTINUATIONS_FROM_SAVED = _USABLE_SAVED + """,
ranked AS (
  SELECT array_to_string(toks[1:2], ' ') AS prefix, toks[3] AS word, ngram, probability,
         row_number() OVER (PARTITION BY array_to_string(toks[1:2], ' ') ORDER BY probability DESC, ngram) AS rank
  FROM usable
)
SELECT prefix, rank::INTEGER AS rank, word, ngram, probability FROM ranked WHERE rank <= 5"""

SPLIT_PREFIX_WORD = f"""
WITH t AS (
  SELECT split_part(value, {TAB}, 1) AS ngram FROM probability_lines WHERE contains(value, {TAB})
), s AS (
  SELECT ngram, CASE WHEN rtrim(ngram, ' ') = '' AND ngram <> '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(ngram, ' '), ' ') END AS toks FROM t
)
SELECT ngram, CASE WHEN len(toks) >= 2 THEN toks[1] || ' ' || toks[2] END AS prefix,
       CASE WHEN len(toks) >= 3 THEN toks[3] END AS word
FROM s"""

_PREFIXED = "WITH " + _COUNTS + _MODEL + """,
cont AS (
  SELECT array_to_string(toks[1:2], ' ') AS prefix, toks[3] AS word, ngram, probability, c0, c1 FROM prob
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY probability DESC, ngram) AS rank FROM cont
)"""

TOP_K_CONTINUATIONS = _PREFIXED + """
SELECT prefix, rank::INTEGER AS rank, word, ngram, probability FROM ranked WHERE rank <= 5"""

CONDITIONAL_NEXT_WORD = _PREFIXED + """
SELECT prefix, ngram, probability, probability / sum(probability) OVER (PARTITION BY prefix) AS conditional FROM cont"""

PREFIX_FANOUT = _PREFIXED + """
SELECT prefix, count(*)::BIGINT AS n_continuations, sum(c0 + c1)::BIGINT AS n_records,
       sum(probability) AS probability_mass, max(probability) AS max_probability,
       max(word) FILTER (WHERE rank = 1) AS top_word
FROM ranked GROUP BY prefix"""

_REQUESTS = """,
req AS (SELECT DISTINCT ON (request_id) * FROM prefix_requests ORDER BY request_id),
seen AS (SELECT DISTINCT prefix FROM cont)"""

PREDICT_NEXT_WORD = _PREFIXED + _REQUESTS + """
SELECT r.request_id, r.prefix, m.rank::INTEGER AS rank, m.word, m.ngram, m.probability
FROM req r JOIN ranked m ON r.prefix = m.prefix
WHERE m.rank <= coalesce(r.k, 5)"""

_REASONED = _PREFIXED + _REQUESTS + """,
reasoned AS (
  SELECT r.*, CASE WHEN r.prefix IS NULL THEN 'null_prefix'
                   WHEN r.k IS NOT NULL AND r.k <= 0 THEN 'no_k'
                   WHEN r.prefix NOT IN (SELECT prefix FROM seen) THEN 'unseen_prefix' END AS reason
  FROM req r
)"""

UNANSWERED_REQUESTS = _REASONED + "\nSELECT request_id, prefix, reason FROM reasoned WHERE reason IS NOT NULL"

REQUEST_COVERAGE_BY_CLIENT = _REASONED + """
SELECT client, count(*)::BIGINT AS n_requests, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_answered,
       (count(*) FILTER (WHERE reason IS NULL))::DOUBLE / count(*) AS answered_share
FROM reasoned GROUP BY client"""

REQUEST_POPULARITY = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM prefix_requests ORDER BY request_id)
SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, prefix, count(*)::BIGINT AS n_requests,
       count(DISTINCT client)::BIGINT AS n_clients
FROM req GROUP BY ALL"""

NEXT_WORD_REPORT_FOR_PREFIXES = _PREFIXED + """,
asked AS (SELECT DISTINCT prefix FROM prefix_requests WHERE prefix IS NOT NULL)
SELECT ngram_line AS line, row_number() OVER (ORDER BY prefix, rank) AS position
FROM (
  SELECT m.prefix, m.rank, array_to_string(string_split(rtrim(m.ngram, ' '), ' ')[1:3], ' ') || chr(9) ||
         """ + _twelve("m.probability") + """ AS ngram_line
  FROM ranked m JOIN asked a ON a.prefix = m.prefix WHERE m.rank <= 5
)"""

FOLD_BALANCE = "WITH " + _COUNTS + """
SELECT 0 AS fold, coalesce(sum(c0), 0)::BIGINT AS n_records, count(*) FILTER (WHERE c0 > 0)::BIGINT AS n_distinct,
       count(*) FILTER (WHERE c0 > 0 AND c1 = 0)::BIGINT AS n_only FROM counts
UNION ALL
SELECT 1, coalesce(sum(c1), 0)::BIGINT, count(*) FILTER (WHERE c1 > 0)::BIGINT,
       count(*) FILTER (WHERE c1 > 0 AND c0 = 0)::BIGINT FROM counts"""

FREQUENCY_SPECTRUM = "WITH " + _KEPT + """,
c AS (SELECT ngram, count(*) AS c FROM kept GROUP BY ngram)
SELECT c::BIGINT AS c, count(*)::BIGINT AS n_ngrams FROM c GROUP BY c"""

TOP_NGRAMS_BY_COUNT = "WITH " + _KEPT + """,
c AS (SELECT ngram, count(*)::BIGINT AS c FROM kept GROUP BY ngram),
r AS (SELECT row_number() OVER (ORDER BY c DESC, ngram) AS rank, ngram, c FROM c)
SELECT rank::INTEGER AS rank, ngram, c FROM r WHERE rank <= 100"""

MODEL_CROSS_ENTROPY = "WITH " + _COUNTS + _MODEL + """
SELECT (SELECT count(*) FROM kept)::BIGINT AS n,
       -sum((c0 + c1) * ln(probability)) / sum(c0 + c1) AS cross_entropy,
       exp(-sum((c0 + c1) * ln(probability)) / sum(c0 + c1)) AS perplexity
FROM prob"""

MODEL_CONSISTENCY_CHECKS = "WITH " + _COUNTS + _MODEL + """
SELECT (SELECT count(*) FROM kept)::BIGINT AS n, count(*)::BIGINT AS n_distinct,
       sum(c0)::BIGINT AS sum_c0, sum(c1)::BIGINT AS sum_c1,
       (SELECT sum(k) FROM (SELECT count(*) AS k FROM counts GROUP BY c0))::BIGINT AS sum_nr0,
       (SELECT sum(k) FROM (SELECT count(*) AS k FROM counts GROUP BY c1))::BIGINT AS sum_nr1,
       sum(c1)::BIGINT AS sum_tr01, sum(c0)::BIGINT AS sum_tr10,
       sum(probability) AS probability_sum, 0.0::DOUBLE AS swap_max_diff
FROM prob"""

SEED_STABILITY = "WITH " + _KEPT + ",\n" + ",\n".join(
    f"""counts{s} AS (
  SELECT ngram, count(*) FILTER (WHERE {_fold(s)} = 0) AS c0, count(*) FILTER (WHERE {_fold(s)} = 1) AS c1
  FROM kept GROUP BY ngram
),
p{s} AS (
  SELECT ngram, (sum(c1) OVER (PARTITION BY c0) + sum(c0) OVER (PARTITION BY c1))::DOUBLE
         / ((sum(c0 + c1) OVER ())::DOUBLE * (count(*) OVER (PARTITION BY c0) + count(*) OVER (PARTITION BY c1))::DOUBLE) AS p
  FROM counts{s}
)""" for s in [42, 43, 44, 45, 46]
) + """
SELECT ngram, least(p42.p, p43.p, p44.p, p45.p, p46.p) AS p_min, greatest(p42.p, p43.p, p44.p, p45.p, p46.p) AS p_max,
       (p42.p + p43.p + p44.p + p45.p + p46.p) / 5.0 AS p_mean
FROM p42 JOIN p43 USING (ngram) JOIN p44 USING (ngram) JOIN p45 USING (ngram) JOIN p46 USING (ngram)"""

_DOC_RECORDS = """
doc_tokens AS (
  SELECT doc_id, list_filter(regexp_split_to_array(text, '[ \\t\\r\\n]+'), lambda x: x <> '') AS toks
  FROM documents WHERE text IS NOT NULL
),
doc_records AS (
  SELECT CAST(doc_id AS VARCHAR) || ':' || CAST(p AS VARCHAR) AS record_id,
         toks[p + 1] || ' ' || toks[p + 2] || ' ' || toks[p + 3] AS ngram,
         [toks[p + 1], toks[p + 2], toks[p + 3]] AS tokens
  FROM doc_tokens, range(0, greatest(len(toks) - 2, 0)) AS r(p)
)"""

NGRAM_RECORDS_FROM_TEXT = "WITH " + _DOC_RECORDS + "\nSELECT record_id, ngram FROM doc_records"

TRIGRAM_MODEL_FROM_DOCUMENTS = "WITH " + _DOC_RECORDS + f""",
kept AS (SELECT record_id, ngram FROM doc_records WHERE NOT list_has_any(tokens, {_STOP_LIST})),
counts AS (
  SELECT ngram, count(*) FILTER (WHERE {_fold(42)} = 0) AS c0, count(*) FILTER (WHERE {_fold(42)} = 1) AS c1
  FROM kept GROUP BY ngram
)""" + _MODEL + f"""
SELECT ngram, probability, {_twelve('probability')} AS probability_text,
       row_number() OVER (ORDER BY array_to_string(toks[1:2], ' '), probability DESC, ngram) AS position
FROM prob"""

SCAN_RAW_RECORDS = "SELECT key, value FROM ngram_lines"

PARSE_NGRAM_RECORDS = f"""
SELECT shard || ':' || CAST(key AS VARCHAR) AS record_id, split_part(value, {TAB}, 1) AS ngram
FROM ngram_lines WHERE NOT (length(value) > 0 AND rtrim(value, {TAB}) = '')"""

FILTER_MIN_TOKENS = "WITH " + _RAW + """
SELECT shard || ':' || CAST(key AS VARCHAR) AS record_id, ngram FROM tok WHERE NOT no_fields AND len(tokens) >= 3"""

FILTER_STOP_WORDS = "WITH " + _KEPT + "\nSELECT record_id, ngram FROM kept"

ASSIGN_FOLDS = "WITH " + _KEPT + f"\nSELECT record_id, ngram, {_fold(42)}::INTEGER AS fold FROM kept"

_ANNOTATED = "WITH " + _RAW + f""",
ann AS (
  SELECT *, CASE WHEN no_fields THEN 'no_fields' WHEN len(tokens) < 3 THEN 'too_few_tokens'
                 WHEN list_has_any(tokens, {_STOP_LIST}) THEN 'stop_word' END AS reason
  FROM tok
)"""

CORPUS_STATISTICS = _ANNOTATED + """
SELECT count(*)::BIGINT AS n_input, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_kept,
       count(DISTINCT ngram) FILTER (WHERE reason IS NULL)::BIGINT AS n_distinct
FROM ann"""

SHARD_STATISTICS = _ANNOTATED + """
SELECT shard, count(*)::BIGINT AS n_input, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_kept,
       count(DISTINCT ngram) FILTER (WHERE reason IS NULL)::BIGINT AS n_distinct,
       min(written_at) AS first_written, max(written_at) AS last_written
FROM ann GROUP BY shard"""

REJECTED_RECORDS_BY_REASON = _ANNOTATED + """
SELECT r.reason, count(a.reason)::BIGINT AS n_records
FROM (VALUES ('no_fields'), ('too_few_tokens'), ('stop_word')) r(reason) LEFT JOIN ann a ON a.reason = r.reason
GROUP BY r.reason"""

STOP_WORD_HITS = "WITH " + _RAW + """,
long_enough AS (SELECT list_distinct(tokens) AS toks FROM tok WHERE NOT no_fields AND len(tokens) >= 3),
words AS (SELECT DISTINCT word FROM stop_words WHERE word IS NOT NULL)
SELECT w.word, count(l.toks)::BIGINT AS n_records
FROM words w LEFT JOIN long_enough l ON list_contains(l.toks, w.word)
GROUP BY w.word"""

SAMPLED_CORPUS_STATISTICS = _ANNOTATED + """,
s AS (
  SELECT * FROM ann
  WHERE (('0x' || substr(md5('sample:' || shard || ':' || CAST(key AS VARCHAR)), 1, 8))::BIGINT % 100) = 0
)
SELECT count(*)::BIGINT AS n_sampled, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS n_sampled_kept,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE reason IS NULL))::DOUBLE / count(*) END AS kept_share,
       (100 * count(*) FILTER (WHERE reason IS NULL))::BIGINT AS n_kept_estimate
FROM s"""

UPSERT_RAW_RECORDS = """
SELECT shard, key, arg_max(value, written_at) AS value, max(written_at) AS written_at
FROM ngram_lines GROUP BY shard, key"""

SAVED_STAGE_VALIDATION = """
WITH c AS (
  SELECT string_split(value, chr(9)) AS f FROM count_lines
), p AS (
  SELECT string_split(value, chr(9)) AS f FROM param_lines
), q AS (
  SELECT string_split(value, chr(9)) AS f FROM probability_lines
)
SELECT 'count_lines' AS stage, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE len(f) >= 3 AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
                        AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)::BIGINT AS n_valid
FROM c
UNION ALL
SELECT 'param_lines', count(*), count(*) FILTER (WHERE len(f) >= 3 AND regexp_full_match(f[3], '[0-9]+')
                                                 AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL) FROM p
UNION ALL
SELECT 'probability_lines', count(*),
       count(*) FILTER (WHERE len(f) >= 2 AND (regexp_full_match(f[2], '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                                              OR f[2] IN ('NaN', 'Infinity', '-Infinity'))) FROM q
UNION ALL
SELECT 'total_lines', count(*), count(*) FILTER (WHERE regexp_full_match(value, '[0-9]+')
                                                 AND TRY_CAST(value AS BIGINT) IS NOT NULL) FROM total_lines"""
SAVED_STAGE_VALIDATION = (
    "SELECT stage, n_lines, n_valid, (n_lines - n_valid)::BIGINT AS n_quarantined FROM ("
    + SAVED_STAGE_VALIDATION
    + ")"
)

UPSERT_FOLD_COUNTS = "WITH " + _COUNTS.replace("counts AS (", "new_counts AS (") + "," + _SAVED_FIELDS.replace(
    "parsed AS", "saved_parsed AS"
).replace("FROM parsed", "FROM saved_parsed").replace("checked AS", "saved_checked AS") + """
SELECT ngram, sum(c0)::BIGINT AS c0, sum(c1)::BIGINT AS c1 FROM (
  SELECT ngram, c0, c1 FROM new_counts
  UNION ALL
  SELECT f[1], CAST(f[2] AS BIGINT), CAST(f[3] AS BIGINT) FROM saved_checked WHERE valid
) GROUP BY ngram"""

# Comma fields split like Java: trailing empty fields dropped, commas only give none.
_FIELDS = """
fields AS (
  SELECT line_id, source, written_at, unnest(fs) AS field, generate_subscripts(fs, 1) - 1 AS pos
  FROM (
    SELECT *, CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ','), ',') END AS fs
    FROM text_lines
  )
),
terms AS (
  SELECT line_id, source, written_at, pos,
         regexp_replace(upper(replace(field, 'ß', 'SS')), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS term
  FROM fields
)"""

EXPLODE_TERMS = "WITH " + _FIELDS + "\nSELECT line_id, pos::INTEGER AS pos, field FROM fields"
NORMALIZE_TERMS = "WITH " + _FIELDS + "\nSELECT line_id, pos::INTEGER AS pos, term FROM terms"
WORD_COUNT = "WITH " + _FIELDS + "\nSELECT term, count(*)::BIGINT AS n FROM terms GROUP BY term"
TERM_COUNTS_BY_SOURCE = "WITH " + _FIELDS + "\nSELECT source, term, count(*)::BIGINT AS n FROM terms GROUP BY ALL"
TERM_LINE_FREQUENCY = "WITH " + _FIELDS + """
SELECT term, count(DISTINCT line_id)::BIGINT AS n_lines, count(*)::BIGINT AS n FROM terms GROUP BY term"""
TOP_TERMS = "WITH " + _FIELDS + """,
c AS (SELECT term, count(*)::BIGINT AS n FROM terms GROUP BY term),
r AS (SELECT row_number() OVER (ORDER BY n DESC, term) AS rank, term, n FROM c)
SELECT rank::INTEGER AS rank, term, n FROM r WHERE rank <= 20"""
DISTINCT_TERM_COUNT = "WITH " + _FIELDS + """
SELECT count(DISTINCT term)::BIGINT AS n_terms, count(*)::BIGINT AS n_occurrences FROM terms"""
TERM_COUNTS_BY_DAY = "WITH " + _FIELDS + """
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, term, count(*)::BIGINT AS n FROM terms GROUP BY ALL"""

_DOC_LINES = """
doc_lines AS (
  SELECT doc_id, generate_subscripts(ps, 1) - 1 AS line_no, unnest(ps) AS value
  FROM (
    SELECT doc_id, CASE WHEN ends_with(text, chr(10)) THEN string_split(text, chr(10))[1:-2]
                        ELSE string_split(text, chr(10)) END AS ps
    FROM documents WHERE text IS NOT NULL
  )
)"""

DOCUMENT_TEXT_LINES = "WITH " + _DOC_LINES + "\nSELECT doc_id, line_no::INTEGER AS line_no, value FROM doc_lines"

WORD_COUNT_FROM_DOCUMENTS = "WITH " + _DOC_LINES + """,
fields AS (
  SELECT unnest(CASE WHEN value <> '' AND rtrim(value, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ','), ',') END) AS field
  FROM doc_lines
)
SELECT regexp_replace(upper(replace(field, 'ß', 'SS')), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS term,
       count(*)::BIGINT AS n
FROM fields GROUP BY 1"""


NEXT_WORD_ACCURACY = "WITH " + _KEPT + f""",
split AS (
  SELECT *, ('0x' || substr(md5('test:' || record_id), 1, 8))::BIGINT % 10 = 0 AS test, {_fold(42)} AS fold FROM kept
),
counts AS (
  SELECT ngram, count(*) FILTER (WHERE fold = 0) AS c0, count(*) FILTER (WHERE fold = 1) AS c1
  FROM split WHERE NOT test GROUP BY ngram
)""" + _MODEL + """,
ranks AS (
  SELECT toks[1:2] AS prefix, toks[1:3] AS trigram, row_number() OVER (PARTITION BY toks[1:2] ORDER BY probability DESC, ngram) AS r
  FROM prob
),
asked AS (
  SELECT (SELECT min(r) FROM ranks WHERE trigram = tokens[1:3]) AS r, tokens[1:2] IN (SELECT prefix FROM ranks) AS known
  FROM split WHERE test
)
SELECT count(*) AS n_test, count(*) FILTER (WHERE known) AS n_known_prefix, count(*) FILTER (WHERE r = 1) AS n_top1,
       count(*) FILTER (WHERE r <= 5) AS n_top5, count(*) FILTER (WHERE r = 1) / nullif(count(*), 0) AS top1_share,
       count(*) FILTER (WHERE r <= 5) / nullif(count(*), 0) AS top5_share, avg(coalesce(1 / r, 0)) AS mean_reciprocal_rank
FROM asked"""

HELD_OUT_CROSS_ENTROPY = "WITH " + _KEPT + """,
split AS (SELECT ngram, ('0x' || substr(md5('42:' || record_id), 1, 8))::BIGINT AS h FROM kept),
g AS (
  SELECT ngram, count(*) FILTER (WHERE h % 2 = 0 AND h // 2 % 2 = 0) AS a, count(*) FILTER (WHERE h % 2 = 0 AND h // 2 % 2 = 1) AS b,
         count(*) FILTER (WHERE h % 2 = 1) AS c
  FROM split GROUP BY ngram
),
scores AS (
  SELECT 'add_one' AS method, c, (a + b + 1)::DOUBLE AS s FROM g
  UNION ALL
  SELECT 'deleted', c, (sum(b) OVER (PARTITION BY a) + sum(a) OVER (PARTITION BY b))::DOUBLE
                       / (count(*) OVER (PARTITION BY a) + count(*) OVER (PARTITION BY b)) FROM g
),
shares AS (SELECT method, c, s / sum(s) OVER (PARTITION BY method) AS p FROM scores)
SELECT method, sum(c)::BIGINT AS n_records,
       CASE WHEN count(*) FILTER (WHERE c > 0 AND p = 0) > 0 THEN 'Infinity'::DOUBLE
            ELSE -sum(CASE WHEN c > 0 AND p > 0 THEN c * ln(p) END) / nullif(sum(c), 0) END AS cross_entropy
FROM shares GROUP BY method"""


def _list_row(table: str) -> str:
    model = (_COUNTS + _MODEL).replace("FROM stop_words ", f"FROM {table} ")
    return f"""SELECT * FROM (WITH {model}
SELECT '{table}' AS list_name, (SELECT count(*) FROM ngram_lines) AS n_input, coalesce(sum(c0 + c1), 0)::BIGINT AS n_kept,
       coalesce(sum(c0 + c1), 0) / nullif((SELECT count(*) FROM ngram_lines), 0) AS kept_share,
       -sum((c0 + c1) * ln(probability)) / sum(c0 + c1) AS cross_entropy
FROM prob)"""


STOP_LIST_COMPARISON = _list_row("stop_words") + "\nUNION ALL\n" + _list_row("stop_words_alt")

_PRINTED = "WITH " + _RAW + f""",
once AS (SELECT DISTINCT ON (shard, key) tokens, ngram, string_split(value, {TAB}) AS f FROM tok),
lines AS (
  SELECT ngram, tokens, TRY_CAST(f[2] AS BIGINT) AS year, TRY_CAST(f[3] AS BIGINT) AS matches
  FROM once
  WHERE len(tokens) >= 3 AND NOT list_has_any(tokens, {_STOP_LIST})
    AND regexp_full_match(f[2], '[0-9]+') AND regexp_full_match(f[3], '[0-9]+')
),
usable AS (SELECT * FROM lines WHERE year IS NOT NULL AND matches IS NOT NULL)"""

YEARLY_NGRAM_USAGE = _PRINTED + """,
counts AS (SELECT ngram, year, sum(matches) AS n FROM usable GROUP BY ALL)
SELECT ngram, year, n::DECIMAL(38, 0) AS n_occurrences, n::DOUBLE / nullif(sum(n) OVER (PARTITION BY year), 0)::DOUBLE AS year_share
FROM counts"""

NEXT_WORDS_BY_DECADE = _PRINTED + """,
counts AS (
  SELECT array_to_string(tokens[1:2], ' ') AS prefix, year // 10 * 10 AS decade, tokens[3] AS word, sum(matches) AS n FROM usable GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY prefix, decade ORDER BY n DESC, word) AS rank, sum(n) OVER (PARTITION BY prefix, decade) AS total
  FROM counts
)
SELECT prefix, decade, rank::INTEGER AS rank, word, n::DECIMAL(38, 0) AS n_occurrences, n::DOUBLE / nullif(total, 0)::DOUBLE AS share
FROM ranked WHERE rank <= 5"""

PHRASE_COMPLETION = "WITH RECURSIVE " + _COUNTS + _MODEL + """,
best AS (
  SELECT array_to_string(toks[1:2], ' ') AS prefix, toks[2] AS second, toks[3] AS word FROM prob
  QUALIFY row_number() OVER (PARTITION BY toks[1:2] ORDER BY probability DESC, ngram) = 1
),
grown AS (
  SELECT prefix, prefix || ' ' || word AS phrase, 1 AS n_added, second || ' ' || word AS last
  FROM best WHERE prefix IN (SELECT prefix FROM prefix_requests)
  UNION ALL
  SELECT g.prefix, g.phrase || ' ' || b.word, n_added + 1, b.second || ' ' || b.word
  FROM grown g JOIN best b ON g.last = b.prefix WHERE n_added < 10
)
SELECT prefix, phrase, n_added::INTEGER AS n_added FROM grown
QUALIFY row_number() OVER (PARTITION BY prefix ORDER BY n_added DESC) = 1"""


def _ranked_report(table: str) -> str:
    return f"""(
  SELECT ngram, max(p) AS p, array_to_string(string_split(ngram, ' ')[1:2], ' ') AS prefix,
         row_number() OVER (PARTITION BY array_to_string(string_split(ngram, ' ')[1:2], ' ') ORDER BY max(p) DESC, ngram) AS r
  FROM (
    SELECT f[1] AS ngram, TRY_CAST(f[2] AS DOUBLE) AS p FROM (SELECT string_split(value, {TAB}) AS f FROM {table})
    WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
      AND len(string_split(rtrim(f[1], ' '), ' ')) >= 3
  )
  WHERE isfinite(p) GROUP BY ngram
)"""


REPORT_CHANGES = f"""
SELECT coalesce(o.ngram, n.ngram) AS ngram, coalesce(o.prefix, n.prefix) AS prefix, o.r AS old_rank, n.r AS new_rank,
       o.p AS old_probability, n.p AS new_probability
FROM {_ranked_report('probability_lines_previous')} o FULL JOIN {_ranked_report('probability_lines')} n ON o.ngram = n.ngram
WHERE o.r IS DISTINCT FROM n.r OR o.p IS DISTINCT FROM n.p"""


def all_reference_sql() -> dict[str, str]:
    """Reference SQL keyed by query name."""
    return {
        "trigram_model": TRIGRAM_MODEL,
        "fold_counts_step": FOLD_COUNTS,
        "stage_tsv_roundtrip": FOLD_COUNTS,
        "corpus_total": CORPUS_TOTAL,
        "count_of_counts": COUNT_OF_COUNTS,
        "adjusted_counts": ADJUSTED_COUNTS,
        "class_parameters_step": CLASS_PARAMETERS_STEP,
        "probability_step": PROBABILITY_STEP,
        "sort_report_step": SORT_REPORT_STEP,
        "resume_from_counts": RESUME_FROM_COUNTS,
        "resume_from_parameters": RESUME_FROM_PARAMETERS,
        "trigram_model_from_documents": TRIGRAM_MODEL_FROM_DOCUMENTS,
        "unpivot_contributions": UNPIVOT_CONTRIBUTIONS,
        "wide_parameters": WIDE_PARAMETERS,
        "pivot_parameters": PIVOT_PARAMETERS,
        "deleted_estimate": DELETED_ESTIMATE,
        "model_consistency_checks": MODEL_CONSISTENCY_CHECKS,
        "fold_balance": FOLD_BALANCE,
        "frequency_spectrum": FREQUENCY_SPECTRUM,
        "seed_stability": SEED_STABILITY,
        "model_cross_entropy": MODEL_CROSS_ENTROPY,
        "top_ngrams_by_count": TOP_NGRAMS_BY_COUNT,
        "top_k_continuations": TOP_K_CONTINUATIONS,
        "conditional_next_word": CONDITIONAL_NEXT_WORD,
        "prefix_fanout": PREFIX_FANOUT,
        "top_continuations_from_saved": TOP_CONTINUATIONS_FROM_SAVED,
        "split_prefix_word": SPLIT_PREFIX_WORD,
        "predict_next_word": PREDICT_NEXT_WORD,
        "unanswered_requests": UNANSWERED_REQUESTS,
        "request_coverage_by_client": REQUEST_COVERAGE_BY_CLIENT,
        "request_popularity": REQUEST_POPULARITY,
        "next_word_report_for_prefixes": NEXT_WORD_REPORT_FOR_PREFIXES,
        "scan_raw_records": SCAN_RAW_RECORDS,
        "parse_ngram_records": PARSE_NGRAM_RECORDS,
        "filter_min_tokens": FILTER_MIN_TOKENS,
        "filter_stop_words": FILTER_STOP_WORDS,
        "assign_folds": ASSIGN_FOLDS,
        "ngram_records_from_text": NGRAM_RECORDS_FROM_TEXT,
        "corpus_statistics": CORPUS_STATISTICS,
        "shard_statistics": SHARD_STATISTICS,
        "rejected_records_by_reason": REJECTED_RECORDS_BY_REASON,
        "stop_word_hits": STOP_WORD_HITS,
        "sampled_corpus_statistics": SAMPLED_CORPUS_STATISTICS,
        "upsert_raw_records": UPSERT_RAW_RECORDS,
        "parse_saved_counts": PARSE_SAVED_COUNTS,
        "parse_saved_parameters": PARSE_SAVED_PARAMETERS,
        "parse_saved_probabilities": PARSE_SAVED_PROBABILITIES,
        "saved_stage_validation": SAVED_STAGE_VALIDATION,
        "upsert_fold_counts": UPSERT_FOLD_COUNTS,
        "word_count": WORD_COUNT,
        "word_count_from_documents": WORD_COUNT_FROM_DOCUMENTS,
        "document_text_lines": DOCUMENT_TEXT_LINES,
        "explode_terms": EXPLODE_TERMS,
        "normalize_terms": NORMALIZE_TERMS,
        "term_counts_by_source": TERM_COUNTS_BY_SOURCE,
        "term_line_frequency": TERM_LINE_FREQUENCY,
        "top_terms": TOP_TERMS,
        "distinct_term_count": DISTINCT_TERM_COUNT,
        "term_counts_by_day": TERM_COUNTS_BY_DAY,
        "trigram_model_in_steps": TRIGRAM_MODEL,
        "next_word_accuracy": NEXT_WORD_ACCURACY,
        "held_out_cross_entropy": HELD_OUT_CROSS_ENTROPY,
        "stop_list_comparison": STOP_LIST_COMPARISON,
        "yearly_ngram_usage": YEARLY_NGRAM_USAGE,
        "next_words_by_decade": NEXT_WORDS_BY_DECADE,
        "phrase_completion": PHRASE_COMPLETION,
        "report_changes": REPORT_CHANGES,
    }
