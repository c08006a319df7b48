"""Offset-feed views written as DuckDB SQL over the landed tables, for checking the Spark jobs."""

from feedloom.plans.facts_sql import CHOSEN_SQL, OCCURRENCES_CTE

_W = "WITH " + OCCURRENCES_CTE

# One row per response occurrence with offsets and array sizes.
SCAN_OFFSET_PAGES_SQL = _W + """
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, run_id, request_offset, r.id AS id,
       r.survey_id AS survey_id, r.start_date AS start_date, r.finish_date AS finish_date,
       r.status AS status, CAST(len(r.additional_params) AS INTEGER) AS n_params,
       CAST(len(r.answer) AS INTEGER) AS n_questions
FROM occurrences"""

_QUESTIONS = _W + """,
questions AS (
    SELECT fetch_id, pos, r.id AS answer_id, unnest(r.answer) AS q,
           unnest(range(len(r.answer))) AS q_pos
    FROM occurrences
)"""

# One row per question of every response occurrence.
EXPLODE_QUESTIONS_SQL = _QUESTIONS + """
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, CAST(q_pos AS INTEGER) AS q_pos, answer_id,
       q.question_id AS question_id, q.question_name AS question_name,
       q.question_answer.answer.answer_text AS answer_text,
       q.question_answer.answer.options IS NOT NULL AS has_options
FROM questions"""

# One row per option of every question with an options list.
EXPLODE_OPTIONS_SQL = _QUESTIONS + """,
options AS (
    SELECT fetch_id, pos, q_pos, answer_id, q.question_id AS question_id,
           unnest(q.question_answer.answer.options) AS o,
           unnest(range(len(q.question_answer.answer.options))) AS o_pos
    FROM questions
)
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, CAST(q_pos AS INTEGER) AS q_pos,
       CAST(o_pos AS INTEGER) AS o_pos, answer_id, question_id,
       o.option_name AS option_name, o.answer_value AS answer_value
FROM options"""

# One row per additional parameter of every response occurrence.
EXPLODE_PARAMS_SQL = _W + """,
params AS (
    SELECT fetch_id, pos, r.id AS answer_id, unnest(r.additional_params) AS p,
           unnest(range(len(r.additional_params))) AS p_pos
    FROM occurrences
)
SELECT fetch_id, CAST(pos AS INTEGER) AS pos, CAST(p_pos AS INTEGER) AS p_pos, answer_id,
       p.name AS name, p.value AS value
FROM params"""

# The kept copy of each response id with its copy count.
DETAIL_LATEST_RESPONSES_SQL = _W + """
SELECT l.r.id AS id, l.r.survey_id AS survey_id, l.r.start_date AS start_date,
       l.r.finish_date AS finish_date, l.r.status AS status, l.fetch_id AS fetch_id,
       CAST(len(l.r.answer) AS INTEGER) AS n_questions, c.copies AS copies
FROM latest l
JOIN (SELECT r.id AS id, count(*) AS copies FROM occurrences GROUP BY ALL) c
  ON c.id IS NOT DISTINCT FROM l.r.id"""

# Chosen options of the latest copy of each response.
SELECTED_OPTIONS_SQL = _W + """,
questions AS (SELECT r.id AS answer_id, unnest(r.answer) AS q FROM latest),
options AS (
    SELECT answer_id, q.question_id AS question_id,
           unnest(q.question_answer.answer.options) AS o
    FROM questions
)
SELECT answer_id, question_id, o.option_name AS option_name
FROM options WHERE """ + CHOSEN_SQL.format(v="o.answer_value")

_PARAMS = _W + """,
params AS (
    SELECT r.id AS answer_id, unnest(r.additional_params) AS p,
           unnest(range(len(r.additional_params))) AS p_pos
    FROM latest
),
named AS (
    SELECT answer_id, lower(p.name) AS name, p.value AS value, p_pos
    FROM params WHERE p.name IS NOT NULL
),
firsts AS (
    SELECT answer_id, name,
           arg_min(value, p_pos) FILTER (WHERE value IS NOT NULL) AS value
    FROM named GROUP BY answer_id, name
)"""

# Per response and lower-cased parameter name, the first non-null value.
PARAMS_FIRST_VALUE_SQL = _PARAMS + """
SELECT answer_id, name, value FROM firsts"""

# Owner id, ticket and utm_source values as columns, per response with a named parameter.
PARAMS_PIVOT_SQL = _PARAMS + """
SELECT answer_id,
       max(CASE WHEN name = 'ownerid' THEN value END) AS ownerid_value,
       max(CASE WHEN name = 'ticket' THEN value END) AS ticket_value,
       max(CASE WHEN name = 'utm_source' THEN value END) AS utm_source_value
FROM firsts GROUP BY answer_id"""

# UTC wall times of the latest copy of each response.
RESPONSE_TIMES_UTC_SQL = _W + """,
t AS (
    SELECT r.id AS id, r.start_date AS start_date,
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(r.start_date) AS start_ts,
           TIMESTAMP '1970-01-01 00:00:00' + to_seconds(r.finish_date) AS finish_ts
    FROM latest
)
SELECT id, start_date, start_ts, finish_ts, CAST(start_ts AS DATE) AS start_day,
       strftime(start_ts, '%H:%M:%S') AS start_time
FROM t"""

# Rank within survey, newest start first, then greatest id.
RESPONSES_NEWEST_FIRST_SQL = _W + """
SELECT r.id AS id, r.survey_id AS survey_id, r.start_date AS start_date,
       row_number() OVER (PARTITION BY r.survey_id
                          ORDER BY r.start_date DESC NULLS LAST, r.id DESC) AS rank
FROM latest"""

# Per survey of the answer-fact target, the latest start as the next date filter.
CURSOR_FROM_EPOCH_SQL = """
SELECT survey_id, max(start_date) AS max_start,
       TIMESTAMP '1970-01-01 00:00:00' + to_seconds(max(start_date)) AS cursor,
       strftime(TIMESTAMP '1970-01-01 00:00:00' + to_seconds(max(start_date)),
                '%Y-%m-%d %H:%M:%S') AS cursor_text
FROM fact_loaded GROUP BY survey_id"""
