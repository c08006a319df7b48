"""The feedback tables written as DuckDB SQL over the landed tables, for checking the Spark jobs."""

from feedloom.plans.facts_sql import CHOSEN_SQL, OCCURRENCES_CTE, param_sql
from feedloom.sources.numbered_feed_sql import RECORDS_CTE

# Ratings and responses per ticket.
TICKET_FEEDBACK_SQL = """
WITH rated AS (
    SELECT nullif(split_part(ticket_id, '_', 1), '') AS ticket, nullif(split_part(agent_name, '_', 1), '') AS agent, *
    FROM rating_loaded
),
ratings AS (
    SELECT ticket, count(DISTINCT (survey_id, id)) FILTER (survey IS NOT NULL) AS ratings,
           count(DISTINCT (survey_id, id)) FILTER (survey = 'Плохо') AS negative,
           list_sort(list(DISTINCT agent) FILTER (agent IS NOT NULL)) AS agents, max(mscw_dttm) AS last_rated
    FROM rated WHERE ticket IS NOT NULL GROUP BY ticket
),
responses AS (
    SELECT nullif(split_part(ticket_value, '_', 1), '') AS ticket, count(DISTINCT id) AS responses,
           list_sort(list(DISTINCT ownerid_value) FILTER (ownerid_value IS NOT NULL)) AS owners,
           max(start_date) AS last_started
    FROM fact_loaded GROUP BY ALL HAVING ticket IS NOT NULL
)
SELECT ticket, coalesce(ratings, 0) AS ratings, coalesce(negative, 0) AS negative, coalesce(agents, []) AS agents,
       last_rated, coalesce(responses, 0) AS responses, coalesce(owners, []) AS owners, last_started
FROM ratings FULL JOIN responses USING (ticket)"""

# The newest copy of each completed response, with its answers as JSON.
_PICKED = RECORDS_CTE + """,
picked AS (
    SELECT records.survey_id, id_num, ticket, record_time, q22, q28, rec -> '$.survey_data' AS survey_data
    FROM records JOIN raw_records USING (fetch_id, pos)
    WHERE status = 'Complete' AND id_num IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY records.survey_id, id_num
                               ORDER BY records.fetched_at DESC, fetch_id DESC, pos) = 1
)"""

# Answered questions of one feed, chosen options and text answers of the other.
ANSWERS_BOTH_FEEDS_SQL = _PICKED + """,
members AS (
    SELECT *, unnest(json_keys(survey_data)) AS name FROM picked WHERE json_type(survey_data) = 'OBJECT'
),
""" + OCCURRENCES_CTE + f""",
asked AS (
    SELECT r.survey_id AS survey_id, r.id AS id, {param_sql('ticket', 'r.additional_params')} AS ticket,
           TIMESTAMP '1970-01-01 03:00:00' + to_seconds(r.start_date) AS mscw_dttm, unnest(r.answer) AS q
    FROM latest WHERE r.id IS NOT NULL
),
given AS (
    SELECT *, unnest(list_append(list_transform(list_filter(coalesce(q.question_answer.answer.options, []),
                                                            lambda o: {CHOSEN_SQL.format(v='o.answer_value')}),
                                                lambda o: o.option_name), q.question_answer.answer.answer_text)) AS answer
    FROM asked
)
SELECT 'numbered' AS feed, survey_id, id_num AS id, TRY_CAST(name AS BIGINT) AS question_id,
       json_extract_string(survey_data, '$."' || name || '".answer') AS answer, ticket,
       record_time + INTERVAL 8 HOUR AS mscw_dttm
FROM members WHERE answer IS NOT NULL
UNION ALL
SELECT 'offset', survey_id, id, q.question_id, answer, ticket, mscw_dttm FROM given WHERE answer IS NOT NULL"""

# Words of negative comments against those of the others.
COMPLAINT_WORDS_SQL = _PICKED + r""",
said AS (
    SELECT survey_id, q22 = 'Плохо' AS bad,
           list_distinct(regexp_extract_all(lower(q28), '\p{L}[\p{L}\p{M}]*')) AS words
    FROM picked WHERE q22 IS NOT NULL AND regexp_matches(q28, '\p{L}')
),
totals AS (
    SELECT survey_id, count(*) FILTER (bad) AS all_negative, count(*) FILTER (NOT bad) AS all_other FROM said GROUP BY ALL
),
words AS (SELECT survey_id, bad, unnest(words) AS word FROM said)
SELECT survey_id, word, count(*) FILTER (bad) AS negative, count(*) FILTER (NOT bad) AS other,
       negative / any_value(all_negative) AS negative_share, other / nullif(any_value(all_other), 0) AS other_share
FROM words JOIN totals USING (survey_id) GROUP BY survey_id, word HAVING count(*) FILTER (bad) > 0"""
