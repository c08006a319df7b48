"""The answer-fact jobs written as DuckDB SQL over the landed tables, for checking the Spark jobs."""

# Whether an option's JSON flag token means "chosen": true, or a number equal to 1.
CHOSEN_SQL = ("(({v}) = 'true' OR (regexp_full_match({v}, "
              r"'-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
              " AND TRY_CAST({v} AS DOUBLE) = 1))")

# Every response occurrence with page keys and 0-based position.
OCCURRENCES_CTE = """
occurrences AS (
    SELECT fetch_id, run_id, survey_id AS page_survey_id, request_offset, fetched_at,
           unnest(answers) AS r, unnest(range(len(answers))) AS pos
    FROM detail_pages
),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY r.id
                                     ORDER BY fetched_at DESC, fetch_id DESC, pos) AS rn
        FROM occurrences) WHERE rn = 1
)"""


def param_sql(name: str, params: str = "params") -> str:
    """The first value of a response's parameter ``name``."""
    return (f"list_filter({params}, lambda p: lower(p.name) = '{name}' AND p.value IS NOT NULL)"
            f"[1].value")


def _facts(incremental: bool) -> str:
    if incremental:
        kept = """
kept AS (
    SELECT resp.* FROM resp
    LEFT JOIN (SELECT survey_id, max(start_date) AS cursor FROM fact_loaded GROUP BY ALL) c
      USING (survey_id)
    WHERE (c.cursor IS NULL OR resp.start_date >= c.cursor)
      AND NOT EXISTS (SELECT 1 FROM fact_loaded f WHERE f.id = resp.id)
),"""
    else:
        kept = "\nkept AS (SELECT * FROM resp),"
    chosen = CHOSEN_SQL.format(v="o.answer_value")
    return "WITH " + OCCURRENCES_CTE + f""",
resp AS (
    SELECT r.id AS id, r.survey_id AS survey_id, r.start_date AS start_date,
           r.finish_date AS finish_date, r.status AS status,
           r.additional_params AS params, r.answer AS answer
    FROM latest
),{kept}
headed AS (
    SELECT id, survey_id, start_date, finish_date, status,
           {param_sql('ownerid')} AS ownerid_text, {param_sql('ticket')} AS ticket_value, answer
    FROM kept
),
questions AS (
    SELECT id, survey_id, start_date, finish_date, status, ownerid_text, ticket_value,
           unnest(answer) AS q
    FROM headed WHERE len(answer) > 0
),
chosen AS (
    SELECT *, list_filter(q.question_answer.answer.options, lambda o: {chosen}) AS picks
    FROM questions
),
rows_ AS (
    SELECT id, survey_id, start_date, finish_date, status, ownerid_text, ticket_value,
           q.question_id AS question_id, q.question_name AS question_name,
           q.question_answer.answer.answer_text AS answer_text,
           unnest(picks).option_name AS option_name
    FROM chosen WHERE len(picks) > 0
    UNION ALL
    SELECT id, survey_id, start_date, finish_date, status, ownerid_text, ticket_value,
           q.question_id, q.question_name, q.question_answer.answer.answer_text, NULL
    FROM chosen WHERE picks IS NULL OR len(picks) = 0
    UNION ALL
    SELECT id, survey_id, start_date, finish_date, status, ownerid_text, ticket_value,
           NULL, NULL, NULL, NULL
    FROM headed WHERE answer IS NULL OR len(answer) = 0
),
candidates AS (
    SELECT *, CASE
        WHEN length(status) > 10 THEN 'status'
        WHEN ownerid_text IS NOT NULL AND NOT (regexp_full_match(ownerid_text, '-?[0-9]+')
             AND TRY_CAST(ownerid_text AS BIGINT) IS NOT NULL) THEN 'ownerid'
        WHEN length(ticket_value) > 100 THEN 'ticket_value'
        WHEN length(question_name) > 1000 THEN 'question_name'
        WHEN length(answer_text) > 2000 THEN 'answer_text'
        WHEN length(option_name) > 1000 THEN 'option_name'
      END AS reason
    FROM rows_
)"""


_ACCEPTED = """
SELECT id, survey_id, start_date, finish_date, status,
       TRY_CAST(ownerid_text AS BIGINT) AS ownerid_value, ticket_value, question_id,
       question_name, answer_text, option_name
FROM candidates WHERE reason IS NULL"""

# Every row a load considers, with the reason if the target cannot take it.
NEW_FACT_CANDIDATES_SQL = _facts(True) + """
SELECT * FROM candidates"""

# New responses' facts that a load appends.
ANSWER_FACTS_SQL = _facts(True) + _ACCEPTED

# Facts of every response, ignoring the target.
ANSWER_FACTS_BACKFILL_SQL = _facts(False) + _ACCEPTED

# The whole target after every response on a page was replaced by its newest copy.
ANSWER_FACTS_REFRESH_SQL = _facts(False) + f""",
fresh AS ({_ACCEPTED})
SELECT * FROM fresh
UNION ALL
SELECT id, survey_id, start_date, finish_date, status, ownerid_value, ticket_value, question_id,
       question_name, answer_text, option_name
FROM fact_loaded f WHERE NOT EXISTS (SELECT 1 FROM fresh WHERE fresh.id = f.id)"""

# Candidate facts the target cannot take, with the first rule broken.
FACT_REJECTS_SQL = _facts(True) + """
SELECT id, question_id, option_name, ownerid_text, reason
FROM candidates WHERE reason IS NOT NULL"""

# Rows of the answer-fact target stored more than once.
FACT_REPEATED_ROWS_SQL = """
SELECT id, survey_id, start_date, finish_date, status, ownerid_value, ticket_value,
       question_id, question_name, answer_text, option_name, count(*) AS copies
FROM fact_loaded GROUP BY ALL HAVING count(*) >= 2"""

# Responses of the answer-fact target stored with two or more distinct headers.
FACT_HEADER_CONFLICTS_SQL = """
SELECT * FROM (
    SELECT id, survey_id, start_date, finish_date, status, ownerid_value, ticket_value,
           count(*) AS rows, count(*) OVER (PARTITION BY id) AS versions
    FROM fact_loaded
    GROUP BY id, survey_id, start_date, finish_date, status, ownerid_value, ticket_value
) WHERE versions >= 2"""
