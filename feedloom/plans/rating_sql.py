"""The rating jobs written as DuckDB SQL over the landed tables, for checking the Spark jobs."""

from feedloom.sources.numbered_feed_sql import AGENT_NAME_SQL, RECORDS_CTE, TICKET_ID_SQL

_WIDTH = 100
_TEXT = ["status", "country", "city", "survey", "ticket_id", "agent_name"]

# Reject reason of a shaped candidate: id first, then the first over-wide text column.
_REASON = ("CASE WHEN id_num IS NULL THEN 'id' "
           + " ".join(f"WHEN length({c}) > {_WIDTH} THEN '{c}'" for c in _TEXT)
           + " END")


def _candidates(incremental: bool) -> str:
    """CTEs ending in ``candidates``: one shaped copy per survey and integer id, with ``reason``."""
    if incremental:
        kept = """
kept AS (
    SELECT r.* FROM records r
    LEFT JOIN (SELECT survey_id, max(mscw_dttm) - INTERVAL 8 HOUR AS cursor
               FROM rating_loaded GROUP BY survey_id) c USING (survey_id)
    WHERE r.status = 'Complete'
      AND (c.cursor IS NULL OR r.record_time >= c.cursor)
      AND NOT EXISTS (SELECT 1 FROM rating_loaded l
                      WHERE l.survey_id = r.survey_id AND l.id = r.id_num)
),"""
    else:
        kept = """
kept AS (SELECT * FROM records WHERE status = 'Complete'),"""
    return RECORDS_CTE + "," + kept + f"""
one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY survey_id, coalesce(id_num::VARCHAR, id)
                                     ORDER BY fetched_at DESC, fetch_id DESC, pos) AS rn
        FROM kept) WHERE rn = 1
),
shaped AS (
    SELECT survey_id, id, id_num, status, country, city, q22 AS survey,
           {TICKET_ID_SQL} AS ticket_id, {AGENT_NAME_SQL} AS agent_name,
           record_time + INTERVAL 8 HOUR AS mscw_dttm
    FROM one
),
candidates AS (SELECT *, {_REASON} AS reason FROM shaped)"""


_ACCEPTED = """
SELECT survey_id, id_num AS id, status, country, city, survey, ticket_id, agent_name,
       mscw_dttm
FROM candidates WHERE reason IS NULL"""

# New completed responses a load appends to the rating target.
RATING_LOAD_SQL = _candidates(True) + _ACCEPTED

# All distinct completed responses, ignoring the target.
RATING_BACKFILL_SQL = _candidates(False) + _ACCEPTED

# Candidates of a load that the target cannot take, with the first rule broken.
RATING_REJECTS_SQL = _candidates(True) + """
SELECT survey_id, id AS id_text, reason FROM candidates WHERE reason IS NOT NULL"""

# The target after one load: every existing row plus the appended rows.
RATING_TARGET_AFTER_LOAD_SQL = _candidates(True) + """
SELECT id, status, country, city, survey, ticket_id, agent_name, mscw_dttm, survey_id
FROM rating_loaded
UNION ALL
SELECT id_num, status, country, city, survey, ticket_id, agent_name, mscw_dttm, survey_id
FROM candidates WHERE reason IS NULL"""

# The target with every landed response in its newest copy, and repeated rows of the others made one.
RATING_TARGET_REPAIR_SQL = _candidates(False) + f""",
newest AS ({_ACCEPTED}),
columns_ AS (
    SELECT id, status, country, city, survey, ticket_id, agent_name, mscw_dttm, survey_id FROM newest
    UNION ALL
    SELECT DISTINCT id, status, country, city, survey, ticket_id, agent_name, mscw_dttm, survey_id
    FROM rating_loaded l
    WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.survey_id = l.survey_id AND n.id = l.id)
)
SELECT * FROM columns_"""

# Every completed record in the target's row shape; repeats kept.
RATING_RESHAPE_SQL = RECORDS_CTE + f"""
SELECT fetch_id, pos, id_num AS id, status, country, city, q22 AS survey,
       {TICKET_ID_SQL} AS ticket_id, {AGENT_NAME_SQL} AS agent_name,
       record_time + INTERVAL 8 HOUR AS mscw_dttm
FROM records WHERE status = 'Complete'"""

# A second load over the same pages appends nothing.
RATING_LOAD_RERUN_SQL = _candidates(True) + _ACCEPTED + " AND false"

# One current copy of every response on any page, with its copy and run counts.
RATING_LATEST_RESPONSES_SQL = RECORDS_CTE + """
SELECT survey_id, id, status, date_submitted, fetch_id, copies, runs FROM (
    SELECT survey_id, id, status, date_submitted, fetch_id,
           count(*) OVER w AS copies,
           row_number() OVER (PARTITION BY survey_id, id
                              ORDER BY fetched_at DESC, fetch_id DESC, pos) AS rn
    FROM records
    WINDOW w AS (PARTITION BY survey_id, id)
) x
JOIN (SELECT survey_id, id, count(DISTINCT run_id) AS runs FROM records GROUP BY ALL) r
USING (survey_id, id)
WHERE rn = 1"""
