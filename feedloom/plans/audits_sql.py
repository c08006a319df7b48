"""Numbered-feed checks written as DuckDB SQL over the landed tables, for checking the Spark jobs."""

from feedloom.sources.numbered_feed_sql import AGENT_NAME_SQL, RECORDS_CTE, TICKET_ID_SQL

_WALL = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

# One row per record of every usable page.
SCAN_NUMBERED_PAGES_SQL = RECORDS_CTE + """
SELECT fetch_id, pos, run_id, survey_id, page, id, status, date_submitted, country, city
FROM records"""

_USABLE = """(http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND json_type(body, '$.data') = 'ARRAY')"""


def _int(path: str) -> str:
    v = f"json_extract(body, '{path}')"
    return (f"CASE WHEN json_type({v}) IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST({v} AS BIGINT) END")


# Envelope numbers and record count of every page fetch.
PAGE_ENVELOPES_SQL = f"""
WITH parsed AS (
    SELECT fetch_id, {_int('$.total_count')} AS total_count,
           {_int('$.total_pages')} AS total_pages, {_int('$.page')} AS page_reported,
           CAST(json_array_length(body, '$.data') AS BIGINT) AS records
    FROM rating_pages WHERE {_USABLE}
)
SELECT p.fetch_id, x.fetch_id IS NOT NULL AS parsed, x.total_count, x.total_pages,
       x.page_reported, x.records
FROM rating_pages p LEFT JOIN parsed x ON x.fetch_id = p.fetch_id"""

# Unusable page fetches with the first reason that applies.
PAGE_QUARANTINE_SQL = f"""
WITH usable AS (SELECT fetch_id FROM rating_pages WHERE {_USABLE})
SELECT * FROM (
    SELECT fetch_id, run_id, survey_id, page, http_status,
           CASE WHEN http_status <> 200 THEN 'http'
                WHEN body IS NULL OR body = '' THEN 'empty'
                WHEN fetch_id NOT IN (SELECT fetch_id FROM usable) THEN 'malformed' END AS reason
    FROM rating_pages) WHERE reason IS NOT NULL"""

# One current copy of every response with its fetch and run counts.
RATING_LATEST_RESPONSES_SQL = RECORDS_CTE + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY survey_id, id
                                 ORDER BY fetched_at DESC, fetch_id DESC, pos) AS rn,
           count(*) OVER (PARTITION BY survey_id, id) AS copies
    FROM records
),
runs AS (SELECT survey_id, id, count(DISTINCT run_id) AS runs FROM records GROUP BY ALL)
SELECT r.survey_id, r.id, r.status, r.date_submitted, r.fetch_id, r.copies, u.runs
FROM ranked r JOIN runs u
  ON u.survey_id = r.survey_id AND u.id IS NOT DISTINCT FROM r.id
WHERE rn = 1"""

# Responses that two or more runs fetched.
CURSOR_BOUNDARY_REPEATS_SQL = RECORDS_CTE + """
SELECT survey_id, id, count(DISTINCT run_id) AS runs, count(*) AS copies
FROM records GROUP BY survey_id, id HAVING count(DISTINCT run_id) >= 2"""

_RUN_CURSORS = f"""
run_cursors AS (
    SELECT run_id, max(CASE WHEN regexp_full_match(left(replace(date_from, '+', ' '), 19), {_WALL})
                            THEN TRY_CAST(left(replace(date_from, '+', ' '), 19) AS TIMESTAMP)
                       END) AS run_cursor
    FROM feed_probes GROUP BY run_id
)"""

# Occurrences whose submit time lies before their run's cursor.
LATE_RECORDS_SQL = RECORDS_CTE + "," + _RUN_CURSORS + """
SELECT r.fetch_id, r.pos, r.run_id, r.survey_id, r.id, r.record_time, c.run_cursor,
       CAST(epoch(c.run_cursor) - epoch(r.record_time) AS BIGINT) AS late_by_seconds
FROM records r JOIN run_cursors c USING (run_id)
WHERE r.record_time < c.run_cursor"""

# Completed responses never loaded whose earliest time is below the survey's cursor.
ROWS_BEHIND_CURSOR_SQL = RECORDS_CTE + """,
fresh AS (
    SELECT survey_id, id, min(record_time) AS record_time FROM records r
    WHERE status = 'Complete'
      AND NOT EXISTS (SELECT 1 FROM rating_loaded l
                      WHERE l.survey_id = r.survey_id AND l.id = r.id_num)
    GROUP BY survey_id, id
),
cursors AS (
    SELECT survey_id, max(mscw_dttm) - INTERVAL 8 HOUR AS cursor
    FROM rating_loaded GROUP BY survey_id
)
SELECT f.survey_id, f.id, f.record_time, c.cursor
FROM fresh f JOIN cursors c USING (survey_id)
WHERE f.record_time < c.cursor"""

# Target rows stored more than once.
TARGET_REPEATED_ROWS_SQL = """
SELECT id, status, country, city, survey, ticket_id, agent_name, mscw_dttm, survey_id,
       count(*) AS copies
FROM rating_loaded GROUP BY ALL HAVING count(*) >= 2"""

# Responses of the rating target stored with two or more distinct rows.
TARGET_KEY_CONFLICTS_SQL = """
SELECT * FROM (
    SELECT survey_id, id, status, country, city, survey, ticket_id, agent_name, mscw_dttm,
           count(*) AS rows, count(*) OVER (PARTITION BY survey_id, id) AS versions
    FROM rating_loaded
    GROUP BY survey_id, id, status, country, city, survey, ticket_id, agent_name, mscw_dttm
) WHERE versions >= 2"""

# Every distinct ticket split once and into tokens.
TICKET_SPLIT_SQL = RECORDS_CTE + f"""
SELECT ticket, {TICKET_ID_SQL} AS ticket_id, {AGENT_NAME_SQL} AS agent_name,
       split_part(ticket, '_', 1) AS ticket_number, str_split(ticket, '_')[2] AS agent
FROM (SELECT DISTINCT ticket FROM records WHERE ticket IS NOT NULL)"""

# Every distinct submit time split into pieces and read as a zone-less time.
SUBMITTED_TIME_PARSE_SQL = RECORDS_CTE + f"""
SELECT date_submitted,
       str_split(date_submitted, ' ')[1] AS date_part,
       str_split(date_submitted, ' ')[2] AS time_part,
       CASE WHEN len(str_split(date_submitted, ' ')) >= 3
            THEN array_to_string(str_split(date_submitted, ' ')[3:], ' ') END AS zone,
       CASE WHEN regexp_full_match(left(date_submitted, 19), {_WALL})
            THEN TRY_CAST(left(date_submitted, 19) AS TIMESTAMP) END AS local_time,
       CASE WHEN regexp_full_match(left(date_submitted, 19), {_WALL})
            THEN TRY_CAST(left(date_submitted, 19) AS TIMESTAMP) + INTERVAL 8 HOUR END AS mscw_dttm,
       substr(date_submitted, 1, 10) AS cursor_date, substr(date_submitted, 12, 8) AS cursor_time
FROM (SELECT DISTINCT date_submitted FROM records WHERE date_submitted IS NOT NULL)"""

# Completed records at or after 2025-07-01 00:00:00.
RECORDS_SINCE_CURSOR_SQL = RECORDS_CTE + """
SELECT fetch_id, pos, survey_id, id, status, date_submitted, record_time
FROM records
WHERE status = 'Complete' AND record_time >= TIMESTAMP '2025-07-01 00:00:00'"""

# Completed records strictly after 2025-07-01 00:00:00.
RECORDS_SINCE_CURSOR_STRICT_SQL = RECORDS_CTE + """
SELECT fetch_id, pos, survey_id, id, status, date_submitted, record_time
FROM records
WHERE status = 'Complete' AND record_time > TIMESTAMP '2025-07-01 00:00:00'"""

# Per survey of the rating target: latest time, cursor and filter text.
CURSOR_FROM_TARGET_SQL = """
SELECT survey_id, max(mscw_dttm) AS max_mscw, max(mscw_dttm) - INTERVAL 8 HOUR AS cursor,
       strftime(max(mscw_dttm) - INTERVAL 8 HOUR, '%Y-%m-%d+%H:%M:%S') AS cursor_text
FROM rating_loaded GROUP BY survey_id"""

# Per run with a successful probe: reported count against completed records landed after its cursor.
RUN_COUNT_CHECK_SQL = RECORDS_CTE + f""",
probe AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id
                                     ORDER BY probed_at DESC, probe_id DESC) AS rn
        FROM feed_probes WHERE http_status = 200) WHERE rn = 1
),
timed AS (
    SELECT p.run_id, p.survey_id, p.total_count,
           CASE WHEN regexp_full_match(left(replace(p.date_from, '+', ' '), 19), {_WALL})
                THEN TRY_CAST(left(replace(p.date_from, '+', ' '), 19) AS TIMESTAMP) END AS cursor
    FROM probe p
)
SELECT t.run_id, t.survey_id, t.total_count,
       (SELECT count(DISTINCT r.id) FROM records r
        WHERE r.run_id = t.run_id AND r.status = 'Complete'
          AND (t.cursor IS NULL OR r.record_time > t.cursor)) AS received,
       (SELECT count(DISTINCT r.id) FROM records r
        WHERE r.run_id = t.run_id AND r.status = 'Complete'
          AND (t.cursor IS NULL OR r.record_time > t.cursor)) - t.total_count AS diff
FROM timed t"""

# Pages to fetch per successful probe with records, 500 per page.
PAGE_MANIFEST_SQL = """
SELECT probe_id, run_id, survey_id, CAST(unnest(range(1, CAST(ceil(total_count / 500) AS BIGINT) + 1)) AS INTEGER) AS page
FROM feed_probes WHERE http_status = 200 AND total_count > 0"""

# Probes whose reported page count misses pages at 500 per page.
PROBE_PAGE_SHORTFALL_SQL = """
SELECT * FROM (
    SELECT probe_id, run_id, survey_id, total_count, total_pages,
           CAST(ceil(total_count / 500) AS BIGINT) AS pages_needed,
           CAST(ceil(total_count / 500) AS BIGINT) - coalesce(total_pages, 0) AS pages_missed
    FROM feed_probes WHERE http_status = 200 AND total_count IS NOT NULL)
WHERE pages_missed > 0"""

# Pages a run reported but never landed in usable form.
MISSING_PAGES_SQL = f"""
WITH usable AS (
    SELECT run_id, survey_id, page, {_int('$.total_pages')} AS total_pages
    FROM rating_pages WHERE {_USABLE}
),
runs AS (
    SELECT run_id, max(survey_id) AS survey_id, max(total_pages) AS last_page
    FROM usable GROUP BY run_id
),
expected AS (
    SELECT run_id, survey_id, CAST(unnest(range(1, last_page + 1)) AS INTEGER) AS page
    FROM runs WHERE last_page >= 1
)
SELECT e.run_id, e.survey_id, e.page FROM expected e
WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.run_id = e.run_id AND u.page = e.page)"""
