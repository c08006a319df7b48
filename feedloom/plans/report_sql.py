"""The negative-report jobs written as DuckDB SQL over the landed tables, for checking the Spark jobs."""

from feedloom.sources.numbered_feed_sql import RECORDS_CTE

_WALL = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _wall(text: str) -> str:
    return (f"CASE WHEN regexp_full_match(left({text}, 19), {_WALL}) "
            f"THEN TRY_CAST(left({text}, 19) AS TIMESTAMP) END")


def _sheet_time(text: str) -> str:
    joined = f"(substr({text}, 1, 10) || ' ' || substr({text}, 12, 8))"
    return (f"CASE WHEN regexp_full_match({joined}, {_WALL}) "
            f"THEN TRY_CAST({joined} AS TIMESTAMP) END")


# Per sheet: last filled row of cell B, its value and cursor, next row, newest time.
_SHEETS = f"""
last_rows AS (
    SELECT report_id, any_value(survey_id) AS survey_id,
           max(CASE WHEN col_b IS NOT NULL AND col_b <> '' THEN row_no END) AS last_row,
           max({_wall('col_b')}) AS newest
    FROM report_rows GROUP BY report_id
),
sheets AS (
    SELECT l.*, v.col_b AS last_value, {_sheet_time('v.col_b')} AS cursor,
           coalesce(l.last_row + 1, 1) AS next_row
    FROM last_rows l
    LEFT JOIN (SELECT report_id, row_no, any_value(col_b) AS col_b
               FROM report_rows GROUP BY ALL) v
      ON v.report_id = l.report_id AND v.row_no = l.last_row
)"""

# Per sheet: the cursor an append reads, the next free row, and whether the last row is newest.
CURSOR_FROM_REPORT_SQL = "WITH " + _SHEETS + """
SELECT report_id, last_row, last_value,
       CASE WHEN cursor IS NOT NULL
            THEN substr(last_value, 1, 10) || '+' || substr(last_value, 12, 8) END AS cursor_text,
       next_row,
       CASE WHEN cursor IS NOT NULL THEN NOT coalesce(newest > cursor, false) END AS last_is_newest
FROM sheets"""

_NEGATIVE = RECORDS_CTE + """,
negative AS (
    SELECT *, split_part(ticket, '_', 1) AS ticket_number,
           str_split(ticket, '_')[2] AS agent,
           DATE '{load_date}' AS load_date
    FROM records WHERE status = 'Complete' AND q22 = 'Плохо'
)"""

_ROW = ("id, date_submitted, country, ticket_number, agent, q22, q28, q31, q30, load_date")

# Every negative completed record as a report row; repeats kept.
NEGATIVE_RESHAPE_SQL = _NEGATIVE.replace("{load_date}", "2026-01-15") + f"""
SELECT fetch_id, pos, {_ROW} FROM negative"""

_APPEND = _NEGATIVE.replace("{load_date}", "2026-01-15") + "," + _SHEETS + f""",
fresh AS (
    SELECT s.report_id, s.next_row, n.* FROM negative n
    JOIN sheets s ON s.survey_id = n.survey_id
    WHERE (s.cursor IS NULL OR n.record_time >= s.cursor)
      AND NOT EXISTS (SELECT 1 FROM report_rows r
                      WHERE r.report_id = s.report_id AND r.col_a = n.id)
),
one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY report_id, id
                                     ORDER BY fetched_at DESC, fetch_id DESC, pos) AS rn
        FROM fresh) WHERE rn = 1
),
numbered AS (
    SELECT *, next_row - 1 + row_number() OVER (
        PARTITION BY report_id
        ORDER BY record_time NULLS LAST, id_num NULLS LAST, id) AS row_no
    FROM one
)"""

# New negative ratings appended below each sheet's last row.
NEGATIVE_REPORT_SQL = _APPEND + f"""
SELECT report_id, row_no, {_ROW} FROM numbered"""

# Every sheet after one append: existing rows plus new rows as cells A-J.
REPORT_AFTER_APPEND_SQL = _APPEND + """
SELECT report_id, survey_id, row_no, col_a, col_b, col_c, col_d, col_e, col_f, col_g,
       col_h, col_i, col_j FROM report_rows
UNION ALL
SELECT n.report_id, s.survey_id, n.row_no, n.id, n.date_submitted, n.country,
       n.ticket_number, n.agent, n.q22, n.q28, n.q31, n.q30, CAST(n.load_date AS VARCHAR)
FROM numbered n JOIN sheets s USING (report_id)"""

# One sheet per survey rebuilt from every page, data rows from row 4.
NEGATIVE_REPORT_BACKFILL_SQL = _NEGATIVE.replace("{load_date}", "2026-01-15") + f""",
one AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY survey_id, id
                                     ORDER BY fetched_at DESC, fetch_id DESC, pos) AS rn
        FROM negative) WHERE rn = 1
)
SELECT survey_id, 3 + row_number() OVER (
           PARTITION BY survey_id
           ORDER BY record_time NULLS LAST, id_num NULLS LAST, id) AS row_no,
       {_ROW}
FROM one"""

# Ids written on two or more data rows of the same sheet.
REPORT_REPEATED_IDS_SQL = """
SELECT report_id, col_a AS id, count(DISTINCT row_no) AS rows,
       min(row_no) AS first_row, max(row_no) AS last_row
FROM report_rows
WHERE row_no >= 4 AND col_a IS NOT NULL AND col_a <> ''
GROUP BY report_id, col_a
HAVING count(DISTINCT row_no) >= 2"""

# Data rows whose id, submit time or load date cannot be read, first problem in cell order.
REPORT_SHEET_VALIDATION_SQL = f"""
SELECT report_id, survey_id, row_no, reason, col_a, col_b, col_j FROM (
    SELECT *, CASE
        WHEN col_a IS NULL OR col_a = '' THEN 'id_missing'
        WHEN NOT coalesce(regexp_full_match(col_a, '-?[0-9]+')
                          AND TRY_CAST(col_a AS BIGINT) IS NOT NULL, false) THEN 'id_not_integer'
        WHEN col_b IS NULL OR col_b = '' THEN 'submitted_missing'
        WHEN {_sheet_time('col_b')} IS NULL THEN 'submitted_unreadable'
        WHEN col_j IS NULL OR col_j = '' THEN 'load_date_missing'
        WHEN NOT coalesce(regexp_full_match(col_j, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                          AND TRY_CAST(col_j AS DATE) IS NOT NULL, false) THEN 'load_date_unreadable'
    END AS reason
    FROM report_rows WHERE row_no >= 4
) WHERE reason IS NOT NULL"""
