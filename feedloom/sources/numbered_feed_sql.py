"""The numbered feed's records written as DuckDB SQL, for checking the Spark jobs.

``RECORDS_CTE`` is a ``WITH`` list ending in ``records``: one row per element
of ``data`` on usable pages (status 200, body a JSON object holding a ``data``
array), with page keys, 0-based ``pos`` and the record's fields as text.
"""

# Usable pages, their records, and the fields the jobs read from each record.
RECORDS_CTE = r"""
WITH usable AS (
    SELECT fetch_id, run_id, survey_id, page, fetched_at, body
    FROM rating_pages
    WHERE http_status = 200 AND json_valid(body)
      AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
),
listed AS (
    SELECT *, json_extract(body, '$.data[*]') AS items FROM usable
),
raw_records AS (
    SELECT fetch_id, run_id, survey_id, page, fetched_at,
           unnest(items) AS rec, unnest(range(len(items))) AS pos
    FROM listed
),
records AS (
    SELECT fetch_id, run_id, survey_id, page, fetched_at, CAST(pos AS INTEGER) AS pos,
           rec ->> '$.id' AS id,
           rec ->> '$.status' AS status,
           rec ->> '$.date_submitted' AS date_submitted,
           rec ->> '$.country' AS country,
           rec ->> '$.city' AS city,
           CASE WHEN json_type(rec, '$.url_variables') = 'OBJECT'
                THEN rec ->> '$.url_variables.ticket.value' END AS ticket,
           CASE WHEN json_type(rec, '$.survey_data') = 'OBJECT'
                THEN rec ->> '$.survey_data."22".answer' END AS q22,
           CASE WHEN json_type(rec, '$.survey_data') = 'OBJECT'
                THEN rec ->> '$.survey_data."28".answer' END AS q28,
           CASE WHEN json_type(rec, '$.survey_data') = 'OBJECT'
                THEN rec ->> '$.survey_data."30".answer' END AS q30,
           CASE WHEN json_type(rec, '$.survey_data') = 'OBJECT'
                THEN rec ->> '$.survey_data."31".answer' END AS q31,
           CASE WHEN regexp_full_match(left(rec ->> '$.date_submitted', 19),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_CAST(left(rec ->> '$.date_submitted', 19) AS TIMESTAMP) END
                AS record_time,
           CASE WHEN regexp_full_match(rec ->> '$.id', '-?[0-9]+')
                THEN TRY_CAST(rec ->> '$.id' AS BIGINT) END AS id_num
    FROM raw_records
)"""

# Ticket split once at the first underscore (ticket_id, agent_name).
TICKET_ID_SQL = "regexp_extract(ticket, '^([^_]*)', 1)"
AGENT_NAME_SQL = "CASE WHEN contains(ticket, '_') THEN regexp_extract(ticket, '^[^_]*_((?s:.*))$', 1) END"
