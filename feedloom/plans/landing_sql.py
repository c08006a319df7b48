"""The landing summary written as DuckDB SQL over the landed tables, for checking the Spark job."""

# One row per page of either feed: fetch date (UTC), record count, body bytes.
LAND_PAGES_SQL = """
WITH usable AS (
    SELECT fetch_id, json_array_length(body, '$.data') AS records FROM rating_pages
    WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.data') = 'ARRAY'
)
SELECT 'numbered' AS feed, p.fetch_id, p.survey_id,
       CAST(timezone('UTC', p.fetched_at) AS DATE) AS fetch_date,
       CAST(u.records AS BIGINT) AS records, CAST(strlen(p.body) AS BIGINT) AS body_bytes
FROM rating_pages p LEFT JOIN usable u ON u.fetch_id = p.fetch_id
UNION ALL
SELECT 'offset', fetch_id, survey_id, CAST(timezone('UTC', fetched_at) AS DATE),
       CAST(len(answers) AS BIGINT), CAST(NULL AS BIGINT)
FROM detail_pages"""
