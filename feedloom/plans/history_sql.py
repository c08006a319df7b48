"""The response history written as DuckDB SQL over the landed tables, for checking the Spark job."""

from feedloom.sources.numbered_feed_sql import RECORDS_CTE

# Unbroken runs of equal copies, found as the difference of two row numbers.
RATING_HISTORY_SQL = RECORDS_CTE + """,
copies AS (
    SELECT survey_id, id_num AS id, status, date_submitted, country, city, ticket, q22 AS survey, fetched_at,
           row_number() OVER (PARTITION BY survey_id, id_num ORDER BY fetched_at, fetch_id, pos) AS n,
           row_number() OVER (PARTITION BY survey_id, id_num, status, date_submitted, country, city, ticket, q22
                              ORDER BY fetched_at, fetch_id, pos) AS m
    FROM records WHERE id_num IS NOT NULL
),
runs AS (
    SELECT survey_id, id, status, date_submitted, country, city, ticket, survey,
           count(*) AS copies, min(n) AS start, min(fetched_at) AS valid_from
    FROM copies GROUP BY survey_id, id, status, date_submitted, country, city, ticket, survey, n - m
)
SELECT survey_id, id, row_number() OVER w AS version, status, date_submitted, country, city, ticket, survey,
       copies, valid_from, lead(valid_from) OVER w AS valid_to
FROM runs WINDOW w AS (PARTITION BY survey_id, id ORDER BY start)"""
