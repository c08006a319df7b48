"""The daily counts written as DuckDB SQL over the landed tables, for checking the Spark job."""

from feedloom.plans.facts_sql import NEW_FACT_CANDIDATES_SQL
from feedloom.plans.objects_sql import OBJECT_FAILURES_SQL, OBJECT_FETCH_SQL
from feedloom.plans.rating_sql import RATING_LOAD_SQL, RATING_REJECTS_SQL
from feedloom.plans.report_sql import NEGATIVE_REPORT_SQL

# What the single loads return, counted per target and survey.
DAILY_LOAD_SQL = f"""
WITH outcomes AS (
    SELECT 'ratings' AS target, survey_id, true AS taken FROM ({RATING_LOAD_SQL})
    UNION ALL SELECT 'ratings', survey_id, false FROM ({RATING_REJECTS_SQL})
    UNION ALL SELECT 'reports', survey_id, true FROM ({NEGATIVE_REPORT_SQL})
              JOIN (SELECT DISTINCT report_id, survey_id FROM report_rows) USING (report_id)
    UNION ALL SELECT 'facts', survey_id, reason IS NULL FROM ({NEW_FACT_CANDIDATES_SQL})
    UNION ALL SELECT 'files', NULL, true FROM ({OBJECT_FETCH_SQL})
    UNION ALL SELECT 'files', NULL, false FROM ({OBJECT_FAILURES_SQL})
)
SELECT target, survey_id, count(*) FILTER (taken) AS added, count(*) FILTER (NOT taken) AS rejected
FROM outcomes GROUP BY target, survey_id"""
