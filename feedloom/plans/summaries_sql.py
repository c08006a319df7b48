"""The summaries written as DuckDB SQL over the landed tables, for checking the Spark jobs."""

from feedloom.plans.facts_sql import OCCURRENCES_CTE

# Ratings and negative ratings per survey, month and agent.
AGENT_RATING_REPORT_SQL = """
SELECT survey_id, date_trunc('month', mscw_dttm)::DATE AS month, split_part(agent_name, '_', 1) AS agent,
       count(DISTINCT id) FILTER (survey IS NOT NULL) AS ratings,
       count(DISTINCT id) FILTER (survey = 'Плохо') AS negative,
       count(DISTINCT id) FILTER (survey = 'Плохо') / nullif(count(DISTINCT id) FILTER (survey IS NOT NULL), 0) AS negative_share
FROM rating_loaded GROUP BY ALL"""

# Respondents per option, and per question with any option chosen.
SURVEY_OPTION_SHARES_SQL = """
SELECT o.survey_id, o.question_id, o.option_name, q.question_name, count(DISTINCT o.id) AS responses, q.answered,
       count(DISTINCT o.id) / q.answered AS share
FROM fact_loaded o
JOIN (SELECT survey_id, question_id, max(question_name) AS question_name,
             count(DISTINCT id) FILTER (option_name IS NOT NULL) AS answered
      FROM fact_loaded WHERE question_id IS NOT NULL GROUP BY ALL) q
  ON o.survey_id IS NOT DISTINCT FROM q.survey_id AND o.question_id = q.question_id
WHERE o.option_name IS NOT NULL
GROUP BY o.survey_id, o.question_id, o.option_name, q.question_name, q.answered"""


# Responses started, answered and finished per survey and day.
SURVEY_COMPLETION_REPORT_SQL = "WITH " + OCCURRENCES_CTE + """
SELECT r.survey_id AS survey_id, (TIMESTAMP '1970-01-01' + to_seconds(r.start_date))::DATE AS day, count(*) AS started,
       count(*) FILTER (len(r.answer) > 0) AS answered, count(r.finish_date) AS finished,
       count(r.finish_date) / count(*) AS finished_share, median(r.finish_date - r.start_date) AS median_seconds
FROM latest WHERE r.id IS NOT NULL GROUP BY ALL"""
