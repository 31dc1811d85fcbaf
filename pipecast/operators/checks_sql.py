"""Reference SQL (DuckDB) for the data tests on cleaned opportunities."""

from .history_sql import CLEAN_OPPORTUNITIES_SQL
from .sqltext import with_ctes

_CLEAN = ("clean", CLEAN_OPPORTUNITIES_SQL)
_ACCEPTED = "('closed_won', 'closed_lost', 'open', 'discovery', 'qualified')"

CHECK_UNIQUE_SQL = with_ctes(_CLEAN, body="""
SELECT id, count(*) AS n FROM clean WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
""")

CHECK_NOT_NULL_SQL = with_ctes(_CLEAN, body="SELECT * FROM clean WHERE id IS NULL")

CHECK_ACCEPTED_VALUES_SQL = with_ctes(_CLEAN, body=f"""
SELECT stage, count(*) AS n FROM clean WHERE stage IS NOT NULL AND stage NOT IN {_ACCEPTED} GROUP BY stage
""")

CHECK_CLEANED_OPPORTUNITIES_SQL = with_ctes(_CLEAN, body=f"""
SELECT check_name AS "check", failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT 'unique_id' AS check_name,
         (SELECT count(*) FROM (SELECT id FROM clean WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS failures
  UNION ALL
  SELECT 'not_null_id', (SELECT count(*) FROM clean WHERE id IS NULL)
  UNION ALL
  SELECT 'accepted_values_stage',
         (SELECT count(DISTINCT stage) FROM clean WHERE stage IS NOT NULL AND stage NOT IN {_ACCEPTED})
)
""")

QUARANTINE_BAD_OPPORTUNITIES_SQL = with_ctes(_CLEAN, (
    "tagged", f"""
SELECT c.*, list_sort(list_filter([
    CASE WHEN c.id IS NULL THEN 'id_null' END,
    CASE WHEN r.id IS NOT NULL THEN 'id_repeated' END,
    CASE WHEN c.stage IS NOT NULL AND c.stage NOT IN {_ACCEPTED} THEN 'stage_not_accepted' END
  ], lambda x: x IS NOT NULL)) AS reasons
FROM clean c
LEFT JOIN (SELECT id FROM clean WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) r ON c.id = r.id
"""), body="SELECT * FROM tagged WHERE len(reasons) > 0")

BUILD_AND_CHECK_GOALS_SQL = with_ctes(_CLEAN, ("checks", f"""
SELECT "check", failures, status FROM ({CHECK_CLEANED_OPPORTUNITIES_SQL})
"""), ("failed", "SELECT bool_or(status = 'fail') AS f FROM checks"), body="""
SELECT 'clean_opportunities' AS node, 'model' AS kind, 'success' AS status, CAST(NULL AS BIGINT) AS failures
UNION ALL SELECT 'monthly_revenue_targets', 'model', 'success', NULL
UNION ALL SELECT "check", 'check', status, failures FROM checks
UNION ALL SELECT m.node, 'model', CASE WHEN f THEN 'skipped' ELSE 'success' END, NULL
FROM failed, (VALUES ('win_conversion_cohorts'), ('team_historical_inputs'), ('demand_model_goals')) m(node)
""")
