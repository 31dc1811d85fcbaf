"""Reference SQL (DuckDB) for the planning diagnostics."""

from .goals_sql import DEMAND_GOALS_CORRECTED_SQL, DEMAND_MODEL_GOALS_SQL, NEEDS_CTES
from .history_sql import CLEAN_OPPORTUNITIES_SQL, HISTORY_CTES
from .sqltext import exact_quotient_sql as q
from .sqltext import with_ctes
from .targets_sql import MONTHLY_CTES

_CLEAN = ("clean", CLEAN_OPPORTUNITIES_SQL)
_MONTHS = ("('January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', "
           "'September', 'October', 'November', 'December')")


def _without_order(sql: str) -> str:
    """A goals query as a subquery: its trailing ORDER BY does not matter there."""
    return sql[: sql.rindex("ORDER BY")]


DUPLICATE_TARGET_KEYS_SQL = """
SELECT 'revenue_seasonality_raw' AS source, year, month AS name, count(*) AS n,
       count(DISTINCT rev_percentage) AS distinct_values
FROM revenue_seasonality_raw WHERE year IS NOT NULL AND month IS NOT NULL
GROUP BY year, month HAVING count(*) > 1
UNION ALL
SELECT 'revenue_targets_raw', year, region, count(*), count(DISTINCT rev_target)
FROM revenue_targets_raw WHERE year IS NOT NULL AND region IS NOT NULL
GROUP BY year, region HAVING count(*) > 1
"""

SEASONALITY_WEIGHT_CHECK_SQL = f"""
SELECT s.year,
       count(DISTINCT CASE WHEN s.month IN {_MONTHS} THEN s.month END) AS months,
       count(*) FILTER (WHERE s.month IS NULL OR s.month NOT IN {_MONTHS}) AS unmatched_rows,
       CAST(sum(s.rev_percentage) AS DECIMAL(38,9)) AS weight_sum,
       bool_or(t.year IS NOT NULL) AS has_target
FROM revenue_seasonality_raw s
LEFT JOIN (SELECT DISTINCT year FROM revenue_targets_raw WHERE year IS NOT NULL) t ON s.year = t.year
WHERE s.year IS NOT NULL
GROUP BY s.year
"""

DROPPED_TEAMS_AND_REGIONS_SQL = with_ctes(*HISTORY_CTES, *MONTHLY_CTES, body="""
SELECT 'team_without_win' AS kind, team AS name FROM clean GROUP BY team
HAVING count(*) FILTER (WHERE stage = 'closed_won') = 0
UNION ALL
SELECT 'team_without_target', team FROM team_inputs
WHERE region NOT IN (SELECT region FROM monthly WHERE region IS NOT NULL)
UNION ALL
SELECT DISTINCT 'region_without_team', region FROM monthly
WHERE region IS NOT NULL AND region NOT IN (SELECT region FROM team_inputs)
""")

REVENUE_ALLOCATION_RECONCILIATION_SQL = with_ctes(
    *MONTHLY_CTES, ("goals", _without_order(DEMAND_MODEL_GOALS_SQL)), body="""
SELECT r.region, r.month, r.regional_target, a.allocated, COALESCE(a.teams, 0) AS teams,
       CAST(r.regional_target - a.allocated AS DECIMAL(38,9)) AS gap
FROM (SELECT region, CAST(date AS DATE) AS month, CAST(sum(revenue_target) AS DECIMAL(38,9)) AS regional_target
      FROM monthly WHERE region IS NOT NULL AND date IS NOT NULL GROUP BY region, CAST(date AS DATE)) r
LEFT JOIN (SELECT region, month, CAST(sum(revenue_target) AS DECIMAL(38,9)) AS allocated, count(DISTINCT team) AS teams
           FROM goals WHERE month IS NOT NULL GROUP BY region, month) a
  ON r.region = a.region AND r.month = a.month
""")

CREATION_GOAL_CROSSCHECK_SQL = with_ctes(
    *NEEDS_CTES, ("corrected", _without_order(DEMAND_GOALS_CORRECTED_SQL)), body="""
SELECT t.team, t.total_need, s.share_sum, t.total_need * s.share_sum AS expected,
       COALESCE(g.goals_sum, 0.0) AS goals_sum,
       abs(COALESCE(g.goals_sum, 0.0) - t.total_need * s.share_sum)
         <= 1e-6 * greatest(1.0, abs(t.total_need * s.share_sum)) AS holds
FROM (SELECT team, sum(CAST(opps_needed AS DOUBLE)) AS total_need FROM needs GROUP BY team) t
JOIN (SELECT team, COALESCE(pct_conversions_num_month_0, 0) + COALESCE(pct_conversions_num_month_1, 0)
                 + COALESCE(pct_conversions_num_month_2, 0) + COALESCE(pct_conversions_num_month_3, 0)
                 + COALESCE(pct_conversions_num_month_4, 0) AS share_sum FROM team_inputs) s ON t.team = s.team
LEFT JOIN (SELECT team, sum(opps_needed) AS goals_sum FROM corrected GROUP BY team) g ON t.team = g.team
""")

GOALS_VS_ACTUALS_SQL = f"""
SELECT g.team, g.month, g.revenue_target,
       CAST(COALESCE((SELECT sum(c.amount) FROM historical_clean c
                      WHERE c.team = g.team AND c.stage = 'closed_won' AND date_trunc('month', c.closed) = g.month), 0)
            AS DECIMAL(38,2)) AS won_revenue,
       g.opps_needed,
       COALESCE((SELECT count(*) FROM historical_clean c
                 WHERE c.team = g.team AND date_trunc('month', c.created) = g.month), 0) AS opps_created
FROM ({_without_order(DEMAND_MODEL_GOALS_SQL)}) g
WHERE g.month IS NOT NULL
""".replace("historical_clean", f"({CLEAN_OPPORTUNITIES_SQL})")

_STAGES = ("closed_won", "closed_lost", "open", "discovery", "qualified")

TEAM_STAGE_SUMMARY_SQL = with_ctes(_CLEAN, body=f"""
SELECT t.team, s.stage,
       count(c.id) AS opportunities,
       CASE WHEN count(c.stage) > 0 THEN {q('sum(c.amount)', 'count(c.stage)')} END AS avg_amount
FROM (SELECT DISTINCT team FROM clean) t
CROSS JOIN (SELECT unnest({list(_STAGES)}) AS stage) s
LEFT JOIN clean c ON c.team = t.team AND c.stage = s.stage
GROUP BY t.team, s.stage
""")

COHORT_LAG_BY_CREATION_MONTH_SQL = with_ctes(_CLEAN, body="""
SELECT team, cohort_month, month_num, wins,
       sum(wins) OVER (PARTITION BY team, cohort_month) AS cohort_wins,
       CAST(wins AS DOUBLE) / sum(wins) OVER (PARTITION BY team, cohort_month) AS share
FROM (
  SELECT team, CAST(date_trunc('month', created) AS DATE) AS cohort_month,
         CAST((year(closed) - year(created)) * 12 + month(closed) - month(created) AS INTEGER) AS month_num,
         count(*) AS wins
  FROM clean WHERE stage = 'closed_won' AND created IS NOT NULL
  GROUP BY 1, 2, 3
)
""")

GOAL_ATTAINMENT_BY_YEAR_SQL = f"""
SELECT team, year, revenue_goal, won_revenue,
       CASE WHEN revenue_goal <> 0 THEN CAST(won_revenue AS DOUBLE) / CAST(revenue_goal AS DOUBLE) END AS attainment,
       creation_goal, opps_created,
       CASE WHEN creation_goal <> 0 THEN CAST(opps_created AS DOUBLE) / creation_goal END AS creation_ratio
FROM (
  SELECT team, CAST(year(month) AS INTEGER) AS year,
         CAST(sum(revenue_target) AS DECIMAL(38,9)) AS revenue_goal,
         CAST(sum(won_revenue) AS DECIMAL(38,2)) AS won_revenue,
         sum(opps_needed) AS creation_goal,
         CAST(sum(opps_created) AS BIGINT) AS opps_created
  FROM ({GOALS_VS_ACTUALS_SQL}) GROUP BY 1, 2
)
"""

LAG_SHARE_TREND_BY_YEAR_SQL = with_ctes(_CLEAN, body="""
SELECT team, year, wins,
""" + ",\n".join(
    f"CASE WHEN l{k} > 0 THEN CAST(l{k} AS DOUBLE) / wins END AS pct_conversions_num_month_{k}" for k in range(5)
) + """
FROM (
  SELECT team, CAST(year(created) AS INTEGER) AS year, count(*) AS wins,
""" + ",\n".join(
    f"count(*) FILTER (WHERE (year(closed) - year(created)) * 12 + month(closed) - month(created) = {k}) AS l{k}"
    for k in range(5)
) + """
  FROM clean WHERE stage = 'closed_won' AND created IS NOT NULL GROUP BY 1, 2
)
""")
