"""Reference SQL (DuckDB) for the change-log jobs."""

from .goals_sql import DEMAND_MODEL_GOALS_SQL
from .sqltext import exact_quotient_sql as q

LATEST_CHANGES_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM opty_changes WHERE id IS NOT NULL
) WHERE rn = 1
"""

UPSERT_OPPORTUNITY_CHANGES_SQL = f"""
WITH latest AS ({LATEST_CHANGES_SQL})
SELECT h.id, h.company, h.team, h.amount, h.stage, h.created, h.age, CAST(NULL AS BIGINT) AS last_change_id
FROM historical_optys_raw h
WHERE h.id IS NULL OR h.id NOT IN (SELECT id FROM latest)
UNION ALL
SELECT id, company, team, amount, stage, created, age, change_id FROM latest WHERE op <> 'delete'
"""

OPPORTUNITY_STAGE_HISTORY_SQL = """
WITH versions AS (SELECT DISTINCT change_id, id, op, stage, amount, changed_at FROM opty_changes WHERE id IS NOT NULL)
SELECT change_id, id, op, stage, amount, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to,
       lead(change_id) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY id ORDER BY changed_at, change_id)
"""

STAGE_TRANSITION_TIMES_SQL = """
WITH versions AS (
  SELECT DISTINCT change_id, id, team, replace(stage, '-', '_') AS stage, changed_at FROM opty_changes WHERE id IS NOT NULL
), marked AS (
  SELECT *, lag(change_id) OVER w IS NULL OR stage IS DISTINCT FROM lag(stage) OVER w AS begins
  FROM versions WINDOW w AS (PARTITION BY id ORDER BY changed_at, change_id)
), stays AS (
  SELECT team, stage AS from_stage, lead(stage) OVER w AS to_stage, changed_at, lead(changed_at) OVER w AS left_at
  FROM marked WHERE begins WINDOW w AS (PARTITION BY id ORDER BY changed_at, change_id)
)
SELECT team, from_stage, to_stage, count(*) AS moves, avg(epoch_us(left_at) - epoch_us(changed_at)) / 86400e6 AS avg_days
FROM stays WHERE left_at IS NOT NULL GROUP BY ALL
"""

CURRENT_OPPORTUNITY_STATE_SQL = f"""
SELECT id, op, company, team, amount, stage, created, age, changed_at, change_id
FROM ({LATEST_CHANGES_SQL}) WHERE op <> 'delete'
"""


def over_merged_history(sql: str) -> str:
    """A query over ``historical_optys_raw`` rewritten to read the history after the merge."""
    merged = UPSERT_OPPORTUNITY_CHANGES_SQL.replace("FROM historical_optys_raw h", "FROM historical_optys_raw_stored h")
    return sql.replace("FROM historical_optys_raw", f"FROM ({merged})").replace(
        "historical_optys_raw_stored", "historical_optys_raw"
    )


_GOAL_SUMS_SQL = """
SELECT team, month, sum(revenue_target) AS revenue_target, sum(won_deals_target) AS won_deals_target,
       max(opps_needed) AS opps_needed, true AS found
FROM ({goals}) GROUP BY team, month
"""

GOAL_CHANGES_SQL = f"""
WITH previous AS ({_GOAL_SUMS_SQL.format(goals=DEMAND_MODEL_GOALS_SQL)}),
current AS ({_GOAL_SUMS_SQL.format(goals=over_merged_history(DEMAND_MODEL_GOALS_SQL))})
SELECT CASE WHEN p.found THEN p.team ELSE c.team END AS team, CASE WHEN p.found THEN p.month ELSE c.month END AS month,
       p.revenue_target AS previous_revenue_target, c.revenue_target AS current_revenue_target,
       p.won_deals_target AS previous_won_deals_target, c.won_deals_target AS current_won_deals_target,
       p.opps_needed AS previous_opps_needed, c.opps_needed AS current_opps_needed
FROM previous p FULL JOIN current c ON p.team IS NOT DISTINCT FROM c.team AND p.month IS NOT DISTINCT FROM c.month
"""

STREAM_TEAM_WIN_METRICS_SQL = f"""
WITH state AS ({CURRENT_OPPORTUNITY_STATE_SQL}),
counts AS (
  SELECT team,
         count(id) FILTER (WHERE replace(stage, '-', '_') = 'closed_won') AS won,
         count(id) FILTER (WHERE replace(stage, '-', '_') = 'closed_lost') AS lost,
         sum(COALESCE(amount, 0)) FILTER (WHERE replace(stage, '-', '_') = 'closed_won') AS won_amount
  FROM state WHERE team IS NOT NULL GROUP BY team
)
SELECT team, won, lost, {q('won', 'won + lost')} AS win_rate,
       CASE WHEN won > 0 THEN {q('won_amount', 'won')} END AS closed_won_asp
FROM counts WHERE won + lost > 0
"""

STREAM_REGION_WIN_METRICS_SQL = (
    STREAM_TEAM_WIN_METRICS_SQL
    .replace("SELECT team,", "SELECT CASE WHEN starts_with(team, 'us-') THEN 'na' ELSE team END AS region,", 1)
    .replace("GROUP BY team", "GROUP BY region").replace("SELECT team, won", "SELECT region, won")
)

DAILY_STAGE_CHANGES_SQL = """
SELECT CAST(changed_at AS DATE) AS day, replace(stage, '-', '_') AS stage, count(DISTINCT change_id) AS n
FROM opty_changes GROUP BY 1, 2
"""

CREATION_GOAL_PROGRESS_SQL = f"""
WITH created AS (
  SELECT team, CAST(date_trunc('month', created) AS DATE) AS month, count(DISTINCT id) AS n
  FROM opty_changes WHERE op = 'insert' AND id IS NOT NULL AND team IS NOT NULL AND created IS NOT NULL GROUP BY ALL
), needed AS (
  SELECT team, month, CAST(max(opps_needed) AS DOUBLE) AS goal FROM ({DEMAND_MODEL_GOALS_SQL}) GROUP BY ALL
), keys AS (
  SELECT team, month FROM created UNION SELECT team, month FROM needed WHERE month IN (SELECT month FROM created)
)
SELECT team, month, COALESCE(n, 0) AS opps_created, goal AS opps_needed, COALESCE(n, 0) / NULLIF(goal, 0) AS progress
FROM keys LEFT JOIN created USING (team, month) LEFT JOIN needed USING (team, month)
"""
