"""Job entry points: each takes a Spark session and the folder holding the source tables
(``historical_optys_raw``, ``revenue_seasonality_raw``, ``revenue_targets_raw`` and
``opty_changes`` as Parquet) and returns the job's result as a DataFrame, unevaluated
unless the job itself must write or decide something.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import functions as fn
from ..operators import changes as C
from ..operators import checks as Q
from ..operators import diagnostics as D
from ..operators import goals as G
from ..operators import history as H
from ..operators import targets as T
from ..session import materialize_small, storage_root
from ..sources import scan, tables
from ..sources.tables import TableStore
from ..streaming import changes as S
from . import build as B


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return H.clean_opportunities(scan.scan_opportunities(spark, source_dir))


def _monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return T.monthly_revenue_targets(
        scan.scan_seasonality(spark, source_dir), scan.scan_revenue_targets(spark, source_dir)
    )


def _inputs(spark: SparkSession, source_dir: str, shared: bool = True) -> DataFrame:
    # The one pass over the history. Plans that reference the result several times read
    # a small materialized copy instead of scanning the history once per reference.
    inputs = H.team_historical_inputs(_clean(spark, source_dir))
    return materialize_small(inputs) if shared else inputs


# Sources -------------------------------------------------------------------------------

def scan_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunity history with its declared column types."""
    return scan.scan_opportunities(spark, source_dir)


def scan_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly seasonality weights with their declared column types."""
    return scan.scan_seasonality(spark, source_dir)


def scan_revenue_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual regional revenue targets with their declared column types."""
    return scan.scan_revenue_targets(spark, source_dir)


# The five planning models --------------------------------------------------------------

def clean_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned opportunity history."""
    return _clean(spark, source_dir)


def win_conversion_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team, shares of wins closing 0-4 months after creation."""
    return H.win_conversion_cohorts(_clean(spark, source_dir))


def team_historical_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per team with a win: region, deal sizes, win rate and lag shares."""
    return H.team_historical_inputs(_clean(spark, source_dir))


def monthly_revenue_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual regional targets spread over months."""
    return _monthly(spark, source_dir)


def demand_model_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, won-deal and creation goals per team."""
    return G.demand_model_goals(_inputs(spark, source_dir), _monthly(spark, source_dir))


def demand_goals_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals with lag 4 restored and equal contributions kept apart."""
    return G.demand_goals_corrected(_inputs(spark, source_dir), _monthly(spark, source_dir))


# Projections, filters and scalar expressions over the history --------------------------

def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """History as opportunity_id, team, stage, amount, created."""
    return H.project_columns(scan.scan_opportunities(spark, source_dir))


def filter_assigned_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """History rows that have a team."""
    return H.filter_assigned_team(scan.scan_opportunities(spark, source_dir))


def filter_closed_won(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned opportunities that were won."""
    return H.filter_closed_won(_clean(spark, source_dir))


def fill_null_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored amount beside the amount with NULL read as zero."""
    raw = scan.scan_opportunities(spark, source_dir)
    return raw.select("id", F.col("amount").alias("amount_raw"), fn.fill_null_amount(F.col("amount")).alias("amount"))


def team_to_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct team with its planning region."""
    raw = scan.scan_opportunities(spark, source_dir)
    teams = raw.select("team").filter(F.col("team").isNotNull()).distinct()
    return teams.select("team", fn.team_to_region(F.col("team")).alias("region"))


def normalize_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct stored stage with its normalized spelling."""
    raw = scan.scan_opportunities(spark, source_dir)
    stages = raw.select(F.col("stage").alias("stage_raw")).filter(F.col("stage_raw").isNotNull()).distinct()
    return stages.select("stage_raw", fn.normalize_stage(F.col("stage_raw")).alias("stage"))


def derive_close_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each opportunity's close date from creation date and age."""
    raw = scan.scan_opportunities(spark, source_dir)
    return raw.select("id", "created", "age", fn.derive_close_date(F.col("created"), F.col("age")).alias("closed"))


def cohort_month_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creation month and year of each won opportunity."""
    return H.cohort_month_year(_clean(spark, source_dir))


def months_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar months from creation to close of each won opportunity."""
    return H.wins_with_lag(_clean(spark, source_dir))


# Aggregates over the history -----------------------------------------------------------

def wins_per_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won opportunities per team."""
    return H.wins_per_team(_clean(spark, source_dir))


def wins_per_team_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins per team and close lag."""
    return H.wins_per_team_lag(_clean(spark, source_dir))


def join_cohort_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins per team and lag beside the team's total wins."""
    return H.join_cohort_totals(_clean(spark, source_dir))


def lag_win_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each team's wins at each lag."""
    return H.lag_win_shares(H.join_cohort_totals(_clean(spark, source_dir)))


def sort_lag_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long-form lag distribution, ordered by team and lag."""
    return H.sort_lag_distribution(H.join_cohort_totals(_clean(spark, source_dir)))


def pivot_lag_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lag shares pivoted to one column per lag 0-4."""
    return H.pivot_lag_shares(H.lag_win_shares(H.join_cohort_totals(_clean(spark, source_dir))))


def stage_average_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean amount per team for each pipeline stage."""
    return H.stage_average_amount(_clean(spark, source_dir))


def stage_opportunity_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunities with an id per team for each pipeline stage."""
    return H.stage_opportunity_count(_clean(spark, source_dir))


def join_metrics_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-team deal metrics joined to lag shares."""
    return H.join_metrics_cohorts(_clean(spark, source_dir))


def cast_to_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won amount sum, row count and exact mean per team."""
    return H.won_amount_mean(_clean(spark, source_dir))


def win_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won, lost and win rate per team."""
    return H.team_win_rate(_clean(spark, source_dir))


# Targets ------------------------------------------------------------------------------

def _sheets(spark: SparkSession, source_dir: str):
    return scan.scan_seasonality(spark, source_dir), scan.scan_revenue_targets(spark, source_dir)


def join_seasonality_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month weights paired with the same year's regional targets."""
    return T.join_seasonality_targets(*_sheets(spark, source_dir))


def scale_revenue_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue target of each paired row."""
    return T.scale_revenue_targets(T.join_seasonality_targets(*_sheets(spark, source_dir)))


def month_name_to_date_string(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-of-month date string of each seasonality row."""
    return T.month_dates(scan.scan_seasonality(spark, source_dir))


def split_regional_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each monthly regional target with the share one team receives."""
    return T.split_regional_targets(_monthly(spark, source_dir))


def cast_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly target date strings as dates."""
    return T.target_months(_monthly(spark, source_dir))


def shift_month_back(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each planning month moved back one to four months."""
    return T.shifted_target_months(_monthly(spark, source_dir))


# Goal steps ---------------------------------------------------------------------------

def join_teams_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams paired with their region's monthly targets."""
    return G.join_teams_targets(_inputs(spark, source_dir, shared=False), _monthly(spark, source_dir))


def won_deals_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won deals each team needs per month."""
    return G.team_won_deals(_inputs(spark, source_dir, shared=False), _monthly(spark, source_dir))


def opportunities_needed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opportunities each team needs per month, before the lag shift."""
    return G.team_opportunities_needed(_inputs(spark, source_dir, shared=False), _monthly(spark, source_dir))


def _lagged(spark: SparkSession, source_dir: str):
    inputs = _inputs(spark, source_dir)
    needs = G.monthly_needs(inputs, _monthly(spark, source_dir))
    return needs, G.join_lag_shares(needs, inputs)


def join_lag_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly needs with their team's lag shares."""
    return _lagged(spark, source_dir)[1]


def weight_need_by_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each need weighted by each lag share, unshifted."""
    return G.weight_needs_by_share(_lagged(spark, source_dir)[1])


def shift_needs_by_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each need's per-lag contribution, dated back by the lag."""
    return G.shift_needs_by_lag(_lagged(spark, source_dir)[1])


def union_lag_contributions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct contributions of lags 0-3."""
    return G.union_lag_contributions(G.shift_needs_by_lag(_lagged(spark, source_dir)[1]))


def _joined_contributions(spark: SparkSession, source_dir: str):
    needs, lagged = _lagged(spark, source_dir)
    contributions = G.union_lag_contributions(G.shift_needs_by_lag(lagged))
    return needs, G.join_contributions_needs(contributions, needs)


def join_contributions_needs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contributions repeated once per need of the same team and month."""
    return _joined_contributions(spark, source_dir)[1]


def sum_creation_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creation goal per team, region and month."""
    return G.sum_creation_goals(_joined_contributions(spark, source_dir)[1])


def join_final_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creation goals with revenue and won-deal goals, unordered."""
    needs, joined = _joined_contributions(spark, source_dir)
    return G.join_final_goals(G.sum_creation_goals(joined), needs)


def sort_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals ordered by team and month."""
    return G.sort_goals(join_final_goals(spark, source_dir))


# Checks --------------------------------------------------------------------------------

def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids occurring on more than one cleaned row."""
    return Q.check_unique(_clean(spark, source_dir))


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows without an id."""
    return Q.check_not_null(_clean(spark, source_dir))


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned stage values outside the five accepted stages."""
    return Q.check_accepted_values(_clean(spark, source_dir))


def check_cleaned_opportunities(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """The three tests on cleaned opportunities; violating rows are stored for inspection."""
    store = store or run_store(spark, source_dir)
    stored = {
        check: store.write(violations, f"check_{check}_failures")
        for check, violations in Q.check_violations(_clean(spark, source_dir)).items()
    }
    return Q.summarize_violations(stored)


def quarantine_bad_opportunities(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Split cleaned opportunities into validated and quarantined tables."""
    return B.quarantine_opportunities(store or run_store(spark, source_dir), _clean(spark, source_dir))


# Diagnostics ---------------------------------------------------------------------------

def duplicate_target_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated month weights and regional targets."""
    return D.duplicate_target_keys(*_sheets(spark, source_dir))


def seasonality_weight_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year: months covered, unmatched rows, weight sum, target present."""
    return D.seasonality_weight_check(*_sheets(spark, source_dir))


def dropped_teams_and_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams and regions that vanish from the goals."""
    teams = materialize_small(D.teams_with_wins(_clean(spark, source_dir)))
    return D.dropped_teams_and_regions(teams, _monthly(spark, source_dir))


def revenue_allocation_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional monthly targets against revenue goals given to teams."""
    monthly = _monthly(spark, source_dir)
    goals = G.demand_model_goals(_inputs(spark, source_dir), monthly, sort=False)
    return D.revenue_allocation_reconciliation(monthly, goals)


def creation_goal_crosscheck(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corrected creation goals against total need × total lag share, per team."""
    inputs = _inputs(spark, source_dir)
    monthly = _monthly(spark, source_dir)
    needs = G.monthly_needs(inputs, monthly)
    return D.creation_goal_crosscheck(needs, inputs, G.demand_goals_corrected(inputs, monthly, sort=False))


def goals_vs_actuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly goals beside actual won revenue and created opportunities."""
    goals = G.demand_model_goals(_inputs(spark, source_dir), _monthly(spark, source_dir), sort=False)
    return D.goals_vs_actuals(_clean(spark, source_dir), goals)


def team_stage_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel per team and stage in long form."""
    return D.team_stage_summary(_clean(spark, source_dir))


def cohort_lag_by_creation_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close-lag shares per team and creation-month cohort."""
    return D.cohort_lag_by_creation_month(_clean(spark, source_dir))


def approx_close_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days to close per team."""
    return D.close_days_quantiles(_clean(spark, source_dir))


# Builds and tables ---------------------------------------------------------------------

def run_store(spark: SparkSession, source_dir: str) -> TableStore:
    """A fresh table store for one job run over ``source_dir``, under the storage root.

    Each run gets its own folder, so a run never picks up tables or stream progress left
    by another run or another version of the code; a deployment that keeps tables across
    runs passes its own ``TableStore`` to the job.
    """
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{storage_root(spark)}/runs/{key}-{uuid.uuid4().hex[:12]}")


def build_demand_goals(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild and write all five planning tables; returns the goals."""
    return B.build_demand_goals(B.Sources.read(spark, source_dir), store or run_store(spark, source_dir))


def build_and_check_goals(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build with the data tests in dependency order; returns node statuses."""
    return B.build_and_check_goals(B.Sources.read(spark, source_dir), store or run_store(spark, source_dir))


def resume_build_after_stop(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """A build stopped while publishing team inputs, then resumed; returns the goals."""
    stop = B.stop_after("written", "team_historical_inputs")
    return B.resume_after_stop(B.Sources.read(spark, source_dir), store or run_store(spark, source_dir), stop)


def upsert_opportunity_changes(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the change log into the stored history table."""
    store = store or run_store(spark, source_dir)
    return B.merge_changes_into_history(
        store, scan.scan_opportunities(spark, source_dir), scan.scan_changes(spark, source_dir)
    )


def refresh_goals_from_changes(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Apply the change log, then rebuild every planning table; returns the goals."""
    return B.refresh_goals_from_changes(
        B.Sources.read(spark, source_dir), scan.scan_changes(spark, source_dir), store or run_store(spark, source_dir)
    )


def goal_changes_since_last_build(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Goals after the change log beside those of the last stored build; without a store, one is built first."""
    sources = B.Sources.read(spark, source_dir)
    if store is None:
        store = run_store(spark, source_dir)
        B.build_demand_goals(sources, store)
    return B.goal_changes_since_last_build(sources, scan.scan_changes(spark, source_dir), store)


def stage_transition_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often opportunities move from stage to stage, and after how many days, per team."""
    return C.stage_transition_times(materialize_small(C.stage_stays(scan.scan_changes(spark, source_dir))))


def opportunity_stage_history(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Versioned opportunity history from the change log, stored and merged on reruns."""
    return B.update_stage_history(store or run_store(spark, source_dir), scan.scan_changes(spark, source_dir))


def publish_model_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the cleaned history under a name and read it back by that name."""
    path = scan.source_path(source_dir, "historical_optys_raw")
    return tables.publish_model_view(spark, "clean_opportunities", H.CLEAN_VIEW.format(source=f"parquet.`{path}`"))


def materialize_table(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the monthly targets as a table, replacing earlier contents; read it back."""
    return B.materialize_table(store or run_store(spark, source_dir), "monthly_revenue_targets", _monthly(spark, source_dir))


# Streams over the change log -----------------------------------------------------------

def _change_log_glob(source_dir: str) -> str:
    # A file stream needs a folder or a glob; the glob also picks up later log files.
    return scan.source_path(source_dir, "opty_changes") + "*"


def _run_state_stream(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> TableStore:
    store = store or run_store(spark, source_dir)
    query = S.start_opportunity_state(
        spark, _change_log_glob(source_dir), store, f"{store.root}/_streams/opportunity_state"
    )
    query.awaitTermination()
    return store


def stream_opportunity_changes(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Current state of every changed opportunity, kept by a stream over the change log."""
    return S.read_current_state(_run_state_stream(spark, source_dir, store))


def stream_team_win_metrics(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Per-team won and lost counts and win metrics over the streamed state."""
    return S.read_team_win_metrics(_run_state_stream(spark, source_dir, store))


def stream_team_win_metrics_by_region(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Won and lost counts and win metrics per planning region over the streamed state."""
    return S.read_region_win_metrics(_run_state_stream(spark, source_dir, store))


def stream_daily_stage_changes(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Stage changes per day and stage, with a two-day lateness allowance."""
    store = store or run_store(spark, source_dir)
    query = S.start_daily_stage_changes(
        spark, _change_log_glob(source_dir), store, f"{store.root}/_streams/daily_stage_changes"
    )
    query.awaitTermination()
    return S.read_daily_stage_changes(store)


def stream_creation_goal_progress(spark: SparkSession, source_dir: str, store: TableStore | None = None) -> DataFrame:
    """Opportunities each team has created per month against its creation goal, as changes arrive."""
    store = store or run_store(spark, source_dir)
    query = S.start_created_opportunities(
        spark, _change_log_glob(source_dir), store, f"{store.root}/_streams/created_opportunities"
    )
    query.awaitTermination()
    goals = G.demand_model_goals(_inputs(spark, source_dir), _monthly(spark, source_dir), sort=False)
    return S.read_creation_progress(store, goals)


def learn_win_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open opportunities with a win probability learned from closed ones."""
    from ..operators.scoring import learn_win_probability as learn

    return learn(_clean(spark, source_dir))


def goal_attainment_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue and creation goals per team against what it won and created."""
    return D.goal_attainment_by_year(goals_vs_actuals(spark, source_dir))


def needs_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly totals of each team's revenue, won-deal and creation goals."""
    return D.needs_by_year(G.demand_model_goals(_inputs(spark, source_dir), _monthly(spark, source_dir), sort=False))


def target_weight_normalized_goals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Goals beside those with each year's seasonality weights scaled to a sum of one."""
    monthly = T.normalized_revenue_targets(*_sheets(spark, source_dir))
    return G.goals_beside_normalized(_inputs(spark, source_dir), monthly)


def backtest_team_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each year's wins and revenue beside what the team's earlier years predicted."""
    return D.backtest_team_inputs(_clean(spark, source_dir))


def revenue_outlook_from_creations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wins and revenue to expect each month from the opportunities created so far."""
    return D.revenue_outlook(_clean(spark, source_dir), _inputs(spark, source_dir), _monthly(spark, source_dir))


def lag_share_trend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Close-lag shares of wins per team and creation year."""
    return D.lag_share_trend_by_year(_clean(spark, source_dir))
