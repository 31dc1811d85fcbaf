"""Full builds of the planning tables.

A build reads the three sources once, writes each model as a table and feeds later models
from the written tables, as a warehouse build of views over tables would. Writing each
table cuts the lineage: a lost executor recomputes from the last table, not from the raw
history. Tables are published atomically (see ``pipecast.sources.tables``), and a build
run under a ``build_id`` that was stopped midway resumes by skipping tables the same build
already published.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import checks as Q
from ..operators import goals as G
from ..operators import history as H
from ..operators import targets as T
from ..operators.changes import IMAGE_COLUMNS, apply_latest, latest_changes
from ..sources import scan
from ..sources.tables import TableStore

MODELS = (
    "clean_opportunities",
    "monthly_revenue_targets",
    "team_historical_inputs",
    "win_conversion_cohorts",
    "demand_model_goals",
)
HISTORY_TABLE = "historical_optys"
DECIDING_TABLE = "deciding_changes"

Hook = Callable[[str, str], None]


@dataclass
class Sources:
    """The three planning sources as DataFrames."""

    opportunities: DataFrame
    seasonality: DataFrame
    targets: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Sources":
        return cls(
            scan.scan_opportunities(spark, source_dir),
            scan.scan_seasonality(spark, source_dir),
            scan.scan_revenue_targets(spark, source_dir),
        )


def new_build_id() -> str:
    return uuid.uuid4().hex


class _Builder:
    def __init__(self, store: TableStore, build_id: str | None, on_event: Hook | None):
        self.store = store
        # A build id made here is new, so no table can have been published under it yet.
        self.resuming = build_id is not None
        self.build_id = build_id or new_build_id()
        self.on_event = on_event or (lambda event, name: None)

    def materialize(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """Publish ``make()`` as ``name`` unless this build already did; return the table."""
        if self.resuming and self.store.completed(name, self.build_id):
            return self.store.read(name, self.build_id)
        df = make()
        snapshot, path = self.store.write_data(df, name)
        self.on_event("written", name)
        self.store.publish(name, snapshot, path, df.schema, self.build_id)
        self.on_event("published", name)
        return self.store.spark.read.schema(df.schema).parquet(path)


def _history_models(
    b: _Builder, clean: DataFrame, monthly: DataFrame, goal_lags, distinct: bool
) -> tuple[DataFrame, DataFrame]:
    inputs = b.materialize("team_historical_inputs", lambda: H.team_historical_inputs(clean))
    # The lag shares of every team with a win are already in its inputs row: same teams,
    # same values, so the cohorts table is projected from it instead of re-reading history.
    b.materialize(
        "win_conversion_cohorts",
        lambda: inputs.select("team", *[H.share_column(k) for k in H.COHORT_LAGS]),
    )
    return inputs, b.materialize(
        "demand_model_goals",
        lambda: G.demand_model_goals(inputs, monthly, goal_lags, distinct),
    )


def build_demand_goals(
    sources: Sources,
    store: TableStore,
    build_id: str | None = None,
    on_event: Hook | None = None,
    goal_lags=G.DEFAULT_GOAL_LAGS,
    distinct_contributions: bool = True,
) -> DataFrame:
    """Write the five model tables and return the goals, ordered by team and month.

    Rerunning with the same ``build_id`` after a stop reuses the tables that build already
    published and rebuilds the rest; a new ``build_id`` replaces every table in full.
    ``on_event(event, table)`` is called after each table is written and published.
    """
    b = _Builder(store, build_id, on_event)
    clean = b.materialize("clean_opportunities", lambda: H.clean_opportunities(sources.opportunities))
    monthly = b.materialize(
        "monthly_revenue_targets", lambda: T.monthly_revenue_targets(sources.seasonality, sources.targets)
    )
    _, goals = _history_models(b, clean, monthly, goal_lags, distinct_contributions)
    return G.sort_goals(goals)


def build_and_check_goals(sources: Sources, store: TableStore, build_id: str | None = None) -> DataFrame:
    """Build in dependency order and run the data tests after cleaning.

    If any test fails, the models built from the cleaned history are skipped (their
    earlier tables stay untouched). The failing rows of every test are stored for
    inspection. Returns one row per model and test: node, kind, status, failures.
    """
    spark = sources.opportunities.sparkSession
    b = _Builder(store, build_id, None)
    clean = b.materialize("clean_opportunities", lambda: H.clean_opportunities(sources.opportunities))
    monthly = b.materialize(
        "monthly_revenue_targets", lambda: T.monthly_revenue_targets(sources.seasonality, sources.targets)
    )
    stored = {
        check: b.materialize(f"check_{check}_failures", lambda v=violations: v)
        for check, violations in Q.check_violations(clean).items()
    }
    summary = b.materialize("check_summary", lambda: Q.summarize_violations(stored))
    # Three rows of counts: the only values that come back to the driver.
    results = {r.check: (r.status, r.failures) for r in summary.collect()}
    failed = any(status == "fail" for status, _ in results.values())
    status = "skipped" if failed else "success"
    if not failed:
        _history_models(b, clean, monthly, G.DEFAULT_GOAL_LAGS, True)
    rows = [
        ("clean_opportunities", "model", "success", None),
        ("monthly_revenue_targets", "model", "success", None),
        *[(name, "check", results[name][0], results[name][1]) for name in Q.CHECK_NAMES],
        ("win_conversion_cohorts", "model", status, None),
        ("team_historical_inputs", "model", status, None),
        ("demand_model_goals", "model", status, None),
    ]
    return spark.createDataFrame(rows, "node string, kind string, status string, failures bigint")


def merge_changes_into_history(store: TableStore, history: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to the stored history table (seeded from ``history`` if absent).

    The change that decides each id is kept in a table of its own, deletes included. New
    changes are merged into that table first, so the log can arrive in slices, in any order
    and repeatedly: an older change never overrides a newer one, nor brings a deleted
    opportunity back. The merged history is published as a new snapshot of the same table.
    """
    columns = ("id", *IMAGE_COLUMNS, "changed_at", "change_id")
    entries = changes.select(*columns)
    if store.exists(DECIDING_TABLE):
        entries = store.read(DECIDING_TABLE).select(*columns).unionByName(entries)
    latest = store.write(latest_changes(entries), DECIDING_TABLE)
    current = store.read(HISTORY_TABLE) if store.exists(HISTORY_TABLE) else history
    return store.write(apply_latest(current, latest), HISTORY_TABLE)


def refresh_goals_from_changes(sources: Sources, changes: DataFrame, store: TableStore) -> DataFrame:
    """Merge the change log into the history, then rebuild every model from the result."""
    merged = merge_changes_into_history(store, sources.opportunities, changes)
    refreshed = Sources(merged.select(*H.OPPORTUNITY_COLUMNS), sources.seasonality, sources.targets)
    return build_demand_goals(refreshed, store)


def goal_changes_since_last_build(sources: Sources, changes: DataFrame, store: TableStore) -> DataFrame:
    """Merge the change log, rebuild every model, and return the new goals beside those of the build stored before.

    The history of ``sources`` is read only where the store has none yet. A run without changes,
    or with changes merged before, finds equal goals.
    """
    previous = store.read("demand_model_goals")  # this snapshot stays when the table is replaced
    return G.goal_changes(previous, refresh_goals_from_changes(sources, changes, store))


def materialize_table(store: TableStore, name: str, model: DataFrame) -> DataFrame:
    """Replace the table ``name`` in full with ``model``; returns the stored rows."""
    return store.write(model, name)


def quarantine_opportunities(store: TableStore, clean: DataFrame) -> DataFrame:
    """Write passing rows to ``validated_opportunities`` and failing rows, tagged with the
    tests they fail, to ``quarantined_opportunities``; returns the quarantined rows.

    The repeated ids are stored first. Then all rows are tagged and written once, in a
    folder for each outcome, and both folders are published as tables.
    """
    repeated = store.write(Q.check_unique(clean), "repeated_opportunity_ids")
    tagged = Q.tag_failed_checks(clean, repeated)
    snapshot, path = store.write_data(
        tagged.withColumn("failed", F.size("reasons") > 0), "checked_opportunities", partition_by=["failed"])
    outcomes = {"validated_opportunities": ("false", clean.schema), "quarantined_opportunities": ("true", tagged.schema)}
    for name, (failed, schema) in outcomes.items():
        # An outcome without rows has no folder yet.
        store.spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/failed={failed}")
        store.publish(name, snapshot, f"{path}/failed={failed}", schema)
    return store.read("quarantined_opportunities")


class StopBuild(RuntimeError):
    """Raised by a hook to stop a build midway."""


def stop_after(event: str, table: str) -> Hook:
    """A hook that stops a build right after ``event`` happens to ``table``."""
    def hook(e: str, name: str) -> None:
        if (e, name) == (event, table):
            raise StopBuild(f"stopped after {event} {name}")
    return hook


def resume_after_stop(sources: Sources, store: TableStore, stop: Hook) -> DataFrame:
    """Run a build that ``stop`` interrupts, then restart it under the same build id.

    The restarted run keeps the tables the first run published, rewrites the one it left
    unpublished, and returns the goals.
    """
    build_id = new_build_id()
    try:
        build_demand_goals(sources, store, build_id, on_event=stop)
    except StopBuild:
        pass
    return build_demand_goals(sources, store, build_id)


STAGE_HISTORY_TABLE = "opportunity_stage_history"


def update_stage_history(store: TableStore, changes: DataFrame) -> DataFrame:
    """Merge new log entries into the stored version table and recompute the intervals.

    Versions already stored are turned back into log entries (their valid_from is the
    change time), united with the new entries, de-duplicated by change_id and versioned
    again, so a late change slots in between the versions around it.
    """
    from ..operators.changes import opportunity_stage_history

    entries = changes.select("change_id", "id", "op", "stage", "amount", "changed_at")
    if store.exists(STAGE_HISTORY_TABLE):
        stored = store.read(STAGE_HISTORY_TABLE).select(
            "change_id", "id", "op", "stage", "amount", F.col("valid_from").alias("changed_at")
        )
        entries = stored.unionByName(entries)
    return store.write(opportunity_stage_history(entries), STAGE_HISTORY_TABLE)
