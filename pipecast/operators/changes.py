"""The opportunity change log: merging it into the history and versioning it.

A change carries the full row image after an ``insert`` or ``update`` and nothing for a
``delete``. For each opportunity the latest change by ``changed_at`` (ties to the larger
``change_id``) decides, whatever order the log delivered it in, and redelivered copies
(same ``change_id``, same values) change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import normalize_stage

HISTORY_COLUMNS = ("id", "company", "team", "amount", "stage", "created", "age")
IMAGE_COLUMNS = ("op", "company", "team", "amount", "stage", "created", "age")


def latest_changes(changes: DataFrame) -> DataFrame:
    """One row per non-NULL id: its deciding change (op, row image, changed_at, change_id).

    ``max`` over a struct led by (changed_at, change_id) picks the winner; it is combined
    map-side, so an id with very many changes still shuffles one row per task, and exact
    copies need no separate de-duplication because they compare equal.
    """
    winner = F.max(F.struct("changed_at", "change_id", *IMAGE_COLUMNS)).alias("c")
    return (
        changes.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(winner)
        .select("id", *[F.col(f"c.{c}").alias(c) for c in IMAGE_COLUMNS], "c.changed_at", "c.change_id")
    )


def upsert_changes(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The history with the change log applied, plus ``last_change_id``."""
    return apply_latest(history, latest_changes(changes))


def apply_latest(history: DataFrame, latest: DataFrame) -> DataFrame:
    """The history with the deciding change of each id applied, plus ``last_change_id``.

    Rows of ids without changes, and rows with a NULL id, stay as they are (repeats
    included); an id whose latest change is a delete disappears; any other latest change
    replaces all rows of its id with one row. Applying the same changes again gives the
    same table. The history is read once: a NULL id matches no change, so the join keeps its rows.
    Where ``latest`` is a stored table, Spark splits an id, or a missing one, that holds
    very many rows of the history.
    """
    if "last_change_id" not in history.columns:
        history = history.withColumn("last_change_id", F.lit(None).cast("bigint"))
    history = history.select(*HISTORY_COLUMNS, "last_change_id")
    untouched = history.join(latest.select("id"), "id", "left_anti")
    replaced = latest.filter(F.col("op") != "delete").select(
        *HISTORY_COLUMNS, F.col("change_id").alias("last_change_id")
    )
    return untouched.unionByName(replaced)


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Change-log entries with a non-NULL id, redelivered copies counted once."""
    return changes.filter(F.col("id").isNotNull()).dropDuplicates(["change_id"])


def _with_next_version(versions: DataFrame, log: DataFrame, *columns: str) -> DataFrame:
    """``versions`` with ``next``: changed_at, change_id and ``columns`` of the next version of the same id.

    A window over whole ids would put every version of a heavily changed id into one
    task. So versions are ordered within each second of an id; the last one of a second
    takes the first version of the next changed second in that hour, and failing that, of
    the next changed hour. Those firsts come from summaries of the raw ``log`` with one row
    per id and second, then per id and hour (copies do not change a minimum). An hour has
    3,600 seconds at most, and a year under 9,000 hours, however often an id changes.
    """
    change = F.struct("changed_at", "change_id", *columns)
    second = F.date_trunc("second", "changed_at").alias("_second")
    seconds = log.filter(F.col("id").isNotNull()).groupBy("id", second).agg(F.min(change).alias("_first"))
    seconds = seconds.withColumn("_hour", F.date_trunc("hour", "_second"))
    hours = seconds.groupBy("id", "_hour").agg(F.min("_first").alias("_first"))
    by_hour = Window.partitionBy("id").orderBy("_hour")
    by_second = Window.partitionBy("id", "_hour").orderBy("_second")
    hours = hours.select("id", "_hour", F.lead("_first").over(by_hour).alias("_next_hour"))
    seconds = seconds.withColumn("_next_second", F.lead("_first").over(by_second)).join(hours, ["id", "_hour"], "left")
    seconds = seconds.select("id", "_second", F.coalesce("_next_second", "_next_hour").alias("_later"))

    within = Window.partitionBy("id", "_second").orderBy("changed_at", "change_id")
    v = versions.withColumn("_second", second).withColumn("_next", F.lead(change).over(within))
    v = v.join(seconds, ["id", "_second"], "left").withColumn("next", F.coalesce("_next", "_later"))
    return v.drop("_second", "_next", "_later")


def opportunity_stage_history(changes: DataFrame) -> DataFrame:
    """One row per distinct change with its validity interval within its opportunity.

    valid_from is the change's time, valid_to the next version's (NULL for the last);
    equal times give an empty interval. op, stage and amount are as logged.
    """
    versions = distinct_changes(changes).select("change_id", "id", "op", "stage", "amount", "changed_at")
    return _with_next_version(versions, changes).select(
        "change_id", "id", "op", "stage", "amount", F.col("changed_at").alias("valid_from"),
        F.col("next.changed_at").alias("valid_to"), F.col("next").isNull().alias("is_current"),
    )


STAY_COLUMNS = ("id", "changed_at", "change_id", "stage", "team")


def stage_stays(changes: DataFrame) -> DataFrame:
    """The first version of each stay: of a longest run of versions of one id with equal stage.

    A missing stage, as after a delete, is a stage of its own; hyphens count as underscores.
    """
    log = changes.withColumn("stage", normalize_stage(F.col("stage"))).select(*STAY_COLUMNS)
    first = log.filter(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct(*STAY_COLUMNS[1:])).alias("next"))
    versions = _with_next_version(distinct_changes(log), log, "stage", "team")
    moved = versions.filter(F.col("next").isNotNull() & ~F.col("stage").eqNullSafe(F.col("next.stage")))
    return first.unionByName(moved.select("id", "next")).select("id", "next.*")


def stage_transition_times(stays: DataFrame) -> DataFrame:
    """Per team and pair of stages: how often a stay in the one was followed by one in the other, and the mean days until then."""
    days = (F.unix_micros("next.changed_at") - F.unix_micros("changed_at")) / F.lit(86_400_000_000)
    return (
        _with_next_version(stays, stays, "stage").filter(F.col("next").isNotNull())
        .groupBy("team", F.col("stage").alias("from_stage"), F.col("next.stage").alias("to_stage"))
        .agg(F.count("*").alias("moves"), F.avg(days).alias("avg_days"))
    )
