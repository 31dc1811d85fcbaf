"""Structured Streaming over the opportunity change log.

The log is read as a stream of Parquet files in arrival order. Outputs are written so that
applying a micro-batch again changes nothing, and every batch is applied whenever Spark
hands it over: after a stop at any point, and also when a new checkpoint reads the log from
its start into tables that exist.

* The state of every changed opportunity is its latest change (by changed_at, then
  change_id; deletes stay as tombstones, so an older change that arrives later cannot
  bring an opportunity back). Each batch appends its own latest changes, combined before
  they are shuffled; every few batches these are merged into a base table. The latest of
  the latest is the same in any order and however often a change is read, so the stream
  needs no state of its own. Team metrics are computed from this state.
* The opportunities created per team and month are gathered the same way, as distinct ids.
* ``daily_stage_counts`` counts distinct changes per UTC day and normalized stage with a
  watermark, so each day's state is dropped once the lateness allowance has passed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions import LOST, NUMERIC, WON, exact_quotient, normalize_stage, team_to_region
from ..operators.changes import IMAGE_COLUMNS, latest_changes
from ..sources.schemas import CHANGES
from ..sources.tables import TableStore

STATE_COLUMNS = ("id", *IMAGE_COLUMNS, "changed_at", "change_id")
STATE_SCHEMA = (
    "id bigint, op string, company string, team string, amount decimal(18,2), stage string, "
    "created date, age int, changed_at timestamp, change_id bigint"
)
DAILY_SCHEMA = "day date, stage string, n bigint"

STATE_TABLE = "opportunity_state"
DELTA_TABLE = "opportunity_state_delta"
DAILY_TABLE = "daily_stage_changes"
COMPACT_EVERY = 20
LATENESS_DAYS = 2

BatchHook = Callable[[str, int], None]


@dataclass(frozen=True)
class GatheredTable:
    """Rows that a stream gathers: a base table, and the deltas of the batches after it.

    ``merge`` keeps what counts of some rows. It must give the same for any order of the rows,
    and when some of them come again or were merged before.
    """

    base: str
    delta: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]


OPPORTUNITY_STATE = GatheredTable(
    STATE_TABLE, DELTA_TABLE, STATE_SCHEMA, lambda rows: latest_changes(rows).select(*STATE_COLUMNS))
CREATED_OPPORTUNITIES = GatheredTable(
    "created_opportunities", "created_opportunities_delta", "team string, month date, id bigint", DataFrame.distinct)


def read_change_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change log at ``path`` (a folder or glob of Parquet files) as a stream."""
    reader = spark.readStream.schema(CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def current_state(state: DataFrame) -> DataFrame:
    """Opportunities whose latest change is not a delete."""
    return state.filter(F.col("op") != "delete").select(*STATE_COLUMNS)


def win_contributions(state: DataFrame) -> DataFrame:
    """Per team: won and lost opportunities and won amount of live state rows."""
    stage = normalize_stage(F.col("stage"))
    live = current_state(state).filter(F.col("team").isNotNull() & stage.isin(WON, LOST))
    return live.groupBy("team").agg(
        F.count(F.when(stage == WON, F.col("id"))).alias("won"),
        F.count(F.when(stage == LOST, F.col("id"))).alias("lost"),
        F.sum(F.when(stage == WON, F.coalesce(F.col("amount"), F.lit(0)))).cast("decimal(38,2)").alias("won_amount"),
    )


def team_win_metrics(counts: DataFrame) -> DataFrame:
    """Win rate and average won deal size from per-team counts."""
    return counts.filter((F.col("won") + F.col("lost")) > 0).select(
        "team", "won", "lost",
        exact_quotient(F.col("won"), F.col("won") + F.col("lost")).alias("win_rate"),
        F.when(F.col("won") > 0, exact_quotient(F.col("won_amount"), F.col("won"))).cast(NUMERIC)
        .alias("closed_won_asp"),
    )


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state_store(spark: SparkSession) -> None:
    """Run stateful streams on the RocksDB state store.

    It keeps large per-key state off the JVM heap and checkpoints it incrementally. Both
    streams here use it, so their checkpoints always restart under the provider that
    created them.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


class GatheringSink:
    """``foreachBatch`` sink: what counts of each batch as a delta, and periodic compaction.

    ``on_batch`` is told of every published table ("state", "compacted") with the batch id.
    """

    def __init__(self, store: TableStore, table: GatheredTable, on_batch: BatchHook | None = None, compact_every: int = COMPACT_EVERY):
        self.store = store
        self.table = table
        self.on_batch = on_batch or (lambda event, batch_id: None)
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Deltas are numbered by the store, not by the batch: a number that another
        # checkpoint gave out says nothing about this one's changes.
        last = self.store.last_build(self.table.delta)
        number = 0 if last is None else int(last) + 1
        self.store.write(self.table.merge(batch), self.table.delta, build_id=f"{number:012d}")
        self.on_batch("state", batch_id)
        if (number + 1) % self.compact_every == 0:
            self.store.write(gathered_rows(self.store, self.table), self.table.base, build_id=f"{number:012d}")
            self.on_batch("compacted", batch_id)


def gathered_rows(store: TableStore, table: GatheredTable) -> DataFrame:
    """Everything gathered so far, merged from the base table and the deltas after it."""
    base = store.latest_snapshot(table.base)
    deltas = store.snapshots(table.delta, after=None if base is None else base.build_id)
    rows = store.read_snapshots([] if base is None else [base], table.schema)
    return table.merge(rows.unionByName(store.read_snapshots(deltas, table.schema)))


def compacted_state(store: TableStore) -> DataFrame:
    """Latest change per id, tombstones included."""
    return gathered_rows(store, OPPORTUNITY_STATE)


def _start_gathering(
    rows: DataFrame, store: TableStore, table: GatheredTable, checkpoint: str,
    on_batch: BatchHook | None, available_now: bool, compact_every: int,
) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(GatheringSink(store, table, on_batch, compact_every))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_opportunity_state(
    spark: SparkSession,
    log_path: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    on_batch: BatchHook | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream that keeps the opportunity state up to date."""
    changes = read_change_stream(spark, log_path, max_files_per_trigger)
    return _start_gathering(changes, store, OPPORTUNITY_STATE, checkpoint, on_batch, available_now, compact_every)


def created_opportunities(changes: DataFrame) -> DataFrame:
    """Team, month and id of each insert that names all three."""
    inserts = changes.filter((F.col("op") == "insert") & F.col("id").isNotNull() & F.col("team").isNotNull() & F.col("created").isNotNull())
    return inserts.select("team", F.trunc("created", "month").alias("month"), "id")


def start_created_opportunities(
    spark: SparkSession,
    log_path: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    on_batch: BatchHook | None = None,
    available_now: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream that gathers which opportunities each team created in which month."""
    created = created_opportunities(read_change_stream(spark, log_path, max_files_per_trigger))
    return _start_gathering(created, store, CREATED_OPPORTUNITIES, checkpoint, on_batch, available_now, compact_every)


def read_creation_progress(store: TableStore, goals: DataFrame) -> DataFrame:
    """Opportunities created so far per team and month, beside the creation goal.

    Months in which no team has created any are left out; in the others, a team with a goal
    and no creation has 0. An opportunity counts once per team and month, however often its
    insert is delivered. ``progress`` is NULL without a goal, or with a goal of 0.
    """
    created = gathered_rows(store, CREATED_OPPORTUNITIES).groupBy("team", "month").agg(F.count("id").alias("created"))
    # The rows of a team and month share one goal; they repeat where targets or weights do.
    needed = goals.groupBy("team", "month").agg(F.max("opps_needed").cast("double").alias("opps_needed"))
    both = created.join(needed, ["team", "month"], "full")
    both = both.withColumn("_any", F.max("created").over(Window.partitionBy("month"))).filter("month IS NOT NULL AND _any > 0")
    return both.select(
        "team", "month", F.coalesce("created", F.lit(0)).cast("long").alias("opps_created"), "opps_needed",
        F.when(F.col("opps_needed") != 0, F.coalesce("created", F.lit(0)) / F.col("opps_needed")).alias("progress"),
    )


def read_current_state(store: TableStore) -> DataFrame:
    """Current state of every changed opportunity that is not deleted."""
    return current_state(compacted_state(store))


def read_team_win_metrics(store: TableStore) -> DataFrame:
    """Per-team won and lost counts, win rate and average won deal size of the current state."""
    return team_win_metrics(win_contributions(compacted_state(store)))


def read_region_win_metrics(store: TableStore) -> DataFrame:
    """The same per planning region: a region's conversion as changes arrive."""
    state = compacted_state(store).withColumn("team", team_to_region(F.col("team")))
    return team_win_metrics(win_contributions(state)).withColumnRenamed("team", "region")


def _utc_day(ts):
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_stage_counts(changes: DataFrame, lateness: str = "48 hours") -> DataFrame:
    """Streaming count of distinct changes per UTC day and normalized stage."""
    return (
        changes.withWatermark("changed_at", lateness)
        .dropDuplicatesWithinWatermark(["change_id"])
        .groupBy(F.window("changed_at", "1 day").alias("w"), normalize_stage(F.col("stage")).alias("stage"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(_utc_day(F.col("w.start")).alias("day"), "stage", "n")
    )


class DailyCountSink:
    """``foreachBatch`` sink upserting updated (day, stage) counts into a table.

    A batch that is handed over again is read and written again, from the same counts
    before it. ``stream`` tells the batches of one checkpoint from those of others.
    """

    def __init__(self, store: TableStore, stream: str = "", on_batch: BatchHook | None = None):
        self.store = store
        self.stream = stream
        self.on_batch = on_batch or (lambda event, batch_id: None)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = f"{self.stream}-{batch_id:012d}"
        prev = self.store.read_before(DAILY_TABLE, key, f"{self.stream}-")
        if prev is None:
            prev = self.store.spark.createDataFrame([], DAILY_SCHEMA)
        # The newest count of a (day, stage) wins; NULL stages group together.
        tagged = prev.withColumn("_b", F.lit(-1)).unionByName(batch.withColumn("_b", F.lit(batch_id)))
        merged = tagged.groupBy("day", "stage").agg(F.max_by("n", "_b").alias("n"))
        self.store.write(merged, DAILY_TABLE, build_id=key)
        self.on_batch("days", batch_id)


def start_daily_stage_changes(
    spark: SparkSession, log_path: str, store: TableStore, checkpoint: str, lateness_days: int = LATENESS_DAYS,
    max_files_per_trigger: int | None = None, on_batch: BatchHook | None = None,
) -> StreamingQuery:
    """Start the stream counting stage changes per day, upserting updated days."""
    use_rocksdb_state_store(spark)
    counts = daily_stage_counts(read_change_stream(spark, log_path, max_files_per_trigger), f"{lateness_days} days")
    stream = hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:12]
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(DailyCountSink(store, stream, on_batch))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_daily_stage_changes(store: TableStore, ended: bool = True, lateness_days: int = LATENESS_DAYS) -> DataFrame:
    """Counts per day and stage. While the stream goes on (``ended`` false), only days whose
    lateness allowance has passed, whose counts are final."""
    if not store.exists(DAILY_TABLE):
        return store.spark.createDataFrame([], DAILY_SCHEMA)
    counts = store.read(DAILY_TABLE).filter(F.col("n") > 0)
    if ended:
        return counts
    newest = counts.agg(F.max("day")).first()[0]
    return counts.filter(F.date_add("day", lateness_days + 1) <= F.lit(newest))
