"""Named tables that are replaced atomically, and model views readable by name.

A table lives under ``<root>/<name>/``. Every write goes to a fresh snapshot folder
there; only after Spark's output committer has finished the Parquet job is one row naming
the snapshot appended to the table's manifest ``<root>/<name>/_manifest``. Readers resolve a name to its
newest manifest row, so they see the old contents or the new, never a half-written or
doubled table, and a write that dies midway leaves nothing visible.

Manifest rows also carry the build they belong to, which lets a stopped build find the
tables it already completed. Snapshots of earlier runs are kept; removing them is left to
the operator's retention policy, since a job only removes what it made itself.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import storage_root

_MANIFEST_SCHEMA = "name string, snapshot string, path string, build_id string, schema_json string, committed_at timestamp"


@dataclass(frozen=True)
class Snapshot:
    name: str
    snapshot: str
    path: str
    build_id: str | None
    schema: StructType


class TableStore:
    """Atomically replaced Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = storage_root(spark, root) if root is None else root.rstrip("/")

    def manifest_path(self, name: str) -> str:
        return f"{self.root}/{name}/_manifest"

    def _manifest(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.manifest_path(name))
        except AnalysisException:
            return None

    def _latest(self, name: str, build_id: str | None = None, before: str | None = None,
                prefix: str = "") -> Snapshot | None:
        manifest = self._manifest(name)
        if manifest is None:
            return None
        rows = manifest.filter(F.col("name") == name)
        if prefix:
            rows = rows.filter(F.col("build_id").startswith(prefix))
        if build_id is not None:
            rows = rows.filter(F.col("build_id") == build_id)
        if before is not None:
            rows = rows.filter(F.col("build_id") < before)
        # Manifest rows are metadata (one per publish), so one row comes back to the driver.
        row = rows.orderBy(F.col("snapshot").desc()).limit(1).collect()
        if not row:
            return None
        r = row[0]
        return Snapshot(r.name, r.snapshot, r.path, r.build_id, StructType.fromJson(json.loads(r.schema_json)))

    def exists(self, name: str) -> bool:
        return self._latest(name) is not None

    def completed(self, name: str, build_id: str) -> bool:
        """Whether ``name`` was published by the build ``build_id``."""
        return self._latest(name, build_id) is not None

    def snapshots(self, name: str, after: str | None = None, upto: str | None = None) -> list[Snapshot]:
        """Published snapshots of ``name`` with after < build_id <= upto, oldest first."""
        manifest = self._manifest(name)
        if manifest is None:
            return []
        rows = manifest.filter(F.col("name") == name)
        if after is not None:
            rows = rows.filter(F.col("build_id") > after)
        if upto is not None:
            rows = rows.filter(F.col("build_id") <= upto)
        # Metadata rows only, a bounded number per call (see the callers).
        return [
            Snapshot(r.name, r.snapshot, r.path, r.build_id, StructType.fromJson(json.loads(r.schema_json)))
            for r in rows.orderBy("build_id", "snapshot").collect()
        ]

    def read_snapshots(self, snaps: list[Snapshot], schema: str | StructType) -> DataFrame:
        """The rows of several snapshots together (none: an empty frame of ``schema``)."""
        if not snaps:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(snaps[-1].schema).parquet(*[s.path for s in snaps])

    def latest_snapshot(self, name: str, before: str | None = None) -> Snapshot | None:
        """Newest published snapshot of ``name`` (of a build ordered before ``before``)."""
        return self._latest(name, before=before)

    def last_build(self, name: str) -> str | None:
        """The largest build id under which ``name`` was published."""
        manifest = self._manifest(name)
        return None if manifest is None else manifest.agg(F.max("build_id")).first()[0]

    def read_before(self, name: str, build_id: str, prefix: str = "") -> DataFrame | None:
        """The newest contents of ``name`` published by a build ordered before ``build_id``,
        among builds whose id starts with ``prefix``."""
        snap = self._latest(name, before=build_id, prefix=prefix)
        return None if snap is None else self.spark.read.schema(snap.schema).parquet(snap.path)

    def read(self, name: str, build_id: str | None = None) -> DataFrame:
        """The newest published contents of ``name`` (of one build, if given)."""
        snap = self._latest(name, build_id)
        if snap is None:
            raise KeyError(f"table {name!r} has not been published under {self.root}")
        return self.spark.read.schema(snap.schema).parquet(snap.path)

    def write_data(self, df: DataFrame, name: str, partition_by=None) -> tuple[str, str]:
        """Write ``df`` to a new, unpublished snapshot folder; returns (snapshot, path)."""
        snapshot = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/{snapshot}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return snapshot, path

    def publish(self, name: str, snapshot: str, path: str, schema: StructType, build_id: str | None = None) -> None:
        """Make a written snapshot the current contents of ``name``."""
        row = [(name, snapshot, path, build_id, schema.json())]
        entry = self.spark.createDataFrame(row, "name string, snapshot string, path string, build_id string, schema_json string")
        entry = entry.withColumn("committed_at", F.current_timestamp())
        # One small file per publish: its rename by the committer is the atomic switch.
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path(name))

    def write(self, df: DataFrame, name: str, build_id: str | None = None, partition_by=None) -> DataFrame:
        """Replace ``name`` in full with ``df`` and return the published table, read back."""
        snapshot, path = self.write_data(df, name, partition_by)
        self.publish(name, snapshot, path, df.schema, build_id)
        return self.spark.read.schema(df.schema).parquet(path)


def publish_model_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Register the SQL text ``query`` as a view in the session's catalog, without copying rows.

    Every session of this application can read it by its name; with a metastore as the catalog,
    other applications can too. The view keeps the text, not a plan. So every read of it lists
    the source files anew, and sees rows that were added since.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)
