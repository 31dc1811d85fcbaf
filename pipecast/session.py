"""Spark session settings the jobs are designed for, and where they keep written data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the plans rely on: adaptive execution re-plans joins from runtime sizes
# (broadcasting only sides measured below the threshold) and splits skewed partitions;
# UTC keeps date and timestamp arithmetic stable; ANSI mode turns division by zero and
# decimal overflow into errors instead of silent NULLs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    # Streams keep per-key state in RocksDB: off the JVM heap, checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def cluster_conf(
    input_bytes: int, target_partition_bytes: int = 128 * 1024**2, max_shuffle_partitions: int = 16384
) -> dict[str, str]:
    """Partition settings sized to the data a job reads.

    Scan splits of ``target_partition_bytes`` keep each task's input small enough to
    decode and aggregate in executor memory. The initial shuffle partition count aims at
    that much data per partition but is capped: shuffle blocks grow as map tasks times
    reduce partitions, so past the cap each partition takes more data (sorted and spilled
    as needed) rather than multiplying blocks. Adaptive execution then coalesces the small
    shuffles of per-team results and splits skewed partitions.
    """
    partitions = min(max(200, -(-input_bytes // target_partition_bytes)), max_shuffle_partitions)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
    }


def get_session(master: str | None = None, app_name: str = "pipecast", **conf: str) -> SparkSession:
    """Return a session with the recommended settings; extra ``conf`` keys override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession, path: str | None = None) -> str:
    """Folder under which jobs write tables, versions and stream checkpoints.

    An explicit ``path`` wins. Otherwise the shared folder the cluster names in
    ``spark.checkpoint.dir`` is used; failing that, the SQL warehouse folder.
    """
    if path:
        return path.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/") + "/pipecast"


def materialize_small(df):
    """Compute a small result once and let every later reference read it.

    Used for per-team aggregates of the opportunity history: a plan that joins such an
    aggregate several times would otherwise re-scan the history once per reference,
    because each reference prunes different columns and Spark cannot reuse the exchange.
    The result is written once as Parquet under the storage root and read back, which also
    cuts the lineage to the history. (``DataFrame.checkpoint`` would compute an unpersisted
    plan twice: once to count it and once to write it.)
    """
    spark = df.sparkSession
    path = f"{storage_root(spark)}/materialized/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
