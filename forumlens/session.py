"""Session settings and the shared work folder.

Every job calls :func:`configure` first: days are cut in UTC, adaptive execution is on so
that joins whose build side turns out small are broadcast at run time and skewed join
partitions (one link or one stock reply can hold a large share of all rows) are split.

Stage tables and streaming checkpoints live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``). Each run takes a fresh sub-folder, so runs never clobber one
another and nothing written by another run is ever removed.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Dates and timestamps are written the same way on every cluster.
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings every job relies on; returns the session."""
    for key, value in _SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session names none, the warehouse folder is used and set as the checkpoint
    folder, so ``DataFrame.checkpoint`` works as well. On a cluster that folder may be local to
    each machine, so the setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_forumlens_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/forumlens/{name}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of a named parquet table inside a data folder."""
    return os.path.join(folder, f"{name}.parquet")


def write_and_reload(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet and read it back: a durable cut in the lineage.

    A reloaded table survives the loss of executors: later stages read it from shared
    storage instead of recomputing it, and its plan no longer carries the upstream work.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reloaded = df.sparkSession.read.parquet(path)
    # Partition columns come back typed by inference; restore the written types.
    parts = set(partition_by or ())
    return reloaded.select(
        *[reloaded[f.name].cast(f.dataType).alias(f.name) if f.name in parts else reloaded[f.name] for f in df.schema.fields]
    )
