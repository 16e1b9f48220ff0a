"""Where a run keeps its staged copies, checkpoints and published tables.

Everything a job writes for its own use goes below one shared folder that the
cluster names in ``spark.checkpoint.dir``.  The folder must be visible to every
executor (HDFS, S3, ABFS, ...); a machine-local temporary folder would lose
data when an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """Return the shared work folder of the session.

    The folder is read from ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the context).  When neither is set, a session on one machine
    uses a folder below its warehouse; on a cluster that is an error, as the
    warehouse may be a local folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        folder = warehouse.rstrip("/") + "/_regulus_work"
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_location(spark: SparkSession, purpose: str) -> str:
    """A new folder name below the shared work folder, unique to this call."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def fresh_namespace(spark: SparkSession, purpose: str) -> str:
    """Create a new database below the shared work folder and return its name.

    Jobs run through the query catalogue publish into such a namespace so that
    each call starts from an empty, private set of tables.
    """
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_work_dir(spark)}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name


def cluster_settings(shuffle_partitions: int = 2000) -> dict[str, str]:
    """Settings the reports are designed for on a large cluster.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed join partitions; the reports additionally split hot keys
    themselves (see ``regulus.operators.skew``).  Shuffle partitions should be
    sized so that one partition holds a few hundred megabytes of shuffle data.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        # Dimension tables (branches, details) up to this size are broadcast;
        # Catalyst checks its size estimate against it, AQE the actual size.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.ansi.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }
