"""Spark session settings and shared storage locations for jobs.

Jobs that write (clean tables, merges, exports, streaming checkpoints) keep
their files in the shared folder the cluster names in ``spark.checkpoint.dir``,
never on a machine-local disk. Each run gets a folder of its own, so a rerun
never writes over an earlier run's files.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for. Adaptive execution re-plans joins from
# run-time sizes (broadcasting a side only when it is measured to be small),
# merges tiny shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "wearlytics", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings plus ``conf`` (dots written as in Spark)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (for example on HDFS or an object store)"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder name under the shared folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/wearlytics/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
