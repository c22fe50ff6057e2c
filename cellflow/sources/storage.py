"""Shared storage for a run's intermediate and published tables.

Jobs that must cut lineage or publish intermediate tables write them under the cluster's
shared checkpoint folder (``spark.checkpoint.dir``), never under a machine-local temporary
folder, so any executor can read them back after a failure.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return d.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/cellflow-{purpose}-{uuid.uuid4().hex[:12]}"
