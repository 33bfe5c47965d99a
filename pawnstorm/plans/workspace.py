"""Job output folders under the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one job run under the shared folder."""
    return f"{shared_dir(spark)}/pawnstorm/{name}-{uuid.uuid4().hex}"
