"""Where jobs put the datasets they write when the caller names no path.

Jobs write under the session's checkpoint directory (`spark.checkpoint.dir`
or `SparkContext.setCheckpointDir`), which on a cluster is a shared,
reliable folder.  Only a local session without one gets a fresh temporary
folder, set as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their outputs under it")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/sensorlake/{name}-{uuid.uuid4().hex[:12]}"
