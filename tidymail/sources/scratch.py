"""Working folders for checkpoints and written intermediate tables.

Jobs that cut lineage or stage output write under the folder the cluster
names for checkpoints (``spark.checkpoint.dir``, or the SparkContext's
checkpoint directory), which must be on shared storage.  Only a local-mode
session with no such folder gets a fresh local one.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and (sc.master == "local" or sc.master.startswith("local[")):
        configured = tempfile.mkdtemp(prefix="tidymail-checkpoints-")
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not yet created)."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")
