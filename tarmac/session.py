"""Session helpers: where jobs put intermediate and scratch output.

On a cluster every executor must see the same folder, so scratch output goes
below the shared checkpoint folder the cluster names in
``spark.checkpoint.dir`` (or the one set on the SparkContext). Only when none
is configured, as in a local test session, is a private folder created and
registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    ``spark.checkpoint.dir`` is read from the session; a folder set on the
    SparkContext is used next. A session with a local master and neither
    gets a private temporary folder; anywhere else a missing setting is an
    error, because a machine-local folder is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        sc = spark.sparkContext
    except AttributeError:
        # Spark Connect sessions have no SparkContext.
        sc = None
    if sc is not None and sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if sc is None or not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
