"""Where jobs write: the cluster's shared checkpoint folder.

Jobs stage tables and cut lineage under the folder named by the session's
``spark.checkpoint.dir``.  Only when it is unset (a local session, as in tests)
is a private temporary folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder, registering the configured one (or, when none is
    configured, a fresh local temporary folder) with the context."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="feederlake-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all sessions share.  Spark gives each session a folder of its
    own below it, so tables meant to outlive a session go here."""
    return ensure_checkpoint_dir(spark).rstrip("/").rsplit("/", 1)[0]


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder (never reused) under the checkpoint folder for one job run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"
