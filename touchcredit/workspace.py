"""Shared storage for the tables and state that jobs write.

Jobs that store intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster), in a fresh sub-folder per run. Only a local session (one machine,
as in tests) without that setting gets a new folder of its own; a cluster
session without it is an error, never a machine-local fallback.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set first for a local session that lacks one."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="touchcredit-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared path"
    )


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "touchcredit", job, uuid.uuid4().hex)
