"""Where jobs keep their outputs and intermediate state.

Intermediate state lives under the shared folder the cluster names in
``spark.checkpoint.dir``, published files in the warehouse.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session that names none gets a new one.

    On a cluster a folder of this machine would be missing on all others, so
    there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = tempfile.mkdtemp(prefix="tripwise-")
        sc.setCheckpointDir(current)
    return current


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder name for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def export_dir(spark: SparkSession) -> str:
    """Where published files are found: ``exports`` in the session's warehouse, the same on every run."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/exports"
