"""Cutting lineage through the folder that every executor shares."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tripwise.plans.workspace import shared_dir


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder.

    Lost executors do not cost a recomputation of what led to it, and plans
    built on the result stay short.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared folder: compressed, for large intermediate tables.

    The folder is new for every call and left to the retention of the
    checkpoint folder, as later reads depend on it.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
