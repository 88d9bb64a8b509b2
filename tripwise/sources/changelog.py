"""A table kept as an append-only log of per-batch changes plus snapshots.

Writers add one folder per batch (rewriting a batch replaces its folder, so
replays never duplicate); readers reduce the log per key. Used for streaming
aggregates and for booking amendments merged on read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Changelog:
    """Rows written per batch; per key, the newest row (or the greatest, or the sum) is the current table.

    Layout under ``path``: ``batches/batch_id=<n>`` holds the keys a
    micro-batch changed; ``snapshots/number=<n>`` holds the whole current table
    as :meth:`compact` found it, and ``covered/number=<n>`` which batches went
    into it. Readers combine the newest snapshot with every batch it does not
    cover, whatever that batch's id, so reads stay proportional to the table
    plus recent changes however long the stream has run. Nothing is deleted; a
    reader that started before a compaction still sees a consistent table.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], combine: str = "newest"):
        """``combine='newest'`` keeps each key's row from the latest batch;
        ``combine='max'`` keeps the greatest row, which makes rewriting or
        reordering batches harmless; ``combine='sum'`` adds up signed changes,
        whose batches need an id, so that a replay replaces them."""
        if combine not in ("newest", "max", "sum"):
            raise ValueError("combine must be 'newest', 'max' or 'sum'")
        self.spark = spark
        self.path = path
        self.keys = keys
        self.combine = combine

    def exists(self) -> bool:
        return bool(self._ids("batches", "batch_id="))

    def write(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Add a batch. An id given again replaces its batch, as in a replay; without one the batch is always new."""
        if batch_id is None:
            if self.combine != "max":
                raise ValueError("batches that must not count twice or whose order matters need an id")
            batch_id = uuid.uuid4().int >> 66
        batch.write.mode("overwrite").parquet(f"{self.path}/batches/batch_id={batch_id}")

    def _ids(self, folder: str, prefix: str) -> list[int]:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return []
        names = [st.getPath().getName() for st in fs.listStatus(hpath)]
        done = [n for n in names if n.startswith(prefix)]
        if folder == "snapshots":
            done = [n for n in done if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{folder}/{n}/_SUCCESS"))]
        return sorted(int(n[len(prefix):]) for n in done)

    def current(self, upto: int | None = None) -> DataFrame:
        """The newest row per key, over all batches or those up to batch ``upto``."""
        ids = [n for n in self._ids("batches", "batch_id=") if upto is None or n <= upto]
        return self._reduced(ids)

    def rows(self, upto: int, since: int = 0) -> DataFrame:
        """The rows of batches ``since`` to ``upto`` as written, for tables that never get a key twice."""
        return self._log([n for n in self._ids("batches", "batch_id=") if since <= n <= upto]).drop("batch_id")

    def _covered(self, number: int) -> set[int]:
        return {r[0] for r in self.spark.read.parquet(f"{self.path}/covered/number={number}").collect()}

    def _log(self, ids: list[int]) -> DataFrame:
        """The rows of batches ``ids``, by way of the newest snapshot that covers no others."""
        batches = self.spark.read.parquet(f"{self.path}/batches")
        log = batches.where(F.col("batch_id").isin(ids))
        for number in reversed(self._ids("snapshots", "number=")):
            covered = self._covered(number)
            if covered <= set(ids):
                snapshot = self.spark.read.parquet(f"{self.path}/snapshots/number={number}")
                later = batches.where(F.col("batch_id").isin([n for n in ids if n not in covered]))
                return snapshot.withColumn("batch_id", F.lit(max(covered))).unionByName(later)
        return log

    def _reduced(self, ids: list[int]) -> DataFrame:
        """The current table from batches ``ids``."""
        log = self._log(ids)
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        if self.combine == "sum":
            return log.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in values])
        if self.combine == "newest":
            # Column by column, numbers and times are combined by hash, without sorting the log.
            return log.groupBy(*self.keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])
        pick = F.max(F.struct(*values)).alias("_v")
        return log.groupBy(*self.keys).agg(pick).select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])

    def compact(self) -> int | None:
        """Write the current table as a snapshot, if there are new batches; returns the greatest batch id."""
        ids = self._ids("batches", "batch_id=")
        if not ids:
            return None
        done = self._ids("snapshots", "number=")
        if not done or self._covered(done[-1]) != set(ids):
            number = done[-1] + 1 if done else 0
            covered = self.spark.createDataFrame([(n,) for n in ids], "batch_id bigint")
            covered.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/covered/number={number}")
            self._reduced(ids).write.mode("overwrite").parquet(f"{self.path}/snapshots/number={number}")
        return ids[-1]
