"""Sales per hour and channel, published while export files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwise.sources.exports import ingest_export_lines
from tripwise.streaming.jobs import run_stream


class HourlySales:
    """Publishes each hour once, when it closes, and keeps what arrives later in a table of its own.

    An hour closes when a purchase of ``wait_hours`` later has been seen, as with a
    watermark; but rows behind it are kept. Each micro-batch writes its sums to
    ``sums``, marked late if their hour had closed before, and the hours that it
    closes to ``published``. What is closed follows from earlier batches alone, so a
    replayed batch writes the same again. Rows without a readable time belong
    to no hour that could close, and are kept with the late ones.
    """

    def __init__(self, spark: SparkSession, out: str, wait_hours: int = 24):
        self.spark, self.out, self.wait = spark, out, F.make_dt_interval(F.lit(0), F.lit(wait_hours))

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return run_stream(lines.writeStream.foreachBatch(self.write), checkpoint, available_now)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        rows = ingest_export_lines(batch, keep=("channel",))
        hour = F.date_trunc("hour", "purchase_datetime").cast("timestamp_ntz").alias("hour")
        sums = rows.groupBy(hour, "channel").agg(F.count(F.lit(1)).alias("purchases"), F.sum("gmv_success").alias("revenue"))
        closed = self._closed(F.col("batch_id") < batch_id) if batch_id else None
        late = F.col("hour").isNull() | F.coalesce(F.col("hour") <= F.lit(closed), F.lit(False))
        sums.withColumn("late", late).write.mode("overwrite").parquet(f"{self.out}/sums/batch_id={batch_id}")
        self._publish(closed, self._closed(F.col("batch_id") <= batch_id), batch_id)

    def _sums(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/sums")

    def _closed(self, batches: Column):
        """The last hour that is closed after the given batches."""
        return self._sums().where(batches).agg(F.max("hour") - self.wait).first()[0]

    def _publish(self, after, until, batch_id: int) -> None:
        hour = F.col("hour")
        closing = (hour <= F.lit(until)) & (F.lit(after is None) | (hour > F.lit(after)))
        open_sums = self._sums().where(~F.col("late") & (F.col("batch_id") <= batch_id))
        _added(open_sums.where(closing)).write.mode("overwrite").parquet(f"{self.out}/published/batch_id={batch_id}")

    def published(self) -> DataFrame:
        """The figures of every closed hour, as they were published."""
        return self.spark.read.parquet(f"{self.out}/published").drop("batch_id")

    def late(self) -> DataFrame:
        """Sums of the rows that arrived after their hour had closed, or have none."""
        return self._sums().where("late").drop("late", "batch_id")

    def still_open(self) -> DataFrame:
        """Sums so far of hours that have not closed."""
        closed = self._closed(F.lit(True))
        return self._sums().where(~F.col("late") & (F.lit(closed is None) | (F.col("hour") > F.lit(closed)))).drop("late", "batch_id")

    def read(self) -> DataFrame:
        """Final figures, once no more files are expected: every row counts once."""
        found = _added(self.published().unionByName(self.late()).unionByName(self.still_open()))
        return found.withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("double"))


def _added(sums: DataFrame) -> DataFrame:
    return sums.groupBy("hour", "channel").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
