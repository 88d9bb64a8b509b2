"""Structured Streaming jobs over landing folders of Parquet files.

Landed purchase rows, export files and booking amendments arrive as files in
a landing folder. Each job reads the folder as a stream, keeps its state in
Spark's checkpointed state store, and writes through ``foreachBatch``:

* aggregate jobs (RFM, route counts, latest route) run in update mode and
  append the changed keys of each micro-batch to a changelog folder
  partitioned by batch id. Re-running a batch after a restart overwrites its
  own partition, so nothing is counted twice. The current table is the newest
  changelog row of each key;
* file ingestion parses each micro-batch of whole files and appends accepted
  and rejected lines to two tables, again one partition per batch;
* amendments are merged batch by batch into the curated table, which keeps
  them as a log of per-booking decisions merged on read; merging is
  idempotent and order-independent by construction.

All aggregates used are order-independent (count, sum, max), so the final
tables do not depend on where batch boundaries fall or on late rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tripwise.operators.rfm import rfm_from_state
from tripwise.plans.curated import AmendedPurchaseTable
from tripwise.sources.changelog import Changelog
from tripwise.sources.exports import ingest_export_lines, quarantine_export_lines
from tripwise.sources.purchases import clean_purchases, typed_purchases


def read_landing(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream of whole files, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def run_stream(query_writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    """Start a stream from its checkpoint, to work off what has landed or to go on forever."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def rfm_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep (latest purchase time, rows, money) per customer; every landed row counts."""
    typed = typed_purchases(stream).where(F.col("fk_contact").isNotNull())
    state = typed.groupBy(F.col("fk_contact").alias("customer_id")).agg(
        F.max("purchase_datetime").alias("latest"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("gmv_success").alias("money"),
    )
    log = Changelog(stream.sparkSession, out, ["customer_id"])
    return run_stream(state.writeStream.outputMode("update").foreachBatch(log.write), checkpoint, available_now)


def current_rfm(spark: SparkSession, out: str, as_of: str = "2025-09-10") -> DataFrame:
    """RFM from the streamed per-customer state."""
    return rfm_from_state(Changelog(spark, out, ["customer_id"]).current(), as_of)


def route_counts_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the number of clean purchases per route."""
    counts = clean_purchases(typed_purchases(stream)).groupBy("route").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchases")
    )
    log = Changelog(stream.sparkSession, out, ["route"])
    return run_stream(counts.writeStream.outputMode("update").foreachBatch(log.write), checkpoint, available_now)


def current_route_counts(spark: SparkSession, out: str) -> DataFrame:
    return Changelog(spark, out, ["route"]).current()


def latest_route_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep each customer's latest clean purchase in (purchase_date, purchase_id) order."""
    latest = clean_purchases(typed_purchases(stream)).groupBy("fk_contact").agg(
        F.max(F.struct("purchase_date", "purchase_id", "route")).alias("latest")
    )
    flat = latest.select(
        "fk_contact",
        F.col("latest.purchase_id").alias("latest_purchase_id"),
        F.col("latest.purchase_date").alias("latest_purchase_date"),
        F.col("latest.route").alias("latest_route"),
    )
    log = Changelog(stream.sparkSession, out, ["fk_contact"])
    return run_stream(flat.writeStream.outputMode("update").foreachBatch(log.write), checkpoint, available_now)


def current_latest_routes(spark: SparkSession, out: str) -> DataFrame:
    return Changelog(spark, out, ["fk_contact"]).current()


class ExportIngest:
    """Parses whole export files per micro-batch into a purchases and a quarantine table."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.purchases = f"{out}/purchases"
        self.quarantine = f"{out}/quarantine"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        try:
            ingest_export_lines(lines).write.mode("overwrite").parquet(f"{self.purchases}/batch_id={batch_id}")
            quarantine_export_lines(lines).write.mode("overwrite").parquet(f"{self.quarantine}/batch_id={batch_id}")
        finally:
            lines.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        return run_stream(stream.writeStream.foreachBatch(self.write), checkpoint, available_now)

    def read_purchases(self) -> DataFrame:
        return self.spark.read.parquet(self.purchases).drop("batch_id")

    def read_quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine).drop("batch_id")


def corrections_stream(
    stream: DataFrame, table: AmendedPurchaseTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Merge each micro-batch of amendments into the curated table."""
    return run_stream(stream.writeStream.foreachBatch(lambda df, bid: table.merge(df, bid)), checkpoint, available_now)
