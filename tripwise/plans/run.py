"""One run answering the three business questions, each written as its own output.

1. Who are the customers?  Named RFM segments (file and SQL table).
2. Will they buy again within 7 or 30 days?  Held-out repurchase forecasts.
3. Which route will they buy next, and when?  Held-out next-trip forecasts.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.operators import routes as R
from tripwise.operators.features import materialize
from tripwise.plans.next_trip import TRIP_COLUMNS, TRIP_FORECAST_FILE, NextTripForecast
from tripwise.plans.repurchase import repurchase_forecast, rfm_and_examples
from tripwise.plans.segmentation import SEGMENT_TABLE, check_names, publish_segments, segment_customers
from tripwise.plans.workspace import export_dir
from tripwise.sources.exports import ingest_export_lines
from tripwise.sources.purchases import (
    clean_purchases,
    read_table,
    read_ticket_purchases,
    require_inputs,
    table_path,
    typed_purchases,
)
from tripwise.sources.sinks import write_delimited


FILES_TABLE = f"{SEGMENT_TABLE}_arquivos"


def customer_analytics(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    as_of: str = "2025-09-10",
    cutoff: str = "2024-01-01",
    k: int = 4,
    top: int = 50,
    test_share: float = 0.2,
    seed: int = 42,
    segment_table: str = SEGMENT_TABLE,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Write segments, next-trip and both repurchase forecasts under ``out_dir``.

    Fails before writing anything when the input is missing, or when ``k`` is not
    4 and there are no ``names`` for the segments. Every output is replaced on a rerun. Returns one row per output with the rows written.
    """
    require_inputs(spark, [table_path(tables_dir, "ticket_purchases")])
    typed = typed_purchases(read_ticket_purchases(spark, tables_dir))
    return analyse_purchases(typed, out_dir, as_of, cutoff, k, top, test_share, seed, segment_table, names)


def analyse_purchases(
    typed: DataFrame,
    out_dir: str,
    as_of: str = "2025-09-10",
    cutoff: str = "2024-01-01",
    k: int = 4,
    top: int = 50,
    test_share: float = 0.2,
    seed: int = 42,
    segment_table: str = SEGMENT_TABLE,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """The same for typed purchases from any source."""
    check_names(k, names)
    spark = typed.sparkSession
    written = []

    rfm_df, examples = rfm_and_examples(typed, as_of, cutoff)
    segments = materialize(segment_customers(rfm_df, k=k, seed=seed, names=names))
    publish_segments(segments, out_dir, segment_table)
    written.append(("segments", segments.count()))

    transitions = R.last_transitions(R.top_route_purchases(clean_purchases(typed), top))
    trips = materialize(NextTripForecast(transitions, test_share, seed, top=top).trips().select(*TRIP_COLUMNS))
    write_delimited(trips, os.path.join(out_dir, TRIP_FORECAST_FILE))
    written.append(("next_trip", trips.count()))

    for h in (7, 30):
        forecast = materialize(repurchase_forecast(examples, f"label_{h}d", test_share, seed))
        write_delimited(forecast, os.path.join(out_dir, f"repurchase_{h}d"), money=["monetary"])
        written.append((f"repurchase_{h}d", forecast.count()))
    return spark.createDataFrame(written, "output string, rows bigint")


def customer_analytics_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full run with the default parameters, replacing the last run's outputs."""
    return customer_analytics(spark, tables_dir, os.path.join(export_dir(spark), "customer_analytics"))


def customer_analytics_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full run straight from delimited export files; returns the segments.

    The files name no purchase id, so a row's place in them stands for it:
    files by name, then lines.
    """
    lines = read_table(spark, tables_dir, "export_lines")
    files = lines.select("file_name").distinct().withColumn("_file", F.row_number().over(Window.orderBy("file_name")))
    rows = ingest_export_lines(lines).join(files, "file_name")
    numbered = rows.withColumn("purchase_id", F.shiftleft(F.col("_file").cast("bigint"), 40) + F.col("line_no"))
    analyse_purchases(numbered, os.path.join(export_dir(spark), "customer_analytics_from_files"), segment_table=FILES_TABLE)
    return spark.table(FILES_TABLE)
