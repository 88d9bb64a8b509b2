"""Streams in which purchases and amendments meet, for any order of arrival, against batch results."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, rows_of_spark
from landed import tables_dir
from pyspark.sql import functions as F

from tripwise.plans.insights import channel_sales
from tripwise.streaming.amended import AMENDED_RFM_SQL, AMENDMENT_MATCHES_SQL, AmendedRfm, AmendmentMatches
from tripwise.streaming.hourly import HourlySales
from tripwise.streaming.jobs import read_landing

TABLES = ("ticket_purchases", "purchase_corrections")


def run_in_parts(spark, job, folder, scratch_dir, share):
    """Lands both tables in two parts and starts the job anew for the second; ``share`` says how much of each comes first."""
    for part in (0, 1):
        streams = []
        for name, first in zip(TABLES, share):
            table = spark.read.parquet(f"{folder}/{name}.parquet")
            early = F.pmod(F.xxhash64(*table.columns), F.lit(100)) < first
            landing = f"{scratch_dir}/{name}"
            table.where(early if part == 0 else ~early).repartition(2).write.mode("append").parquet(landing)
            streams.append(read_landing(spark, landing, table.schema, 1))
        job.start(*streams, f"{scratch_dir}/checkpoint").awaitTermination()


@pytest.mark.parametrize("share", [(50, 50), (0, 100)])
def test_figures_stay_true_to_amendments(spark, scratch_dir, share):
    folder, job = tables_dir("sf0.001"), AmendedRfm(spark, f"{scratch_dir}/out")
    run_in_parts(spark, job, folder, scratch_dir, share)
    assert_same_rows(job.read(), AMENDED_RFM_SQL, folder)
    job.compact()
    assert_same_rows(job.read(), AMENDED_RFM_SQL, folder)
    again = spark.read.parquet(f"{job.changes.path}/batches/batch_id=1")
    job.write(again, 1)
    assert_same_rows(job.read(), AMENDED_RFM_SQL, folder)


@pytest.mark.parametrize("share", [(50, 50), (100, 0)])
def test_amendments_meet_their_purchases(spark, scratch_dir, share):
    folder, job = tables_dir("sf0.01"), AmendmentMatches(spark, f"{scratch_dir}/out")
    run_in_parts(spark, job, folder, scratch_dir, share)
    assert_same_rows(job.read(), AMENDMENT_MATCHES_SQL, folder)


def test_a_batch_matches_only_what_is_new(spark, scratch_dir):
    """Made-up rows of one booking: what both came with an earlier batch is not matched again."""
    day = dt.datetime(2024, 3, 1)
    amended = spark.createDataFrame(
        [("b", None, day, None, 1, "cancel", 0), ("b", None, day, None, 2, "cancel", 1)],
        "localizer_id string, purchase_id long, at timestamp_ntz, amount decimal(18,2), correction_id long, action string, batch_id long",
    )
    bought = spark.createDataFrame(
        [("b", 7, day, None, 0), ("b", 8, day, None, 1)],
        "localizer_id string, purchase_id long, at timestamp_ntz, amount decimal(18,2), batch_id long",
    )
    found = AmendmentMatches(spark, scratch_dir)._matched(amended, bought, 1)
    assert {(r.correction_id, r.purchase_id) for r in found.collect()} == {(1, 8), (2, 7), (2, 8)}
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


LINES = "file_name string, line_no long, line string"
HEADER = "localizer_id;fk_contact;date_purchase;time_purchase;place_origin_departure;place_destination_departure;gmv_success;total_tickets_quantity_success;channel"


def test_late_rows_have_their_own_table(spark, scratch_dir):
    """Made-up export files: the second closes the first day, the third brings late and undated rows."""
    files = [
        [("1/3/2024", "10:05:00", "1.50"), ("1/3/2024", "10:55:00", "2.00"), ("2/3/2024", "9:00:00", "x")],
        [("3/3/2024", "12:00:00", "4.00")],
        [("1/3/2024", "10:30:00", "8.00"), ("3/3/2024", "12:10:00", "16.00"), ("bad", "1:00:00", "32.00")],
    ]
    sales = HourlySales(spark, f"{scratch_dir}/out")
    for i, rows in enumerate(files):
        lines = [HEADER, *(f"b;c;{day};{time};A;B;{amount};1;web" for day, time, amount in rows)]
        table = spark.createDataFrame([(f"f{i}", n, line) for n, line in enumerate(lines, 1)], LINES)
        table.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        sales.start(read_landing(spark, f"{scratch_dir}/landing", table.schema), f"{scratch_dir}/checkpoint").awaitTermination()
    ten, nine, noon = dt.datetime(2024, 3, 1, 10), dt.datetime(2024, 3, 2, 9), dt.datetime(2024, 3, 3, 12)
    assert {(r.hour, r.purchases, r.revenue and float(r.revenue)) for r in sales.published().collect()} == {(ten, 2, 3.5), (nine, 1, None)}
    assert {(r.hour, r.purchases, float(r.revenue)) for r in sales.late().collect()} == {(ten, 1, 8.0), (None, 1, 32.0)}
    final = {(r.hour, r.channel, r.purchases, r.revenue) for r in sales.read().collect()}
    assert final == {(ten, "web", 3, 11.5), (nine, "web", 1, 0.0), (noon, "web", 2, 20.0), (None, "web", 1, 32.0)}


def test_every_exported_row_counts_once(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    lines = spark.read.parquet(f"{folder}/export_lines.parquet")
    lines.repartition(5, "file_name").write.parquet(f"{scratch_dir}/landing")
    sales = HourlySales(spark, f"{scratch_dir}/out", wait_hours=2)
    sales.start(read_landing(spark, f"{scratch_dir}/landing", lines.schema), f"{scratch_dir}/checkpoint").awaitTermination()
    found = sales.read()
    assert found.count() == found.select("hour", "channel").distinct().count()
    assert sales.late().where("hour is not null").count() > 0
    by_channel = found.groupBy("channel").agg(F.sum("purchases").alias("purchases"), F.round(F.sum("revenue"), 2).alias("revenue"))
    assert rows_of_spark(by_channel) == rows_of_spark(channel_sales(spark, folder).select("channel", "purchases", "revenue"))
