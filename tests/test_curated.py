"""Curated purchases: restartable incremental load and idempotent amendments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import os

from pyspark.sql import functions as F

from compare import rows_of_spark
from landed import tables_dir
from tripwise.plans.curated import AmendedPurchaseTable, IncrementalPurchaseTable
from tripwise.sources.purchases import typed_purchases


def test_partial_runs_and_reloads_equal_one_full_run(spark, scratch_dir):
    raw = spark.read.parquet(os.path.join(tables_dir("sf0.01"), "ticket_purchases.parquet"))
    full = IncrementalPurchaseTable(spark, os.path.join(scratch_dir, "full"), commit_rows=4000).load(raw)
    table = IncrementalPurchaseTable(spark, os.path.join(scratch_dir, "parts"), commit_rows=4000)
    table.load(raw, stop_after=1)
    table.load(raw, stop_after=2)
    table.load(raw)
    again = table.load(raw)
    assert len(table.commits()) >= 3
    assert table.loaded_batches() == sorted(r[0] for r in raw.select("exported_at").distinct().collect())
    assert rows_of_spark(again) == rows_of_spark(full)
    assert again.count() == again.select("purchase_id").distinct().count()


def test_amendments_are_idempotent_and_order_free(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    purchases = typed_purchases(spark.read.parquet(os.path.join(folder, "ticket_purchases.parquet")))
    corrections = spark.read.parquet(os.path.join(folder, "purchase_corrections.parquet"))
    once = AmendedPurchaseTable(spark, os.path.join(scratch_dir, "once"))
    once.initialize(purchases)
    once.merge(corrections, 0)
    expected = rows_of_spark(once.read())

    parts = AmendedPurchaseTable(spark, os.path.join(scratch_dir, "parts"))
    parts.initialize(purchases)
    late, early = corrections.where(F.col("correction_id") % 3 == 0), corrections.where(F.col("correction_id") % 3 != 0)
    parts.merge(late, 1)
    parts.merge(early, 2)
    parts.merge(corrections, 3)
    assert rows_of_spark(parts.read()) == expected


def test_amendments_over_an_incremental_table(spark, scratch_dir):
    folder = tables_dir("sf0.01")
    raw = spark.read.parquet(os.path.join(folder, "ticket_purchases.parquet"))
    corrections = spark.read.parquet(os.path.join(folder, "purchase_corrections.parquet"))
    loaded = IncrementalPurchaseTable(spark, os.path.join(scratch_dir, "loaded")).load(raw)
    from_loaded = AmendedPurchaseTable(spark, os.path.join(scratch_dir, "a"))
    from_loaded.initialize(loaded, deduplicated=True)
    from_loaded.merge(corrections)
    from_raw = AmendedPurchaseTable(spark, os.path.join(scratch_dir, "b"))
    from_raw.initialize(typed_purchases(raw))
    from_raw.merge(corrections)
    assert rows_of_spark(from_loaded.read()) == rows_of_spark(from_raw.read())


def test_restart_after_a_crash_inside_a_commit(spark, scratch_dir):
    raw = spark.read.parquet(os.path.join(tables_dir("sf0.001"), "ticket_purchases.parquet"))
    full = IncrementalPurchaseTable(spark, os.path.join(scratch_dir, "full"), commit_rows=500).load(raw)
    table = IncrementalPurchaseTable(spark, os.path.join(scratch_dir, "crashed"), commit_rows=500)
    table.load(raw, stop_after=1)
    # A made-up half-finished commit: rows written, log entry never written.
    typed_purchases(raw).limit(7).write.parquet(f"{table.data}/commit=1")
    assert len(table.commits()) == 1
    assert rows_of_spark(table.load(raw)) == rows_of_spark(full)


def test_compacted_amendments_read_the_same(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    purchases = typed_purchases(spark.read.parquet(os.path.join(folder, "ticket_purchases.parquet")))
    corrections = spark.read.parquet(os.path.join(folder, "purchase_corrections.parquet"))
    once = AmendedPurchaseTable(spark, os.path.join(scratch_dir, "once"))
    once.initialize(purchases)
    once.merge(corrections)
    table = AmendedPurchaseTable(spark, os.path.join(scratch_dir, "compacted"))
    table.initialize(purchases)
    table.merge(corrections.where(F.col("correction_id") % 2 == 0), 1)
    assert table.compact() == 1
    table.merge(corrections.where(F.col("correction_id") % 2 == 1), 2)
    assert rows_of_spark(table.read()) == rows_of_spark(once.read())


def test_amendments_of_every_merge_count(spark, scratch_dir):
    """Made-up bookings: cancelled then updated, amended twice at one time, unreadable values, merged bit by bit."""
    at = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    purchases = spark.createDataFrame(
        [(i, f"b{i}", "c", None, "A - B", Decimal("10.00"), 1) for i in range(1, 7)],
        "purchase_id bigint, localizer_id string, fk_contact string, purchase_date date, route string, "
        "gmv_success decimal(18,2), tickets int",
    )
    merges = [
        [(1, "b1", at[0], "cancel", None, None), (2, "b2", at[3], "update", "7.50", "3")],
        [(3, "b1", at[1], "update", "8.00", None), (4, "b2", at[2], "cancel", None, None)],
        [(5, "b3", at[0], "update", "1.00", "1"), (6, "b3", at[0], "update", "2.00", "2")],
        [(7, "b4", at[4], "update", "1,5", "x"), (8, "b5", at[0], "cancel", None, None)],
    ]
    table = AmendedPurchaseTable(spark, f"{scratch_dir}/amended")
    table.initialize(purchases)
    for i, rows in enumerate(merges):
        table.merge(spark.createDataFrame(
            rows, "correction_id bigint, localizer_id string, corrected_at timestamp_ntz, action string, "
            "gmv_success string, total_tickets_quantity_success string"))
        if i % 2:
            table.compact()
    found = {r.localizer_id: (r.gmv_success, r.tickets, r.last_correction_id) for r in table.read().collect()}
    assert found == {
        "b1": (Decimal("8.00"), 1, 3), "b2": (Decimal("7.50"), 3, 2), "b3": (Decimal("2.00"), 2, 6),
        "b4": (None, 1, 7), "b6": (Decimal("10.00"), 1, None),
    }
