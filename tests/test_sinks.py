"""Delimited exports and catalog tables: round trips, replacement and failures."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tripwise.plans.segmentation import RFM_SCHEMA
from tripwise.sources import sinks
from tripwise.sources.sinks import TableWriteError, read_delimited, replace_table, write_delimited


def _rows(spark):
    # Made-up customers, including untrimmed text and a large amount.
    return spark.createDataFrame(
        [(" c1 ", 3, 2, 12345678.9), ("c2", None, 1, 0.1), ("c;3", -1, 5, -5.0)],
        "customer_id string, recency bigint, frequency bigint, monetary double",
    )


def test_delimited_round_trip_and_overwrite(spark, scratch_dir):
    path = os.path.join(scratch_dir, "rfm")
    df = _rows(spark)
    write_delimited(df, path, money=["monetary"])
    write_delimited(df, path, money=["monetary"])
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))
    assert "12345678.90" in text and "E7" not in text
    assert text.count("customer_id;recency;frequency;monetary") >= 1
    back = read_delimited(spark, path, RFM_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_text_round_trips_exactly(spark, scratch_dir):
    """Made-up customers named by quotes, line breaks, separators and nothing at all."""
    names = ["", None, 'say "hi"', '"', "two\nlines", "cr\r\nlf", "a;b", " ", "\\", 'x\\"y']
    df = spark.createDataFrame([(n, i, 1, 1.5) for i, n in enumerate(names)], RFM_SCHEMA)
    path = os.path.join(scratch_dir, "text")
    write_delimited(df, path, money=["monetary"])
    back = {r.recency: r.customer_id for r in read_delimited(spark, path, RFM_SCHEMA).collect()}
    assert [back[i] for i in range(len(names))] == names


def test_failed_export_keeps_the_earlier_one(spark, scratch_dir):
    path = os.path.join(scratch_dir, "kept")
    write_delimited(_rows(spark), path, money=["monetary"])
    boom = _rows(spark).withColumn("customer_id", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        write_delimited(boom, path, money=["monetary"])
    assert read_delimited(spark, path, RFM_SCHEMA).count() == 3


def test_replace_table_twice_keeps_one_copy(spark):
    df = _rows(spark)
    replace_table(df, "tripwise_test_rfm")
    out = replace_table(df.where(F.col("frequency") > 1), "tripwise_test_rfm")
    assert out.count() == 2
    assert spark.table("tripwise_test_rfm").count() == 2


def test_failed_table_write_raises_and_keeps_the_old_table(spark):
    replace_table(_rows(spark), "tripwise_test_keep")
    boom = _rows(spark).select("customer_id", F.raise_error(F.lit("made-up failure")).alias("x"))
    with pytest.raises(TableWriteError):
        replace_table(boom, "tripwise_test_keep")
    assert spark.table("tripwise_test_keep").count() == 3


def test_purchase_csv_round_trip_reads_tokens_as_null(spark, scratch_dir):
    from tripwise.sources.purchases import RAW_PURCHASE_COLUMNS, read_purchase_csv

    from fixtures import dirty_purchases

    raw = dirty_purchases(spark).select(*RAW_PURCHASE_COLUMNS)
    path = os.path.join(scratch_dir, "landed")
    with_tokens = raw.withColumn("place_origin_departure", F.coalesce("place_origin_departure", F.lit("NA")))
    with_tokens.write.options(sep=";", header="true", nullValue="").csv(path)
    back = read_purchase_csv(spark, path).select(*RAW_PURCHASE_COLUMNS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, raw.collect()), key=str)


def test_preview_is_a_total_order_top_n(spark):
    from tripwise.operators.routes import preview

    rows = [r["customer_id"] for r in preview(_rows(spark), ["customer_id"], 2).collect()]
    assert rows == [" c1 ", "c2"]


def test_changelog_snapshot_keeps_the_current_table(spark, scratch_dir):
    from tripwise.streaming.jobs import Changelog

    log = Changelog(spark, os.path.join(scratch_dir, "log"), ["k"])
    log.write(spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int"), 0)
    log.write(spark.createDataFrame([("a", 2)], "k string, v int"), 1)
    assert log.compact() == 1
    log.write(spark.createDataFrame([("b", 3), ("c", 3)], "k string, v int"), 2)
    assert sorted(map(tuple, log.current().collect())) == [("a", 2), ("b", 3), ("c", 3)]
    assert sorted(map(tuple, log.current(1).collect())) == [("a", 2), ("b", 1)]


def test_failed_replacement_puts_the_earlier_export_back(spark, scratch_dir, monkeypatch):
    path = os.path.join(scratch_dir, "restored")
    write_delimited(_rows(spark), path)
    move = sinks._move

    def failing(session, source, target):
        if "__incoming" in source:
            raise OSError("made-up failure")
        move(session, source, target)

    monkeypatch.setattr(sinks, "_move", failing)
    with pytest.raises(OSError):
        write_delimited(_rows(spark).limit(1), path)
    assert read_delimited(spark, path, RFM_SCHEMA).count() == 3


def test_doubles_round_trip_exactly(spark, scratch_dir):
    values = [0.1 + 0.2, 1 / 3, 5e-324, 1.7976931348623157e308, -0.0, 12345678.9, 4.9e-11, float("inf")]
    df = spark.createDataFrame([(str(i), i, 1, v) for i, v in enumerate(values)], RFM_SCHEMA)
    write_delimited(df, os.path.join(scratch_dir, "doubles"))
    back = {r.recency: r.monetary for r in read_delimited(spark, os.path.join(scratch_dir, "doubles"), RFM_SCHEMA).collect()}
    assert [back[i] for i in range(len(values))] == values


def test_newest_figures_are_found_without_sorting(spark, scratch_dir):
    from tripwise.sources.changelog import Changelog

    log = Changelog(spark, os.path.join(scratch_dir, "figures"), ["k"])
    for batch_id, rows in enumerate([[("a", 5, 1.5), ("b", 1, 2.0)], [("a", 2, None)]]):
        log.write(spark.createDataFrame(rows, "k string, n long, money double"), batch_id)
    newest = log.current()
    assert sorted(map(tuple, newest.collect())) == [("a", 2, None), ("b", 1, 2.0)]
    assert "SortAggregate" not in newest._jdf.queryExecution().executedPlan().toString()
