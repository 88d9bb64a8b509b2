"""Column functions on small made-up values, including malformed text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripwise.functions import (
    floor_days_between,
    map_labels,
    null_if_token,
    parse_amount,
    parse_count,
    parse_day_first_date,
    parse_purchase_datetime,
    round_half_even,
    route_key,
)


def test_floor_days_between_rounds_down(spark):
    ref = dt.datetime(2025, 9, 10)
    rows = [(dt.datetime(2025, 9, 9, 18, 0),), (dt.datetime(2025, 9, 10, 6, 0),), (dt.datetime(2025, 9, 10),),
            (dt.datetime(2024, 2, 29, 23, 59, 59),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    got = [r[0] for r in df.select(floor_days_between("t", F.lit(ref).cast("timestamp_ntz"))).collect()]
    assert got == [0, -1, 0, 558]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (2.4999,), (-2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0.0, 2.0, 2.0, 2.0, -2.0]


def test_map_labels_passes_unmapped_values(spark):
    df = spark.createDataFrame([(0,), (1,), (7,), (None,)], "c int")
    got = [r[0] for r in df.select(map_labels("c", {0: "zero", 1: "one"})).collect()]
    assert got == ["zero", "one", "7", None]


def test_text_parsers(spark):
    # Made-up raw values with the dirt of real exports.
    rows = [
        ("1/2/2024", "8:05:09", "12.5", "3", "A", "B"),
        ("31/02/2024", "25:10:00", "12,50", "0", None, "B"),
        ("2023/07/14", "8h30", "R$ 45,90", "x", "A", None),
        ("29/02/2024", "23:59:59", "-5", "", " A ", "B"),
        ("15-08-2022", None, "1.234", "6", "Á", "b"),
    ]
    df = spark.createDataFrame(rows, "d string, t string, m string, n string, o string, x string")
    date = parse_day_first_date("d")
    out = df.select(
        date.alias("date"),
        parse_purchase_datetime(date, "t").alias("ts"),
        parse_amount("m").alias("amount"),
        parse_count("n").alias("count"),
        route_key("o", "x").alias("route"),
    ).collect()
    assert [r["date"] for r in out] == [dt.date(2024, 2, 1), None, None, dt.date(2024, 2, 29), None]
    assert [r["ts"] for r in out] == [dt.datetime(2024, 2, 1, 8, 5, 9), None, None, dt.datetime(2024, 2, 29, 23, 59, 59), None]
    assert [None if r["amount"] is None else str(r["amount"]) for r in out] == ["12.50", None, None, "-5.00", None]
    assert [r["count"] for r in out] == [3, 0, None, None, 6]
    assert [r["route"] for r in out] == ["A - B", None, None, " A  - B", "Á - b"]


def test_null_tokens(spark):
    df = spark.createDataFrame([("NA",), ("NULL",), ("null",), ("N/A",), ("",), ("n/a",), ("x",)], "v string")
    assert [r[0] for r in df.select(null_if_token("v")).collect()] == [None, None, None, None, None, "n/a", "x"]
