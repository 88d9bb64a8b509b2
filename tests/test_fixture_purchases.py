"""Typing, RFM, cleaning, sequences and labels on the hand-built dirty purchases."""

from __future__ import annotations

import datetime as dt

from fixtures import dirty_purchases
from tripwise.operators import routes as R
from tripwise.operators.rfm import rfm
from tripwise.plans.repurchase import repurchase_examples
from tripwise.sources.purchases import clean_purchases, purchase_rejects, typed_purchases


def test_rfm_at_reference_date(spark):
    got = {r["customer_id"]: tuple(r)[1:] for r in rfm(typed_purchases(dirty_purchases(spark)), "2025-09-10").collect()}
    assert got == {
        "c1": (558, 4, 180.50),
        "c2": (618, 2, 70.00),
        "c3": (611, 2, 0.00),
        "c4": (0, 1, 15.00),
        "c5": (-1, 1, -5.00),
        "c6": (None, 1, 25.00),
    }


def test_typing_reads_only_well_formed_text(spark):
    typed = {r["purchase_id"]: r for r in typed_purchases(dirty_purchases(spark)).collect()}
    assert typed[7]["purchase_date"] == dt.date(2023, 12, 1)
    assert typed[7]["purchase_datetime"] == dt.datetime(2023, 12, 1, 9, 5)
    assert typed[7]["gmv_success"] is None
    assert typed[4]["purchase_datetime"] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert typed[10]["route"] is None
    assert typed[12]["purchase_datetime"] is None and typed[12]["purchase_date"] == dt.date(2024, 6, 15)
    assert str(typed[11]["gmv_success"]) == "-5.00"


def test_cleaning_keeps_complete_rows_and_rejects_the_rest(spark):
    raw = dirty_purchases(spark)
    clean = sorted(r["purchase_id"] for r in clean_purchases(typed_purchases(raw)).collect())
    assert clean == [1, 2, 3, 4, 5, 6, 11, 12]
    rejects = {r["purchase_id"]: r["reason"] for r in purchase_rejects(raw).collect()}
    assert rejects == {7: "bad_amount", 8: "bad_amount", 9: "missing_contact", 10: "missing_place"}


def test_route_counts_and_top_routes_break_ties_by_text(spark):
    clean = clean_purchases(typed_purchases(dirty_purchases(spark)))
    counts = {r["route"]: r["purchases"] for r in R.route_counts(clean).collect()}
    assert counts == {"A - B": 4, "B - A": 2, "A - C": 1, "X - Y": 1}
    top = [(r["route"], r["rank"]) for r in R.top_routes(clean, 3).orderBy("rank").collect()]
    assert top == [("A - B", 1), ("B - A", 2), ("A - C", 3)]


def test_last_transitions_span_rare_routes_and_follow_file_order(spark):
    clean = clean_purchases(typed_purchases(dirty_purchases(spark)))
    got = {r["fk_contact"]: tuple(r)[1:] for r in R.last_transitions(R.top_route_purchases(clean, 2)).collect()}
    assert got == {"c1": ("B - A", "A - B", 57, 50.50), "c2": ("A - B", "B - A", 0, 30.00)}


def test_successors_equal_a_plain_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    clean = clean_purchases(typed_purchases(dirty_purchases(spark)))
    top = R.top_route_purchases(clean, 2)
    w = Window.partitionBy("fk_contact").orderBy("purchase_date", "purchase_id")
    expected = top.select(
        "purchase_id",
        F.lead("route").over(w).alias("next_route"),
        F.datediff(F.lead("purchase_date").over(w), "purchase_date").cast("bigint").alias("d"),
    ).collect()
    got = R.purchase_successors(top).select("purchase_id", "next_route", "days_until_next_purchase").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)


def test_repurchase_labels_exclude_the_end_of_each_period(spark):
    ex = repurchase_examples(typed_purchases(dirty_purchases(spark)), "2024-01-01")
    got = {r["customer_id"]: (r["label_7d"], r["label_30d"]) for r in ex.collect()}
    assert got == {"c1": (1, 1), "c2": (0, 0), "c3": (0, 1)}


def test_purchases_after_the_outcome_period_never_change_examples(spark):
    typed = typed_purchases(dirty_purchases(spark))
    full = sorted(map(tuple, repurchase_examples(typed, "2024-01-01").collect()))
    early = typed.where("purchase_datetime < timestamp_ntz'2024-01-31 00:00:00' or purchase_datetime is null")
    assert sorted(map(tuple, repurchase_examples(early, "2024-01-01").collect())) == full


def test_successors_across_id_blocks_equal_a_plain_window(spark):
    # Made-up purchases of one heavy customer spread over few days and many id blocks.
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = [(pid * 37 % 1000 + 1, "hot", f"2024-01-0{1 + pid % 3}", f"r{pid % 4}") for pid in range(300)]
    rows += [(5000 + i, "cold", "2024-01-02", "r1") for i in range(3)]
    df = spark.createDataFrame(rows, "purchase_id bigint, fk_contact string, d string, route string").select(
        "purchase_id", "fk_contact", F.to_date("d").alias("purchase_date"), "route"
    )
    w = Window.partitionBy("fk_contact").orderBy("purchase_date", "purchase_id")
    expected = df.select("purchase_id", F.lead("route").over(w), F.lead("purchase_date").over(w)).collect()
    got = R.next_in_sequence(df, block_bits=4).select("purchase_id", "next_route", "next_purchase_date").collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, expected), key=str)


def test_one_grouping_gives_rfm_and_examples(spark):
    from tripwise.plans.repurchase import rfm_and_examples

    typed = typed_purchases(dirty_purchases(spark))
    rfm_df, examples = rfm_and_examples(typed, "2025-09-10", "2024-01-01")
    assert sorted(map(tuple, rfm_df.collect()), key=str) == sorted(map(tuple, rfm(typed, "2025-09-10").collect()), key=str)
    alone = repurchase_examples(typed, "2024-01-01").collect()
    assert sorted(map(tuple, examples.collect()), key=str) == sorted(map(tuple, alone), key=str)
