"""Monthly backtest of the repurchase models."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from landed import tables_dir
from tripwise.operators.metrics import binary_metrics, binary_metrics_by_group
from tripwise.plans import backtest, tables
from tripwise.plans.repurchase import repurchase_examples


@pytest.mark.parametrize("cutoff", ["2024-02-01", "2024-12-01", "2025-08-01"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_examples_equal_those_of_each_cutoff(spark, cutoff, folder):
    typed = tables.purchases_typed(spark, tables_dir(folder))
    expected = repurchase_examples(typed, cutoff)
    got = backtest.monthly_examples(typed).where(F.col("cutoff") == cutoff).drop("cutoff")
    assert got.columns == expected.columns
    assert sorted(got.collect()) == sorted(expected.collect())
    dealt = backtest.monthly_examples(typed, partitions=13).where(F.col("cutoff") == cutoff).drop("cutoff")
    assert sorted(dealt.collect()) == sorted(expected.collect())


def test_grouped_metrics_equal_those_of_each_group(spark):
    rng = random.Random(5)
    rows = [(g, int(rng.random() < p), p) for g in "ab" for p in (rng.choice([0.0, 0.2, 0.5, 0.50001, rng.random(), 1.0]) for _ in range(300))]
    rows += [("one class", 0, 0.7), ("one class", 0, 0.1)]
    df = spark.createDataFrame(rows, "g string, label int, probability double")
    got = {r["g"]: r for r in binary_metrics_by_group(df, ["g"]).collect()}
    assert set(got) == {"a", "b", "one class"}
    for g, r in got.items():
        alone = df.where(F.col("g") == g).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
        want = binary_metrics(alone).collect()[0]
        for name in ("rows", "positives", "precision", "recall", "area_under_roc"):
            assert r[name] == pytest.approx(want[name]), (g, name)


def test_scores_are_computed_once_and_dealt_out(spark):
    df = spark.createDataFrame([("a", 1, 0.9), ("a", 0, 0.2)], "g string, label int, probability double")
    plan = binary_metrics_by_group(df, ["g"], partitions=17)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD") == 1
    assert plan.count(", 17") == 1


def test_backtest_has_every_cutoff_and_horizon(spark):
    rows = backtest.repurchase_monthly_backtest(spark, tables_dir("sf0.001")).collect()
    by = {(str(r["cutoff"]), r["horizon_days"]): r for r in rows}
    assert len(rows) == len(by) == 38
    weeks = [by[k]["customers"] for k in sorted(by) if k[1] == 7]
    assert weeks == [by[k]["customers"] for k in sorted(by) if k[1] == 30] == sorted(weeks)
    assert all(r["positives"] <= by[r["cutoff"].isoformat(), 30]["positives"] for r in rows)


def test_backtest_of_an_empty_table(spark):
    typed = tables.purchases_typed(spark, tables_dir("sf0.001")).limit(0)
    rows = backtest.monthly_backtest(typed).collect()
    assert len(rows) == 38
    assert all((r["customers"], r["precision"], r["area_under_roc"]) == (0, 0.0, None) for r in rows)
