"""Forecast jobs on landed data checked against plain-Python recomputation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landed import tables_dir
from tripwise.operators.features import holdout_size
from tripwise.operators.metrics import binary_metrics, classification_report
from tripwise.plans import next_trip, repurchase, tables


@pytest.fixture(scope="module")
def forecast(spark):
    return next_trip.NextTripForecast(tables.last_transitions(spark, tables_dir("sf0.01")))


@pytest.fixture(scope="module")
def trips(forecast):
    return forecast.trips().collect()


def test_held_out_size_and_routes(forecast, trips):
    split = forecast.split.collect()
    assert sum(r["is_test"] for r in split) == holdout_size(len(split)) == len(trips)
    train = [r for r in split if not r["is_test"]]
    train_routes = {r["route"] for r in train}
    train_labels = {r["next_route"] for r in train}
    by_route = {}
    for r in trips:
        if r["last_route_name"] in train_routes:
            assert r["predicted_route"] in train_labels
            assert by_route.setdefault(r["last_route_name"], r["predicted_route"]) == r["predicted_route"]
        else:
            assert r["predicted_route"] is None and r["predicted_days"] is None


def test_neighbour_days_match_brute_force(forecast, trips):
    train = [r for r in forecast.split.collect() if not r["is_test"]]
    routes = sorted({r["route"] for r in train})
    code = {v: i for i, v in enumerate(routes)}
    for r in trips:
        if r["last_route_name"] not in code:
            continue
        c = code[r["last_route_name"]]
        near = sorted(train, key=lambda t: (abs(code[t["route"]] - c), t["fk_contact"]))[:5]
        mean = sum(t["days_until_next_purchase"] for t in near) / 5
        assert r["predicted_days_raw"] == pytest.approx(mean)
        assert r["predicted_days"] == round(mean)


def test_report_and_mae_agree_with_rows(spark, trips):
    scored = [r for r in trips if r["predicted_route"] is not None]
    df = spark.createDataFrame([(r["actual_route"], r["predicted_route"]) for r in scored], "a string, p string")
    report = {r["label"]: r for r in classification_report(df, "a", "p").collect()}
    correct = sum(r["actual_route"] == r["predicted_route"] for r in scored)
    assert report["accuracy"]["f1"] == pytest.approx(correct / len(scored))
    for label in {r["actual_route"] for r in scored} | {r["predicted_route"] for r in scored}:
        tp = sum(r["actual_route"] == label == r["predicted_route"] for r in scored)
        support = sum(r["actual_route"] == label for r in scored)
        predicted = sum(r["predicted_route"] == label for r in scored)
        assert report[label]["support"] == support
        assert report[label]["precision"] == pytest.approx(tp / predicted if predicted else 0.0)
        assert report[label]["recall"] == pytest.approx(tp / support if support else 0.0)
    mae = next_trip.days_mae(spark.createDataFrame(
        [(r["actual_days"], r["predicted_days_raw"]) for r in trips], "actual_days bigint, predicted_days_raw double"
    )).collect()[0]
    days = [r for r in trips if r["predicted_days_raw"] is not None]
    assert mae["rows"] == len(days)
    assert mae["mae"] == pytest.approx(sum(abs(r["actual_days"] - r["predicted_days_raw"]) for r in days) / len(days))


def test_recommendation_uses_latest_top_route(spark, forecast):
    folder = tables_dir("sf0.01")
    got = {r["fk_contact"]: r for r in next_trip.next_route_recommendation(spark, folder).collect()}
    latest = {}
    for r in tables.top_route_purchases(spark, folder).collect():
        k = (r["purchase_date"], r["purchase_id"])
        if r["fk_contact"] not in latest or k > latest[r["fk_contact"]][0]:
            latest[r["fk_contact"]] = (k, r["route"])
    assert set(got) == set(latest)
    table = {r["route"]: r["predicted_route"] for r in forecast.model.predictions().collect()}
    for c, (_, route) in latest.items():
        assert got[c]["last_route"] == route
        assert got[c]["recommended_route"] == table.get(route)


@pytest.mark.parametrize("label", ["label_7d", "label_30d"])
def test_repurchase_forecast_and_metrics(spark, label):
    examples = repurchase.repurchase_examples_job(spark, tables_dir("sf0.01"))
    n = examples.count()
    out = repurchase.repurchase_forecast(examples, label).collect()
    assert len(out) == holdout_size(n)
    truth = {r["customer_id"]: r[label] for r in examples.collect()}
    for r in out:
        assert 0.0 <= r["probability"] <= 1.0
        assert r["prediction"] == int(r["probability"] > 0.5)
        assert r["label"] == truth[r["customer_id"]]
    df = spark.createDataFrame([(r["label"], r["probability"], r["prediction"]) for r in out],
                               "label int, probability double, prediction int")
    m = binary_metrics(df).collect()[0]
    pos = [r["probability"] for r in out if r["label"] == 1]
    neg = [r["probability"] for r in out if r["label"] == 0]
    assert m["rows"] == len(out) and m["positives"] == len(pos)
    assert m["accuracy"] == pytest.approx(sum(r["prediction"] == r["label"] for r in out) / len(out))
    if pos and neg:
        wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
        assert m["area_under_roc"] == pytest.approx(wins / (len(pos) * len(neg)))


def test_segment_summary_laws(spark):
    from tripwise.plans.segmentation import segment_customers, segment_summary

    rfm_df = tables.customer_rfm(spark, tables_dir("sf0.01"))
    summary = segment_summary(segment_customers(rfm_df)).collect()
    assert sum(r["customers"] for r in summary) == rfm_df.count()
    assert sum(r["share"] for r in summary) == pytest.approx(1.0)
    named = [r for r in summary if r["avg_monetary"] is not None and r["segment"] is not None]
    assert max(named, key=lambda r: r["avg_monetary"])["segment"] == "Clientes VIPs"
