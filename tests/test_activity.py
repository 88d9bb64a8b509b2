"""Waiting times, the chance to be active and forecasts, against worked and simulated customers."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from compare import assert_same_rows
from landed import tables_dir

from tripwise.operators import activity as A
from tripwise.plans import activity

AS_OF = "2024-01-31"


def days(spark, by_customer):
    first = dt.date(2024, 1, 1)
    rows = [(c, first + dt.timedelta(days=d)) for c, own in by_customer.items() for d in own]
    return spark.createDataFrame(rows, "fk_contact string, purchase_date date")


def test_curve_worked_by_hand(spark):
    """Waits after the first purchase: 5, 5, 10 ended, 10 and 30 still open, so 5 and 10 have ties."""
    table = days(spark, {"a": [0, 5], "b": [10, 15], "c": [0, 10], "d": [20], "e": [0]})
    found = sorted(map(tuple, A.waiting_curve(table, AS_OF).collect()))
    assert [r[:4] for r in found] == [(1, 5, 5, 2), (1, 10, 3, 1)]
    assert [r[4] for r in found] == pytest.approx([3 / 5, 3 / 5 * 2 / 3])


def test_curve_matches_its_reference_sql(spark):
    for scale in ("sf0.001", "sf0.01"):
        folder = tables_dir(scale)
        assert_same_rows(activity.repurchase_waiting_curve(spark, folder), activity.REPURCHASE_WAITING_CURVE_SQL, folder)


def simulated(shape, scale, leave, stay, n, seed):
    """Figures of ``n`` customers who act as the model says, and their purchases in the year after."""
    chance, rows, later = random.Random(seed), [], []
    for _ in range(n):
        rate, gone, age = chance.gammavariate(shape, 1 / scale), chance.betavariate(leave, stay), chance.uniform(200, 900)
        at, x, last, then = 0.0, 0, 0.0, 0
        while chance.random() > gone:
            at += chance.expovariate(rate)
            if at >= age + 365:
                break
            if at < age:
                x, last = x + 1, at
            else:
                then += 1
        rows.append((x, round(last), round(age)))
        later.append(then)
    return rows, later


def test_planted_parameters_are_found(spark):
    planted = A.ActivityModel(0.8, 60.0, 0.9, 2.5)
    rows, later = simulated(*planted, n=30_000, seed=3)
    figures = spark.createDataFrame(rows, ", ".join(f"{c} long" for c in A.FIGURES))
    model = A.fit_activity(figures)
    assert np.log(model) == pytest.approx(np.log(planted), abs=0.15)
    scored = activity.with_expected_purchases(figures.limit(20_000), model, 365).toPandas()
    assert scored["expected_purchases"].mean() == pytest.approx(np.mean(later), rel=0.05)


def test_likelihood_has_no_slope_at_its_maximum(spark):
    rows, _ = simulated(0.5, 100.0, 1.5, 1.5, n=3000, seed=5)
    model = A.fit_activity(spark.createDataFrame(rows, ", ".join(f"{c} long" for c in A.FIGURES)))
    x, span, age = np.array(rows).T
    value, slopes = A.log_likelihood(np.log(model), x, span, age)
    assert np.abs(slopes.mean(axis=1)).max() < 1e-5
    for k in range(4):
        step = np.eye(4)[k] * 1e-5
        up, down = (A.log_likelihood(np.log(model) + s, x, span, age)[0] for s in (step, -step))
        assert (up - down) / 2e-5 == pytest.approx(slopes[k], abs=1e-4)


@pytest.mark.parametrize("model", [A.ActivityModel(0.8, 60, 0.9, 2.5), A.ActivityModel(2, 10, 0.05, 0.6), A.ActivityModel(3, 90, 400, 900)])
def test_expected_purchases_by_simulated_customers(model):
    """The forecast is the average over rates and chances drawn for the model, weighted by how well they explain the figures."""
    chance = np.random.default_rng(1)
    rate = chance.gamma(model.shape, 1 / model.scale, 2_000_000)
    gone = np.maximum(chance.beta(model.leave, model.stay, 2_000_000), 1e-300)
    for x, span, age in [(0, 0, 100), (3, 200, 230), (2, 50, 700)]:
        fits = (1 - gone) ** x * rate**x * (gone * np.exp(-rate * span) + (1 - gone) * np.exp(-rate * age))
        stays = (1 - gone) ** (x + 1) * rate**x * np.exp(-rate * age)
        expected = (stays * -np.expm1(-rate * gone * 365) / gone).sum() / fits.sum()
        assert model.expected_purchases([x], [span], [age], 365)[0] == pytest.approx(expected, rel=0.03, abs=0.002)


def test_landed_customers(spark):
    folder = tables_dir("sf0.001")
    chances = {r.customer_id: r for r in activity.customer_active_chance(spark, folder).collect()}
    values = {r.customer_id: r for r in activity.customer_value_forecast(spark, folder).collect()}
    assert set(chances) == set(values)
    assert all(0 <= r.probability_active <= 1 and values[c].expected_purchases >= 0 for c, r in chances.items())
    by_figures = {}
    for c, r in chances.items():
        by_figures.setdefault((r.repeat_purchases, r.span_days), []).append((r.age_days, -r.probability_active))
        assert values[c].expected_value == pytest.approx(values[c].expected_purchases * values[c].average_amount)
    assert all(own == sorted(own) for own in map(sorted, by_figures.values()))
