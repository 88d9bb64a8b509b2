"""Approximate route statistics stay within their stated error of the exact values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from landed import tables_dir
from tripwise.operators import approx
from tripwise.operators import routes as R
from tripwise.plans import tables as T


@pytest.fixture(scope="module")
def clean(spark):
    return T.purchases_clean(spark, tables_dir("sf0.01")).persist()


def test_route_reach_within_five_percent(clean):
    exact = {r["route"]: r["n"] for r in clean.groupBy("route").agg(F.countDistinct("fk_contact").alias("n")).collect()}
    est = {r["route"]: r["customers_estimate"] for r in approx.route_reach(clean).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _check_top(got: dict, counts: dict, k: int = 50) -> None:
    ck = sorted(counts.values(), reverse=True)[k - 1]
    assert len(got) <= k
    assert all(abs(v - counts[k_]) <= 0.01 * counts[k_] for k_, v in got.items())
    assert all(r in got for r, n in counts.items() if n >= 1.02 * ck)
    assert not any(counts[r] < 0.98 * ck for r in got)


def test_top_routes_estimates_and_membership(clean):
    counts = {r["route"]: r["purchases"] for r in R.route_counts(clean).collect()}
    got = {r["route"]: r["purchases_estimate"] for r in approx.approx_top_routes(clean, 50).collect()}
    _check_top(got, counts)


def test_top_routes_among_many_near_equal_ones(spark):
    """Made-up purchases over 60,000 routes, of which the first 60 are a little more frequent."""
    rare = spark.range(600_000).select(F.concat(F.lit("r"), (F.col("id") % 60_000).cast("string")).alias("route"))
    often = spark.range(60 * 200).select(F.concat(F.lit("r"), (F.col("id") % 60).cast("string")).alias("route"))
    rows = rare.unionByName(often)
    counts = {r["route"]: r["n"] for r in rows.groupBy("route").agg(F.count(F.lit(1)).alias("n")).collect()}
    _check_top({r["route"]: r["purchases_estimate"] for r in approx.approx_top_routes(rows).collect()}, counts)


def test_gap_quantiles_rank_within_one_percent(clean):
    successors = R.purchase_successors(R.top_route_purchases(clean))
    gaps: dict[str, list[int]] = {}
    for r in successors.where("days_until_next_purchase is not null").collect():
        gaps.setdefault(r["route"], []).append(r["days_until_next_purchase"])
    got = {r["route"]: r for r in approx.days_to_next_quantiles(successors).collect()}
    assert set(got) == set(gaps)
    for route, values in gaps.items():
        values.sort()
        n = len(values)
        row = got[route]
        assert row["gaps"] == n
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days")):
            target = math.ceil(q * n)
            tol = max(1, 0.01 * n)
            lo = values.index(row[col]) + 1
            hi = n - values[::-1].index(row[col])
            assert lo - tol <= target <= hi + tol
