"""Approximate route statistics for very large purchase histories.

Each estimate is a mergeable sketch built map-side, so the shuffle carries
one small sketch per route and partition instead of the rows:

* distinct customers per route: a DataSketches HLL sketch (``hll_sketch_agg``);
* purchases per route among the most popular: a frequent-items sketch
  (``approx_top_k``);
* gap quantiles per route: Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_reach(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(route, customers_estimate): approximate distinct customers per route.

    A DataSketches HLL sketch per route (``2 ** lg_config_k`` registers,
    relative standard error about 0.8 % at the default). Sketches of small
    routes stay in their compact exact list form, so memory follows each
    route's customers instead of a dense register array per route.
    """
    # Sketches skip empty text, so every key gets a mark in front.
    sketch = F.hll_sketch_agg(F.concat(F.lit("="), F.col("fk_contact")), lg_config_k)
    return clean.groupBy("route").agg(F.hll_sketch_estimate(sketch).cast("double").alias("customers_estimate"))


def days_to_next_quantiles(successors: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(route, gaps, p50_days, p90_days) over successor rows with a known gap.

    ``percentile_approx`` with ``accuracy`` a has a rank error of at most
    ``gaps / a``; the default keeps it within 0.01 % of each route's gaps.
    """
    gaps = successors.where(F.col("days_until_next_purchase").isNotNull())
    q = F.percentile_approx("days_until_next_purchase", [0.5, 0.9], accuracy)
    return gaps.groupBy("route").agg(F.count(F.lit(1)).cast("bigint").alias("gaps"), q.alias("_q")).select(
        "route",
        "gaps",
        F.col("_q").getItem(0).cast("bigint").alias("p50_days"),
        F.col("_q").getItem(1).cast("bigint").alias("p90_days"),
    )


def approx_top_routes(clean: DataFrame, k: int = 50, tracked: int = 500_000) -> DataFrame:
    """(route, purchases_estimate) for the ``k`` most purchased routes.

    Each task keeps a frequent-items sketch of at most ``tracked`` routes and
    the sketches are merged, so the rows are read once and never shuffled.
    Counts are exact while there are fewer routes than that; beyond, the error
    is at most 3.5 / ``tracked`` of all purchases.
    """
    top = clean.agg(F.expr(f"approx_top_k(route, {int(k)}, {int(tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("route"), F.col("t.count").cast("double").alias("purchases_estimate")
    )
