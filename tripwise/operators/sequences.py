"""Sequences of routes that many customers buy one after another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.operators.features import materialize

#: Longest wait between two purchases of a sequence, and the customers who must follow it: a share, and at least so many.
DAYS, SHARE, LEAST = 30, 0.001, 3


def frequent_sequences(purchases: DataFrame, days: int = DAYS, share: float = SHARE, least: int = LEAST) -> DataFrame:
    """Every sequence of two or more routes that enough customers follow: (routes, length, customers).

    ``purchases`` holds one row per purchase (purchase_id, fk_contact,
    purchase_date, route). Sequences grow by a route at a time. Kept are the
    days on which a customer completes one, each with its earliest purchase,
    from which any later one can follow. Time is divided into stretches as long
    as the longest wait, and the days of a stretch are compared as one row. So an
    account's work depends on the calendar and on frequent routes, not on
    its purchases. Only routes that follow the last one often enough are tried.
    """
    bought = materialize(
        purchases.groupBy("fk_contact", "route", F.unix_date("purchase_date").alias("day"))
        .agg(F.sort_array(F.collect_list("purchase_id")).alias("ids"))
    )
    needed = max(least, -int(-bought.select("fk_contact").distinct().count() * share // 1))
    known = bought.groupBy("route").agg(F.count_distinct("fk_contact").alias("n")).where(F.col("n") >= needed)
    stretch = F.floor(F.col("day") / (days + 1)).alias("stretch")
    later = materialize(
        bought.join(known.drop("n"), "route", "left_semi")
        .groupBy("fk_contact", stretch, F.col("route").alias("next"))
        .agg(F.collect_list(F.struct("day", "ids")).alias("bought"))
    )
    first = F.transform("bought", lambda b: F.struct(b["day"].alias("day"), b["ids"][0].alias("id")))
    ends = later.select("fk_contact", "stretch", F.array("next").alias("routes"), first.alias("ends"))

    def completed(purchase: Column) -> Column:
        """The first purchase of a day that follows one of ``ends``; on the same day only one with a larger id does."""
        day, ids = purchase["day"], purchase["ids"]
        before = F.exists("ends", lambda e: (e["day"] < day) & (e["day"] >= day - days))
        same_day = F.filter(ids, lambda i: F.exists("ends", lambda e: (e["day"] == day) & (e["id"] < i)))
        return F.struct(day.alias("day"), F.when(before, ids[0]).otherwise(F.get(same_day, F.lit(0))).alias("id"))

    found, follows = [], None
    while True:
        # What ends in a stretch can go on in the same one or the next.
        open_ends = (
            ends.withColumn("stretch", F.explode(F.array(F.col("stretch"), F.col("stretch") + 1)))
            .groupBy("fk_contact", "stretch", "routes")
            .agg(F.flatten(F.collect_list("ends")).alias("ends"))
        )
        keys = ["fk_contact", "stretch"]
        if follows is not None:
            open_ends = open_ends.withColumn("last", F.element_at("routes", -1)).join(F.broadcast(follows), "last")
            keys.append("next")
        grown = open_ends.join(later, keys).select(
            "fk_contact",
            "stretch",
            F.concat("routes", F.array("next")).alias("routes"),
            F.filter(F.transform("bought", completed), lambda e: e["id"].isNotNull()).alias("ends"),
        )
        ends = materialize(grown.where(F.size("ends") > 0))
        counts = ends.groupBy("routes").agg(F.count_distinct("fk_contact").alias("customers"))
        frequent = materialize(counts.where(F.col("customers") >= needed))
        found.append(frequent)
        if frequent.isEmpty():
            break
        if follows is None:
            # No more pairs than (routes a customer buys / share) squared, far fewer in practice.
            follows = frequent.select(F.col("routes")[0].alias("last"), F.col("routes")[1].alias("next"))
        ends = ends.join(frequent, "routes", "left_semi")
    return reduce(DataFrame.unionByName, found).select("routes", F.size("routes").alias("length"), "customers")
