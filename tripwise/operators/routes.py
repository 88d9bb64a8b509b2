"""Route popularity and per-customer purchase sequences.

Sequence steps are written to survive a customer that holds a large share of
all rows (an agency account):

* "latest row per customer" is a ``max(struct(...))`` aggregate, combined
  map-side before the shuffle;
* "last two rows per customer" is ``row_number() <= 2``, which Spark plans as
  a partial ``WindowGroupLimit`` ahead of the exchange;
* "next row of the same customer" runs a window per (customer, day, id
  block) and links blocks through a second window over the first and last
  row of each block, so no window group holds more than a bounded range of
  purchase ids, however many rows one customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_TOP = 50


def sort_purchases(df: DataFrame) -> DataFrame:
    """Purchases in (customer, purchase date, purchase id) order, as a range-partitioned sort."""
    return df.orderBy("fk_contact", "purchase_date", "purchase_id")


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a total order: a top-``n`` report, not a sample."""
    return df.orderBy(*order_by).limit(n)


def route_counts(clean: DataFrame) -> DataFrame:
    """Clean purchases per directional route, repeated rows counting each time."""
    return clean.groupBy("route").agg(F.count(F.lit(1)).cast("bigint").alias("purchases"))


def top_routes(clean: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` most purchased routes, ties broken by route text ascending.

    The counts are aggregated with a map-side combine and the top ``k`` taken
    with ``TakeOrderedAndProject``; the ranking window then sees ``k`` rows only.
    """
    top = route_counts(clean).orderBy(F.desc("purchases"), F.asc("route")).limit(k)
    order = Window.orderBy(F.desc("purchases"), F.asc("route"))
    return top.select("route", "purchases", F.row_number().over(order).cast("int").alias("rank"))


def top_route_names(clean: DataFrame, k: int = DEFAULT_TOP) -> list[str]:
    """The top ``k`` route names, fetched once; at most ``k`` strings reach the driver."""
    return [r["route"] for r in top_routes(clean, k).select("route").collect()]


def top_route_purchases(clean: DataFrame, k: int = DEFAULT_TOP, names: list[str] | None = None) -> DataFrame:
    """Clean purchases on one of the top ``k`` routes (exact text match).

    The route set has at most ``k`` entries. It is computed once and applied
    as an ``IN`` set inside the scan stage, so the purchases are neither
    shuffled nor joined for it, and later plans that reuse the filtered rows
    do not recount the routes.
    """
    if names is None:
        names = top_route_names(clean, k)
    return clean.where(F.col("route").isin(names)).select(*clean.columns)


def next_in_sequence(
    df: DataFrame,
    key: str = "fk_contact",
    day: str = "purchase_date",
    tiebreak: str = "purchase_id",
    value: str = "route",
    block_bits: int = 20,
) -> DataFrame:
    """Add ``next_<value>`` and ``next_<day>``: the same customer's following row.

    Rows are ordered by ``(day, tiebreak)``; identical repeated rows sit side
    by side and follow each other. Both columns are null on a customer's last
    row.

    The order is cut into segments of (customer, day, block), where the block
    is ``tiebreak >> block_bits``, which follows the order inside a day. One
    window partitioned by segment gives every row but the segment's last its
    successor. The first and last row of each segment (at most two per
    segment) then go through a second window partitioned by customer, where
    each last row's successor is the next segment's first row. Both parts
    come from the same shuffle and are unioned, with no join. A window group
    holds at most ``2 ** block_bits`` ids however many rows one customer has,
    and the per-customer window sees two rows per segment.
    """
    block = F.shiftright(F.col(tiebreak).cast("bigint"), block_bits)
    in_segment = Window.partitionBy(key, day, "_block").orderBy(tiebreak)
    stepped = df.withColumn("_block", block).withColumns(
        {
            "_next": F.lead(F.col(value)).over(in_segment),
            "_pos": F.row_number().over(in_segment),
            "_last": F.lead(F.lit(True), 1, False).over(in_segment) == F.lit(False),
        }
    )
    inner = stepped.where(~F.col("_last")).select(
        *df.columns, F.col("_next").alias(f"next_{value}"), F.col(day).alias(f"next_{day}")
    )
    by_customer = Window.partitionBy(key).orderBy(day, "_block", "_pos")
    edges = stepped.where((F.col("_pos") == 1) | F.col("_last")).select(
        *df.columns,
        "_last",
        F.lead(F.col(value)).over(by_customer).alias(f"next_{value}"),
        F.lead(F.col(day)).over(by_customer).alias(f"next_{day}"),
    )
    return inner.unionByName(edges.where(F.col("_last")).drop("_last"))


def purchase_successors(top_purchases: DataFrame) -> DataFrame:
    """For each top-route purchase, the route and calendar-day gap of the next one.

    Purchases on other routes were removed before, so a gap may span them.
    """
    seq = next_in_sequence(top_purchases)
    return seq.select(
        "purchase_id",
        "fk_contact",
        "purchase_date",
        "route",
        F.col("gmv_success").cast("double").alias("gmv_success"),
        "next_route",
        F.datediff("next_purchase_date", "purchase_date").cast("bigint").alias("days_until_next_purchase"),
    )


def last_two_purchases(top_purchases: DataFrame) -> DataFrame:
    """Each customer's last two rows, numbered 1 (last) and 2 (second-to-last)."""
    latest_first = Window.partitionBy("fk_contact").orderBy(F.desc("purchase_date"), F.desc("purchase_id"))
    return top_purchases.withColumn("_pos", F.row_number().over(latest_first)).where(F.col("_pos") <= 2)


def last_transitions(top_purchases: DataFrame) -> DataFrame:
    """One example per customer with two or more top-route purchases.

    The second-to-last purchase's route, the route that followed it, the gap
    in calendar days and the earlier amount. Equal to keeping, per customer,
    the last successor row with a known next route.
    """
    two = last_two_purchases(top_purchases)
    return (
        two.groupBy("fk_contact")
        .agg(
            F.max(F.when(F.col("_pos") == 2, F.struct("route", "purchase_date", "gmv_success"))).alias("prev"),
            F.max(F.when(F.col("_pos") == 1, F.struct("route", "purchase_date"))).alias("last"),
        )
        .where(F.col("prev").isNotNull())
        .select(
            "fk_contact",
            F.col("prev.route").alias("route"),
            F.col("last.route").alias("next_route"),
            F.datediff("last.purchase_date", "prev.purchase_date").cast("bigint").alias("days_until_next_purchase"),
            F.col("prev.gmv_success").cast("double").alias("gmv_success"),
        )
    )


def latest_purchase(df: DataFrame) -> DataFrame:
    """Each customer's last row in (purchase_date, purchase_id) order, time of day ignored."""
    latest = F.max(F.struct("purchase_date", "purchase_id", "route")).alias("latest")
    return df.groupBy("fk_contact").agg(latest).select(
        "fk_contact",
        F.col("latest.purchase_id").alias("latest_purchase_id"),
        F.col("latest.purchase_date").alias("latest_purchase_date"),
        F.col("latest.route").alias("latest_route"),
    )


def route_transition_counts(successors: DataFrame) -> DataFrame:
    """How often each top route is followed by each other one, over all successors."""
    return (
        successors.where(F.col("next_route").isNotNull())
        .groupBy("route", "next_route")
        .agg(F.count(F.lit(1)).cast("bigint").alias("transitions"))
    )


def route_codes(df: DataFrame, col: str = "next_route", out: str = "route") -> DataFrame:
    """Distinct values of ``col`` with their 0-based position in code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order
    (``'Z' < 'a' < 'b' < 'Á'``). The distinct set is bounded by the top-route
    limit, so the ranking window runs over at most that many rows.
    """
    distinct = df.where(F.col(col).isNotNull()).select(F.col(col).alias(out)).distinct()
    return distinct.select(out, (F.row_number().over(Window.orderBy(out)) - 1).cast("int").alias("code"))
