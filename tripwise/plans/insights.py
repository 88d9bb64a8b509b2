"""Demand, carriers, loyalty, retention and channels: what the purchases say beyond the models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.operators import routes as R
from tripwise.operators.round_trips import pair_round_trips
from tripwise.plans import tables
from tripwise.sources.exports import ingest_export_lines
from tripwise.sources.purchases import is_clean, read_table, read_ticket_purchases, typed_purchases


def route_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases per route, month and weekday (1 is Monday), to see when each route's demand peaks."""
    counts = tables.purchases_clean(spark, tables_dir).groupBy(
        "route",
        F.month("purchase_date").alias("month"),
        (F.weekday("purchase_date") + 1).alias("weekday"),
    ).agg(F.count(F.lit(1)).alias("purchases"))
    # At most 84 rows of a route meet in the window.
    peak = F.max("purchases").over(Window.partitionBy("route"))
    return counts.withColumn("is_peak", F.col("purchases") == peak)


def carrier_share_by_route(spark: SparkSession, tables_dir: str, k: int = tables.TOP_ROUTES) -> DataFrame:
    """Share of each departure carrier in the purchases of each top route; a null carrier stands for none named."""
    raw = read_ticket_purchases(spark, tables_dir)
    names = R.top_route_names(tables.purchases_clean(spark, tables_dir), k)
    carried = typed_purchases(raw, keep=("fk_departure_ota_bus_company",)).where(is_clean() & F.col("route").isin(names))
    counts = carried.groupBy("route", F.col("fk_departure_ota_bus_company").alias("carrier")).agg(
        F.count(F.lit(1)).alias("purchases")
    )
    total = F.sum("purchases").over(Window.partitionBy("route"))
    return counts.withColumn("share", F.col("purchases") / total)


def customer_route_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's most frequent route and its share of their purchases, a sign of loyalty to it."""
    counts = tables.purchases_clean(spark, tables_dir).groupBy("fk_contact", "route").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct((-F.col("n")).alias("n"), "route")).alias("first")
    return counts.groupBy("fk_contact").agg(first, F.sum("n").alias("purchases")).select(
        "fk_contact",
        F.col("first.route").alias("route"),
        (-F.col("first.n")).alias("route_purchases"),
        "purchases",
        (-F.col("first.n") / F.col("purchases")).alias("share"),
    )


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's new customers who buy again so many months later."""
    dated = tables.purchases_typed(spark, tables_dir).where("fk_contact is not null and purchase_date is not null")
    months = dated.select("fk_contact", F.trunc("purchase_date", "month").alias("month")).distinct()
    # A customer has one row a month at most.
    cohort = F.min("month").over(Window.partitionBy("fk_contact"))
    active = (
        months.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month",
        "months_since",
        everyone.alias("cohort_customers"),
        "active_customers",
        (F.col("active_customers") / everyone).alias("retention"),
    )


def channel_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, customers and revenue per sales channel, from export files that may name it."""
    lines = read_table(spark, tables_dir, "export_lines")
    rows = ingest_export_lines(lines, keep=("channel",))
    return rows.groupBy("channel").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.countDistinct("fk_contact").alias("customers"),
        F.coalesce(F.sum("gmv_success"), F.lit(0)).cast("double").alias("revenue"),
    )


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales by route, carrier and month with every subtotal up to the grand total, for reports that drill down.

    ``all_routes``, ``all_carriers`` and ``all_months`` tell a subtotal from
    purchases that name no carrier.
    """
    carried = typed_purchases(read_ticket_purchases(spark, tables_dir), keep=("fk_departure_ota_bus_company",)).where(is_clean())
    sold = carried.select(
        "fk_contact", "route", F.col("fk_departure_ota_bus_company").alias("carrier"),
        F.trunc("purchase_date", "month").alias("month"), "gmv_success",
    )
    of_routes = _subtotals(sold, ["route"]).withColumn("all_routes", F.lit(False))
    of_all = _subtotals(sold, []).withColumns({"route": F.lit(None).cast("string"), "all_routes": F.lit(True)})
    return of_routes.unionByName(of_all).select(
        "route", "carrier", "month", "all_routes", "all_carriers", "all_months",
        "purchases", "customers", F.col("money").cast("double").alias("revenue"),
    )


def _subtotals(sold: DataFrame, within: list[str]) -> DataFrame:
    """Sales by ``within`` and carrier and month, either, or neither of them.

    All that a customer bought ``within`` one value meets in one task, which then
    counts the customer once for each subtotal. So customers are shuffled once,
    and after that only sums.
    """
    cells = [*within, "carrier", "month"]
    bought = sold.repartition("fk_contact", *within).groupBy("fk_contact", *cells).agg(
        F.count(F.lit(1)).alias("n"), F.sum("gmv_success").alias("money")
    )
    kinds = [F.struct(F.lit(c).alias("all_carriers"), F.lit(m).alias("all_months")) for c in (False, True) for m in (False, True)]
    cut = bought.select("*", F.inline(F.array(*kinds))).withColumns(
        {"carrier": F.when(~F.col("all_carriers"), F.col("carrier")), "month": F.when(~F.col("all_months"), F.col("month"))}
    )
    cells += ["all_carriers", "all_months"]
    once = cut.groupBy("fk_contact", *cells).agg(F.sum("n").alias("n"), F.sum("money").alias("money"))
    return once.groupBy(*cells).agg(F.sum("n").alias("purchases"), F.count(F.lit(1)).alias("customers"), F.sum("money").alias("money"))


def round_trip_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound purchases and the return trips bought separately, to see who could have been offered a round trip."""
    places = [f"place_{end}_{leg}" for leg in ("departure", "return") for end in ("origin", "destination")]
    typed = typed_purchases(read_ticket_purchases(spark, tables_dir), keep=tuple(places))
    single = typed.where(
        "fk_contact is not null and purchase_date is not null and place_origin_return is null "
        "and place_destination_return is null and place_origin_departure <> place_destination_departure"
    )
    trips = single.select(
        "purchase_id", "fk_contact", "purchase_date",
        F.col(places[0]).alias("origin"), F.col(places[1]).alias("destination"),
    )
    return pair_round_trips(trips.dropDuplicates(["purchase_id"]))


# Reference SQL (DuckDB dialect) for the jobs above.
ROUTE_SEASONALITY_SQL = f"""WITH {tables.TYPED_PURCHASES_CTE},
counted AS (SELECT route, month(purchase_date) AS month, isodow(purchase_date) AS weekday, count(*) AS purchases
            FROM clean GROUP BY ALL)
SELECT *, purchases = max(purchases) OVER (PARTITION BY route) AS is_peak FROM counted"""

CUSTOMER_ROUTE_AFFINITY_SQL = f"""WITH {tables.TYPED_PURCHASES_CTE},
counted AS (SELECT fk_contact, route, count(*) AS n FROM clean GROUP BY ALL)
SELECT fk_contact, route, n AS route_purchases, total AS purchases, n / total AS share
FROM (SELECT *, CAST(sum(n) OVER (PARTITION BY fk_contact) AS BIGINT) AS total,
             row_number() OVER (PARTITION BY fk_contact ORDER BY n DESC, route) AS pos FROM counted)
WHERE pos = 1"""

CARRIER_SHARE_BY_ROUTE_SQL = f"""WITH {tables.TYPED_PURCHASES_CTE},
carried AS (
  SELECT place_origin_departure || ' - ' || place_destination_departure AS route, fk_departure_ota_bus_company AS carrier
  FROM ticket_purchases
  WHERE fk_contact IS NOT NULL AND regexp_full_match(date_purchase, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
    AND try_strptime(date_purchase, '%d/%m/%Y') IS NOT NULL
    AND regexp_full_match(gmv_success, '-?[0-9]+(\\.[0-9]{{1,2}})?') AND TRY_CAST(gmv_success AS DECIMAL(18,2)) IS NOT NULL)
SELECT route, carrier, count(*) AS purchases, count(*) / sum(count(*)) OVER (PARTITION BY route) AS share
FROM carried WHERE route IN (SELECT route FROM top_clean) GROUP BY route, carrier"""

COHORT_RETENTION_SQL = f"""WITH {tables.TYPED_PURCHASES_CTE},
months AS (SELECT DISTINCT fk_contact, CAST(date_trunc('month', purchase_date) AS DATE) AS month FROM typed
           WHERE fk_contact IS NOT NULL AND purchase_date IS NOT NULL),
placed AS (SELECT *, min(month) OVER (PARTITION BY fk_contact) AS cohort_month FROM months),
active AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS months_since, count(*) AS active_customers
           FROM placed GROUP BY ALL),
sizes AS (SELECT cohort_month, active_customers AS cohort_customers FROM active WHERE months_since = 0)
SELECT cohort_month, months_since, cohort_customers, active_customers, active_customers / cohort_customers AS retention
FROM active JOIN sizes USING (cohort_month)"""

SALES_SUBTOTALS_SQL = f"""WITH {tables.TYPED_PURCHASES_CTE},
sold AS (
  SELECT c.*, CAST(date_trunc('month', c.purchase_date) AS DATE) AS month, p.carrier
  FROM clean c
  JOIN (SELECT purchase_id, any_value(fk_departure_ota_bus_company) AS carrier FROM ticket_purchases GROUP BY ALL) p
  USING (purchase_id))
SELECT route, carrier, month, grouping(route) = 1 AS all_routes, grouping(carrier) = 1 AS all_carriers,
  grouping(month) = 1 AS all_months, count(*) AS purchases, count(DISTINCT fk_contact) AS customers,
  CAST(sum(gmv_success) AS DOUBLE) AS revenue
FROM sold GROUP BY CUBE (route, carrier, month)"""
