"""Table-level jobs over a folder of landed Parquet tables.

Each function takes a ``SparkSession`` and the folder holding
``ticket_purchases.parquet`` (and, where needed, ``export_lines.parquet`` and
``purchase_corrections.parquet``) and returns a lazy ``DataFrame``. They are
thin: the work lives in ``tripwise.sources`` and ``tripwise.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripwise.operators import routes as R
from tripwise.operators.rfm import rfm
from tripwise.sources.purchases import (
    clean_purchases,
    purchase_rejects as _purchase_rejects,
    read_ticket_purchases,
    typed_purchases,
)

AS_OF = "2025-09-10"
TOP_ROUTES = 50


def purchases_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed purchase row, typed; no row dropped.

    The common typed view all other jobs start from, so every job reads dates,
    times, amounts and routes by the same rules.
    """
    return typed_purchases(read_ticket_purchases(spark, tables_dir))


def purchases_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows usable by the route models, with their route.

    Rows need a customer, a readable date, both places and a readable amount;
    repeated rows stay, since they are real purchases loaded twice.
    """
    return clean_purchases(purchases_typed(spark, tables_dir))


def purchase_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows that cleaning drops, with the first failing rule.

    A validation side output: together with the clean rows it accounts for
    every landed row, so data problems can be traced to their source.
    """
    return _purchase_rejects(read_ticket_purchases(spark, tables_dir))


def customer_rfm(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer over all landed rows.

    The basis of the segmentation; rows with unreadable fields still count
    towards frequency, as the purchase happened.
    """
    return rfm(purchases_typed(spark, tables_dir), as_of)


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean purchases per route."""
    return R.route_counts(purchases_clean(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str, k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` most purchased routes with their rank; they bound the route models' classes."""
    return R.top_routes(purchases_clean(spark, tables_dir), k)


def top_route_purchases(spark: SparkSession, tables_dir: str, k: int = TOP_ROUTES) -> DataFrame:
    """Clean purchases on a top route."""
    return R.top_route_purchases(purchases_clean(spark, tables_dir), k)


def purchase_successors(spark: SparkSession, tables_dir: str, k: int = TOP_ROUTES) -> DataFrame:
    """Each top-route purchase with the customer's next top-route purchase and the gap in days."""
    return R.purchase_successors(top_route_purchases(spark, tables_dir, k))


def last_transitions(spark: SparkSession, tables_dir: str, k: int = TOP_ROUTES) -> DataFrame:
    """One route-to-route training example per customer: the second-to-last top-route purchase."""
    return R.last_transitions(top_route_purchases(spark, tables_dir, k))


def customer_latest_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest clean purchase and route."""
    return R.latest_purchase(purchases_clean(spark, tables_dir))


def route_transition_counts(spark: SparkSession, tables_dir: str, k: int = TOP_ROUTES) -> DataFrame:
    """Counts of top route followed by top route."""
    return R.route_transition_counts(purchase_successors(spark, tables_dir, k))


def route_label_codes(spark: SparkSession, tables_dir: str, k: int = TOP_ROUTES) -> DataFrame:
    """Code-point-ordered integer codes of the next routes."""
    return R.route_codes(last_transitions(spark, tables_dir, k), "next_route", "route")


# Reference SQL (DuckDB dialect) stating what the jobs above return, over the
# landed tables registered as views under their own names. The test suite
# runs it and compares it with the Spark results.

TYPED_PURCHASES_CTE = r"""
dated AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_purchase, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN CAST(try_strptime(date_purchase, '%d/%m/%Y') AS DATE) END AS purchase_date,
    CASE WHEN regexp_full_match(time_purchase, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN CAST(split_part(time_purchase, ':', 1) AS INTEGER) END AS hh,
    CASE WHEN regexp_full_match(time_purchase, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN CAST(split_part(time_purchase, ':', 2) AS INTEGER) END AS mi,
    CASE WHEN regexp_full_match(time_purchase, '[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
         THEN CAST(split_part(time_purchase, ':', 3) AS INTEGER) END AS ss
  FROM ticket_purchases
),
typed AS (
  SELECT purchase_id, localizer_id, fk_contact, purchase_date,
    CASE WHEN purchase_date IS NOT NULL AND hh BETWEEN 0 AND 23 AND mi BETWEEN 0 AND 59 AND ss BETWEEN 0 AND 59
         THEN make_timestamp(year(purchase_date), month(purchase_date), day(purchase_date), hh, mi, CAST(ss AS DOUBLE)) END
      AS purchase_datetime,
    place_origin_departure || ' - ' || place_destination_departure AS route,
    CASE WHEN regexp_full_match(gmv_success, '-?[0-9]+(\.[0-9]{1,2})?')
         THEN TRY_CAST(gmv_success AS DECIMAL(18,2)) END AS gmv_success,
    CASE WHEN regexp_full_match(total_tickets_quantity_success, '[0-9]+')
         THEN TRY_CAST(total_tickets_quantity_success AS INTEGER) END AS tickets,
    exported_at,
    date_purchase AS raw_date_purchase,
    ticket_purchases_gmv AS raw_gmv_success
  FROM (SELECT *, gmv_success AS ticket_purchases_gmv FROM dated)
),
clean AS (
  SELECT purchase_id, fk_contact, purchase_date, purchase_datetime, route, gmv_success
  FROM typed
  WHERE fk_contact IS NOT NULL AND purchase_date IS NOT NULL AND route IS NOT NULL AND gmv_success IS NOT NULL
),
top AS (
  SELECT route, count(*) AS purchases FROM clean GROUP BY route
  ORDER BY purchases DESC, route ASC LIMIT 50
),
top_clean AS (
  SELECT * FROM clean WHERE route IN (SELECT route FROM top)
),
successors AS (
  SELECT purchase_id, fk_contact, purchase_date, route, CAST(gmv_success AS DOUBLE) AS gmv_success,
    lead(route) OVER w AS next_route,
    CAST(date_diff('day', purchase_date, lead(purchase_date) OVER w) AS BIGINT) AS days_until_next_purchase
  FROM top_clean
  WINDOW w AS (PARTITION BY fk_contact ORDER BY purchase_date, purchase_id)
),
last_two AS (
  SELECT *, row_number() OVER (PARTITION BY fk_contact ORDER BY purchase_date DESC, purchase_id DESC) AS pos
  FROM top_clean
),
transitions AS (
  SELECT p.fk_contact, p.route, l.route AS next_route,
    CAST(date_diff('day', p.purchase_date, l.purchase_date) AS BIGINT) AS days_until_next_purchase,
    CAST(p.gmv_success AS DOUBLE) AS gmv_success
  FROM last_two p JOIN last_two l ON p.fk_contact = l.fk_contact AND p.pos = 2 AND l.pos = 1
)
"""

PURCHASES_TYPED_SQL = f"""WITH {TYPED_PURCHASES_CTE}
SELECT purchase_id, localizer_id, fk_contact, purchase_date, purchase_datetime, route,
       gmv_success, tickets, exported_at FROM typed"""

PURCHASES_CLEAN_SQL = f"WITH {TYPED_PURCHASES_CTE} SELECT * FROM clean"

PURCHASE_REJECTS_SQL = f"""WITH {TYPED_PURCHASES_CTE}
SELECT purchase_id, fk_contact, raw_date_purchase AS date_purchase, raw_gmv_success AS gmv_success,
  CASE WHEN fk_contact IS NULL THEN 'missing_contact'
       WHEN purchase_date IS NULL THEN 'bad_date'
       WHEN route IS NULL THEN 'missing_place'
       ELSE 'bad_amount' END AS reason
FROM typed
WHERE NOT (fk_contact IS NOT NULL AND purchase_date IS NOT NULL AND route IS NOT NULL AND gmv_success IS NOT NULL)"""

CUSTOMER_RFM_SQL = f"""WITH {TYPED_PURCHASES_CTE}
SELECT fk_contact AS customer_id,
  CAST(floor(date_diff('microsecond', max(purchase_datetime), TIMESTAMP '2025-09-10 00:00:00') / 86400000000.0) AS BIGINT)
    AS recency,
  CAST(count(*) AS BIGINT) AS frequency,
  CAST(coalesce(sum(gmv_success), 0) AS DOUBLE) AS monetary
FROM typed WHERE fk_contact IS NOT NULL GROUP BY fk_contact"""

ROUTE_COUNTS_SQL = f"""WITH {TYPED_PURCHASES_CTE}
SELECT route, CAST(count(*) AS BIGINT) AS purchases FROM clean GROUP BY route"""

TOP_ROUTES_SQL = f"""WITH {TYPED_PURCHASES_CTE}
SELECT route, CAST(purchases AS BIGINT) AS purchases,
  CAST(row_number() OVER (ORDER BY purchases DESC, route ASC) AS INTEGER) AS rank
FROM top"""

TOP_ROUTE_PURCHASES_SQL = f"WITH {TYPED_PURCHASES_CTE} SELECT * FROM top_clean"

PURCHASE_SUCCESSORS_SQL = f"WITH {TYPED_PURCHASES_CTE} SELECT * FROM successors"

LAST_TRANSITIONS_SQL = f"WITH {TYPED_PURCHASES_CTE} SELECT * FROM transitions"

CUSTOMER_LATEST_ROUTE_SQL = f"""WITH {TYPED_PURCHASES_CTE}
SELECT fk_contact, purchase_id AS latest_purchase_id, purchase_date AS latest_purchase_date,
       route AS latest_route FROM (
  SELECT *, row_number() OVER (PARTITION BY fk_contact ORDER BY purchase_date DESC, purchase_id DESC) AS pos
  FROM clean)
WHERE pos = 1"""

ROUTE_TRANSITION_COUNTS_SQL = f"""WITH {TYPED_PURCHASES_CTE}
SELECT route, next_route, CAST(count(*) AS BIGINT) AS transitions
FROM successors WHERE next_route IS NOT NULL GROUP BY route, next_route"""

ROUTE_LABEL_CODES_SQL = f"""WITH {TYPED_PURCHASES_CTE}
SELECT route, CAST(row_number() OVER (ORDER BY route) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT next_route AS route FROM transitions)"""
