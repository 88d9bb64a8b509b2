"""Every version of each booking, and bookings as they stood at any moment.

A purchase starts with its export and gets a new version with each later
amendment of its booking. Amendments dated before the export count from the
start, so a version is what the latest amendment so far makes of the purchase.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions import parse_amount, parse_count
from tripwise.plans.tables import TYPED_PURCHASES_CTE, purchases_typed
from tripwise.sources.purchases import read_table


def booking_versions(purchases: DataFrame, corrections: DataFrame) -> DataFrame:
    """One row per version of each ``purchase_id``, valid from ``valid_from`` until before ``valid_to``.

    Amendments of one moment make one version, decided by the largest
    ``correction_id``. A cancelled version has neither amount nor tickets; a
    later update restores the booking. Repeated purchases count once.

    Amendments reach their purchases by one equality join. A window over each
    purchase's versions, fed in order, then drops those overtaken at their own
    start and gives the others their end.
    """
    amendment = F.struct("correction_id", "action", "gmv_success", "total_tickets_quantity_success")
    amendments = corrections.groupBy("localizer_id", "corrected_at").agg(F.max(amendment).alias("amendment"))
    loaded = purchases.dropDuplicates(["purchase_id"]).select(
        "purchase_id", "localizer_id", "exported_at", F.col("gmv_success").alias("loaded_amount"),
        F.col("tickets").alias("loaded_tickets"),
    )
    version = "struct<valid_from: timestamp_ntz, corrected_at: timestamp_ntz, amendment: {}>".format(
        amendments.schema["amendment"].dataType.simpleString()
    )
    as_loaded = F.struct("exported_at", F.lit(None), F.lit(None)).cast(version)
    amended = F.struct(F.greatest("exported_at", "corrected_at"), "corrected_at", "amendment").cast(version)
    versions = F.when(F.col("amendment").isNull(), F.array(as_loaded)).otherwise(F.array(as_loaded, amended))
    found = loaded.join(amendments, "localizer_id", "left").select(
        "purchase_id", "localizer_id", "loaded_amount", "loaded_tickets", F.explode(versions).alias("v")
    )
    later = F.lead("v.valid_from").over(Window.partitionBy("purchase_id").orderBy("v.valid_from", "v.corrected_at"))
    placed = found.withColumn("valid_to", later).where("valid_to is null or valid_to > v.valid_from")
    decision = F.col("v.amendment")
    cancelled, updated = (F.coalesce(decision["action"] == action, F.lit(False)) for action in ("cancel", "update"))
    amount = F.when(updated, parse_amount(decision["gmv_success"])).otherwise(F.col("loaded_amount"))
    tickets = F.coalesce(F.when(updated, parse_count(decision["total_tickets_quantity_success"])), F.col("loaded_tickets"))
    return placed.select(
        "purchase_id",
        "localizer_id",
        "v.valid_from",
        "valid_to",
        cancelled.alias("cancelled"),
        F.when(~cancelled, amount).alias("gmv_success"),
        F.when(~cancelled, tickets).alias("tickets"),
        decision["correction_id"].alias("last_correction_id"),
    )


def bookings_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The bookings as they stood at ``moment``, each at most once, without cancelled ones."""
    at = F.lit(moment).cast("timestamp_ntz")
    valid = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    return versions.where(valid & ~F.col("cancelled")).drop("valid_from", "valid_to", "cancelled")


def booking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each landed purchase, so that reports can be repeated as of any past moment."""
    return booking_versions(purchases_typed(spark, tables_dir), read_table(spark, tables_dir, "purchase_corrections"))


# Reference SQL (DuckDB dialect): each version looks up its deciding amendment by itself.
BOOKING_HISTORY_SQL = f"""WITH {TYPED_PURCHASES_CTE},
base AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id) AS pos FROM typed) WHERE pos = 1),
moments AS (
  SELECT purchase_id, localizer_id, exported_at AS valid_from FROM base
  UNION
  SELECT b.purchase_id, b.localizer_id, c.corrected_at FROM base b JOIN purchase_corrections c USING (localizer_id)
  WHERE c.corrected_at > b.exported_at),
decided AS (
  SELECT m.purchase_id, m.valid_from, arg_max(c.correction_id, (c.corrected_at, c.correction_id)) AS correction_id
  FROM moments m LEFT JOIN purchase_corrections c ON m.localizer_id = c.localizer_id AND c.corrected_at <= m.valid_from
  GROUP BY ALL)
SELECT b.purchase_id, b.localizer_id, d.valid_from,
  lead(d.valid_from) OVER (PARTITION BY b.purchase_id ORDER BY d.valid_from) AS valid_to,
  coalesce(c.action = 'cancel', false) AS cancelled,
  CASE WHEN c.action IS NULL THEN b.gmv_success
       WHEN c.action = 'update' AND regexp_full_match(c.gmv_success, '-?[0-9]+(\\.[0-9]{{1,2}})?')
       THEN TRY_CAST(c.gmv_success AS DECIMAL(18,2)) END AS gmv_success,
  CASE WHEN c.action = 'cancel' THEN NULL
       ELSE coalesce(CASE WHEN regexp_full_match(c.total_tickets_quantity_success, '[0-9]+')
                          THEN TRY_CAST(c.total_tickets_quantity_success AS INTEGER) END, b.tickets) END AS tickets,
  d.correction_id AS last_correction_id
FROM decided d JOIN base b USING (purchase_id) LEFT JOIN purchase_corrections c ON c.correction_id = d.correction_id"""
