"""Customer segmentation: RFM, z-scores, k-means, profile names, publication."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tripwise.operators.features import fit_standardizer, materialize, standardize
from tripwise.operators.rfm import RFM_COLUMNS
from tripwise.operators.segments import AT_RISK, CASUAL, LOYAL, VIP, kmeans_clusters, name_segments
from tripwise.plans import tables
from tripwise.plans.workspace import export_dir
from tripwise.sources.purchases import require_inputs, table_path
from tripwise.sources.sinks import read_delimited, replace_table, write_delimited

SEGMENT_FILE = "clientes_segmentados.csv"
SEGMENT_TABLE = "segmentacao_clientes"
RFM_TABLE = "customer_rfm"

RFM_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("recency", LongType()),
        StructField("frequency", LongType()),
        StructField("monetary", DoubleType()),
    ]
)


def rfm_zscores(rfm_df: DataFrame) -> DataFrame:
    """Standardised RFM of customers with a known recency (population deviation)."""
    known = rfm_df.where(F.col("recency").isNotNull())
    stats = fit_standardizer(known, list(RFM_COLUMNS[1:]))
    return standardize(known, stats).select("customer_id", "recency_z", "frequency_z", "monetary_z")


def check_names(k: int, names: Sequence[str] | None) -> None:
    """Clusters are named by their profiles only if there are four; any other number needs a name each."""
    if len(names or ()) != k and (names or k != 4):
        raise ValueError(f"{k} segments need {k} names")


def segment_customers(
    rfm_df: DataFrame,
    k: int = 4,
    seed: int = 42,
    max_iter: int = 300,
    partitions: int | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """RFM rows with their segment, named by profile or by ``names``, one for each number of a cluster.

    Customers without a recency get a null segment.
    """
    check_names(k, names)
    kept = materialize(rfm_df)
    clusters = kmeans_clusters(rfm_zscores(kept), k=k, seed=seed, max_iter=max_iter, partitions=partitions)
    named = name_segments(kept.join(clusters, "customer_id", "left"), names)
    return named.select(*RFM_COLUMNS, "segment")


def customer_segments_given_names(
    spark: SparkSession, tables_dir: str, names: tuple[str, ...] = (AT_RISK, LOYAL, VIP, CASUAL)
) -> DataFrame:
    """RFM with each customer's cluster and the name an analyst gave that cluster, one for each number."""
    kept = materialize(tables.customer_rfm(spark, tables_dir))
    clusters = kmeans_clusters(rfm_zscores(kept), k=len(names))
    return name_segments(kept.join(clusters, "customer_id", "left"), names).select(*RFM_COLUMNS, "cluster", "segment")


def publish_segments(segments: DataFrame, out_dir: str, table: str = SEGMENT_TABLE) -> DataFrame:
    """Write the segments as a ';' file folder and replace the SQL table; return the table."""
    write_delimited(segments, os.path.join(out_dir, SEGMENT_FILE), money=["monetary"])
    return replace_table(segments, table)


def rfm_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(customer_id, cluster) by k-means with k = 4 on the RFM z-scores."""
    return kmeans_clusters(rfm_zscores(materialize(tables.customer_rfm(spark, tables_dir))))


def rfm_zscores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardised RFM at 2025-09-10."""
    return rfm_zscores(materialize(tables.customer_rfm(spark, tables_dir)))


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named segments at 2025-09-10, unpublished."""
    return segment_customers(tables.customer_rfm(spark, tables_dir))


def customer_segmentation_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment customers and publish them as ``clientes_segmentados.csv`` and a SQL table."""
    require_inputs(spark, [table_path(tables_dir, "ticket_purchases")])
    segments = customer_segments(spark, tables_dir)
    return publish_segments(segments, export_dir(spark))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Size, share and mean RFM per segment, the null segment included.

    The share divides by a total over the per-segment rows, at most one more
    than the number of clusters.
    """
    total = F.sum("customers").over(Window.partitionBy())
    return (
        segments.groupBy("segment")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("customers"),
            F.avg("recency").alias("avg_recency"),
            F.avg("frequency").alias("avg_frequency"),
            F.avg("monetary").alias("avg_monetary"),
        )
        .select(
            "segment", "customers", (F.col("customers") / total).alias("share"),
            "avg_recency", "avg_frequency", "avg_monetary",
        )
    )


def segment_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segment sizes and profiles behind the retention finding."""
    return segment_summary(customer_segmentation_export(spark, tables_dir))


def customer_rfm_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish RFM as a ';' file folder for BI tools and return it as read back."""
    path = os.path.join(export_dir(spark), "customer_rfm")
    write_delimited(tables.customer_rfm(spark, tables_dir), path, money=["monetary"])
    return read_delimited(spark, path, RFM_SCHEMA)


def customer_rfm_table_write(spark: SparkSession, tables_dir: str, table: str = RFM_TABLE) -> DataFrame:
    """Replace the catalog table ``table`` with RFM and return it as read back."""
    return replace_table(tables.customer_rfm(spark, tables_dir), table)


# Reference SQL (DuckDB dialect) for the standardised RFM.
RFM_ZSCORES_SQL = f"""WITH {tables.TYPED_PURCHASES_CTE},
rfm AS (
  SELECT fk_contact AS customer_id,
    CAST(floor(date_diff('microsecond', max(purchase_datetime), TIMESTAMP '2025-09-10 00:00:00') / 86400000000.0)
         AS BIGINT) AS recency,
    CAST(count(*) AS BIGINT) AS frequency,
    CAST(coalesce(sum(gmv_success), 0) AS DOUBLE) AS monetary
  FROM typed WHERE fk_contact IS NOT NULL GROUP BY fk_contact),
known AS (SELECT * FROM rfm WHERE recency IS NOT NULL),
stats AS (
  SELECT avg(recency) AS mr, stddev_pop(recency) AS sr, avg(frequency) AS mf, stddev_pop(frequency) AS sf,
         avg(monetary) AS mm, stddev_pop(monetary) AS sm FROM known)
SELECT customer_id,
  CASE WHEN sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS recency_z,
  CASE WHEN sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS frequency_z,
  CASE WHEN sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS monetary_z
FROM known, stats"""
