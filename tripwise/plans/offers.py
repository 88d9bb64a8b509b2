"""What a personal offer needs to know of a customer, and who moves between segments."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tripwise.operators import routes as R
from tripwise.plans import tables
from tripwise.plans.next_trip import recommend_routes
from tripwise.plans.repurchase import CUTOFF, current_scores, repurchase_examples
from tripwise.plans.segmentation import segment_customers
from tripwise.plans.workspace import export_dir
from tripwise.sources.purchases import clean_purchases
from tripwise.sources.sinks import read_delimited, write_delimited

OFFERS_FILE = "customer_offers"
OFFERS_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("segment", StringType()),
        StructField("probability_7d", DoubleType()),
        StructField("probability_30d", DoubleType()),
        StructField("last_route", StringType()),
        StructField("recommended_route", StringType()),
    ]
)


def customer_offers(typed: DataFrame, rfm: DataFrame) -> DataFrame:
    """Segment, chance of buying within 7 and 30 days and recommended route of every customer of ``rfm``."""
    routes = recommend_routes(R.top_route_purchases(clean_purchases(typed)))
    scores = current_scores(typed).select("customer_id", "probability_7d", "probability_30d")
    return (
        segment_customers(rfm)
        .select("customer_id", "segment")
        .join(scores, "customer_id", "left")
        .join(routes.withColumnRenamed("fk_contact", "customer_id"), "customer_id", "left")
        .select(*OFFERS_SCHEMA.names)
    )


def customer_offers_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the offers table for the campaign tools and return it as read back."""
    path = os.path.join(export_dir(spark), OFFERS_FILE)
    typed = tables.purchases_typed(spark, tables_dir)
    write_delimited(customer_offers(typed, tables.customer_rfm(spark, tables_dir)), path)
    return read_delimited(spark, path, OFFERS_SCHEMA)


def segment_migration(
    spark: SparkSession, tables_dir: str, first: str = CUTOFF, second: str = tables.AS_OF
) -> DataFrame:
    """How many customers of each segment at ``first`` are in which at ``second``; null stands for new ones."""
    typed = tables.purchases_typed(spark, tables_dir)

    def segments(date: str, name: str) -> DataFrame:
        return segment_customers(repurchase_examples(typed, date, ())).select("customer_id", F.col("segment").alias(name))

    moves = segments(second, "to_segment").join(segments(first, "from_segment"), "customer_id", "left")
    counts = moves.groupBy("from_segment", "to_segment").agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy("from_segment"))
    return counts.withColumn("share", F.col("customers") / total)


