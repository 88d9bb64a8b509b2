"""What customers buy one after another, what they may like next, and which spellings mean one place."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.features import materialize
from tripwise.operators.places import spelling_groups
from tripwise.operators.sequences import frequent_sequences
from tripwise.operators.suggestions import RouteTastes, held_out_recall
from tripwise.plans.tables import purchases_clean
from tripwise.plans.workspace import export_dir
from tripwise.sources.purchases import read_table
from tripwise.sources.sinks import write_delimited

RECALL_FILE = "new_route_recall"
PLACES = tuple(f"place_{end}_{leg}" for leg in ("departure", "return") for end in ("origin", "destination"))


def place_spelling_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of a place with the usual one, so that one route is not counted as several."""
    landed = read_table(spark, tables_dir, "ticket_purchases")
    places = landed.select(F.explode(F.array(*PLACES)).alias("place")).where("place is not null")
    return spelling_groups(places.groupBy("place").agg(F.count(F.lit(1)).alias("uses")))


def frequent_route_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of routes that many customers follow, to time offers for the next trip."""
    return frequent_sequences(purchases_clean(spark, tables_dir).dropDuplicates(["purchase_id"]))


def new_route_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three routes for each customer that they have never bought.

    How many routes left out of a fit it finds, against suggesting the most
    bought ones, is published beside the other exports.
    """
    clean = purchases_clean(spark, tables_dir)
    bought = materialize(clean.groupBy("fk_contact", "route").agg(F.count(F.lit(1)).alias("n")))
    write_delimited(held_out_recall(bought), os.path.join(export_dir(spark), RECALL_FILE))
    return RouteTastes(bought).suggest()
