"""Spellings of place names: which mean one place, and how it is usually written."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripwise.operators.features import materialize

#: Characters from which a name can be a misspelling, and how far the right one must outnumber it.
LEAST_LENGTH, TIMES = 6, 10


@F.arrow_udf(StringType())
def plain_form(places: pa.Array) -> pa.Array:
    """A name without case, accents and surplus white space."""
    apart = (unicodedata.normalize("NFD", p).casefold() for p in places.to_pylist())
    return pa.array([" ".join("".join(c for c in unicodedata.normalize("NFD", p) if not unicodedata.combining(c)).split()) for p in apart])


def misspelled_forms(forms: DataFrame) -> DataFrame:
    """(form, joined): forms that are one letter off a form used ``TIMES`` as often, with the most used such one.

    Two forms that differ in a letter are equal without it, either at the same
    place or where only one of them has it. So forms meet under what is left of
    them, of which each has as many as letters, and take the most used there.
    """
    long = forms.where(F.length("form") >= LEAST_LENGTH)
    place = F.explode(F.sequence(F.lit(1), F.length("form")))
    letters = long.withColumn("i", place).where(F.substring("form", F.col("i"), F.lit(1)).rlike(r"\p{L}"))
    before, after = F.substring("form", F.lit(1), F.col("i") - 1), F.substring("form", F.col("i") + 1, F.length("form"))
    columns = ["form", "uses"]
    replaced = letters.select(*columns, F.concat(before, F.lit("\n"), after).alias("rest"), F.lit("replaced").alias("kind"))
    longer = letters.select(*columns, F.concat(before, after).alias("rest"), F.lit("longer").alias("kind"))
    whole = long.select(*columns, F.col("form").alias("rest"), F.lit("shorter").alias("kind"))
    rank = F.struct((-F.col("uses")).alias("rank"), F.col("form").alias("joined"))
    meeting = Window.partitionBy("rest")

    def most_used(kind: str):
        return F.min(F.when(F.col("kind") == kind, rank)).over(meeting)

    other = (
        F.when(F.col("kind") == "replaced", most_used("replaced"))
        .when(F.col("kind") == "longer", most_used("shorter"))
        .otherwise(most_used("longer"))
    )
    met = replaced.unionByName(longer).unionByName(whole).select(*columns, other.alias("other"))
    return met.where(-F.col("other.rank") >= TIMES * F.col("uses")).groupBy("form").agg(F.min("other").alias("other")).select(
        "form", "other.joined"
    )


def spelling_groups(uses: DataFrame) -> DataFrame:
    """``uses`` (place, uses), one row for each spelling, with the most used spelling of its group as ``usual_place``."""
    spelled = materialize(uses.withColumn("form", plain_form("place")))
    joins = materialize(misspelled_forms(spelled.groupBy("form").agg(F.sum("uses").alias("uses"))))
    # Each step up is used ten times as often, so a few rounds reach the end of every chain.
    while True:
        onward = joins.select(F.col("form").alias("joined"), F.col("joined").alias("next"))
        longer = materialize(joins.join(onward, "joined", "left").select("form", F.coalesce("next", "joined").alias("joined"), "next"))
        joins = longer.drop("next")
        if longer.where("next is not null").isEmpty():
            break
    group = Window.partitionBy(F.coalesce("joined", "form"))
    usual = F.min(F.struct((-F.col("uses")).alias("rank"), "place")).over(group)
    return spelled.join(joins, "form", "left").select("place", usual["place"].alias("usual_place"), "uses")
