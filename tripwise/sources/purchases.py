"""Landed purchase rows: reading, typing, cleaning and the reject side output.

``typed_purchases`` is a pair of narrow projections over the scan, so Catalyst
fuses them with the Parquet reader and prunes the columns a later step does
not use. No step here shuffles.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import null_if_token, parse_amount, parse_count, parse_day_first_date, route_key
from tripwise.functions.columns import parse_time_parts, timestamp_at

# Columns every purchase source must carry, as landed text.
RAW_PURCHASE_COLUMNS = (
    "purchase_id",
    "localizer_id",
    "fk_contact",
    "date_purchase",
    "time_purchase",
    "place_origin_departure",
    "place_destination_departure",
    "gmv_success",
    "total_tickets_quantity_success",
    "exported_at",
)

TYPED_COLUMNS = (
    "purchase_id",
    "localizer_id",
    "fk_contact",
    "purchase_date",
    "purchase_datetime",
    "route",
    "gmv_success",
    "tickets",
    "exported_at",
)

CLEAN_COLUMNS = (
    "purchase_id",
    "fk_contact",
    "purchase_date",
    "purchase_datetime",
    "route",
    "gmv_success",
)


class MissingInputError(FileNotFoundError):
    """A job's input table does not exist; raised before anything is written."""


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def require_inputs(spark: SparkSession, paths: list[str]) -> None:
    """Fail at once, before any output is touched, if an input path is missing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        if not hpath.getFileSystem(conf).exists(hpath):
            raise MissingInputError(f"input not found: {p}")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    path = table_path(tables_dir, name)
    require_inputs(spark, [path])
    return spark.read.parquet(path)


def read_ticket_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed ``ticket_purchases`` table, checked for the columns the jobs use."""
    df = read_table(spark, tables_dir, "ticket_purchases")
    missing = [c for c in RAW_PURCHASE_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"ticket_purchases lacks columns {missing}")
    return df


def read_purchase_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Landed purchase rows from delimited text files with a header.

    Every column is read as text by header name (never by position), the
    missing-value tokens and empty fields become ``NULL``, and the required
    columns are checked. ``purchase_id`` and ``exported_at`` are optional in
    such files: rows without an id are numbered in file order, which then
    decides between purchases of one day, and export times come back null.
    """
    require_inputs(spark, [path])
    text = (
        spark.read.option("header", "true")
        .option("sep", sep)
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    missing = [c for c in RAW_PURCHASE_COLUMNS if c not in text.columns and c not in ("purchase_id", "exported_at")]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    cols = []
    for c in RAW_PURCHASE_COLUMNS:
        if c == "purchase_id":
            value = F.col(c).try_cast("bigint") if c in text.columns else F.monotonically_increasing_id()
        elif c == "exported_at":
            value = F.col(c).try_cast("timestamp_ntz") if c in text.columns else F.lit(None).cast("timestamp_ntz")
        else:
            value = null_if_token(F.col(c))
        cols.append(value.alias(c))
    return text.select(*cols)


def _as_bigint(df: DataFrame, name: str) -> Column:
    """``name`` as BIGINT, without a cast (and so without a new column) when it already is one."""
    if df.schema[name].dataType.typeName() == "long":
        return F.col(name)
    return F.col(name).cast("bigint").alias(name)


def typed_purchases(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per landed row, repeated rows included.

    Dates are day-first with a four-digit year, times 24-hour ``H:m:s``,
    amounts plain decimals with at most two places, ticket counts digits only,
    and the route is ``origin - destination`` exactly as written. Raw columns
    named in ``keep`` are carried along.

    Two projections: the first parses the date and splits the time once, the
    second combines them, so no parse is repeated within a row.
    """
    parsed = raw.select(
        _as_bigint(raw, "purchase_id"),
        F.col("localizer_id"),
        F.col("fk_contact"),
        parse_day_first_date(F.col("date_purchase")).alias("purchase_date"),
        parse_time_parts(F.col("time_purchase")).alias("_time"),
        route_key("place_origin_departure", "place_destination_departure").alias("route"),
        parse_amount("gmv_success").alias("gmv_success"),
        parse_count("total_tickets_quantity_success").alias("tickets"),
        F.col("exported_at"),
        *keep,
    )
    return parsed.select(
        "purchase_id",
        "localizer_id",
        "fk_contact",
        "purchase_date",
        timestamp_at(F.col("purchase_date"), F.col("_time")).alias("purchase_datetime"),
        "route",
        "gmv_success",
        "tickets",
        "exported_at",
        *keep,
    )


def is_clean() -> Column:
    """Predicate of the rows that the route models can use."""
    return (
        F.col("fk_contact").isNotNull()
        & F.col("purchase_date").isNotNull()
        & F.col("route").isNotNull()
        & F.col("gmv_success").isNotNull()
    )


def clean_purchases(typed: DataFrame) -> DataFrame:
    """Typed rows with a customer, a readable date, both places and a readable amount.

    Repeated rows stay. Nothing is trimmed or case-folded, so two spellings
    of a place make two routes.
    """
    return typed.where(is_clean()).select(*CLEAN_COLUMNS)


def purchase_rejects(raw: DataFrame) -> DataFrame:
    """Every landed row that cleaning drops, with the first reason that applies.

    Computed from the same scan as the typed rows; the raw date and amount
    text are copied unchanged for inspection.
    """
    checked = raw.select(
        F.col("purchase_id").cast("bigint").alias("purchase_id"),
        "fk_contact",
        "date_purchase",
        "gmv_success",
        parse_day_first_date(F.col("date_purchase")).alias("purchase_date"),
        route_key("place_origin_departure", "place_destination_departure").alias("route"),
        parse_amount("gmv_success").alias("_amount"),
    )
    reason = (
        F.when(F.col("fk_contact").isNull(), F.lit("missing_contact"))
        .when(F.col("purchase_date").isNull(), F.lit("bad_date"))
        .when(F.col("route").isNull(), F.lit("missing_place"))
        .when(F.col("_amount").isNull(), F.lit("bad_amount"))
    )
    return (
        checked.select("purchase_id", "fk_contact", "date_purchase", "gmv_success", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
