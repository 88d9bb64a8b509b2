"""Recency, frequency and monetary value (RFM) per customer.

All three measures come from one ``groupBy`` with partial aggregation, so a
customer holding a large share of the rows is combined map-side before the
shuffle and never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.functions import floor_days_between

RFM_COLUMNS = ("customer_id", "recency", "frequency", "monetary")


def as_of_timestamp(as_of: str | dt.date | dt.datetime):
    """A reference instant as a ``TIMESTAMP_NTZ`` literal (midnight for a date)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    elif isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    return F.lit(as_of).cast("timestamp_ntz")


def rfm(
    typed: DataFrame,
    as_of: str | dt.date = "2025-09-10",
    key: str = "fk_contact",
    ts: str = "purchase_datetime",
    amount: str = "gmv_success",
) -> DataFrame:
    """RFM over every typed row of each non-null customer.

    recency: floored days from the latest known purchase time to ``as_of``
    (negative for later purchases, null without any readable time);
    frequency: all rows, repeated and unreadable ones included;
    monetary: exact decimal sum of readable amounts, 0 when none, as double.
    """
    ref = as_of_timestamp(as_of)
    return (
        typed.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("customer_id"))
        .agg(
            F.max(ts).alias("_latest"),
            F.count(F.lit(1)).alias("frequency"),
            F.sum(amount).alias("_money"),
        )
        .select(
            "customer_id",
            floor_days_between(F.col("_latest"), ref).alias("recency"),
            F.col("frequency").cast("bigint").alias("frequency"),
            F.coalesce(F.col("_money"), F.lit(0)).cast("double").alias("monetary"),
        )
    )


def rfm_from_state(state: DataFrame, as_of: str | dt.date = "2025-09-10") -> DataFrame:
    """RFM from kept per-customer aggregates (latest time, rows, money)."""
    ref = as_of_timestamp(as_of)
    return state.select(
        "customer_id",
        floor_days_between(F.col("latest"), ref).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("money"), F.lit(0)).cast("double").alias("monetary"),
    )
