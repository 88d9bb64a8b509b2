"""Who buys again, how soon, and what they will spend: the measures behind low retention."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.operators.activity import (
    FIGURES,
    ActivityModel,
    customer_figures,
    fit_activity,
    purchase_days,
    spending_days,
    waiting_curve,
)
from tripwise.operators.features import materialize
from tripwise.plans.tables import AS_OF, TYPED_PURCHASES_CTE, purchases_typed

#: Customers whose forecasts are added up at once.
ROWS = 500


def repurchase_waiting_curve(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The share of customers still waiting so many days after each purchase, those who never returned included."""
    return waiting_curve(purchase_days(purchases_typed(spark, tables_dir), as_of), as_of)


def customer_active_chance(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The chance that each customer is still active rather than gone for good."""
    figures = materialize(customer_figures(purchase_days(purchases_typed(spark, tables_dir), as_of), as_of))
    return figures.withColumn("probability_active", fit_activity(figures).probability_active())


def with_expected_purchases(figures: DataFrame, model: ActivityModel, days: int) -> DataFrame:
    """``figures`` with ``expected_purchases`` in the next ``days``; equal figures are worked out once for each batch."""

    @F.arrow_udf("double")
    def expected(x: pa.Array, span: pa.Array, age: pa.Array) -> pa.Array:
        rows, at = np.unique(np.stack([x.to_numpy(), span.to_numpy(), age.to_numpy()], axis=1), axis=0, return_inverse=True)
        parts = [model.expected_purchases(*rows[k : k + ROWS].T, days) for k in range(0, len(rows), ROWS)]
        return pa.array(np.concatenate([np.zeros(0), *parts])[at.reshape(-1)])

    return figures.withColumn("expected_purchases", expected(*FIGURES))


def customer_value_forecast(spark: SparkSession, tables_dir: str, as_of: str = AS_OF, days: int = 365) -> DataFrame:
    """What every customer is expected to spend in the next ``days``, to weigh retention offers against."""
    spent = F.coalesce(F.sum("spent"), F.lit(0)).cast("double").alias("spent")
    bought = spending_days(purchases_typed(spark, tables_dir), as_of)
    figures = materialize(customer_figures(bought, as_of, spent))
    return with_expected_purchases(figures, fit_activity(figures), days).select(
        "customer_id",
        "expected_purchases",
        (F.col("spent") / (F.col("repeat_purchases") + 1)).alias("average_amount"),
        (F.col("expected_purchases") * F.col("spent") / (F.col("repeat_purchases") + 1)).alias("expected_value"),
    )


# Reference SQL (DuckDB dialect): every wait is compared with every length.
REPURCHASE_WAITING_CURVE_SQL = f"""WITH {TYPED_PURCHASES_CTE},
days AS (SELECT DISTINCT fk_contact, purchase_date FROM typed
         WHERE fk_contact IS NOT NULL AND purchase_date < DATE '2025-09-10'),
waits AS (SELECT row_number() OVER w AS purchase_number, lead(purchase_date) OVER w IS NOT NULL AS ended,
                 date_diff('day', purchase_date, coalesce(lead(purchase_date) OVER w, DATE '2025-09-10')) AS lasted
          FROM days WINDOW w AS (PARTITION BY fk_contact ORDER BY purchase_date)),
ends AS (SELECT purchase_number, lasted AS days, count(*) AS returned FROM waits WHERE ended GROUP BY ALL),
counted AS (SELECT e.purchase_number, e.days, count(*) AS at_risk, any_value(e.returned) AS returned
            FROM ends e JOIN waits w ON w.purchase_number = e.purchase_number AND w.lasted >= e.days GROUP BY ALL)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY purchase_number ORDER BY days) AS still_waiting FROM counted"""
