"""How the repurchase models hold up on the months after they were fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.functions import floor_days_between
from tripwise.operators.features import materialize, partitions_for
from tripwise.operators.metrics import binary_metrics_by_group
from tripwise.plans import tables
from tripwise.plans.repurchase import CUTOFF, HORIZONS, fitted_models, repurchase_examples

FIRST_CUTOFF, LAST_CUTOFF = "2024-02-01", "2025-08-01"
ROWS_PER_TASK = 100_000  # purchases; a customer of few purchases is scored up to 38 times


def monthly_examples(
    typed: DataFrame,
    first: str = FIRST_CUTOFF,
    last: str = LAST_CUTOFF,
    horizons: tuple[int, ...] = HORIZONS,
    partitions: int | None = None,
) -> DataFrame:
    """The repurchase examples of every month's first day from ``first`` to ``last``, with their ``cutoff``.

    Each cutoff's rows equal :func:`tripwise.plans.repurchase.repurchase_examples`
    run for that date, but all come from one scan and one grouping: purchases
    are summed by customer and month, running totals over the months give the
    history, and a customer's totals stand for every cutoff up to the next
    month with a purchase, whose earliest one decides the labels. ``partitions``
    is how many tasks share the customers.
    """
    ts = F.col("purchase_datetime")
    readable = ts.isNotNull()
    months = (
        typed.where(F.col("fk_contact").isNotNull())
        .groupBy(F.col("fk_contact").alias("customer_id"), F.trunc(ts.cast("date"), "month").alias("month"))
        .agg(
            F.min(ts).alias("earliest"),
            F.max(ts).alias("latest"),
            F.count(ts).alias("rows"),
            F.sum(F.when(readable, F.col("gmv_success"))).alias("money"),
        )
        .where(F.col("month").isNotNull())
    )
    if partitions:
        months = months.repartition(partitions, "customer_id")
    in_order = Window.partitionBy("customer_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    history = months.select(
        "customer_id",
        "latest",
        F.sum("rows").over(so_far).alias("frequency"),
        F.sum("money").over(so_far).alias("money"),
        F.lead("earliest").over(in_order).alias("next_purchase"),
        F.greatest(F.add_months("month", 1), start).alias("from_cutoff"),
        F.least(F.lead("month").over(in_order), end).alias("to_cutoff"),
    ).where(F.col("from_cutoff") <= F.col("to_cutoff"))
    cutoff = F.col("cutoff").cast("timestamp_ntz")
    return history.withColumn(
        "cutoff", F.explode(F.sequence("from_cutoff", "to_cutoff", F.expr("INTERVAL 1 MONTH")))
    ).select(
        "cutoff",
        "customer_id",
        floor_days_between(F.col("latest"), cutoff).alias("recency"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.coalesce(F.col("money"), F.lit(0)).cast("double").alias("monetary"),
        *[
            F.coalesce(F.col("next_purchase") < cutoff + F.expr(f"INTERVAL {h} DAY"), F.lit(False))
            .cast("int")
            .alias(f"label_{h}d")
            for h in horizons
        ],
    )


def monthly_backtest(typed: DataFrame, first: str = FIRST_CUTOFF, last: str = LAST_CUTOFF) -> DataFrame:
    """Customers, buyers, precision, recall and area under ROC of each monthly cutoff and horizon.

    The models are fitted once at the usual cutoff, on its training customers.
    A cutoff without any customer has a row of zeros and no area. Every customer
    is scored at each cutoff, so the number of tasks follows the purchases, and
    not the size of what is shuffled before the scoring.
    """
    partitions = partitions_for(typed.count(), ROWS_PER_TASK)
    scored = monthly_examples(typed, first, last, partitions=partitions)
    for h, model in fitted_models(materialize(repurchase_examples(typed, CUTOFF))).items():
        scored = model.with_probability(scored, f"probability_{h}d")
    outcomes = scored.select(
        "cutoff",
        F.inline(
            F.array(*[
                F.struct(
                    F.lit(h).alias("horizon_days"),
                    F.col(f"label_{h}d").alias("label"),
                    F.col(f"probability_{h}d").alias("probability"),
                )
                for h in HORIZONS
            ])
        ),
    )
    cutoffs = typed.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("cutoff")
    )
    every = cutoffs.select("cutoff", F.explode(F.array(*map(F.lit, HORIZONS))).alias("horizon_days"))
    metrics = binary_metrics_by_group(outcomes, ["cutoff", "horizon_days"], partitions=partitions)
    return every.join(metrics, ["cutoff", "horizon_days"], "left").select(
        "cutoff",
        "horizon_days",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        "area_under_roc",
    )


def repurchase_monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the repurchase models still rank and classify well in later months."""
    return monthly_backtest(tables.purchases_typed(spark, tables_dir))
