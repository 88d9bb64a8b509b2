"""Repurchase within 7 or 30 days of a cutoff, from RFM on history alone.

Examples are built in one grouping whose measures are all conditional on the
row's time, so purchases after the longest outcome period change nothing.
The split, the scaling statistics and the model see training customers only.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import floor_days_between
from tripwise.operators.features import fit_standardizer, holdout_split, materialize, partitions_for, standardize
from tripwise.operators.metrics import binary_metrics, with_counts_below
from tripwise.operators.rfm import as_of_timestamp
from tripwise.plans import tables

CUTOFF = "2024-01-01"
HORIZONS = (7, 30)
FEATURES = ("recency", "frequency", "monetary")
FORECAST_COLUMNS = ("customer_id", "recency", "frequency", "monetary", "label", "probability", "prediction")


def repurchase_examples(typed: DataFrame, cutoff: str = CUTOFF, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """RFM at ``cutoff`` from earlier rows, with a 0/1 label per outcome horizon.

    Rows without a customer or a readable date and time are ignored. Only
    customers with history get a row. ``label_<h>d`` is 1 when the customer
    has a row in ``[cutoff, cutoff + h days)``.
    """
    start = dt.datetime.fromisoformat(cutoff)
    cut = as_of_timestamp(start)
    ts = F.col("purchase_datetime")
    # Rows without a time, or after the longest period, match none of the
    # conditions below; no row filter on the time is needed, and none is
    # pushed under the typing projection to parse the time twice.
    rows = typed.where(F.col("fk_contact").isNotNull())
    history = ts < cut
    aggs = [
        F.max(F.when(history, ts)).alias("_latest"),
        F.count(F.when(history, F.lit(1))).alias("frequency"),
        F.sum(F.when(history, F.col("gmv_success"))).alias("_money"),
    ]
    for h in horizons:
        in_period = (ts >= cut) & (ts < as_of_timestamp(start + dt.timedelta(days=h)))
        aggs.append(F.max(F.when(in_period, 1).otherwise(0)).cast("int").alias(f"label_{h}d"))
    return (
        rows.groupBy(F.col("fk_contact").alias("customer_id"))
        .agg(*aggs)
        .where(F.col("frequency") > 0)
        .select(
            "customer_id",
            floor_days_between(F.col("_latest"), cut).alias("recency"),
            F.col("frequency").cast("bigint").alias("frequency"),
            F.coalesce(F.col("_money"), F.lit(0)).cast("double").alias("monetary"),
            *[f"label_{h}d" for h in horizons],
        )
    )


def rfm_and_examples(
    typed: DataFrame, as_of: str = "2025-09-10", cutoff: str = CUTOFF, horizons: tuple[int, ...] = HORIZONS
) -> tuple[DataFrame, DataFrame]:
    """RFM at ``as_of`` and repurchase examples at ``cutoff`` from one grouping.

    Both are per-customer aggregates over the same rows, so one scan and one
    shuffle serve both; the shared table is checkpointed and each result is
    a projection of it, equal to :func:`tripwise.operators.rfm.rfm` and
    :func:`repurchase_examples` run alone.
    """
    ref = as_of_timestamp(as_of)
    start = dt.datetime.fromisoformat(cutoff)
    cut = as_of_timestamp(start)
    ts = F.col("purchase_datetime")
    history = ts < cut
    aggs = [
        F.max(ts).alias("_latest"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("gmv_success").alias("_money"),
        F.max(F.when(history, ts)).alias("_h_latest"),
        F.count(F.when(history, F.lit(1))).alias("_h_rows"),
        F.sum(F.when(history, F.col("gmv_success"))).alias("_h_money"),
    ]
    for h in horizons:
        in_period = (ts >= cut) & (ts < as_of_timestamp(start + dt.timedelta(days=h)))
        aggs.append(F.max(F.when(in_period, 1).otherwise(0)).cast("int").alias(f"label_{h}d"))
    measures = materialize(
        typed.where(F.col("fk_contact").isNotNull()).groupBy(F.col("fk_contact").alias("customer_id")).agg(*aggs)
    )
    rfm_df = measures.select(
        "customer_id",
        floor_days_between(F.col("_latest"), ref).alias("recency"),
        F.col("_rows").cast("bigint").alias("frequency"),
        F.coalesce(F.col("_money"), F.lit(0)).cast("double").alias("monetary"),
    )
    examples = measures.where(F.col("_h_rows") > 0).select(
        "customer_id",
        floor_days_between(F.col("_h_latest"), cut).alias("recency"),
        F.col("_h_rows").cast("bigint").alias("frequency"),
        F.coalesce(F.col("_h_money"), F.lit(0)).cast("double").alias("monetary"),
        *[f"label_{h}d" for h in horizons],
    )
    return rfm_df, examples


class RepurchaseModel:
    """Logistic regression from RFM to the chance of buying.

    Features are standardised with training means and population deviations.
    The L2 penalty has weight ``C`` on the summed loss; the default keeps it
    light, enough to keep the fit finite on separable data without pulling
    boundary customers across the 0.5 cut. A one-class training set predicts
    that class for everyone.
    """

    def __init__(self, train: DataFrame, C: float = 100.0, max_iter: int = 100):
        """Fit on ``train`` (recency, frequency, monetary, label)."""
        self.stats = fit_standardizer(train, list(FEATURES))
        self.model = None
        counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
        self.constant = float(next(iter(counts), 0))
        if len(counts) == 2:
            n = sum(counts.values())
            prepared = (
                self._features(train)
                .withColumn("label_d", F.col("label").cast("double"))
                .coalesce(partitions_for(n))
                .persist()
            )
            try:
                self.model = LogisticRegression(
                    featuresCol="features",
                    labelCol="label_d",
                    family="binomial",
                    regParam=1.0 / (C * n),
                    elasticNetParam=0.0,
                    standardization=False,
                    maxIter=max_iter,
                ).fit(prepared)
            finally:
                prepared.unpersist()

    def _features(self, df: DataFrame) -> DataFrame:
        assemble = VectorAssembler(inputCols=[f"{c}_z" for c in FEATURES], outputCol="features")
        return assemble.transform(standardize(df, self.stats))

    def with_probability(self, df: DataFrame, name: str = "probability") -> DataFrame:
        """``df`` with the chance of buying as column ``name``."""
        if self.model is None:
            return df.withColumn(name, F.lit(self.constant))
        scored = self.model.transform(self._features(df))
        return scored.withColumn(name, vector_to_array("probability").getItem(1)).select(*df.columns, name)


def _split(examples: DataFrame, label: str, test_share: float, seed: int) -> DataFrame:
    """``examples``, computed already, with one label and whether each customer is held out."""
    data = examples.select("customer_id", *FEATURES, F.col(label).cast("int").alias("label"))
    return holdout_split(data, "customer_id", test_share, seed)


def repurchase_forecast(
    examples: DataFrame,
    label: str,
    test_share: float = 0.2,
    seed: int = 42,
    C: float = 100.0,
    max_iter: int = 100,
) -> DataFrame:
    """Held-out customers with the probability of buying and a prediction, 1 when it exceeds 0.5."""
    split = _split(materialize(examples), label, test_share, seed)
    model = RepurchaseModel(split.where(~F.col("is_test")), C, max_iter)
    return model.with_probability(split.where("is_test")).select(
        "customer_id", "recency", "frequency", "monetary", "label", "probability",
        (F.col("probability") > 0.5).cast("int").alias("prediction"),
    )


def fitted_models(examples: DataFrame) -> dict[int, RepurchaseModel]:
    """The model of each horizon in days, as the held-out forecasts fit it; ``examples`` are computed already."""
    return {h: RepurchaseModel(_split(examples, f"label_{h}d", 0.2, 42).where(~F.col("is_test"))) for h in HORIZONS}


def current_scores(typed: DataFrame, as_of: str = tables.AS_OF, cutoff: str = CUTOFF) -> DataFrame:
    """Every customer's RFM at ``as_of`` and chance of buying within 7 and 30 days from then.

    The models are those of the held-out forecasts, fitted on their training
    customers at ``cutoff``.
    """
    scored = repurchase_examples(typed, as_of, ())
    for h, model in fitted_models(materialize(repurchase_examples(typed, cutoff))).items():
        scored = model.with_probability(scored, f"probability_{h}d")
    return scored


def calibration(forecasts: dict[int, DataFrame]) -> DataFrame:
    """Predicted and observed repurchase rate by tenth of the held-out customers, for each horizon in days.

    Customers are counted by probability first, so that ranking sees each
    probability once, and no task ranks a whole horizon.
    """
    scored = [f.select(F.lit(days).alias("horizon_days"), "probability", "label") for days, f in forecasts.items()]
    counts = (
        reduce(DataFrame.unionByName, scored)
        .groupBy("horizon_days", "probability")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("bought"))
    )
    return (
        with_counts_below(counts, ["horizon_days"], "probability", ["n"])
        .withColumn("decile", (F.floor(F.col("n_below") * 10 / F.col("n_total")) + 1).cast("int"))
        .groupBy("horizon_days", "decile")
        .agg(
            F.sum("n").alias("customers"),
            (F.sum(F.col("probability") * F.col("n")) / F.sum("n")).alias("predicted_rate"),
            (F.sum("bought") / F.sum("n")).alias("observed_rate"),
        )
    )


def repurchase_examples_job(spark: SparkSession, tables_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """RFM at the cutoff with 7- and 30-day labels."""
    return repurchase_examples(tables.purchases_typed(spark, tables_dir), cutoff)


def repurchase_7d_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out 7-day repurchase forecast."""
    return repurchase_forecast(repurchase_examples_job(spark, tables_dir), "label_7d")


def repurchase_30d_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out 30-day repurchase forecast."""
    return repurchase_forecast(repurchase_examples_job(spark, tables_dir), "label_30d")


def repurchase_7d_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the 7-day model."""
    return binary_metrics(materialize(repurchase_7d_forecast(spark, tables_dir)))


def repurchase_30d_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out quality of the 30-day model."""
    return binary_metrics(materialize(repurchase_30d_forecast(spark, tables_dir)))


def repurchase_current_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who is likely to buy in the coming week and month."""
    return current_scores(tables.purchases_typed(spark, tables_dir))


def repurchase_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the forecast probabilities can be taken at their word."""
    examples = materialize(repurchase_examples_job(spark, tables_dir))
    return calibration({h: repurchase_forecast(examples, f"label_{h}d") for h in HORIZONS})


# Reference SQL (DuckDB dialect) for the examples at the default cutoff.
REPURCHASE_EXAMPLES_SQL = f"""WITH {tables.TYPED_PURCHASES_CTE},
r AS (SELECT * FROM typed WHERE fk_contact IS NOT NULL AND purchase_datetime IS NOT NULL)
SELECT fk_contact AS customer_id,
  CAST(floor(date_diff('microsecond', max(purchase_datetime) FILTER (WHERE purchase_datetime < TIMESTAMP '2024-01-01'),
                       TIMESTAMP '2024-01-01') / 86400000000.0) AS BIGINT) AS recency,
  CAST(count(*) FILTER (WHERE purchase_datetime < TIMESTAMP '2024-01-01') AS BIGINT) AS frequency,
  CAST(coalesce(sum(gmv_success) FILTER (WHERE purchase_datetime < TIMESTAMP '2024-01-01'), 0) AS DOUBLE) AS monetary,
  CAST(max(CASE WHEN purchase_datetime >= TIMESTAMP '2024-01-01' AND purchase_datetime < TIMESTAMP '2024-01-08'
                THEN 1 ELSE 0 END) AS INTEGER) AS label_7d,
  CAST(max(CASE WHEN purchase_datetime >= TIMESTAMP '2024-01-01' AND purchase_datetime < TIMESTAMP '2024-01-31'
                THEN 1 ELSE 0 END) AS INTEGER) AS label_30d
FROM r GROUP BY fk_contact
HAVING count(*) FILTER (WHERE purchase_datetime < TIMESTAMP '2024-01-01') > 0"""
