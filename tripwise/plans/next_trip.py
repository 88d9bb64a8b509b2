"""Next-trip forecasts: next route (logistic regression) and days to it (neighbours).

Both models share one seeded holdout split of the customers that have a
last transition. Outputs keep the real customer key, keep held-out customers
whose route never occurs in training (with null predictions), and leave those
out of the scores.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import round_half_even
from tripwise.operators import routes as R
from tripwise.operators.features import holdout_split, materialize
from tripwise.operators.metrics import classification_report, mean_absolute_error
from tripwise.operators.next_route import NextRouteModel, knn_days
from tripwise.plans import tables
from tripwise.plans.workspace import export_dir
from tripwise.sources.purchases import require_inputs, table_path
from tripwise.sources.sinks import write_delimited

ROUTE_FORECAST_FILE = "previsoes_trecho_final.csv"
TRIP_FORECAST_FILE = "previsoes_finais.csv"


class NextTripForecast:
    """Split, fitted models and held-out predictions for one set of transitions."""

    def __init__(
        self,
        transitions: DataFrame,
        test_share: float = 0.2,
        seed: int = 42,
        C: float = 1.0,
        max_iter: int = 1000,
        n_neighbors: int = 5,
        encoding: str = "code",
        top: int = tables.TOP_ROUTES,
    ):
        self.split = holdout_split(materialize(transitions), "fk_contact", test_share, seed)
        self.train = self.split.where(~F.col("is_test"))
        self.test = self.split.where(F.col("is_test"))
        self.model = NextRouteModel(C=C, max_iter=max_iter, encoding=encoding, max_routes=top).fit(self.train)
        self.n_neighbors = n_neighbors

    def routes(self) -> DataFrame:
        """(fk_contact, predicted_route, actual_route) for held-out customers."""
        return self.model.predict(self.test).select(
            "fk_contact", "predicted_route", F.col("next_route").alias("actual_route")
        )

    def trips(self) -> DataFrame:
        """Route and days forecasts; ``predicted_days_raw`` is the unrounded neighbour mean."""
        days = F.broadcast(
            knn_days(self.train, self.model.routes, self.n_neighbors).withColumnRenamed("route", "_route")
        )
        scored = self.model.predict(self.test).join(days, F.col("route") == F.col("_route"), "left")
        return scored.select(
            F.col("route").alias("last_route_name"),
            "predicted_route",
            F.col("next_route").alias("actual_route"),
            round_half_even(F.col("predicted_days_raw")).alias("predicted_days"),
            F.col("days_until_next_purchase").alias("actual_days"),
            "fk_contact",
            "predicted_days_raw",
        )


TRIP_COLUMNS = ("last_route_name", "predicted_route", "actual_route", "predicted_days", "actual_days", "fk_contact")


def route_report(trips: DataFrame) -> DataFrame:
    """Classification report of the route forecast over rows with a prediction."""
    return classification_report(trips.where(F.col("predicted_route").isNotNull()), "actual_route", "predicted_route")


def days_mae(trips: DataFrame) -> DataFrame:
    """MAE in days of the unrounded neighbour mean, over rows with a prediction."""
    return mean_absolute_error(trips, "actual_days", "predicted_days_raw")


def _forecast(spark: SparkSession, tables_dir: str, **kw) -> NextTripForecast:
    require_inputs(spark, [table_path(tables_dir, "ticket_purchases")])
    return NextTripForecast(tables.last_transitions(spark, tables_dir), **kw)


def transition_holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded 80/20 split of the transition customers."""
    return holdout_split(materialize(tables.last_transitions(spark, tables_dir).select("fk_contact")), "fk_contact")


def next_route_forecast_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out next-route forecast, published as ``previsoes_trecho_final.csv``."""
    routes = _forecast(spark, tables_dir).routes()
    write_delimited(routes, os.path.join(export_dir(spark), ROUTE_FORECAST_FILE))
    return routes


def next_route_forecast_onehot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out next-route forecast with one indicator feature per training route."""
    return _forecast(spark, tables_dir, encoding="onehot").routes()


def next_trip_forecast_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out route and days forecasts, scored, published as ``previsoes_finais.csv``."""
    trips = materialize(_forecast(spark, tables_dir).trips())
    out = export_dir(spark)
    write_delimited(trips.select(*TRIP_COLUMNS), os.path.join(out, TRIP_FORECAST_FILE))
    write_delimited(route_report(trips), os.path.join(out, "next_trip_route_report"))
    write_delimited(days_mae(trips), os.path.join(out, "next_trip_days_mae"))
    return trips.select(*TRIP_COLUMNS)


def next_route_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-route precision, recall, F1 and support of the learned forecast."""
    return route_report(_forecast(spark, tables_dir).routes())


def next_trip_days_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error in days of the neighbour forecast."""
    return days_mae(_forecast(spark, tables_dir).trips())


def next_route_baseline_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the naive forecast 'the next trip repeats the current route'."""
    return classification_report(tables.last_transitions(spark, tables_dir), "next_route", "route")


def next_route_recommendation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest top route and the model's suggested next route."""
    return recommend_routes(tables.top_route_purchases(spark, tables_dir))


def recommend_routes(popular: DataFrame, top: int = tables.TOP_ROUTES) -> DataFrame:
    """(fk_contact, last_route, recommended_route) for every customer of ``popular``, purchases on ``top`` routes."""
    forecast = NextTripForecast(R.last_transitions(popular), top=top)
    latest = R.latest_purchase(popular).select("fk_contact", F.col("latest_route").alias("last_route"))
    return forecast.model.predict(latest, route="last_route", out="recommended_route").select(
        "fk_contact", "last_route", "recommended_route"
    )


# Reference SQL (DuckDB dialect) for the naive 'same route again' report.
NEXT_ROUTE_BASELINE_REPORT_SQL = f"""WITH {tables.TYPED_PURCHASES_CTE},
pairs AS (SELECT next_route AS a, route AS p FROM transitions),
labels AS (SELECT a AS label FROM pairs UNION SELECT p FROM pairs),
counted AS (
  SELECT l.label,
    (SELECT count(*) FROM pairs WHERE a = l.label AND p = l.label) AS tp,
    (SELECT count(*) FROM pairs WHERE p = l.label) AS predicted,
    (SELECT count(*) FROM pairs WHERE a = l.label) AS support
  FROM labels l),
scored AS (
  SELECT label, tp, support,
    CASE WHEN predicted > 0 THEN tp / predicted ELSE 0 END AS precision,
    CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall
  FROM counted),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
      FROM scored),
tot AS (SELECT count(*) AS n FROM pairs)
SELECT label, CAST(precision AS DOUBLE) AS precision, CAST(recall AS DOUBLE) AS recall, CAST(f1 AS DOUBLE) AS f1,
       CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CAST((SELECT sum(tp) FROM f) AS DOUBLE) / n, n FROM tot
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), (SELECT n FROM tot) FROM f"""


# Reference SQL (DuckDB dialect) for the split: the held-out customers are the
# ceil(n / 5) smallest in (md5('42:' || key), key) order.
TRANSITION_HOLDOUT_SPLIT_SQL = f"""WITH {tables.TYPED_PURCHASES_CTE},
ranked AS (
  SELECT fk_contact, row_number() OVER (ORDER BY md5('42:' || fk_contact), fk_contact) AS pos,
         count(*) OVER () AS n
  FROM transitions)
SELECT fk_contact, pos <= (2 * n + 9) // 10 AS is_test FROM ranked"""
