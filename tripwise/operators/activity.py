"""How long customers wait before they buy again, and whether they still will.

Both start from a customer's distinct purchase days, of which there are no more
than days in the calendar, however many purchases an account makes.

The model of activity: while active, a customer buys at random at a constant rate
of their own; after every purchase they leave for good with a constant chance of
their own. Rates follow a gamma distribution over customers, chances a beta one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.operators.features import materialize

FIGURES = ("repeat_purchases", "span_days", "age_days")


def purchase_days(typed: DataFrame, as_of: str) -> DataFrame:
    """(fk_contact, purchase_date): the days before ``as_of`` on which each customer bought."""
    return _dated(typed, as_of).select("fk_contact", "purchase_date").distinct()


def spending_days(typed: DataFrame, as_of: str) -> DataFrame:
    """The same days with ``spent``, the readable amounts of that day's purchases; repeated rows count once."""
    once = _dated(typed, as_of).dropDuplicates(["purchase_id"])
    return once.groupBy("fk_contact", "purchase_date").agg(F.sum("gmv_success").alias("spent"))


def _dated(typed: DataFrame, as_of: str) -> DataFrame:
    return typed.where(F.col("fk_contact").isNotNull() & (F.col("purchase_date") < F.lit(as_of).cast("date")))


def waiting_curve(days: DataFrame, as_of: str) -> DataFrame:
    """The share of customers still waiting so many days after their first, second, ... purchase day.

    The Kaplan-Meier estimate: waits without a next purchase yet count as at risk
    for as long as they have lasted. Purchases of one customer are numbered in
    a window over their days; the rest works on counts per number and length.
    """
    in_order = Window.partitionBy("fk_contact").orderBy("purchase_date")
    later = F.lead("purchase_date").over(in_order)
    waits = days.select(
        F.row_number().over(in_order).cast("bigint").alias("purchase_number"), "purchase_date", later.alias("later")
    )
    lasted = F.datediff(F.coalesce("later", F.lit(as_of).cast("date")), "purchase_date").cast("bigint").alias("days")
    counts = waits.groupBy("purchase_number", lasted).agg(F.count("later").alias("returned"), F.count(F.lit(1)).alias("waits"))
    of_number = Window.partitionBy("purchase_number")
    at_risk = counts.withColumn("at_risk", F.sum("waits").over(of_number.orderBy(F.desc("days"))))
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(of_number.orderBy("days"))
    return (
        at_risk.withColumn("still_waiting", stayed)
        .where("returned > 0")
        .select("purchase_number", "days", "at_risk", "returned", "still_waiting")
    )


def customer_figures(days: DataFrame, as_of: str, *measures: Column) -> DataFrame:
    """(customer_id, repeat_purchases, span_days, age_days) of each customer, and further ``measures`` of their days."""
    first, last = F.min("purchase_date"), F.max("purchase_date")
    return days.groupBy(F.col("fk_contact").alias("customer_id")).agg(
        (F.count(F.lit(1)) - 1).alias(FIGURES[0]),
        F.datediff(last, first).cast("bigint").alias(FIGURES[1]),
        F.datediff(F.lit(as_of).cast("date"), first).cast("bigint").alias(FIGURES[2]),
        *measures,
    )


class ActivityModel(NamedTuple):
    """Rates are gamma-distributed with ``shape`` and ``scale`` (in days), chances to leave beta with ``leave`` and ``stay``."""

    shape: float
    scale: float
    leave: float
    stay: float

    def probability_active(self) -> Column:
        """The chance that a customer with the columns of ``FIGURES`` has not left."""
        x, span, age = (F.col(c) for c in FIGURES)
        longer = F.log((self.scale + age) / (self.scale + span)) * (self.shape + x)
        return 1 / (1 + F.exp(longer + F.log(self.leave / (self.stay + x))))

    def expected_purchases(self, x: np.ndarray, span: np.ndarray, age: np.ndarray, days: int) -> np.ndarray:
        """Expected purchases in the next ``days``.

        A customer active now, with rate l and chance p, is expected to make
        (1 - exp(-l p days)) / p more. Over l that has a closed form; over p it is
        added up at evenly spaced log odds, which converges fast, and what
        lies below them has p close to 0.
        """
        x, span, age = (np.asarray(v, float)[:, None] for v in (x, span, age))
        centre = np.log(self.leave / (self.stay + x + 1))
        spread = np.sqrt(1 / self.leave + 1 / (self.stay + x + 1))
        step = min(0.075, float(spread.min()) / 4)
        odds = np.arange(max(-45.0, (centre - 12 * spread).min()), min(45.0, (centre + 12 * spread).max()), step)
        p = 1 / (1 + np.exp(-odds))
        power, age_then = self.shape + x, self.scale + age
        gain = -np.expm1(-power * np.log1p(p * days / age_then)) / p
        # Density of p times the chance to have stayed so far, per step of the log odds.
        weight = self.leave * np.log(p) - (self.stay + x + 1) * np.logaddexp(0, odds)
        total = np.array([lgamma(self.leave) + lgamma(s) - lgamma(self.leave + s) for s in self.stay + 1 + x[:, 0]])
        inner = (np.exp(weight - total[:, None]) * gain).sum(axis=1) * step
        below = np.exp(weight[:, 0] - self.leave * step / 2 - total) / self.leave * gain[:, 0]
        active = 1 / (1 + self.leave / (self.stay + x) * (age_then / (self.scale + span)) ** power)[:, 0]
        return active * (inner + below)


def log_likelihood(logs: np.ndarray, x: np.ndarray, span: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of figures the log likelihood of the model ``exp(logs)``, and its slope by each logarithm."""
    shape, scale, leave, stay = np.exp(logs)
    i = np.arange(int(x.max(initial=0)) + 1)

    def summed(start: float, power: int) -> np.ndarray:
        """Sums over 0 to x - 1, for x from 0 on."""
        terms = np.log(start + i) if power == 0 else 1 / (start + i)
        return np.concatenate([[0], np.cumsum(terms)])

    both = leave + stay
    left, here = scale + span, scale + age
    common = (summed(shape, 0)[x] + shape * np.log(scale)) + summed(stay, 0)[x] - summed(both, 0)[x + 1]
    gone = np.log(leave) - (shape + x) * np.log(left)
    active = np.log(stay + x) - (shape + x) * np.log(here)
    value = np.logaddexp(gone, active)
    share = np.exp(active - value)
    slopes = np.stack([
        summed(shape, 1)[x] + np.log(scale) - (1 - share) * np.log(left) - share * np.log(here),
        shape / scale - (shape + x) * ((1 - share) / left + share / here),
        (1 - share) / leave - summed(both, 1)[x + 1],
        summed(stay, 1)[x] + share / (stay + x) - summed(both, 1)[x + 1],
    ])
    return common + value, slopes * np.exp(logs)[:, None]


def fit_activity(figures: DataFrame, steps: int = 60, tolerance: float = 1e-9) -> ActivityModel:
    """The model with the greatest likelihood of all customers' ``figures``.

    Customers are first counted by their three figures. Every step adds up the
    likelihood and its slopes over that table in one distributed pass, at the
    current parameters and around them; only these sums reach the driver.
    """
    counts = figures.groupBy(*FIGURES).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts)

    def sums(points: np.ndarray) -> np.ndarray:
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, span, age, n = (c.to_numpy() for c in batch.columns)
                rows = []
                for k, point in enumerate(points):
                    value, slopes = log_likelihood(point, x, span, age)
                    rows.append((k, float(value @ n), *(slopes @ n).tolist()))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["k", "value", "a", "b", "c", "d"])

        rows = counts.mapInArrow(added, "k long, value double, a double, b double, c double, d double")
        total = rows.groupBy("k").agg(*[F.sum(c) for c in ("value", "a", "b", "c", "d")]).collect()
        return np.array([r[1:] for r in sorted(total)])

    customers = counts.agg(F.sum("n")).first()[0]
    if not customers:
        return ActivityModel(1.0, 1.0, 1.0, 1.0)
    grid = np.array(np.meshgrid(np.log([0.3, 1, 3]), np.log([30, 200, 1000]), np.log([0.2, 1]), np.log([0.5, 3]))).reshape(4, -1).T
    best, width, damping = grid[sums(grid)[:, 0].argmax()], 1e-4, 1e-3
    around = np.concatenate([np.zeros((1, 4)), width * np.eye(4), -width * np.eye(4)])
    here = sums(best + around)
    for _ in range(steps):
        slope = here[0, 1:] / customers
        curve = (here[1:5, 1:] - here[5:, 1:]) / (2 * width * customers)
        values, axes = np.linalg.eigh((curve + curve.T) / 2)
        # Uphill also where the likelihood is not yet curved like a peak, and no further than a factor of e.
        move = axes @ ((axes.T @ slope) / (np.abs(values) + damping))
        move /= max(1.0, float(np.abs(move).max()))
        if slope @ move < tolerance:
            break
        found = sums(best + move + around)
        if found[0, 0] >= here[0, 0]:
            best, here, damping = best + move, found, damping / 10
        else:
            damping = max(damping, 1e-6) * 30
    return ActivityModel(*np.exp(best).tolist())
