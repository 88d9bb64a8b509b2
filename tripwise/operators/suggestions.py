"""Routes a customer has never bought but may like, learned from what similar customers buy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.operators.features import materialize

#: Tastes, rounds of fitting, and how strongly rare purchases are held back and bought routes count.
RANK, ROUNDS, PENALTY, WEIGHT = 24, 10, 5.0, 40.0
#: Customers compared with routes at once.
CUSTOMERS = 1024


def numbered(values: DataFrame, name: str) -> DataFrame:
    """``values``, computed already, with whole numbers from 0 on as column ``name``, without sorting them.

    Rows count on within a partition; only the sizes of partitions reach the driver.
    """
    at = F.monotonically_increasing_id()
    placed = materialize(values.select("*", F.shiftright(at, 33).alias("part"), at.bitwiseAND((1 << 33) - 1).alias("place")))
    sizes, before, starts = placed.groupBy("part").count().orderBy("part").collect(), 0, []
    for row in sizes:
        starts.append((row["part"], before))
        before += row["count"]
    table = values.sparkSession.createDataFrame(starts, "part long, before long")
    number = (F.col("before") + F.col("place")).cast("int").alias(name)
    return placed.join(F.broadcast(table), "part").select(*values.columns, number)


class RouteTastes:
    """Customers and routes as points in a space of tastes, fitted to how often each customer bought each route.

    ``bought`` holds (fk_contact, route, n). Customers may number two billion.
    """

    def __init__(self, bought: DataFrame, seed: int = 42):
        self.customers = materialize(numbered(materialize(bought.select("fk_contact").distinct()), "customer"))
        self.routes = materialize(numbered(materialize(bought.groupBy("route").agg(F.sum("n").alias("sold"))), "item"))
        self.bought = materialize(
            bought.join(self.customers, "fk_contact").join(self.routes, "route").select("customer", "item", F.col("n").cast("float"))
        )
        als = ALS(
            rank=RANK, maxIter=ROUNDS, regParam=PENALTY, alpha=WEIGHT, implicitPrefs=True, seed=seed,
            userCol="customer", itemCol="item", ratingCol="n",
        )
        self.model: ALSModel = als.fit(self.bought)

    def suggest(self, k: int = 3) -> DataFrame:
        """The ``k`` routes of most interest that each customer has not bought: (fk_contact, rank, route, score).

        Every task holds the points of all routes, which are few beside customers.
        """
        spark = self.bought.sparkSession
        routes = spark.sparkContext.broadcast(RoutePoints.of(self.model.itemFactors))

        def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, CUSTOMERS):
                    part = batch.slice(start, CUSTOMERS)
                    points = part.column("features").flatten().to_numpy().reshape(part.num_rows, -1)
                    sizes = pc.list_value_length(part.column("own")).to_numpy()
                    customer = np.repeat(np.arange(part.num_rows), sizes)
                    item, score = routes.value.best(points, customer, part.column("own").flatten().to_numpy(), k)
                    row, place = np.nonzero(np.isfinite(score))
                    columns = [part.column("customer").take(pa.array(row)), place + 1, item[row, place], score[row, place]]
                    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.float64()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c).cast(kind) for c, kind in zip(columns, kinds)], ["customer", "rank", "item", "score"]
                    )

        own = self.bought.groupBy("customer").agg(F.collect_list("item").alias("own"))
        customers = self.model.userFactors.withColumnRenamed("id", "customer").join(own, "customer")
        first = customers.mapInArrow(ranked, "customer int, rank int, item int, score double")
        return first.join(self.customers, "customer").join(self.routes, "item").select("fk_contact", "rank", "route", "score")

    def most_bought(self, k: int = 3) -> DataFrame:
        """The plain alternative: the ``k`` most bought routes that each customer has not bought (fk_contact, route)."""
        places = materialize(numbered(self.routes.orderBy(F.desc("sold"), "route"), "place"))
        own = self.bought.join(places, "item").groupBy("customer").agg(F.sort_array(F.collect_set("place")).alias("own"))
        # The i-th of the places taken has (place - i) free ones before it.
        before = F.transform("own", lambda place, i: place - i)
        free = F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda m: m + F.size(F.filter(before, lambda n: n <= m)))
        new = own.select("customer", F.explode(free).alias("place")).join(places, "place")
        return new.join(self.customers, "customer").select("fk_contact", "route")


class RoutePoints(NamedTuple):
    """Routes by falling length of their points, so that a search can end early; ``place`` says where a route stands."""

    item: np.ndarray
    points: np.ndarray
    length: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, factors: DataFrame) -> RoutePoints:
        table = factors.toArrow().combine_chunks()
        item = table["id"].to_numpy()
        points = pc.list_flatten(table["features"]).to_numpy().reshape(len(item), -1)
        length = np.linalg.norm(points, axis=1)
        order = np.lexsort((item, -length))
        return cls(item[order], points[order], np.append(length[order], 0), np.argsort(item[order]))

    def best(self, customers: np.ndarray, who: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` routes with the largest products with each of ``customers``, and these; minus infinity where none is left.

        Customer ``who[i]`` has bought route ``own[i]``, which is left out. No
        product exceeds that of both lengths, so a customer is done once the
        longest point left cannot reach their ``k``-th best.
        """
        reach = np.linalg.norm(customers, axis=1) * (1 + 1e-5)
        # One more than asked for: single precision may order equals wrongly until they are added up alike.
        item, score = np.zeros((len(customers), k + 1), np.int32), np.full((len(customers), k + 1), -np.inf, np.float32)
        taken, start, size = self.place[own], 0, 512
        left = np.arange(len(customers))
        while len(left) and start < len(self.item):
            end = min(start + size, len(self.item))
            products = customers[left] @ self.points[start:end].T
            row = np.full(len(customers), -1)
            row[left] = np.arange(len(left))
            here = (taken >= start) & (taken < end) & (row[who] >= 0)
            products[row[who[here]], taken[here] - start] = -np.inf
            products = np.hstack([score[left], products])
            items = np.hstack([item[left], np.broadcast_to(self.item[start:end], (len(left), end - start))])
            top = np.argpartition(-products, k, axis=1)[:, : k + 1]
            item[left], score[left] = np.take_along_axis(items, top, 1), np.take_along_axis(products, top, 1)
            start, size = end, min(2 * size, 8192)
            left = left[score[left].min(axis=1) <= reach[left] * self.length[start]]
        chosen, total = self.points[self.place[item]], np.zeros(item.shape, np.float32)
        for taste in range(customers.shape[1]):
            total += chosen[:, :, taste] * customers[:, taste, None]
        score = np.where(np.isfinite(score), total, -np.inf)
        order = np.lexsort((item, -score), axis=1)[:, :k]
        return np.take_along_axis(item, order, 1), np.take_along_axis(score, order, 1)


def held_out_recall(bought: DataFrame, share: int = 5, k: int = 3) -> DataFrame:
    """How many of the routes left out of a fit are suggested to their customer: (method, held_out, found, recall).

    One in ``share`` pairs of customer and route is left out, if the customer and
    the route still occur elsewhere.
    """
    marked = materialize(bought.withColumn("out", F.pmod(F.xxhash64("fk_contact", "route"), F.lit(share)) == 0))
    fitted = marked.where(~F.col("out")).drop("out")
    tastes = RouteTastes(fitted)
    hidden = (
        marked.where("out").select("fk_contact", "route")
        .join(fitted.select("fk_contact").distinct(), "fk_contact", "left_semi")
        .join(fitted.select("route").distinct(), "route", "left_semi")
    )
    hidden = materialize(hidden)
    total = hidden.count()
    rows = [
        (method, total, suggested.join(hidden, ["fk_contact", "route"], "left_semi").count())
        for method, suggested in (("learned", tastes.suggest(k)), ("most bought", tastes.most_bought(k)))
    ]
    spark = bought.sparkSession
    return spark.createDataFrame([(m, n, f, f / n if n else None) for m, n, f in rows], "method string, held_out long, found long, recall double")
