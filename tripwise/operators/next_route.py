"""Next-route classifier and days-to-next-purchase neighbours.

Both models have one input, the customer's route, drawn from at most the top
``k`` routes. That bounds everything the models need:

* the classifier is fitted on (route code, next route, count) rows, at most
  ``k * k`` of them, with the counts as instance weights. Spark's weighted
  objective divides by the total weight, so this is the same objective as the
  fit over every training customer, but each L-BFGS step touches a few
  thousand rows however many customers there are;
* predictions are a lookup table with one row per training route, broadcast
  onto the held-out customers;
* the neighbour regressor keeps only the ``n_neighbors`` lowest customer keys
  of each route code (``WindowGroupLimit``), then ranks candidates of nearby
  codes through an equi-join on code offsets.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class NotEnoughTrainingRows(ValueError):
    """The neighbour regressor needs at least ``n_neighbors`` training rows."""


def _lookup(values: list[str], col: str):
    """A literal map from value to its position in ``values``."""
    pairs = []
    for i, v in enumerate(values):
        pairs += [F.lit(v), F.lit(i)]
    return F.element_at(F.create_map(*pairs), F.col(col)) if pairs else F.lit(None).cast("int")


class NextRouteModel:
    """Multinomial logistic regression from the current route to the next one.

    L2 penalty ``C`` on the summed log-loss, as ``regParam = 1 / (C * n)`` on
    Spark's averaged loss with ``n`` training rows; the intercept is not
    penalised. ``encoding='code'`` feeds the route's 0-based code-point rank as
    one number; ``encoding='onehot'`` gives each training route its own
    indicator. ``max_routes`` is the number of top routes the purchases were
    restricted to; it bounds what the fit fetches.
    """

    def __init__(self, C: float = 1.0, max_iter: int = 1000, encoding: str = "code", max_routes: int = 50):
        if encoding not in ("code", "onehot"):
            raise ValueError("encoding must be 'code' or 'onehot'")
        self.max_routes = max_routes
        self.C = C
        self.max_iter = max_iter
        self.encoding = encoding
        self.routes: list[str] = []
        self.labels: list[str] = []
        self.table: DataFrame | None = None

    def fit(self, train: DataFrame, route: str = "route", target: str = "next_route") -> "NextRouteModel":
        """Fit on (route, next route) rows whose routes come from a bounded set, such as the top routes.

        At most ``max_routes ** 2`` pair counts are fetched; a larger input
        raises instead of pulling an unbounded table to the driver.
        """
        spark = train.sparkSession
        grouped = (
            train.where(F.col(route).isNotNull() & F.col(target).isNotNull())
            .groupBy(route, target)
            .agg(F.count(F.lit(1)).alias("weight"))
        )
        pairs = grouped.limit(self.max_routes**2 + 1).collect()
        if len(pairs) > self.max_routes**2:
            raise ValueError(f"more than {self.max_routes ** 2} (route, next route) pairs; restrict to top routes")
        self.routes = sorted({r[route] for r in pairs})
        self.labels = sorted({r[target] for r in pairs})
        if not pairs:
            raise ValueError("no training rows")
        if max(len(self.routes), len(self.labels)) > self.max_routes:
            raise ValueError(f"more than {self.max_routes} routes; restrict to top routes")
        n = sum(r["weight"] for r in pairs)
        code = {v: i for i, v in enumerate(self.routes)}
        label = {v: i for i, v in enumerate(self.labels)}
        rows = [(code[r[route]], float(label[r[target]]), float(r["weight"])) for r in pairs]
        weighted = spark.createDataFrame(rows, "code int, label double, weight double")
        codes = spark.createDataFrame([(v, i) for i, v in enumerate(self.routes)], "route string, code int")
        if len(self.labels) == 1:
            self.table = codes.select("route", F.lit(self.labels[0]).alias("predicted_route"))
            return self
        featurize = self._featurizer()
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            family="multinomial",
            regParam=1.0 / (self.C * n),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=self.max_iter,
        )
        # At most k * k rows: one partition avoids a scheduling round per task
        # in each of the optimiser's passes.
        prepared = featurize(weighted).coalesce(1).persist()
        try:
            model = lr.fit(prepared)
        finally:
            prepared.unpersist()
        scored = model.transform(featurize(codes)).select("route", F.col("prediction").cast("int").alias("_label"))
        names = F.element_at(F.array(*[F.lit(v) for v in self.labels]), F.col("_label") + 1)
        self.table = scored.select("route", names.alias("predicted_route"))
        return self

    def _featurizer(self):
        size = len(self.routes)
        if self.encoding == "code":
            assembler = VectorAssembler(inputCols=["code_d"], outputCol="features")
            return lambda df: assembler.transform(df.withColumn("code_d", F.col("code").cast("double")))
        return lambda df: _one_hot(df, size)

    def predictions(self) -> DataFrame:
        """(route, predicted_route) for every training route; at most ``k`` rows."""
        return self.table

    def predict(self, df: DataFrame, route: str = "route", out: str = "predicted_route") -> DataFrame:
        """Add ``out``: the most probable next route, null for routes unseen in training."""
        lookup = F.broadcast(self.table.withColumnsRenamed({"route": "_route", "predicted_route": out}))
        return df.join(lookup, F.col(route) == F.col("_route"), "left").drop("_route")


def _one_hot(df: DataFrame, size: int) -> DataFrame:
    """One 0/1 feature per route code, as a dense vector of ``size`` entries."""
    indicators = [F.when(F.col("code") == F.lit(i), F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(size)]
    return df.withColumn("features", array_to_vector(F.array(*indicators)))


def knn_days(
    train: DataFrame,
    routes: list[str],
    n_neighbors: int = 5,
    key: str = "fk_contact",
    route: str = "route",
    target: str = "days_until_next_purchase",
) -> DataFrame:
    """(route, predicted_days_raw): mean target of the nearest training rows by route code.

    Codes are 0-based positions of ``routes`` (the sorted training routes).
    Distance is the absolute code difference; ties go to the smaller customer
    key. Every code has at least one training row, so the ``n_neighbors``
    nearest always lie within ``n_neighbors - 1`` codes, and only the
    ``n_neighbors`` lowest keys of each code can ever be chosen.
    """
    n = train.count()
    if n < n_neighbors:
        raise NotEnoughTrainingRows(f"{n} training rows, fewer than {n_neighbors} neighbours")
    spark = train.sparkSession
    coded = train.select(key, _lookup(routes, route).alias("code"), F.col(target).cast("double").alias("y"))
    by_key = Window.partitionBy("code").orderBy(key)
    kept = coded.withColumn("_pos", F.row_number().over(by_key)).where(F.col("_pos") <= n_neighbors)
    reach = n_neighbors - 1
    queries = spark.createDataFrame([(v, i) for i, v in enumerate(routes)], "route string, q int").select(
        "route", "q", F.explode(F.sequence(F.col("q") - reach, F.col("q") + reach)).alias("code")
    )
    candidates = queries.join(kept, "code").withColumn("_dist", F.abs(F.col("code") - F.col("q")))
    nearest = Window.partitionBy("q").orderBy("_dist", key)
    return (
        candidates.withColumn("_rank", F.row_number().over(nearest))
        .where(F.col("_rank") <= n_neighbors)
        .groupBy("route")
        .agg(F.avg("y").alias("predicted_days_raw"))
    )
