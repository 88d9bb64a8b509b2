"""Customer segments: k-means on standardised RFM and profile-based names.

Spark's k-means is made repeatable whatever the input partitioning by
hash-partitioning the points on the customer key into a number of partitions
that depends only on how many points there are, and sorting inside them
before the fit. After the fit, Lloyd
steps run until no customer changes cluster, so every customer ends nearest
to the mean of its own cluster. Each step moves at most ``k`` centres
through the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.operators.features import partitions_for

# Segment names, in the order they are handed out by profile.
VIP = "Clientes VIPs"
AT_RISK = "Clientes em Risco"
LOYAL = "Clientes Fiéis"
CASUAL = "Clientes Novos/Casuais"
NAME_ORDER = (VIP, AT_RISK, LOYAL, CASUAL)

Z_COLUMNS = ("recency_z", "frequency_z", "monetary_z")


def _nearest(centres: list[tuple[int, list[float]]], cols: tuple[str, ...]) -> Column:
    """Id of the nearest centre by squared Euclidean distance; ties to the lower id."""
    best = None
    best_d = None
    for cid, centre in sorted(centres):
        d = sum((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(cols, centre))
        if best is None:
            best, best_d = F.lit(cid), d
        else:
            best = F.when(d < best_d, F.lit(cid)).otherwise(best)
            best_d = F.least(d, best_d)
    return best


def _means(df: DataFrame, cluster: str, cols: tuple[str, ...]) -> list[tuple[int, list[float]]]:
    rows = df.groupBy(cluster).agg(*[F.avg(c).alias(c) for c in cols]).collect()
    return [(r[cluster], [r[c] for c in cols]) for r in rows]


def kmeans_clusters(
    points: DataFrame,
    key: str = "customer_id",
    cols: tuple[str, ...] = Z_COLUMNS,
    k: int = 4,
    seed: int = 42,
    max_iter: int = 300,
    partitions: int | None = None,
    tol: float = 1e-4,
) -> DataFrame:
    """(key, cluster): Euclidean k-means with at most ``k`` clusters.

    ``partitions`` fixes the layout the fit sees (by default one partition per
    250,000 points, a function of the input's size only); the same
    input, seed and ``partitions`` give the same clusters however ``points``
    is partitioned.
    Spark's fit stops when no centre moves more than ``tol``; the Lloyd steps
    that follow then settle the last assignments exactly. Both together take
    at most ``max_iter`` iterations; a warning says if customers still moved.
    """
    points = points.select(key, *cols)
    if partitions is None:
        partitions = partitions_for(points.count())
    laid_out = (
        points
        .repartition(partitions, key)
        .sortWithinPartitions(key)
    )
    features = VectorAssembler(inputCols=list(cols), outputCol="_features").transform(laid_out).persist()
    try:
        model = KMeans(
            k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_features", predictionCol="_cluster"
        ).fit(features)
        centres = [(i, list(map(float, c))) for i, c in enumerate(model.clusterCenters())]
        base = features.drop("_features")
        for _ in range(max_iter - model.summary.numIter):
            means = _means(base.withColumn("_cluster", _nearest(centres, cols)), "_cluster", cols)
            changed = base.where(_nearest(centres, cols) != _nearest(means, cols)).count()
            centres = means
            if changed == 0:
                break
        else:
            warnings.warn(f"segments had not settled after {max_iter} iterations", stacklevel=2)
        return base.select(key, _nearest(centres, cols).cast("int").alias("cluster"))
    finally:
        features.unpersist()


def segment_names(profiles: list[tuple[int, float, float, float]]) -> dict[int, str]:
    """Names for clusters from their mean (recency, frequency, monetary).

    Highest mean monetary is VIP; of the rest, highest mean recency is at
    risk; of the last two, higher mean frequency is loyal; the other is new or
    casual. Ties go to the lower cluster id. With fewer clusters, names are
    handed out in this order; more than four have no such names.
    """
    if len(profiles) > 4:
        raise ValueError(f"{len(profiles)} clusters need a name each")
    left = sorted(profiles)
    names: dict[int, str] = {}

    def take(metric: int) -> int:
        best = max(left, key=lambda p: (p[metric], -p[0]))
        left.remove(best)
        return best[0]

    for name, metric in ((VIP, 3), (AT_RISK, 1), (LOYAL, 2)):
        if left:
            names[take(metric)] = name
    if left:
        names[left.pop(0)[0]] = CASUAL
    return names


def name_segments(rfm_clusters: DataFrame, names: Sequence[str] | None = None, cluster: str = "cluster") -> DataFrame:
    """Add each row's segment: the name given for its cluster's number, or else one by the cluster's profile.

    Rows without a cluster get a null segment.
    """
    if names is not None:
        return rfm_clusters.withColumn("segment", F.get(F.array(*[F.lit(n) for n in names]), F.col(cluster)))
    prof = (
        rfm_clusters.where(F.col(cluster).isNotNull())
        .groupBy(cluster)
        .agg(F.avg("recency").alias("r"), F.avg("frequency").alias("f"), F.avg("monetary").alias("m"))
        .collect()
    )
    by_profile = segment_names([(row[cluster], row["r"], row["f"], row["m"]) for row in prof])
    segment = F.lit(None).cast("string")
    for cid, name in by_profile.items():
        segment = F.when(F.col(cluster) == F.lit(cid), F.lit(name)).otherwise(segment)
    return rfm_clusters.withColumn("segment", segment)
