"""Feature preparation: exact-size seeded holdout split and standardisation.

Both steps bring only bounded things to the driver: a histogram of at most
4,096 hash buckets and one threshold row for the split, one row of means and
deviations for scaling. The per-row work stays a narrow projection.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET_HEX_DIGITS = 3  # 16**3 = 4,096 histogram buckets


def holdout_size(n: int, test_share: float = 0.2) -> int:
    """``ceil(test_share * n)`` in exact arithmetic."""
    share = Fraction(str(test_share))
    return -((-n * share.numerator) // share.denominator)


def partitions_for(rows: int, rows_per_partition: int = 250_000) -> int:
    """Partitions for an iterative fit over ``rows`` rows, about ``rows_per_partition`` each.

    Every optimiser pass schedules one task per partition; small inputs get
    one partition, large ones scale out in proportion.
    """
    return max(1, -(-rows // rows_per_partition))


def split_hash(key: str, seed: int = 42) -> Column:
    """Hex MD5 of ``'<seed>:<key>'``: the order in which customers are held out."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def holdout_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``is_test``: true for exactly ``ceil(test_share * n)`` of the ``n`` keys.

    ``df`` holds one row per key. The held-out keys are the smallest in
    ``(md5('<seed>:<key>'), key)`` order, so the choice depends on the key and
    seed only, never on features, labels, partitioning or row order.

    The cut is found without a global sort: counts per leading hash digits
    (at most 4,096 rows) locate the bucket holding the cut, and only that
    bucket is ordered to find the last held-out pair. Rows are then marked by
    comparing with that single threshold, with no join.
    """
    h = split_hash(key, seed)
    bucket = F.conv(F.substring(h, 1, _BUCKET_HEX_DIGITS), 16, 10).cast("int")
    hashed = df.withColumns({"_h": h, "_b": bucket})
    counts = sorted((r["_b"], r["count"]) for r in hashed.groupBy("_b").count().collect())
    n = sum(c for _, c in counts)
    t = holdout_size(n, test_share)
    if t == 0:
        return df.withColumn("is_test", F.lit(False))
    before = 0
    for b, c in counts:
        if before + c >= t:
            cut_bucket, need = b, t - before
            break
        before += c
    last = (
        hashed.where(F.col("_b") == cut_bucket)
        .select("_h", key)
        .orderBy("_h", key)
        .limit(need)
        .agg(F.max(F.struct("_h", key)).alias("m"))
        .collect()[0]["m"]
    )
    threshold = F.struct(F.lit(last["_h"]).alias("_h"), F.lit(last[key]).alias(key))
    return hashed.select(
        *df.columns,
        (F.struct(F.col("_h"), F.col(key)) <= threshold).alias("is_test"),
    )


def fit_standardizer(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, from one aggregate row."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_pop(c).alias(f"{c}__std")]
    row = train.agg(*aggs).collect()[0]
    return {c: (row[f"{c}__mean"], row[f"{c}__std"]) for c in cols}


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]], suffix: str = "_z") -> DataFrame:
    """Add ``<col><suffix>`` = (value - mean) / deviation, 0 where the deviation is 0."""
    out = {}
    for c, (mean, std) in stats.items():
        if mean is None or std is None or std == 0:
            out[f"{c}{suffix}"] = F.when(F.col(c).isNotNull(), F.lit(0.0))
        else:
            out[f"{c}{suffix}"] = (F.col(c).cast("double") - F.lit(float(mean))) / F.lit(float(std))
    return df.withColumns(out)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it for several actions, cutting its lineage.

    Used for per-customer tables that feed several jobs (split counts,
    scaling statistics, fits, scoring). With a checkpoint folder configured
    (``spark.checkpoint.dir``, shared storage on a cluster) the rows are
    written there: a lost executor then costs a re-read of its partitions,
    not a re-scan of the landed data. The table is cached first, so writing
    the checkpoint reads the cache instead of recomputing. Without a
    checkpoint folder the rows stay persisted in memory and on local disk.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        kept = cached.checkpoint(eager=True)
        cached.unpersist()
        return kept
    cached.count()
    return cached
