"""Model scores as DataFrames: classification report, binary metrics, MAE.

Every score is an aggregate. The classification report first counts
(actual, predicted) pairs, so its per-label arithmetic runs over at most
``labels ** 2`` rows whatever the number of scored customers.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPORT_COLUMNS = ("label", "precision", "recall", "f1", "support")


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def classification_report(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Per-label precision, recall, F1 and support, then accuracy, macro and weighted means.

    Labels are every value seen as actual or predicted, compared as exact
    text. A ratio whose denominator is 0 is 0. The 'accuracy' row carries
    the accuracy in ``f1`` with null precision and recall; the summary rows'
    support is the number of scored rows.
    """
    pairs = df.groupBy(F.col(actual).alias("a"), F.col(predicted).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    by_actual = pairs.groupBy(F.col("a").alias("label")).agg(
        F.sum("n").alias("support"), F.sum(F.when(F.col("a") == F.col("p"), F.col("n"))).alias("tp")
    )
    by_predicted = pairs.groupBy(F.col("p").alias("label")).agg(F.sum("n").alias("predicted"))
    per = (
        by_actual.join(by_predicted, "label", "full")
        .select(
            "label",
            F.coalesce("tp", F.lit(0)).alias("tp"),
            F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
            F.coalesce("predicted", F.lit(0)).alias("predicted"),
        )
        .withColumns({"precision": _ratio(F.col("tp"), F.col("predicted")), "recall": _ratio(F.col("tp"), F.col("support"))})
        .withColumn("f1", _f1(F.col("precision"), F.col("recall")))
    )
    totals = per.agg(
        F.sum("support").alias("total"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    null = F.lit(None).cast("double")
    def row(label: str, precision: Column, recall: Column, f1: Column) -> Column:
        return F.struct(
            F.lit(label).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1.cast("double").alias("f1"),
            total.alias("support"),
        )

    summary = totals.select(
        F.inline(
            F.array(
                row("accuracy", null, null, _ratio(F.col("tp"), total)),
                row("macro avg", F.coalesce("mp", F.lit(0.0)), F.coalesce("mr", F.lit(0.0)), F.coalesce("mf", F.lit(0.0))),
                row("weighted avg", _ratio(F.col("wp"), total), _ratio(F.col("wr"), total), _ratio(F.col("wf"), total)),
            )
        )
    )
    return per.select(*REPORT_COLUMNS).unionByName(summary)


def mean_absolute_error(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """One row: ``mae`` over rows with a prediction, and their number ``rows``."""
    scored = df.where(F.col(predicted).isNotNull() & F.col(actual).isNotNull())
    return scored.agg(
        F.avg(F.abs(F.col(actual).cast("double") - F.col(predicted).cast("double"))).alias("mae"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def binary_metrics(df: DataFrame, label: str = "label", probability: str = "probability",
                   prediction: str = "prediction") -> DataFrame:
    """One row: rows, positives, accuracy, precision, recall, f1 and area under ROC.

    The area is the chance that a random positive scores above a random
    negative, ties counting one half; it is computed by MLlib's exact
    (unbinned) ROC over a distributed sort, and is null with one class only.
    """
    counts = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
        F.sum(F.when(F.col(prediction) == F.col(label), 1).otherwise(0)).alias("correct"),
        F.sum(F.when((F.col(prediction) == 1) & (F.col(label) == 1), 1).otherwise(0)).alias("tp"),
        F.sum(F.when(F.col(prediction) == 1, 1).otherwise(0)).alias("predicted_pos"),
    ).collect()[0]
    rows, pos = counts["rows"], counts["positives"] or 0
    auc = None
    if 0 < pos < rows:
        scored = df.select(F.col(probability).cast("double").alias("_score"), F.col(label).cast("double").alias("_label"))
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="_score", labelCol="_label", metricName="areaUnderROC", numBins=0
        ).evaluate(scored)
    tp = counts["tp"] or 0
    precision = tp / counts["predicted_pos"] if counts["predicted_pos"] else 0.0
    recall = tp / pos if pos else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall > 0 else 0.0
    accuracy = (counts["correct"] or 0) / rows if rows else 0.0
    return df.sparkSession.createDataFrame(
        [(rows, pos, float(accuracy), float(precision), float(recall), float(f1), None if auc is None else float(auc))],
        "rows bigint, positives bigint, accuracy double, precision double, recall double, f1 double, "
        "area_under_roc double",
    )


def _log_odds_step(probability: str) -> Column:
    """A number that never falls as the probability rises, the same for probabilities close together."""
    p, tiny = F.col(probability), F.lit(1e-300)
    return F.floor((F.log(F.greatest(p, tiny)) - F.log(F.greatest(1 - p, tiny))) * 64)


def with_counts_below(counts: DataFrame, groups: list[str], probability: str, measures: list[str]) -> DataFrame:
    """Add ``<measure>_below``, each measure's sum over the group's rows with a lower probability, and ``<measure>_total``.

    ``counts`` holds one row per group and probability. Rows are dealt out by
    steps of the log-odds, so a large group is ordered by many tasks; only the
    sums per step, a few thousand a group, are accumulated in one.
    """
    stepped = counts.withColumn("_step", _log_odds_step(probability))
    group = Window.partitionBy(*groups)
    before = group.orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    steps = (
        stepped.groupBy(*groups, "_step")
        .agg(*[F.sum(m).alias(f"_{m}") for m in measures])
        .select(
            *groups,
            "_step",
            *[F.coalesce(F.sum(f"_{m}").over(before), F.lit(0)).alias(f"_{m}_before") for m in measures],
            *[F.sum(f"_{m}").over(group).alias(f"{m}_total") for m in measures],
        )
    )
    within = Window.partitionBy(*groups, "_step").orderBy(probability).rowsBetween(Window.unboundedPreceding, -1)
    lower = {f"{m}_below": F.coalesce(F.sum(m).over(within), F.lit(0)) for m in measures}
    return (
        stepped.withColumns(lower)
        .join(steps, [*groups, "_step"])
        .select(
            *counts.columns,
            *[(F.col(f"{m}_below") + F.col(f"_{m}_before")).alias(f"{m}_below") for m in measures],
            *[f"{m}_total" for m in measures],
        )
    )


def binary_metrics_by_group(
    df: DataFrame, groups: list[str], label: str = "label", probability: str = "probability", partitions: int | None = None
) -> DataFrame:
    """Per group: rows, positives, precision, recall and area under ROC, all groups in one job.

    A row is predicted positive when its probability exceeds 0.5. The figures
    are those of :func:`binary_metrics`. Rows are shuffled once, by group and step
    of the log-odds, into ``partitions`` if given; each step is ranked by itself,
    and only its sums are ranked within the group.
    """
    step, p = [*groups, "_step"], F.col(probability)
    dealt = df.select(*groups, label, probability, _log_odds_step(probability).alias("_step"))
    dealt = dealt.repartition(partitions, *step) if partitions else dealt.repartition(*step)
    counts = dealt.groupBy(*step, probability).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg"),
    )
    lower = Window.partitionBy(*step).orderBy(probability).rowsBetween(Window.unboundedPreceding, -1)
    steps = counts.withColumn("neg_below", F.coalesce(F.sum("neg").over(lower), F.lit(0))).groupBy(*step).agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(F.when(p > 0.5, F.col("pos"))).alias("tp"),
        F.sum(F.when(p > 0.5, F.col("pos") + F.col("neg"))).alias("chosen"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below") + F.col("neg") / 2)).alias("wins"),
    )
    before = Window.partitionBy(*groups).orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    return (
        steps.withColumn("neg_before", F.coalesce(F.sum("neg").over(before), F.lit(0)))
        .groupBy(*groups)
        .agg(
            F.sum(F.col("pos") + F.col("neg")).alias("rows"),
            F.sum("pos").alias("positives"),
            F.sum("tp").alias("_tp"),
            F.sum("chosen").alias("_chosen"),
            F.sum(F.col("wins") + F.col("pos").cast("double") * F.col("neg_before")).alias("_wins"),
        )
        .select(
            *groups,
            "rows",
            "positives",
            _ratio(F.col("_tp"), F.col("_chosen")).alias("precision"),
            _ratio(F.col("_tp"), F.col("positives")).alias("recall"),
            F.try_divide(
                F.col("_wins"), F.col("positives").cast("double") * (F.col("rows") - F.col("positives"))
            ).alias("area_under_roc"),
        )
    )
