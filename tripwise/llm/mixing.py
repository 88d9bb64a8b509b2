"""Mixing sources to target weights along a curriculum.

Each source has a weight schedule over training progress. Its share of all
words is the schedule's integral; its documents are laid end to end in a
seeded order, repeated when the source must supply more words than it has, and
a document's training positions, one for each pass over it, are the progress
at which the source's cumulative demand reaches it. Sorting the passes by
position gives the training order.

Everything is DataFrame expressions. Running totals are taken per source and
bucket of documents, then over the buckets, so no window group holds a whole
source however large one source is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.storage import settled, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one window group, about.
BUCKET_ROWS = 2_000

#: Weight schedules given to the sources in turn: relative weight at the start,
#: in the middle and at the end of training, linear between. Integrals 1, 2, 3.
CURRICULUM = ((1.5, 1.0, 0.5), (2.0, 2.0, 2.0), (2.5, 3.0, 3.5))


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def integral(schedule: Sequence[float]) -> float:
    """Area under a schedule of evenly spaced weights over progress 0 to 1."""
    steps = len(schedule) - 1
    return sum((a + b) / 2 for a, b in zip(schedule, schedule[1:])) / steps if steps else schedule[0]


def source_targets(
    sizes: DataFrame, schedules: Sequence[Sequence[float]] = CURRICULUM, max_repeats: float = 3.0
) -> DataFrame:
    """Words each source should supply: (source, source_size, documents, turn, target).

    ``sizes`` has (source, size). Sources take the ``schedules`` in turn by
    code point, a null source last. Targets share the total of all sizes by
    weight; none exceeds ``max_repeats`` times its source's words, and what
    that cuts goes to the others by weight. Ordering the sources by words per
    weight makes the cut-off a running total: a source is capped exactly if
    the words left for it and its successors exceed its cap at their common
    level.
    """
    weights = F.array(*[F.lit(float(integral(s))) for s in schedules])
    by_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents")
    )
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turned = by_source.withColumn("turn", ((F.row_number().over(by_name) - 1) % len(schedules)).cast("int"))
    weighted = turned.withColumn("weight", F.element_at(weights, F.col("turn") + 1)).withColumn(
        "cap", F.col("source_size") * F.lit(float(max_repeats))
    )
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    others = F.sum("weight").over(Window.partitionBy()) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levelled = weighted.withColumn("level", left / others).withColumn(
        "capped", F.col("cap") <= F.col("level") * F.col("weight")
    )
    # Once one source is not capped, its level holds for all that follow.
    level = F.min(F.when(~F.col("capped"), F.struct((F.col("cap") / F.col("weight")).alias("k"), "level"))).over(
        Window.partitionBy()
    )["level"]
    return levelled.withColumn(
        "target", F.coalesce(F.least(F.col("cap"), level * F.col("weight")), F.col("cap"))
    ).select("source", "source_size", "documents", "turn", "target")


def progress_at(share: Column, schedule: Sequence[float]) -> Column:
    """Training progress at which a schedule has spent ``share`` (0 to 1) of its integral.

    The inverse of the integral of a piecewise linear weight: within a piece,
    the root of a quadratic.
    """
    points = list(schedule) if len(schedule) > 1 else [schedule[0]] * 2
    steps = len(points) - 1
    spent = [0.0]
    for a, b in zip(points, points[1:]):
        spent.append(spent[-1] + (a + b) / 2 / steps)
    demand, answer = share * F.lit(spent[-1]), None
    for k in reversed(range(steps)):
        a, b = points[k], points[k + 1]
        rest = F.greatest(demand - F.lit(spent[k]), F.lit(0.0)) * steps
        root = F.sqrt(F.greatest(F.lit(a * a) + rest * (2.0 * (b - a)), F.lit(0.0)))
        within = F.when(rest > 0, F.least(2.0 * rest / (root + F.lit(a)), F.lit(1.0))).otherwise(F.lit(0.0))
        here = (within + F.lit(float(k))) / steps
        answer = here if answer is None else F.when(demand < F.lit(spent[k + 1]), here).otherwise(answer)
    return answer


def mix(
    docs: DataFrame,
    schedules: Sequence[Sequence[float]] = CURRICULUM,
    max_repeats: float = 3.0,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """How often and when training takes each document of ``docs`` (doc_id, text, source).

    Returns one row per input row: (doc_id, source, size, source_size, target,
    taken, position, positions) and the columns ``keep``. ``taken`` counts words
    with repeats: whole passes over the source, then documents in seeded order until the target is met; the
    document at the cut is taken in part, so every source meets its target to
    the word. ``position`` is the training progress (0 to 1) at which the
    document is first due; null if it is never taken. ``positions`` has that of
    every pass.

    A null text or one of blanks has size 0 and is never taken; null sources
    form one source; repeated rows count as documents of their own; an empty
    table gives an empty result. Other columns of ``docs`` are ignored.
    """
    sized = settled(
        docs.select(
            "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("content"), *keep
        )
    )
    targets = settled(source_targets(sized, schedules, max_repeats))
    order = F.xxhash64(F.lit(seed), "doc_id", "content")
    same_source = F.col("d.source").eqNullSafe(F.col("t.source"))
    placed = (
        sized.alias("d")
        .join(targets.alias("t"), same_source)
        .select("d.*", "source_size", "documents", "turn", "target", order.alias("place"))
        .withColumn("bucket", F.pmod("place", F.ceil(F.col("documents") / BUCKET_ROWS)))
    )
    in_bucket = (
        Window.partitionBy("source", "bucket")
        .orderBy("place", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket_ends = Window.partitionBy("source").orderBy("bucket")
    starts = (
        placed.groupBy("source", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("source", "bucket", (F.sum("words").over(bucket_ends) - F.col("words")).alias("bucket_start"))
    )
    same_bucket = F.col("p.source").eqNullSafe(F.col("s.source")) & (F.col("p.bucket") == F.col("s.bucket"))
    laid = (
        placed.withColumn("within", F.sum("size").over(in_bucket) - F.col("size"))
        .alias("p")
        .join(starts.alias("s"), same_bucket)
        .select("p.*", (F.col("within") + F.col("bucket_start")).alias("start"))
    )
    wanted = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(F.lit(0))
    rest = wanted - passes * F.col("source_size")
    last = F.least(F.greatest(rest - F.col("start"), F.lit(0)), F.col("size"))
    taken = (passes * F.col("size") + last).cast("long")

    def position(number: Column) -> Column:
        share = (F.col("start") + number * F.col("source_size")) / F.greatest(F.col("target"), F.lit(1.0))
        return F.coalesce(*[F.when(F.col("turn") == k, progress_at(share, s)) for k, s in enumerate(schedules)])

    # A pass that takes a document in part counts like any other.
    numbers = F.sequence(F.lit(0).cast("long"), F.ceil(F.col("taken") / F.col("size")) - 1)
    positions = F.when(F.col("taken") > 0, F.transform(numbers, position)).otherwise(F.array().cast("array<double>"))
    return laid.withColumn("taken", taken).withColumn("positions", positions).select(
        "doc_id", "source", "size", "source_size", "target", "taken",
        F.get("positions", F.lit(0)).alias("position"), "positions", *keep,
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source, ...) with all their columns, texts included.

    Columns of ``docs`` named like those of the mix are replaced. Rows are numbered
    and written first, as numbers given while reading can change from one read to the
    next when executors come and go. The texts are shuffled once.
    """
    numbered = stored(docs.withColumn("row_number", F.monotonically_increasing_id()), "numbered-documents")
    mixed = mix(numbered, keep=("row_number",)).drop("doc_id", "source")
    return numbered.drop(*[c for c in mixed.columns if c != "row_number"]).join(mixed, "row_number").drop("row_number")


def each_pass(mixed: DataFrame) -> DataFrame:
    """One row for every pass over a document of the mix, with its own position and the words it takes.

    Documents that are never taken keep one row without a position.
    """
    others = [c for c in mixed.columns if c not in ("position", "positions")]
    passes = mixed.select(*others, F.posexplode_outer("positions").alias("pass", "position"))
    words = F.least(F.col("size"), F.col("taken") - F.coalesce("pass", F.lit(0)) * F.col("size"))
    return passes.withColumn("taken", words).drop("pass")


def training_order(mixed: DataFrame) -> DataFrame:
    """The mix sorted by training position, range-partitioned for writing in order."""
    return mixed.orderBy(F.col("position").asc_nulls_last(), "doc_id")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """The training mix of all documents, in the order in which training first takes them."""
    return training_order(mix(spark.read.parquet(f"{tables}/documents.parquet")))
