"""Streams of purchases and booking amendments that must be seen together.

Either may arrive first. :class:`AmendedRfm` keeps customers' figures true to
the amended bookings, :class:`AmendmentMatches` says what each amendment changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tripwise.functions import parse_amount
from tripwise.operators.rfm import rfm_from_state
from tripwise.plans.tables import TYPED_PURCHASES_CTE
from tripwise.sources.changelog import Changelog
from tripwise.sources.purchases import typed_purchases
from tripwise.streaming.jobs import run_stream


def booking_events(purchases: DataFrame, corrections: DataFrame) -> DataFrame:
    """Both streams as events of a booking; times are microseconds, amounts cents."""
    cents = (F.col("gmv_success") * 100).cast("long").alias("cents")
    bought = typed_purchases(purchases).where("fk_contact is not null").select(
        "localizer_id", "purchase_id", F.col("fk_contact").alias("customer_id"),
        F.unix_micros(F.col("purchase_datetime").cast("timestamp")).alias("bought_at"), cents,
    )
    amended = corrections.withColumn("gmv_success", parse_amount("gmv_success")).select(
        "localizer_id", cents, "correction_id", "action", F.unix_micros(F.col("corrected_at").cast("timestamp")).alias("corrected_at")
    )
    return bought.unionByName(amended, allowMissingColumns=True)


def counted_purchases(purchases: DataFrame, decisions: DataFrame, sign: int) -> DataFrame:
    """What purchases add to their customers' figures, or take out of them, under the deciding amendments; nothing if cancelled."""
    decided = purchases.join(decisions.select("localizer_id", "action", F.col("cents").alias("amended")), "localizer_id", "left")
    cents = F.when(F.col("action").isNull(), F.col("cents")).otherwise(F.col("amended"))
    return decided.where("action is null or action <> 'cancel'").select(
        "customer_id", "bought_at", F.lit(sign).cast("long").alias("purchases"), (sign * F.coalesce(cents, F.lit(0))).alias("cents")
    )


class AmendedRfm:
    """Recency, frequency and monetary value over the bookings as amended, kept current.

    The state is kept in tables: every purchase once, and the deciding amendment
    of each booking. An amendment takes the booking's old share out of its
    customers' figures and puts the new one in, so nothing is counted anew. The
    changes of each micro-batch are added up per customer and time of purchase,
    which gives a customer whose latest purchase is cancelled the one before it.
    A replayed batch replaces its own rows in every table.
    """

    def __init__(self, spark: SparkSession, out: str):
        self.purchases = Changelog(spark, f"{out}/purchases", ["localizer_id", "purchase_id"], combine="max")
        self.decisions = Changelog(spark, f"{out}/decisions", ["localizer_id"], combine="max")
        self.changes = Changelog(spark, f"{out}/changes", ["customer_id", "bought_at"], combine="sum")
        self.results = Changelog(spark, f"{out}/results", ["customer_id"])

    def start(self, purchases: DataFrame, corrections: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        events = booking_events(purchases, corrections)
        return run_stream(events.writeStream.foreachBatch(self.take), checkpoint, available_now)

    def take(self, events: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of events to the state, and what they change to the figures."""
        key = self.purchases.keys
        bought = events.where("purchase_id is not null").select(*key, "customer_id", "bought_at", "cents")
        # Bookings stay together, for amendments too.
        new = bought.repartition("localizer_id").dropDuplicates(key)
        if self.purchases.exists():
            new = new.join(self.purchases.rows(batch_id - 1).select(*key), key, "left_anti")
        self.purchases.write(new, batch_id)
        decision = F.max(F.struct("corrected_at", "correction_id", "action", "cents")).alias("decision")
        amended = events.where("correction_id is not null").groupBy("localizer_id").agg(decision)
        self.decisions.write(amended.select("localizer_id", "decision.*"), batch_id)

        before, after = self.decisions.current(batch_id - 1), self.decisions.current(batch_id)
        touched = self.decisions.rows(batch_id, batch_id).select("localizer_id")
        earlier = self.purchases.rows(batch_id - 1).join(touched, "localizer_id", "left_semi")
        added = self.purchases.rows(batch_id, batch_id).unionByName(earlier)
        self.write(counted_purchases(added, after, 1).unionByName(counted_purchases(earlier, before, -1)), batch_id)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        added = batch.groupBy("customer_id", "bought_at").agg(F.sum("purchases").alias("purchases"), F.sum("cents").alias("cents"))
        self.changes.write(added, batch_id)
        touched = batch.sparkSession.read.parquet(f"{self.changes.path}/batches/batch_id={batch_id}").select("customer_id").distinct()
        kept = self.changes.current(batch_id).join(touched, "customer_id", "left_semi")
        latest = F.max(F.when(F.col("purchases") > 0, F.timestamp_micros("bought_at").cast("timestamp_ntz"))).alias("latest")
        money = (F.sum("cents").cast("decimal(36, 0)") / 100).alias("money")
        self.results.write(kept.groupBy("customer_id").agg(latest, F.sum("purchases").alias("frequency"), money), batch_id)

    def compact(self) -> None:
        """Fold all batches so far into snapshots, so that later ones read little."""
        for table in (self.purchases, self.decisions, self.changes, self.results):
            table.compact()

    def read(self, as_of: str = "2025-09-10") -> DataFrame:
        """The figures of every customer who has a purchase left."""
        return rfm_from_state(self.results.current().where("frequency > 0"), as_of)


class AmendmentMatches:
    """Every amendment beside the purchases of its booking made within ``days`` of it, whichever arrives first.

    Each micro-batch is stored by month. New amendments meet all purchases so
    far, new purchases the amendments before them, both in one join. Only months
    within reach of the new rows are read, so what can no longer match drops out
    of the work, and a row that arrives very late still finds its match.
    """

    def __init__(self, spark: SparkSession, out: str, days: int = 180):
        self.spark, self.out, self.days = spark, out, days

    def start(self, purchases: DataFrame, corrections: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        bought = typed_purchases(purchases).select(
            "localizer_id", "purchase_id", F.col("exported_at").alias("at"), F.col("gmv_success").alias("amount")
        )
        amended = corrections.select(
            "localizer_id", "correction_id", "action", F.col("corrected_at").alias("at"), parse_amount("gmv_success").alias("amount")
        )
        both = bought.unionByName(amended, allowMissingColumns=True)
        return run_stream(both.writeStream.foreachBatch(self.write), checkpoint, available_now)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        kind = F.when(F.col("correction_id").isNull(), "purchase").otherwise("amendment")
        rows = batch.withColumns({"kind": kind, "month": F.date_format("at", "yyyyMM").cast("int")})
        rows.write.mode("overwrite").partitionBy("kind", "month").parquet(f"{self.out}/events/batch_id={batch_id}")
        reach = F.make_dt_interval(F.lit(self.days))
        new = self._events(batch_id, batch_id)
        first, last = new.agg(*[F.date_format(x, "yyyyMM").cast("int") for x in (F.min("at") - reach, F.max("at") + reach)]).first()
        near = self._events(0, batch_id).where(F.col("month").between(first or 0, last or 0))
        found = self._matched(near.where("kind = 'amendment'"), near.where("kind = 'purchase'"), batch_id)
        found.write.mode("overwrite").parquet(f"{self.out}/matches/batch_id={batch_id}")

    def _events(self, first: int, last: int) -> DataFrame:
        schema = (
            "localizer_id string, purchase_id long, at timestamp_ntz, amount decimal(18,2), correction_id long, "
            "action string, batch_id long, kind string, month int"
        )
        events = self.spark.read.schema(schema).option("basePath", f"{self.out}/events").parquet(f"{self.out}/events")
        return events.where(F.col("batch_id").between(first, last))

    def _matched(self, amended: DataFrame, bought: DataFrame, batch_id: int) -> DataFrame:
        """Matches of which at least one side came with the batch."""
        purchase = bought.select(
            "localizer_id", "purchase_id", F.col("at").alias("exported_at"), F.col("amount").alias("amount_before"),
            F.col("batch_id").alias("bought_in"),
        )
        new = F.greatest("batch_id", "bought_in") == batch_id
        apart = F.abs(F.timestamp_diff("MICROSECOND", "exported_at", "at")) <= self.days * 86_400_000_000
        # Amendments are few beside purchases, which then need no sorting.
        few = amended.drop("purchase_id").hint("shuffle_hash")
        return few.join(purchase, "localizer_id").where(new & apart).select(*self._columns())

    @staticmethod
    def _columns() -> list:
        return [
            "correction_id", "purchase_id", "localizer_id", "action", F.col("at").alias("corrected_at"), "amount_before",
            F.col("amount").alias("amount_after"),
        ]

    def read(self) -> DataFrame:
        """One row for each amendment and matching purchase, and one for each amendment without any."""
        # A purchase loaded again later is matched again.
        matches = self.spark.read.parquet(f"{self.out}/matches").drop("batch_id").dropDuplicates(["correction_id", "purchase_id"])
        amended = self._events(0, 2**62).where("kind = 'amendment'").withColumn("amount_before", F.lit(None).cast("decimal(18,2)"))
        return matches.unionByName(amended.join(matches, "correction_id", "left_anti").select(*self._columns()))


# Reference SQL (DuckDB dialect) for the final tables, over the landed tables.
AMENDED_RFM_SQL = f"""WITH {TYPED_PURCHASES_CTE},
deciding AS (SELECT localizer_id, arg_max(correction_id, (corrected_at, correction_id)) AS correction_id
             FROM purchase_corrections GROUP BY ALL),
kept AS (
  SELECT DISTINCT t.* EXCLUDE (gmv_success), c.action,
    CASE WHEN c.action IS NULL THEN t.gmv_success
         WHEN regexp_full_match(c.gmv_success, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST(c.gmv_success AS DECIMAL(18,2)) END AS amount
  FROM typed t LEFT JOIN deciding USING (localizer_id) LEFT JOIN purchase_corrections c USING (correction_id)
  WHERE fk_contact IS NOT NULL AND (c.action IS NULL OR c.action <> 'cancel'))
SELECT fk_contact AS customer_id,
  CAST(floor(date_diff('microsecond', max(purchase_datetime), TIMESTAMP '2025-09-10') / 86400000000.0) AS BIGINT) AS recency,
  count(*) AS frequency, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS monetary
FROM kept GROUP BY fk_contact"""

AMENDMENT_MATCHES_SQL = f"""WITH {TYPED_PURCHASES_CTE},
bought AS (SELECT DISTINCT purchase_id, localizer_id, gmv_success AS amount_before, exported_at FROM typed)
SELECT c.correction_id, b.purchase_id, c.localizer_id, c.action, c.corrected_at, b.amount_before,
  CASE WHEN regexp_full_match(c.gmv_success, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST(c.gmv_success AS DECIMAL(18,2)) END
    AS amount_after
FROM purchase_corrections c LEFT JOIN bought b ON b.localizer_id = c.localizer_id
  AND abs(date_diff('microsecond', b.exported_at, c.corrected_at)) <= 180 * 86400000000"""
