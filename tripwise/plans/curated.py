"""Curated purchases: restart-safe incremental loading and booking amendments.

Incremental load
    The landed table arrives in export batches (one ``exported_at`` value
    each). A run loads, in ``exported_at`` order, the batches newer than the
    newest already loaded, grouped into commits of bounded size. Each commit
    writes its rows to its own ``commit=<n>`` folder and then a log entry;
    readers only see logged commits, and a restarted run rewrites an unlogged
    commit folder from scratch, so a batch is never loaded twice. Rows are
    merged on ``purchase_id``: copies inside a commit collapse, and rows whose
    id is already loaded are skipped, checking only the loaded rows in the
    commit's id range (Parquet min/max statistics prune the rest).

Amendments
    The curated table keeps each purchase's loaded values, written once, and
    a log of deciding amendments per booking (the greatest ``(corrected_at,
    correction_id)``), merged on read. A merge writes only the decisions of
    the bookings it amends. Because the deciding amendment is a maximum,
    merging is idempotent and independent of the order and grouping of
    amendments; a cancelled purchase keeps its loaded values, so a later
    amendment restores it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.functions import parse_amount, parse_count
from tripwise.plans.tables import TYPED_PURCHASES_CTE
from tripwise.plans.workspace import run_dir
from tripwise.sources.changelog import Changelog
from tripwise.sources.purchases import TYPED_COLUMNS, read_table, typed_purchases

CURATED_COLUMNS = (
    "purchase_id",
    "localizer_id",
    "fk_contact",
    "purchase_date",
    "route",
    "gmv_success",
    "tickets",
    "last_correction_id",
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


# ---------------------------------------------------------------- incremental


class IncrementalPurchaseTable:
    """A curated purchases table at ``path`` loaded batch by batch from landed rows."""

    def __init__(self, spark: SparkSession, path: str, commit_rows: int = 5_000_000):
        self.spark = spark
        self.path = path
        self.data = f"{path}/data"
        self.log = f"{path}/log"
        self.commit_rows = commit_rows

    def commits(self) -> list:
        """Log entries of completed commits; an entry counts only once its write succeeded."""
        if not _exists(self.spark, self.log):
            return []
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(self.log)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = [
            st.getPath().toString()
            for st in fs.listStatus(hpath)
            if st.getPath().getName().startswith("entry=")
            and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        ]
        if not done:
            return []
        return sorted(self.spark.read.parquet(*done).collect(), key=lambda r: r["commit"])

    def read(self) -> DataFrame:
        done = [r["commit"] for r in self.commits()]
        if not done:
            return self.spark.createDataFrame([], typed_purchases_schema(self.spark))
        return (
            self.spark.read.option("basePath", self.data).parquet(self.data)
            .where(F.col("commit").isin(done))
            .select(*TYPED_COLUMNS)
        )

    def loaded_batches(self) -> list:
        """Export times of every batch recorded as loaded, oldest first."""
        return sorted(t for r in self.commits() for t in r["batches"])

    def pending_commits(self, raw: DataFrame) -> list[list]:
        """Export times of the batches of each commit still to load, oldest first."""
        done = self.commits()
        newest = max((r["last_exported_at"] for r in done), default=None)
        pending = raw if newest is None else raw.where(F.col("exported_at") > F.lit(newest))
        batches = sorted(pending.groupBy("exported_at").count().collect())
        groups, current, size = [], [], 0
        for b in batches:
            if current and size + b["count"] > self.commit_rows:
                groups.append(current)
                current, size = [], 0
            current.append(b["exported_at"])
            size += b["count"]
        if current:
            groups.append(current)
        return groups

    def load(self, raw: DataFrame, stop_after: int | None = None) -> DataFrame:
        """Load pending batches; ``stop_after`` commits at most that many (a partial run)."""
        done = self.commits()
        next_commit = max((r["commit"] for r in done), default=-1) + 1
        for i, batch_times in enumerate(self.pending_commits(raw)):
            if stop_after is not None and i >= stop_after:
                break
            loaded = [r["commit"] for r in done] + list(range(next_commit, next_commit + i))
            self._commit(raw, next_commit + i, batch_times, loaded)
        return self.read()

    def _commit(self, raw: DataFrame, commit: int, batch_times: list, loaded: list[int]) -> None:
        first, last = batch_times[0], batch_times[-1]
        rows = (
            typed_purchases(raw.where(F.col("exported_at").between(F.lit(first), F.lit(last))))
            .dropDuplicates(["purchase_id"])
        )
        bounds = rows.agg(F.min("purchase_id").alias("lo"), F.max("purchase_id").alias("hi")).collect()[0]
        if loaded and bounds["lo"] is not None:
            existing = (
                self.spark.read.option("basePath", self.data).parquet(self.data)
                .where(F.col("commit").isin(loaded) & F.col("purchase_id").between(bounds["lo"], bounds["hi"]))
                .select("purchase_id")
            )
            rows = rows.join(existing, "purchase_id", "left_anti")
        (
            rows.select(*TYPED_COLUMNS)
            .write.mode("overwrite")
            .parquet(f"{self.data}/commit={commit}")
        )
        entry = self.spark.createDataFrame(
            [(commit, first, last, batch_times)],
            "commit int, first_exported_at timestamp_ntz, last_exported_at timestamp_ntz, batches array<timestamp_ntz>",
        )
        entry.coalesce(1).write.mode("overwrite").parquet(f"{self.log}/entry={commit}")


def typed_purchases_schema(spark: SparkSession):
    empty = spark.createDataFrame(
        [],
        "purchase_id bigint, localizer_id string, fk_contact string, date_purchase string, time_purchase string, "
        "place_origin_departure string, place_destination_departure string, gmv_success string, "
        "total_tickets_quantity_success string, exported_at timestamp_ntz",
    )
    return typed_purchases(empty).schema


def purchases_incremental_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed batch into a fresh curated table and return the table."""
    table = IncrementalPurchaseTable(spark, run_dir(spark, "curated-purchases"))
    return table.load(read_table(spark, tables_dir, "ticket_purchases"))


# ---------------------------------------------------------------- amendments


def deciding_corrections(corrections: DataFrame) -> DataFrame:
    """(localizer_id, decision): each booking's greatest (corrected_at, correction_id) amendment.

    A ``max`` aggregate, combined map-side, so a booking with many amendments
    never gathers them in one place.
    """
    decision = F.struct(
        F.col("corrected_at"),
        F.col("correction_id"),
        F.col("action"),
        F.col("gmv_success").alias("gmv_text"),
        F.col("total_tickets_quantity_success").alias("tickets_text"),
    )
    return corrections.groupBy("localizer_id").agg(F.max(decision).alias("decision"))


_DECISION_TYPE = (
    "struct<corrected_at: timestamp_ntz, correction_id: bigint, action: string, gmv_text: string, tickets_text: string>"
)


def curated_view(state: DataFrame) -> DataFrame:
    """Purchases as amended: cancelled ones removed, updated ones with new amount and tickets."""
    d = F.col("decision")
    update = d.getField("action") == "update"
    amended = state.where(d.isNull() | (d.getField("action") != "cancel")).withColumns(
        {
            "gmv_success": F.when(update, parse_amount(d.getField("gmv_text"))).otherwise(F.col("loaded_gmv")),
            "tickets": F.coalesce(F.when(update, parse_count(d.getField("tickets_text"))), F.col("loaded_tickets")),
            "last_correction_id": d.getField("correction_id"),
        }
    )
    return amended.select(*CURATED_COLUMNS)


class AmendedPurchaseTable:
    """Curated purchases with booking amendments merged on read.

    The loaded purchases are written once under ``base``. Merging a set of
    amendments appends only each amended booking's deciding amendment to a
    changelog under ``decisions`` (one folder per merge, replaced if the same
    merge runs again). Reading joins the loaded purchases with each booking's
    greatest decision, so a merge writes in proportion to its amendments,
    never to the table, and merging is idempotent and order-free.
    ``compact()`` snapshots the decisions so reads stay bounded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.base = f"{path}/base"
        self.decisions = Changelog(spark, f"{path}/decisions", ["localizer_id"], combine="max")

    def initialize(self, purchases: DataFrame, deduplicated: bool = False) -> None:
        """Write the loaded purchases, one row per ``purchase_id``.

        Pass ``deduplicated=True`` for input that already holds one row per
        id, such as an :class:`IncrementalPurchaseTable`; that skips the
        shuffle on ``purchase_id`` that deduplication needs.
        """
        if not deduplicated:
            purchases = purchases.dropDuplicates(["purchase_id"])
        rows = purchases.select(
            "purchase_id",
            "localizer_id",
            "fk_contact",
            "purchase_date",
            "route",
            F.col("gmv_success").alias("loaded_gmv"),
            F.col("tickets").alias("loaded_tickets"),
        )
        rows.write.mode("overwrite").parquet(self.base)

    def merge(self, corrections: DataFrame, batch_id: int | None = None) -> None:
        """Record the deciding amendment of each booking in ``corrections``.

        Every merge adds to those before. A stream passes its ``batch_id``, so
        that a replayed micro-batch replaces itself.
        """
        self.decisions.write(deciding_corrections(corrections), batch_id)

    def compact(self) -> int | None:
        return self.decisions.compact()

    def read_state(self) -> DataFrame:
        base = self.spark.read.parquet(self.base)
        if not self.decisions.exists():
            return base.withColumn("decision", F.lit(None).cast(_DECISION_TYPE))
        return base.join(self.decisions.current(), "localizer_id", "left")

    def read(self) -> DataFrame:
        return curated_view(self.read_state())


def purchase_corrections_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated purchases with every booking amendment merged in."""
    purchases = typed_purchases(read_table(spark, tables_dir, "ticket_purchases"))
    corrections = read_table(spark, tables_dir, "purchase_corrections")
    table = AmendedPurchaseTable(spark, run_dir(spark, "amended-purchases"))
    table.initialize(purchases)
    table.merge(corrections)
    return table.read()


# Reference SQL (DuckDB dialect) for the final curated tables, over the landed
# tables registered as views; the test suite compares the jobs with it.

PURCHASES_INCREMENTAL_LOAD_SQL = f"""WITH {TYPED_PURCHASES_CTE}
SELECT purchase_id, localizer_id, fk_contact, purchase_date, purchase_datetime, route, gmv_success, tickets, exported_at
FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY exported_at) AS pos FROM typed)
WHERE pos = 1"""

PURCHASE_CORRECTIONS_UPSERT_SQL = f"""WITH {TYPED_PURCHASES_CTE},
base AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY exported_at) AS pos FROM typed)
         WHERE pos = 1),
deciding AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY localizer_id ORDER BY corrected_at DESC, correction_id DESC) AS pos
                 FROM purchase_corrections) WHERE pos = 1)
SELECT b.purchase_id, b.localizer_id, b.fk_contact, b.purchase_date, b.route,
  CASE WHEN d.action = 'update'
       THEN CASE WHEN regexp_full_match(d.gmv_success, '-?[0-9]+(\\.[0-9]{{1,2}})?')
                 THEN TRY_CAST(d.gmv_success AS DECIMAL(18,2)) END
       ELSE b.gmv_success END AS gmv_success,
  coalesce(CASE WHEN d.action = 'update' AND regexp_full_match(d.total_tickets_quantity_success, '[0-9]+')
                THEN TRY_CAST(d.total_tickets_quantity_success AS INTEGER) END, b.tickets) AS tickets,
  d.correction_id AS last_correction_id
FROM base b LEFT JOIN deciding d ON b.localizer_id = d.localizer_id
WHERE d.action IS NULL OR d.action <> 'cancel'"""
