"""Pairing an outbound purchase with the return trip that was bought separately."""

from __future__ import annotations

import datetime as dt
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS = 30
PAIRS = (
    "outbound_purchase_id long, return_purchase_id long, fk_contact string, origin string, destination string, "
    "outbound_date date, return_date date"
)


def pair_round_trips(trips: DataFrame, days: int = DAYS) -> DataFrame:
    """Pairs among ``trips`` (purchase_id, fk_contact, origin, destination, purchase_date), each used once at most.

    In order of date and id, a trip is the return of the earliest unpaired one
    in the opposite direction of up to ``days`` before; without one it may
    become an outbound trip itself.

    Trips of one customer between two places pass through a task one by one,
    sorted by Spark. Only unpaired ones of the last ``days`` are held, and
    these all go in one direction, as an opposite one would have been paired.
    So memory does not grow with an account's purchases.
    """
    ends = [F.least("origin", "destination").alias("low"), F.greatest("origin", "destination").alias("high")]
    group = ["fk_contact", "low", "high"]
    columns = ["purchase_date", "purchase_id", *group, "origin"]
    ordered = (
        trips.where("origin <> destination")
        .select("purchase_date", "purchase_id", "fk_contact", *ends, "origin")
        .repartition(*group)
        .sortWithinPartitions(*group, "purchase_date", "purchase_id")
    )

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, reach = None, deque(), dt.timedelta(days=days)
        for batch in batches:
            found = []
            for date, number, customer, low, high, origin in zip(*(batch.column(c).to_pylist() for c in columns)):
                if (customer, low, high) != current:
                    current = (customer, low, high)
                    waiting.clear()
                while waiting and date - waiting[0][0] > reach:
                    waiting.popleft()
                if waiting and waiting[0][2] != origin:
                    outbound_date, outbound, start = waiting.popleft()
                    found.append((outbound, number, customer, start, origin, outbound_date, date))
                else:
                    waiting.append((date, number, origin))
            rows = [dict(zip(schema.names, row)) for row in found]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([
        ("outbound_purchase_id", pa.int64()), ("return_purchase_id", pa.int64()), ("fk_contact", pa.string()),
        ("origin", pa.string()), ("destination", pa.string()), ("outbound_date", pa.date32()), ("return_date", pa.date32()),
    ])
    return ordered.mapInArrow(paired, PAIRS)
