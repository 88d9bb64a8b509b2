"""Versions of bookings, against SQL, a plain replay and the amended table."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from compare import assert_same_rows, rows_of_spark
from landed import tables_dir

from tripwise.plans import bookings, curated

PURCHASES = (
    "purchase_id bigint, localizer_id string, exported_at timestamp_ntz, gmv_success decimal(18,2), tickets int"
)
CORRECTIONS = (
    "correction_id bigint, localizer_id string, corrected_at timestamp_ntz, action string, gmv_success string, "
    "total_tickets_quantity_success string"
)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_versions_match_their_reference_sql(spark, scale):
    folder = tables_dir(scale)
    assert_same_rows(bookings.booking_history(spark, folder), bookings.BOOKING_HISTORY_SQL, folder)


def test_last_versions_are_the_amended_bookings(spark):
    folder = tables_dir("sf0.01")
    last = bookings.bookings_at(bookings.booking_history(spark, folder), dt.datetime(2100, 1, 1))
    amended = curated.purchase_corrections_upsert(spark, folder)
    assert rows_of_spark(last) == rows_of_spark(amended.select(*last.columns))


def test_cancelled_and_restored(spark):
    """Made-up amendments: before the export, two at one time, cancelled and then restored, of no purchase."""
    day = [dt.datetime(2025, 1, d) for d in range(1, 10)]
    purchases = [(1, "a", day[2], Decimal("10.00"), 2), (1, "a", day[2], Decimal("10.00"), 2), (2, "a", day[5], None, None),
                 (3, "b", day[0], Decimal("5.00"), 1)]
    corrections = [
        (1, "a", day[1], "update", "7.00", None), (2, "a", day[4], "update", "8.00", "3"), (3, "a", day[4], "cancel", None, None),
        (4, "a", day[6], "update", "x", None), (5, "c", day[3], "cancel", None, None),
    ]
    versions = bookings.booking_versions(spark.createDataFrame(purchases, PURCHASES), spark.createDataFrame(corrections, CORRECTIONS))
    found = sorted(tuple(r)[:1] + tuple(r)[2:] for r in versions.collect())
    assert found == [
        (1, day[2], day[4], False, Decimal("7.00"), 2, 1),
        (1, day[4], day[6], True, None, None, 3),
        (1, day[6], None, False, None, 2, 4),
        (2, day[5], day[6], True, None, None, 3),
        (2, day[6], None, False, None, None, 4),
        (3, day[0], None, False, Decimal("5.00"), 1, None),
    ]
    at = {d: sorted(r.purchase_id for r in bookings.bookings_at(versions, d).collect()) for d in (day[0], day[3], day[5], day[8])}
    assert at == {day[0]: [3], day[3]: [1, 3], day[5]: [3], day[8]: [1, 2, 3]}
