"""Small hand-built purchase tables with the dirt of real exports.

All rows are made up for the tests. They cover a leap day, unpadded dates,
an exact midnight, a purchase after the reference date, decimal commas,
junk amounts, a missing customer, a missing place and a missing time.
"""

from __future__ import annotations

import datetime as dt

RAW_COLUMNS = (
    "purchase_id bigint, localizer_id string, fk_contact string, date_purchase string, time_purchase string, "
    "place_origin_departure string, place_destination_departure string, place_origin_return string, "
    "place_destination_return string, fk_departure_ota_bus_company string, fk_return_ota_bus_company string, "
    "gmv_success string, total_tickets_quantity_success string, exported_at timestamp_ntz"
)

# (purchase_id, customer, date, time, origin, destination, amount)
DIRTY = [
    (1, "c1", "20/12/2023", "08:00:00", "A", "B", "100.00"),
    (2, "c1", "03/01/2024", "09:30:00", "B", "A", "50.50"),
    (3, "c1", "10/01/2024", "10:00:00", "X", "Y", "10.00"),
    (4, "c1", "29/02/2024", "23:59:59", "A", "B", "20.00"),
    (5, "c2", "31/12/2023", "18:00:00", "A", "B", "30.00"),
    (6, "c2", "31/12/2023", "07:00:00", "B", "A", "40.00"),
    (7, "c3", "1/12/2023", "9:05:00", "A", "B", "12,5"),
    (8, "c3", "08/01/2024", "00:00:00", "B", "A", "abc"),
    (9, None, "05/01/2024", "12:00:00", "A", "B", "99.00"),
    (10, "c4", "09/09/2025", "18:00:00", None, "B", "15.00"),
    (11, "c5", "10/09/2025", "06:00:00", "A", "C", "-5.00"),
    (12, "c6", "15/06/2024", None, "A", "B", "25.00"),
]


def dirty_purchases(spark):
    exported = dt.datetime(2025, 9, 11, 3, 0)
    rows = [
        (pid, f"loc{pid}", c, d, t, o, dst, None, None, "carrier", None, amount, "1", exported)
        for pid, c, d, t, o, dst, amount in DIRTY
    ]
    return spark.createDataFrame(rows, RAW_COLUMNS)
