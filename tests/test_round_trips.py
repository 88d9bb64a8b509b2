"""Outbound and return trips, against a search through all earlier purchases."""

from __future__ import annotations

import datetime as dt
import random

from landed import tables_dir

from tripwise.operators.round_trips import pair_round_trips
from tripwise.plans import insights

TRIPS = "purchase_id long, fk_contact string, origin string, destination string, purchase_date date"


def expected(rows):
    """Every purchase looks for the earliest unpaired opposite one."""
    used, pairs = set(), set()
    rows = sorted(rows, key=lambda r: (r[4], r[0]))
    for i, (number, customer, origin, destination, date) in enumerate(rows):
        for earlier in rows[:i]:
            opposite = earlier[1:4] == (customer, destination, origin) and origin != destination
            if opposite and earlier[0] not in used and (date - earlier[4]).days <= 30:
                used |= {earlier[0], number}
                pairs.add((earlier[0], number, customer, destination, origin, earlier[4], date))
                break
    return pairs


def test_every_purchase_pairs_once(spark):
    chance = random.Random(4)
    day = dt.date(2024, 1, 1)
    places = ["A", "B", "A - B", "b", "Á"]
    rows = [
        (i, chance.choice("xyz"), chance.choice(places), chance.choice(places), day + dt.timedelta(days=chance.randrange(300)))
        for i in range(1500)
    ]
    found = pair_round_trips(spark.createDataFrame(rows, TRIPS)).collect()
    assert len(found) > 100 and set(map(tuple, found)) == expected(rows)


def test_landed_purchases(spark):
    folder = tables_dir("sf0.01")
    landed = spark.read.parquet(f"{folder}/ticket_purchases.parquet").dropDuplicates(["purchase_id"])
    places = {r.purchase_id: r for r in landed.collect()}
    found = insights.round_trip_pairs(spark, folder).collect()
    ids = [i for r in found for i in (r.outbound_purchase_id, r.return_purchase_id)]
    assert found and len(ids) == len(set(ids))
    for r in found:
        out, back = places[r.outbound_purchase_id], places[r.return_purchase_id]
        assert (out.place_origin_departure, out.place_destination_departure) == (r.origin, r.destination)
        assert (back.place_destination_departure, back.place_origin_departure) == (r.origin, r.destination)
        assert out.place_origin_return is None and back.place_destination_return is None
        assert out.fk_contact == back.fk_contact and 0 <= (r.return_date - r.outbound_date).days <= 30
