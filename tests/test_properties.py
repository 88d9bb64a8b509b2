"""Property checks: parsers against plain-Python rules, and results independent of partitioning."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from landed import tables_dir
from tripwise.functions import parse_amount, parse_day_first_date, parse_purchase_datetime
from tripwise.operators import routes as R
from tripwise.operators.rfm import rfm
from tripwise.sources.purchases import clean_purchases, read_table, typed_purchases

AMOUNT = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")
DATE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
TIME = re.compile(r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})")

# Made-up text mixing well-formed and malformed amounts, dates and times.
pieces = st.sampled_from(["0", "1", "9", "12", "31", "2", "29", "2024", "0023", "/", ":", ".", ",", "-", " ", "a", "24"])
texts = st.lists(pieces, min_size=0, max_size=7).map("".join)


def python_amount(text):
    if text is None or not AMOUNT.fullmatch(text):
        return None
    value = decimal.Decimal(text)
    return None if abs(value) >= decimal.Decimal(10) ** 16 else value.quantize(decimal.Decimal("0.01"))


def python_date(text):
    m = DATE.fullmatch(text or "")
    if not m:
        return None
    try:
        return dt.date(int(m[3]), int(m[2]), int(m[1]))
    except ValueError:
        return None


def python_datetime(date_text, time_text):
    d = python_date(date_text)
    m = TIME.fullmatch(time_text or "")
    if d is None or not m:
        return None
    h, mi, s = int(m[1]), int(m[2]), int(m[3])
    if h > 23 or mi > 59 or s > 59:
        return None
    return dt.datetime(d.year, d.month, d.day, h, mi, s)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(texts, texts, texts), min_size=1, max_size=60))
def test_parsers_follow_the_reading_rules(spark, rows):
    df = spark.createDataFrame(rows, "a string, d string, t string")
    date = parse_day_first_date("d")
    got = df.select(parse_amount("a"), date, parse_purchase_datetime(date, "t")).collect()
    for (a, d, t), r in zip(rows, got):
        assert r[0] == python_amount(a)
        assert r[1] == python_date(d)
        assert r[2] == python_datetime(d, t)


def test_results_do_not_depend_on_partitioning(spark):
    raw = read_table(spark, tables_dir("sf0.01"), "ticket_purchases")
    shuffled = raw.repartition(13)

    def rows(df):
        return sorted(map(tuple, df.collect()), key=str)

    for build in (
        lambda r: rfm(typed_purchases(r)),
        lambda r: R.purchase_successors(R.top_route_purchases(clean_purchases(typed_purchases(r)))),
        lambda r: R.last_transitions(R.top_route_purchases(clean_purchases(typed_purchases(r)))),
        lambda r: R.latest_purchase(clean_purchases(typed_purchases(r))),
    ):
        assert rows(build(raw)) == rows(build(shuffled))


def test_sort_purchases_orders_by_customer_date_and_id(spark):
    clean = clean_purchases(typed_purchases(read_table(spark, tables_dir("sf0.001"), "ticket_purchases")))
    keys = [(r["fk_contact"], r["purchase_date"], r["purchase_id"]) for r in R.sort_purchases(clean).collect()]
    assert keys == sorted(keys)
