"""Reports and scores beyond the models, against reference SQL and their laws."""

from __future__ import annotations

import pytest
from compare import assert_same_rows
from landed import tables_dir
from pyspark.sql import functions as F

from tripwise.plans import exports, insights, next_trip, offers, repurchase, run, segmentation, tables


@pytest.mark.parametrize(
    "job,sql",
    [
        (insights.route_seasonality, insights.ROUTE_SEASONALITY_SQL),
        (insights.customer_route_affinity, insights.CUSTOMER_ROUTE_AFFINITY_SQL),
        (insights.carrier_share_by_route, insights.CARRIER_SHARE_BY_ROUTE_SQL),
        (insights.cohort_retention, insights.COHORT_RETENTION_SQL),
        (insights.sales_subtotals, insights.SALES_SUBTOTALS_SQL),
    ],
)
def test_reports_match_their_reference_sql(spark, job, sql):
    assert_same_rows(job(spark, tables_dir("sf0.01")), sql, tables_dir("sf0.01"))


def test_channels_cover_every_exported_purchase(spark):
    folder = tables_dir("sf0.01")
    found = insights.channel_sales(spark, folder).collect()
    assert len({r.channel for r in found}) == len(found) > 1
    rows = exports.export_files_ingest(spark, folder)
    total = rows.agg(F.count(F.lit(1)), F.sum("gmv_success").cast("double")).first()
    assert sum(r.purchases for r in found) == total[0]
    assert sum(r.revenue for r in found) == pytest.approx(total[1])


def test_offers_join_the_single_jobs(spark):
    folder = tables_dir("sf0.001")
    found = {r.customer_id: tuple(r)[1:] for r in offers.customer_offers_export(spark, folder).collect()}
    again = {r.customer_id: tuple(r)[1:] for r in offers.customer_offers_export(spark, folder).collect()}
    assert found == again
    segments = {r.customer_id: r.segment for r in segmentation.customer_segments(spark, folder).collect()}
    scores = {r.customer_id: r for r in repurchase.repurchase_current_scores(spark, folder).collect()}
    routes = {r.fk_contact: tuple(r)[1:] for r in next_trip.next_route_recommendation(spark, folder).collect()}
    assert set(found) == set(segments)
    for customer, (segment, week, month, *route) in found.items():
        assert segment == segments[customer]
        assert tuple(route) == routes.get(customer, (None, None))
        own = scores.get(customer)
        assert (week is None) == (own is None)
        if own:
            assert 0 <= own.probability_7d <= 1 and 0 <= own.probability_30d <= 1
            assert (week, month) == pytest.approx((own.probability_7d, own.probability_30d), abs=1e-9)


def test_calibration_counts_every_held_out_customer(spark):
    folder = tables_dir("sf0.01")
    found = repurchase.repurchase_calibration(spark, folder).collect()
    for days in (7, 30):
        own = sorted((r for r in found if r.horizon_days == days), key=lambda r: r.decile)
        held_out = repurchase.repurchase_forecast(repurchase.repurchase_examples_job(spark, folder), f"label_{days}d")
        n, bought = held_out.agg(F.count(F.lit(1)), F.sum("label")).first()
        assert own[0].decile == 1 and sum(r.customers for r in own) == n
        assert sum(r.customers * r.observed_rate for r in own) == pytest.approx(bought)
        assert all(a.predicted_rate < b.predicted_rate for a, b in zip(own, own[1:]))


def test_migration_counts_customers_of_both_dates(spark):
    folder = tables_dir("sf0.01")
    found = offers.segment_migration(spark, folder).collect()
    typed = tables.purchases_typed(spark, folder)
    assert sum(r.customers for r in found) == repurchase.repurchase_examples(typed, tables.AS_OF, ()).count()
    assert sum(r.customers for r in found if r.from_segment) == repurchase.repurchase_examples(typed).count()
    assert all(r.to_segment for r in found)


def test_names_an_analyst_gives(spark):
    found = segmentation.customer_segments_given_names(spark, tables_dir("sf0.001"), ("a", "b", "c")).collect()
    assert {(r.cluster, r.segment) for r in found if r.recency is not None} <= {(0, "a"), (1, "b"), (2, "c")}
    assert all(r.segment is None for r in found if r.recency is None)


def test_run_from_export_files(spark):
    folder = tables_dir("sf0.01")
    found = run.customer_analytics_from_files(spark, folder)
    rows = exports.export_files_ingest(spark, folder).where("fk_contact is not null")
    expected = {r.fk_contact: r.n for r in rows.groupBy("fk_contact").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {r.customer_id: r.frequency for r in found.collect()} == expected
