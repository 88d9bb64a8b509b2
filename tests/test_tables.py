"""Typed, clean and sequence jobs against their reference SQL, on every test scale."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows
from landed import tables_dir
from tripwise.plans import curated as C
from tripwise.plans import exports as X
from tripwise.plans import next_trip as N
from tripwise.plans import repurchase as P
from tripwise.plans import segmentation as S
from tripwise.plans import tables as T

JOBS = [
    ("purchases_typed", T.purchases_typed, T.PURCHASES_TYPED_SQL),
    ("purchases_clean", T.purchases_clean, T.PURCHASES_CLEAN_SQL),
    ("purchase_rejects", T.purchase_rejects, T.PURCHASE_REJECTS_SQL),
    ("customer_rfm", T.customer_rfm, T.CUSTOMER_RFM_SQL),
    ("route_counts", T.route_counts, T.ROUTE_COUNTS_SQL),
    ("top_routes", T.top_routes, T.TOP_ROUTES_SQL),
    ("top_route_purchases", T.top_route_purchases, T.TOP_ROUTE_PURCHASES_SQL),
    ("purchase_successors", T.purchase_successors, T.PURCHASE_SUCCESSORS_SQL),
    ("last_transitions", T.last_transitions, T.LAST_TRANSITIONS_SQL),
    ("customer_latest_route", T.customer_latest_route, T.CUSTOMER_LATEST_ROUTE_SQL),
    ("route_transition_counts", T.route_transition_counts, T.ROUTE_TRANSITION_COUNTS_SQL),
    ("route_label_codes", T.route_label_codes, T.ROUTE_LABEL_CODES_SQL),
    ("purchases_incremental_load", C.purchases_incremental_load, C.PURCHASES_INCREMENTAL_LOAD_SQL),
    ("purchase_corrections_upsert", C.purchase_corrections_upsert, C.PURCHASE_CORRECTIONS_UPSERT_SQL),
    ("repurchase_examples", P.repurchase_examples_job, P.REPURCHASE_EXAMPLES_SQL),
    ("next_route_baseline_report", N.next_route_baseline_report, N.NEXT_ROUTE_BASELINE_REPORT_SQL),
    ("rfm_zscores", S.rfm_zscores_job, S.RFM_ZSCORES_SQL),
    ("transition_holdout_split", N.transition_holdout_split, N.TRANSITION_HOLDOUT_SPLIT_SQL),
    ("export_files_ingest", X.export_files_ingest, X.EXPORT_FILES_INGEST_SQL),
    ("export_line_quarantine", X.export_line_quarantine, X.EXPORT_LINE_QUARANTINE_SQL),
]

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    folder = tables_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(job(spark, folder), sql, folder)


def test_clean_and_rejects_partition_the_input(spark):
    folder = tables_dir("sf0.01")
    n = T.purchases_typed(spark, folder).count()
    assert T.purchases_clean(spark, folder).count() + T.purchase_rejects(spark, folder).count() == n
