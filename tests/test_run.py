"""The full analytics run: four outputs, replaced on a rerun."""

from __future__ import annotations

import os

from landed import tables_dir
from tripwise.plans import tables
from tripwise.plans.run import customer_analytics


def test_rerun_replaces_every_output(spark, scratch_dir):
    folder = tables_dir("sf0.001")
    out = os.path.join(scratch_dir, "run")
    first = {r["output"]: r["rows"] for r in customer_analytics(spark, folder, out, segment_table="run_segments").collect()}
    second = {r["output"]: r["rows"] for r in customer_analytics(spark, folder, out, segment_table="run_segments").collect()}
    assert first == second
    assert spark.table("run_segments").count() == first["segments"] == tables.customer_rfm(spark, folder).count()
    segments = spark.read.options(sep=";", header="true").csv(os.path.join(out, "clientes_segmentados.csv"))
    assert segments.count() == first["segments"]
    for name, key in (("next_trip", "previsoes_finais.csv"), ("repurchase_7d", "repurchase_7d"),
                      ("repurchase_30d", "repurchase_30d")):
        written = spark.read.options(sep=";", header="true").csv(os.path.join(out, key))
        assert written.count() == first[name]
