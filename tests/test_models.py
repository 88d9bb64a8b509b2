"""Model, split and metric behaviour on small tables with known answers."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tripwise.operators.features import fit_standardizer, holdout_size, holdout_split, partitions_for, standardize
from tripwise.operators.metrics import binary_metrics, classification_report
from tripwise.operators.next_route import NextRouteModel, NotEnoughTrainingRows, knn_days
from tripwise.operators.segments import AT_RISK, CASUAL, LOYAL, VIP, kmeans_clusters, segment_names
from tripwise.plans.repurchase import repurchase_forecast
from tripwise.plans.segmentation import segment_customers


def test_holdout_size_is_exact_ceiling():
    assert [holdout_size(n) for n in (0, 1, 4, 5, 6, 10, 11)] == [0, 1, 1, 1, 2, 2, 3]


def test_holdout_split_is_exact_and_ignores_partitioning(spark):
    keys = spark.createDataFrame([(f"k{i:04d}", i % 7) for i in range(1003)], "key string, feature int")
    a = holdout_split(keys, "key")
    b = holdout_split(keys.repartition(13, "feature").orderBy(F.rand(3)), "key")
    test_a = {r["key"] for r in a.where("is_test").collect()}
    test_b = {r["key"] for r in b.where("is_test").collect()}
    assert len(test_a) == 201 and test_a == test_b
    md5_order = sorted(keys.select("key", F.md5(F.concat(F.lit("42:"), "key")).alias("h")).collect(),
                       key=lambda r: (r["h"], r["key"]))
    assert test_a == {r["key"] for r in md5_order[:201]}


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    out = standardize(df, fit_standardizer(df, ["x", "c"])).orderBy("x").collect()
    assert [round(r["x_z"], 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r["c_z"] for r in out] == [0.0, 0.0, 0.0]


def test_knn_days_breaks_distance_ties_by_smaller_key(spark):
    train = spark.createDataFrame(
        [(1, "r0", 2), (2, "r0", 4), (3, "r1", 6), (4, "r1", 8), (5, "r2", 11), (6, "r2", 20), (7, "r5", 30)],
        "fk_contact int, route string, days_until_next_purchase int",
    )
    # Routes r0, r1, r2, r5 get codes 0, 1, 2, 3; code 3 stands in for the fixture's code 5.
    got = {r["route"]: r["predicted_days_raw"] for r in knn_days(train, ["r0", "r1", "r2", "r5"], 5).collect()}
    assert got["r0"] == pytest.approx(6.2)
    assert got["r1"] == pytest.approx(6.2)


def test_knn_days_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(i, f"r{rng.randrange(6)}", rng.randrange(100)) for i in range(60)]
    train = spark.createDataFrame(rows, "fk_contact int, route string, days_until_next_purchase int")
    routes = sorted({r[1] for r in rows})
    code = {r: i for i, r in enumerate(routes)}
    got = {r["route"]: r["predicted_days_raw"] for r in knn_days(train, routes, 5).collect()}
    for route in routes:
        near = sorted(rows, key=lambda r: (abs(code[r[1]] - code[route]), r[0]))[:5]
        assert got[route] == pytest.approx(sum(r[2] for r in near) / 5)


def test_knn_days_needs_enough_training_rows(spark):
    train = spark.createDataFrame([(1, "a", 3)], "fk_contact int, route string, days_until_next_purchase int")
    with pytest.raises(NotEnoughTrainingRows):
        knn_days(train, ["a"], 5)


def test_classification_report_values(spark):
    pairs = [("0", "0"), ("0", "0"), ("0", "1"), ("1", "1"), ("2", "1"), ("0", "3")]
    df = spark.createDataFrame(pairs, "actual string, predicted string")
    got = {r["label"]: r for r in classification_report(df, "actual", "predicted").collect()}
    expect = {
        "0": (1.0, 0.5, 0.666667, 4),
        "1": (0.333333, 1.0, 0.5, 1),
        "2": (0.0, 0.0, 0.0, 1),
        "3": (0.0, 0.0, 0.0, 0),
        "macro avg": (0.333333, 0.375, 0.291667, 6),
        "weighted avg": (0.722222, 0.5, 0.527778, 6),
    }
    for label, (p, r, f1, support) in expect.items():
        row = got[label]
        assert (round(row["precision"], 6), round(row["recall"], 6), round(row["f1"], 6), row["support"]) == (
            p, r, f1, support)
    assert got["accuracy"]["f1"] == 0.5 and got["accuracy"]["precision"] is None and got["accuracy"]["support"] == 6


def test_route_codes_follow_code_points(spark):
    from tripwise.operators.routes import route_codes

    df = spark.createDataFrame([(x,) for x in ["b", "b", "a", "Z", "Á"]], "next_route string")
    assert {r["route"]: r["code"] for r in route_codes(df).collect()} == {"Z": 0, "a": 1, "b": 2, "Á": 3}


def _cycle_transitions(spark):
    # Made-up customers: each of three routes is always followed by the next one in a cycle.
    routes = ["A - B", "B - C", "C - A"]
    rows = [(f"c{r}{i:03d}", routes[r], routes[(r + 1) % 3], 5, 10.0) for r in range(3) for i in range(100)]
    return spark.createDataFrame(rows, "fk_contact string, route string, next_route string, "
                                       "days_until_next_purchase int, gmv_success double")


@pytest.mark.parametrize("encoding", ["code", "onehot"])
def test_route_model_learns_a_planted_cycle(spark, encoding):
    data = _cycle_transitions(spark)
    model = NextRouteModel(encoding=encoding).fit(data)
    table = {r["route"]: r["predicted_route"] for r in model.predictions().collect()}
    assert table == {"A - B": "B - C", "B - C": "C - A", "C - A": "A - B"}
    scored = model.predict(spark.createDataFrame([("x", "A - B"), ("y", "Q - R")], "fk_contact string, route string"))
    got = {r["fk_contact"]: r["predicted_route"] for r in scored.collect()}
    assert got == {"x": "B - C", "y": None}


def test_segment_names_follow_profiles():
    profiles = [(0, 20.0, 1.0, 90.0), (1, 700.0, 1.0, 80.0), (2, 10.0, 40.0, 9000.0), (3, 30.0, 15.0, 1500.0)]
    assert segment_names(profiles) == {2: VIP, 1: AT_RISK, 3: LOYAL, 0: CASUAL}
    assert segment_names([(0, 5.0, 1.0, 10.0), (1, 5.0, 1.0, 10.0)]) == {0: VIP, 1: AT_RISK}
    with pytest.raises(ValueError):
        segment_names([(i, 5.0, 1.0, 10.0) for i in range(5)])


def test_other_numbers_of_segments_need_names(spark):
    customers = spark.createDataFrame([(f"c{i}", i, i % 7, float(i)) for i in range(40)], "customer_id string, recency long, frequency long, monetary double")
    for names in (None, ["a", "b"]):
        with pytest.raises(ValueError):
            segment_customers(customers, k=5, names=names)
    found = segment_customers(customers, k=5, names=list("abcde")).select("segment").distinct().collect()
    assert {r.segment for r in found} == set("abcde")


def test_planted_segments_are_recovered_and_named(spark):
    # Made-up customers around four RFM profiles, with small jitter.
    rng = random.Random(42)
    centres = {VIP: (10, 40, 9000), AT_RISK: (700, 1, 80), LOYAL: (30, 15, 1500), CASUAL: (20, 1, 90)}
    rows = []
    for name, (r, f, m) in centres.items():
        for i in range(50):
            rows.append((f"{name}-{i}", r + rng.randint(-3, 3), max(1, f + rng.randint(-1, 1)), m * (1 + rng.uniform(-0.02, 0.02)), name))
    rfm_df = spark.createDataFrame(rows, "customer_id string, recency bigint, frequency bigint, monetary double, truth string")
    got = segment_customers(rfm_df.drop("truth")).join(rfm_df.select("customer_id", "truth"), "customer_id")
    assert got.where(F.col("segment") != F.col("truth")).count() == 0


def test_kmeans_law_and_partition_independence(spark):
    rng = random.Random(1)
    rows = [(f"k{i}", rng.gauss(0, 1), rng.gauss(0, 1), rng.gauss(0, 1)) for i in range(400)]
    points = spark.createDataFrame(rows, "customer_id string, recency_z double, frequency_z double, monetary_z double")
    a = {r["customer_id"]: r["cluster"] for r in kmeans_clusters(points).collect()}
    b = {r["customer_id"]: r["cluster"] for r in kmeans_clusters(points.repartition(5).orderBy(F.rand(9))).collect()}
    assert a == b and len(set(a.values())) <= 4
    coords = {r[0]: r[1:] for r in rows}
    means = {}
    for c in set(a.values()):
        members = [coords[k] for k, v in a.items() if v == c]
        means[c] = [sum(x[j] for x in members) / len(members) for j in range(3)]
    for k, c in a.items():
        own = sum((coords[k][j] - means[c][j]) ** 2 for j in range(3))
        assert all(own <= sum((coords[k][j] - m[j]) ** 2 for j in range(3)) + 1e-6 for m in means.values())


def test_repurchase_model_learns_a_planted_rule(spark):
    # Made-up customers: recent buyers come back within the horizon, lapsed ones do not.
    rng = random.Random(3)
    rows = [(f"n{i}", rng.randint(0, 9), rng.randint(1, 5), 100.0, 1) for i in range(150)]
    rows += [(f"o{i}", rng.randint(101, 900), rng.randint(1, 5), 100.0, 0) for i in range(150)]
    ex = spark.createDataFrame(rows, "customer_id string, recency bigint, frequency bigint, monetary double, label_7d int")
    out = repurchase_forecast(ex, "label_7d")
    assert out.count() == 60
    assert out.where(F.col("prediction") != F.col("label")).count() == 0
    metrics = binary_metrics(out).collect()[0]
    assert metrics["accuracy"] == 1.0 and metrics["area_under_roc"] == 1.0


def test_repurchase_one_class_training_predicts_that_class(spark):
    rows = [(f"c{i}", i, 1, 10.0, 0) for i in range(20)]
    ex = spark.createDataFrame(rows, "customer_id string, recency bigint, frequency bigint, monetary double, label_7d int")
    out = repurchase_forecast(ex, "label_7d").collect()
    assert len(out) == 4 and all(r["prediction"] == 0 and r["probability"] == 0.0 for r in out)
    assert binary_metrics(repurchase_forecast(ex, "label_7d")).collect()[0]["area_under_roc"] is None


def test_segments_on_landed_data_satisfy_the_nearest_mean_law(spark):
    from landed import tables_dir
    from tripwise.plans import tables as T
    from tripwise.plans.segmentation import rfm_zscores

    rfm_df = T.customer_rfm(spark, tables_dir("sf0.01"))
    seg = segment_customers(rfm_df).join(rfm_zscores(rfm_df), "customer_id").collect()
    names = {r["segment"] for r in seg}
    assert len(names) <= 4
    groups: dict[str, list] = {}
    for r in seg:
        groups.setdefault(r["segment"], []).append((r["recency_z"], r["frequency_z"], r["monetary_z"]))
    means = {s: [sum(p[j] for p in pts) / len(pts) for j in range(3)] for s, pts in groups.items()}
    for s, pts in groups.items():
        for p in pts:
            own = sum((p[j] - means[s][j]) ** 2 for j in range(3))
            assert all(own <= sum((p[j] - m[j]) ** 2 for j in range(3)) + 1e-6 for m in means.values())
    mean_money = {s: sum(r["monetary"] for r in seg if r["segment"] == s) / len(groups[s]) for s in groups}
    assert max(mean_money, key=mean_money.get) == VIP


def test_tasks_of_a_fit_stay_small():
    """A million customers are fitted by several tasks, few customers by one."""
    assert [partitions_for(n) for n in (0, 250_000, 250_001, 1_000_000)] == [1, 1, 2, 4]
