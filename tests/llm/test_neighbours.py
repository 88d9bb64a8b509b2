"""The permutation index, against an exact search."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripwise.llm import neighbours

VECTORS = "vec_id long, embedding array<float>, label int"


def exact(rows, query, k=5):
    """(id, cosine) of the nearest others; ids that repeat count once."""
    units = {}
    own = np.array(query[1], float)
    for i, vector, _ in rows:
        if i != query[0]:
            v = np.array(vector, float)
            units[i] = max(units.get(i, -2.0), float((v * own).sum() / (np.sqrt((v * v).sum()) * np.sqrt((own * own).sum()))))
    return sorted(units.items(), key=lambda p: (-p[1], p[0]))[:k]


def clustered(n: int, seed: int) -> list[tuple]:
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(30, 24))
    vectors = centres[chance.integers(0, 30, n)] + chance.normal(size=(n, 24)) * 0.6
    return [(i, v.astype(np.float32).tolist(), 0) for i, v in enumerate(vectors)]


def test_recall_and_exact_scores(spark):
    rows = clustered(4000, 1)
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0).collect()
    right = total = 0
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score, r["rank"]))
    assert len(by_query) == 80
    for query, near in by_query.items():
        best = exact(rows, rows[query])
        assert [r for *_, r in near] == [1, 2, 3, 4, 5]
        everyone = dict(exact(rows, rows[query], k=len(rows)))
        assert [s for _, s, _ in near] == pytest.approx([everyone[i] for i, *_ in near], abs=1e-12)
        right += len({i for i, *_ in near} & {i for i, _ in best})
        total += len(best)
    assert right / total >= 0.9


def test_small_and_odd_tables_are_searched_exactly(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [float(i % 7 - 3), 1.0, float(i % 3)], 0) for i in range(40)]
    odd = [
        (50, None, 0), (100, [0.0, 0.0, 0.0], 0), (41, [nan, 1.0, 1.0], 0), (42, [inf, 1.0, 1.0], 0),
        (43, [None, 1.0, 1.0], 0), (None, [1.0, 1.0, 1.0], 0), (0, [-3.0, 1.0, 0.0], 1), (5, [2.0, 1.0, 2.0], None),
    ]
    table = spark.createDataFrame(rows + odd, VECTORS).selectExpr("*", "1 as vector", "2 as score", "3 as rank")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    near = [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])]
    assert {r.query_id for r in found} == {0}
    best = exact([*rows, (5, [2.0, 1.0, 2.0], None)], rows[0])
    assert [i for i, _ in near] == [i for i, _ in best]
    assert [s for _, s in near] == pytest.approx([s for _, s in best])


def test_repeated_rows_take_no_ranks(spark):
    """Every row twice: the copies of an id leave room for the other ids at the same place."""
    rows = [(i, [1.0, 2.0], 0) for i in range(7, 20)] + [(i, [2.0, 1.0], 0) for i in range(20, 30)] + [(50, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows * 2, VECTORS).coalesce(1)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") == 50).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 7), (2, 8), (3, 9), (4, 10), (5, 11)]


def test_fewer_candidates_than_asked_for(spark):
    table = spark.createDataFrame([(50, [1.0, 0.0], 0), (51, [1.0, 1.0], 0), (52, [-1.0, 0.0], 0)], VECTORS)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    assert sorted((r["rank"], r.vec_id) for r in found) == [(1, 51), (2, 52)]


def test_empty_table(spark):
    table = spark.createDataFrame([], VECTORS)
    found = neighbours.nearest_neighbours(table, F.lit(True))
    assert found.columns == ["query_id", "rank", "vec_id", "score"] and found.count() == 0


def test_gains_order_vectors_as_the_footrule_does():
    """Adding up gains over inverted files ranks as summed rank differences do."""
    chance = np.random.default_rng(5)
    pivots = neighbours._unit(chance.normal(size=(12, 6)))
    ranks = neighbours.pivot_ranks(chance.normal(size=(30, 6)), pivots, 12)
    query, others = ranks[:, 0].astype(int), ranks[:, 1:].astype(int)
    footrule = np.abs(others - query[:, None]).sum(axis=0)
    gains = (12 - np.maximum(others, query[:, None])).sum(axis=0)
    assert len(set(zip(gains.tolist(), footrule.tolist()))) == len(set(gains.tolist())) == len(set(footrule.tolist()))
    assert (np.argsort(-gains, kind="stable") == np.argsort(footrule, kind="stable")).all()
