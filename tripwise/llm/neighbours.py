"""Approximate nearest neighbours by a permutation index.

Near vectors see a set of pivots in nearly the same order. Every vector is
represented by its nearest pivots in order and posted in their inverted files.
A query reads the files of its own nearest pivots, which adds up the footrule
distance to every vector posted there; the best of each segment of the index
are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.storage import settled

PIVOTS = 256
#: Vectors drawn for each pivot, as many may be equal or alike.
DRAWN = 8
#: Cosine beyond which two pivots are alike.
ALIKE = 0.8
#: Nearest pivots by which a vector is represented.
POSTED = 128
#: Share of a segment's vectors, and the least number of them, compared exactly.
SHARE, LEAST = 0.05, 64
#: Vectors in a segment of the index, and queries taken through it at once.
SEGMENT, QUERIES = 16_384, 2_048


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without rows that are null, zero, or hold null or non-finite components."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select("vec_id", vector.alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .where(finite & F.exists("vector", lambda x: x != 0))
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def distinct_pivots(drawn: np.ndarray, pivots: int) -> np.ndarray:
    """Up to ``pivots`` unit vectors of those drawn, in their order, first those unlike any before.

    Pivots from one tight cluster see everything in the same order and would
    tell little apart.
    """
    _, first = np.unique(drawn, axis=0, return_index=True)
    units = _unit(drawn[np.sort(first)])
    unlike: list[int] = []
    for i, unit in enumerate(units):
        if len(unlike) < pivots and not (units[unlike] @ unit > ALIKE).any():
            unlike.append(i)
    others = [i for i in range(len(units)) if i not in set(unlike)]
    return units[(unlike + others)[:pivots]]


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """Rank of every pivot (rows) by nearness to every vector (columns); ``posted`` if it is beyond that."""
    order = np.argsort(-(_unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :posted]
    ranks = np.full((len(pivots), len(vectors)), posted, np.int16)
    ranks[order, np.arange(len(vectors))[:, None]] = np.arange(order.shape[1], dtype=np.int16)
    return ranks


class Segment(NamedTuple):
    """Distinct vectors with their ids, and the inverted files of the pivots."""

    vectors: np.ndarray
    ids: list[np.ndarray]
    files: np.ndarray


def build_segment(ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, posted: int) -> Segment:
    """Equal vectors are posted once, each with its distinct ids, so that copies crowd nothing out."""
    order = np.lexsort((ids, *vectors.T))
    new = np.any(vectors[order][1:] != vectors[order][:-1], axis=1)
    fresh = np.concatenate([[True], new | (ids[order][1:] != ids[order][:-1])])
    order, new = order[fresh], new[fresh[1:]]
    starts = np.concatenate([[0], np.flatnonzero(new) + 1])
    distinct = vectors[order][starts]
    return Segment(distinct, np.split(ids[order], starts[1:]), pivot_ranks(distinct, pivots, posted))


def search_segment(
    segment: Segment, query_id: int, query: np.ndarray, ranks: np.ndarray, k: int, posted: int
) -> list[tuple[int, float]]:
    """The ``k`` nearest (id, cosine) in a segment for one query, itself left out.

    A vector gains more the higher both rank a pivot, which orders vectors
    just as their footrule distance does.
    """
    own = np.flatnonzero(ranks < posted)
    gains = (posted - np.maximum(segment.files[own], ranks[own, None])).sum(axis=0, dtype=np.int32)
    best = min(len(gains), max(LEAST, k + 1, int(np.ceil(SHARE * len(gains)))))
    # All vectors as good as the last one are kept.
    among = np.flatnonzero(gains >= np.partition(gains, len(gains) - best)[len(gains) - best])
    near = segment.vectors[among]
    norms = np.sqrt(np.square(near).sum(axis=1)) * np.sqrt(np.square(query).sum())
    cosines = (near * query).sum(axis=1) / norms
    found: list[tuple[int, float]] = []
    for i in np.argsort(-cosines, kind="stable"):
        if len(found) >= k and cosines[i] < found[k - 1][1]:
            break
        ids = segment.ids[among[i]][: k + 1]
        found += [(int(v), float(cosines[i])) for v in ids.tolist() if v != query_id]
        found.sort(key=lambda f: (-f[1], f[0]))
    return found[:k]


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, pivots: int = PIVOTS, posted: int = POSTED) -> DataFrame:
    """The ``k`` nearest others of each query by cosine: (query_id, rank, vec_id, score).

    ``vectors`` has (vec_id, embedding); ``is_query`` picks the queries. Pivots
    are a bounded sample of the vectors; every vector is indexed. The index
    lies in segments, one for each part of the vectors. Queries are taken
    through it in blocks of bounded size. Unusable vectors (see ``usable``)
    take no part; equal scores go by smaller vec_id; rows that repeat an id
    count once, and never as their own neighbour. All vectors must have one
    length.
    """
    vectors = usable(vectors)
    shape = "query_id long, vec_id long, score double"
    by_chance = [F.xxhash64("vec_id"), F.col("vec_id")]
    drawn = vectors.select("vector", *[c.alias(f"c{i}") for i, c in enumerate(by_chance)]).orderBy("c0", "c1").limit(pivots * DRAWN)
    points = drawn.select("vector").toArrow()["vector"].combine_chunks()
    queries = vectors.where(is_query)
    count = queries.count()
    if not len(points) or not count:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    points = distinct_pivots(_matrix(points), pivots)
    posted = min(posted, len(points))
    parts = -(-count // QUERIES)
    found = None
    for part in range(parts):
        own = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).toArrow()
        if own.num_rows:
            ids = own["vec_id"].combine_chunks().to_numpy()
            asked = _matrix(own["vector"].combine_chunks())
            near = vectors.mapInArrow(_searcher(points, posted, ids, asked, k), shape)
            found = near if found is None else found.unionByName(near)
    by_nearness = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = merged.withColumn("rank", F.row_number().over(by_nearness)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _searcher(points: np.ndarray, posted: int, query_ids: np.ndarray, queries: np.ndarray, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = pivot_ranks(queries, points, posted)
        for batch in _gathered(batches, SEGMENT):
            segment = build_segment(
                batch["vec_id"].to_numpy(), _matrix(batch["vector"].combine_chunks()), points, posted
            )
            rows = [
                (int(q), *near)
                for i, q in enumerate(query_ids)
                for near in search_segment(segment, int(q), queries[i], ranks[:, i], k, posted)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["query_id", "vec_id", "score"])

    return search


def _gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows in tables of about ``rows``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest neighbours of every fiftieth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 50 == 0)
