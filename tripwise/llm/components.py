"""Connected components of an undirected graph, by star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.storage import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (a, b): (node, root).

    Alternates two steps until nothing changes. First every node's larger
    neighbours are linked to its smallest one, then its smaller neighbours
    are. Both keep the components and leave stars around the smallest nodes
    after a number of steps that grows with the logarithm of the largest
    component. Each step is a grouped minimum, combined before its shuffle,
    and a join whose hub keys adaptive execution can split. Loops are ignored.
    """
    links = settled(_distinct(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))))
    state = _state(links)
    while state[0]:
        links = settled(_link_smaller(_link_larger(links)))
        was, state = state, _state(links)
        if state == was:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("u <> v").distinct()


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _distinct(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _link_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    linked = links.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _distinct(linked.unionByName(least.select("u", F.col("m").alias("v"))))


def _state(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("u", "v")), F.lit(0))).first()
    return row[0], row[1]
