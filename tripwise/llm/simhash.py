"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Documents link when few bits differ. To find the
links, fingerprints are cut into so few segments that some segment differs by
one bit at most, and every segment is indexed once for each of its bits with
that bit left out. Two fingerprints that can link then share an entry, found
by an equality shuffle and verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tripwise.llm.components import connected_components
from tripwise.llm.storage import settled
from tripwise.llm.words import slices, split_words

HASH_SEED = 42
BITS = 64
#: Entries with more fingerprints are first divided by exact parts of them.
DIVIDE_FROM = 4096


def fingerprints(texts: pa.Array, shingle: int = 3) -> np.ndarray:
    """SimHash of each text over word shingles, repeats included, as uint64.

    Shorter texts are one shingle; a text without words has fingerprint 0.
    """
    words, starts = split_words(texts)
    counts = np.diff(starts)
    result = np.zeros(len(texts), np.uint64)
    if not len(words):
        return result
    words = words.cast(pa.binary())
    usable = len(words) - shingle + 1
    if usable > 0:
        parts = [words.slice(k, usable) for k in range(shingle)]
        joined = parts[0] if shingle == 1 else pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary()))
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(s, HASH_SEED) for s in joined.to_pylist()), np.uint64, usable
        )
    for i in np.flatnonzero(counts):
        start, n = int(starts[i]), int(counts[i])
        if n < shingle:
            whole = b" ".join(words.slice(start, n).to_pylist())
            result[i] = xxhash.xxh64_intdigest(whole, HASH_SEED)
        else:
            result[i] = _majority(hashes[start : start + n - shingle + 1])
    return result


def _majority(hashes: np.ndarray) -> int:
    """A number whose bits are set where more than half of ``hashes`` have them set."""
    votes = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        octets = hashes[k : k + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def fingerprinted(docs: DataFrame, shingle: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs``, the 64 bits as a long, and the columns ``keep``."""
    kept = docs.select("doc_id", *keep).schema.fields

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            marks = pa.array(fingerprints(batch.column("text"), shingle).view(np.int64))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), marks], [*names, "fingerprint"])

    names = [f.name for f in kept]
    return docs.select(*names, "text").mapInArrow(hashed, StructType([*kept, StructField("fingerprint", LongType())]))


def wildcard_masks(max_bits: int) -> list[int]:
    """One mask for each bit: its segment without that bit.

    There are ``max_bits // 2 + 1`` segments, so that ``max_bits`` differing
    bits leave one segment with one of them at most.
    """
    edges = np.linspace(0, BITS, max_bits // 2 + 2).astype(int).tolist()
    return [
        sum(1 << b for b in range(low, high) if b != bit)
        for low, high in zip(edges, edges[1:])
        for bit in range(low, high)
    ]


def fingerprint_links(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links between distinct fingerprints at ``max_bits`` or fewer differing bits: (a, b).

    Within an entry of the index only a spanning forest is returned, so the
    links connect exactly what all pairs would, and their number grows with
    the fingerprints rather than with their pairs.
    """
    masks = [m - (1 << BITS) if m >> (BITS - 1) else m for m in wildcard_masks(max_bits)]
    marked = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks]))
    entries = (
        distinct.select("fingerprint", marked.alias("variant", "part"))
        .select(F.xxhash64("variant", "part").alias("entry"), "variant", "fingerprint")
        .repartition("entry")
        .sortWithinPartitions("entry", "fingerprint")
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)])
            held = np.concatenate([held, rows], axis=1)
            last = np.searchsorted(held[0], held[0, -1]) if held.shape[1] else 0
            yield _batch(_run_links(held[:, :last], max_bits))
            held = held[:, last:]
        yield _batch(_run_links(held, max_bits))

    return entries.mapInArrow(linked, "a long, b long")


def _batch(links: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])


def _run_links(rows: np.ndarray, max_bits: int) -> np.ndarray:
    """Links within each run of equal entries of ``rows`` (entry, variant, fingerprint)."""
    if rows.shape[1] < 2:
        return np.zeros((2, 0), np.int64)
    starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
    sizes = np.diff(np.append(starts, rows.shape[1]))
    marks = rows[2].view(np.uint64)
    twos = starts[sizes == 2]
    close = np.bitwise_count(marks[twos] ^ marks[twos + 1]) <= max_bits
    found = [np.stack([marks[twos[close]], marks[twos[close] + 1]])]
    found += [spanning_links(marks[s : s + n], max_bits) for s, n in zip(starts[sizes > 2], sizes[sizes > 2])]
    links = np.concatenate(found, axis=1)
    return np.unique(links, axis=1).view(np.int64) if links.shape[1] else links.view(np.int64)


def spanning_links(marks: np.ndarray, max_bits: int) -> np.ndarray:
    """Links that connect ``marks`` just as all pairs within ``max_bits`` would.

    Large sets are divided by each of ``max_bits + 1`` parts of the
    fingerprint in turn: two that link agree on one part.
    """
    if len(marks) > DIVIDE_FROM:
        found, width = [], BITS // (max_bits + 1)
        for k in range(max_bits + 1):
            parts = (marks >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
            order = np.argsort(parts, kind="stable")
            cuts = np.flatnonzero(np.diff(parts[order])) + 1
            found += [_forest(group, max_bits) for group in np.split(marks[order], cuts) if len(group) > 1]
        return np.concatenate(found or [np.zeros((2, 0), np.uint64)], axis=1)
    return _forest(marks, max_bits)


def _forest(marks: np.ndarray, max_bits: int) -> np.ndarray:
    """Breadth-first search that compares each mark with those not yet reached."""
    links, ready, rest = [], [marks[0]], marks[1:]
    while len(rest):
        if not ready:
            ready, rest = [rest[0]], rest[1:]
            continue
        mark = ready.pop()
        near = np.bitwise_count(rest ^ mark) <= max_bits
        if near.any():
            reached = rest[near]
            links.append(np.stack([np.full(len(reached), mark), reached]))
            ready.extend(reached)
            rest = rest[~near]
    return np.concatenate(links or [np.zeros((2, 0), np.uint64)], axis=1)


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The group of near-duplicates of every row of ``docs`` (doc_id, text).

    Returns (doc_id, fingerprint, component_id): the fingerprint as 16
    hexadecimal digits and the smallest doc_id reachable over links. That id
    names a group but need not be its own: see ``rooted_groups``. Texts
    that are null or have no words share fingerprint 0 and link like any
    other; rows without an id join groups but never name one, unless none of
    a group has an id; repeated rows are returned as often as they occur.
    The columns ``keep`` are carried along.
    """
    return rooted_groups(docs, shingle, max_bits, keep).drop("root")


def rooted_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """``near_duplicates`` with the column root, a fingerprint that only one group has.

    Groups without any id share component_id null, and different texts under
    one id can lie in several groups of that name.
    """
    marked = settled(fingerprinted(docs, shingle, keep))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    links = settled(fingerprint_links(distinct.select("fingerprint"), max_bits))
    roots = connected_components(links)
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    grouped = settled(grouped)
    names = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(names, "root").select("fingerprint", "component_id", "root")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "root", *keep
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near-duplicates in ``docs``: the one with the smallest doc_id.

    Rows that share that id go by their text's hash, and equal rows count once.
    """
    key = F.xxhash64("doc_id", "text")
    grouped = rooted_groups(docs.withColumn("text_key", key), shingle, max_bits, keep=("text_key",))
    first = grouped.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))["text_key"].alias("text_key"))
    kept = docs.withColumn("text_key", key).join(first.select("text_key").distinct(), "text_key")
    return kept.dropDuplicates(["text_key"]).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
