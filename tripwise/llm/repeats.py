"""Removing passages that occur more than once in a corpus, byte by byte.

Every window of 200 bytes holds an anchor: the place where a short string with
the least hash begins. Equal windows have equal anchors, so only windows whose
anchors repeat can repeat, and all windows that could be equal meet when they
are dealt out by anchor. Where everything around an anchor is the same in all
places, nothing is left to compare. The rest forms shards of bounded size: each
gets a suffix array, by Larsson-Sadakane refinement, and the common prefixes of
neighbours in it, by Kasai's method. An anchor whose surroundings fill several
shards has them merged by binary search. Those of an anchor in very many places
are too much for one task: their windows are dealt out by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import settled
from tripwise.llm.words import slices

WINDOW = 200
#: Bytes of an anchor.
ANCHOR = 32
SHARD_BYTES = 1 << 19
#: Windows of a shard that are looked up in another at a time.
MERGED = 1 << 14
#: Places of an anchor from which its surroundings no longer go to one task.
MANY = 1 << 14
_SHUFFLED = np.random.default_rng(1).integers(1, 1 << 32, 256, np.uint64).astype(np.uint32)


class Anchors(NamedTuple):
    """Anchors of one text: place, and the first and last window that each stands for."""

    places: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_anchors(data: bytes, window: int = WINDOW) -> Anchors:
    """The anchor of every window of ``data``, found once for all neighbouring windows that share it."""
    if len(data) < window:
        return Anchors(*[np.zeros(0, np.int64)] * 3)
    hashes = _SHUFFLED[np.frombuffer(data, np.uint8)]
    size, factor = 1, 0x9E3779B1
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint32(factor) + hashes[size:]
        size, factor = size * 2, factor * factor & 0xFFFFFFFF
    hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    least = (hashes.astype(np.uint64) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    size, width = 1, window - ANCHOR + 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[: len(least) - (width - size)], least[width - size :])
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    last = np.append(np.flatnonzero(np.diff(places)), len(places) - 1)
    return Anchors(places[last], np.concatenate([[0], last[:-1] + 1]), last)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in order, by Larsson-Sadakane refinement.

    Suffixes begin sorted by 7 bytes. Each round sorts those still tied by the
    rank of what follows, twice as far along as before; sorted ones are left alone.
    """
    n, depth = len(text), 7
    symbols = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(depth, np.uint64)])
    keys = np.zeros(n, np.uint64)
    for k in range(depth):
        keys = (keys << np.uint64(9)) | symbols[k : k + n]
    del symbols
    order = np.argsort(keys).astype(np.int32)
    keys = keys[order]
    begins = np.concatenate([[True], keys[1:] != keys[:-1]])[:n]
    del keys
    rank = np.full(n + 1, -1, np.int32)  # the last one stands for the end of the text
    rank[order] = np.maximum.accumulate(np.where(begins, np.arange(n, dtype=np.int32), 0))
    tied = _tied(begins)
    while len(tied):
        members = order[tied]
        group, following = rank[members], rank[np.minimum(members + depth, n)]
        by = np.argsort(group.astype(np.int64) * (n + 1) + following)
        members, group, following = members[by], group[by], following[by]
        begins = np.concatenate([[True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])])
        order[tied] = members
        rank[members] = np.maximum.accumulate(np.where(begins, tied, 0))
        tied, depth = tied[_tied(begins)], depth * 2
    return order


def _tied(begins: np.ndarray) -> np.ndarray:
    """Members of groups of more than one, given where each group begins."""
    return np.flatnonzero(~(begins & np.append(begins[1:], True))).astype(np.int32)


def repeated_windows(text: np.ndarray, first: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of a shard occur twice in it, and all its windows in order.

    The shard holds pieces of text; piece k begins at ``first[k]`` and has
    ``counts[k]`` windows. Common prefixes with the window before in suffix
    order are found by Kasai's method: moving one byte on shortens one by a
    byte at most. All pieces move on together.
    """
    n = len(text)
    is_window = np.zeros(n + 1, np.int8)
    np.add.at(is_window, first, 1)
    np.add.at(is_window, first + counts, -1)
    is_window = np.cumsum(is_window, dtype=np.int8)[:n] > 0
    order = suffix_array(text)
    order = order[is_window[order]]
    before = np.full(n + 1, -1, np.int32)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([text, np.zeros(window + 8, np.uint8)])
    eights = np.ndarray(n + window, "<u8", padded, strides=(1,))  # the 8 bytes from each place on
    repeated = np.zeros(n, bool)
    length, other = np.zeros(len(first), np.int64), np.full(len(first), -1)
    for step in range(int(counts.max(initial=0))):
        going = counts > step
        first, counts, length, other = first[going], counts[going], length[going], other[going]
        # The neighbour's next byte must begin a window too for its prefix to carry over.
        carried = (other >= 0) & is_window[np.minimum(other + 1, n - 1)] & (other + 1 < n)
        here, other = first + step, before[first + step]
        length = np.where(carried & (other >= 0), np.maximum(length - 1, 0), 0)
        open_ = np.flatnonzero((other >= 0) & (length < window))
        while len(open_):
            differing = eights[here[open_] + length[open_]] ^ eights[other[open_] + length[open_]]
            lowest = differing & (~differing + np.uint64(1))
            length[open_] += np.where(differing == 0, 8, np.bitwise_count(lowest - np.uint64(1)) // 8)
            open_ = open_[(differing == 0) & (length[open_] < window)]
        full = length >= window
        repeated[here[full]] = repeated[other[full]] = True
    return repeated, order


def merge_shards(one: np.ndarray, order: np.ndarray, other: np.ndarray, others: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of windows that two shards share, by binary search of one's windows among the other's."""
    view = np.lib.stride_tricks.sliding_window_view
    left = np.ascontiguousarray(view(one, window)[order]).view(f"S{window}").ravel()
    marks, shared = np.zeros(len(left) + 1, np.int64), np.zeros(len(others), bool)
    for start in range(0, len(others), MERGED):  # windows written out are much larger than their text
        right = np.ascontiguousarray(view(other, window)[others[start : start + MERGED]]).view(f"S{window}").ravel()
        low, high = np.searchsorted(left, right, "left"), np.searchsorted(left, right, "right")
        found = shared[start : start + MERGED] = high > low
        np.add.at(marks, low[found], 1)
        np.add.at(marks, high[found], -1)
    return order[np.cumsum(marks)[:-1] > 0], others[shared]


class Shard(NamedTuple):
    """Pieces of text with their anchors and contexts, and which windows repeat."""

    anchors: np.ndarray
    contexts: np.ndarray
    text: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    repeated: np.ndarray
    order: np.ndarray

    def covers(self, window: int) -> pa.RecordBatch:
        """For each piece the bytes from its first repeated window to the end of its last.

        All windows of a piece hold its anchor, so they leave no gap.
        """
        piece = np.repeat(np.arange(len(self.first)), self.counts)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        hit = self.repeated[self.first[piece] + offset]
        low = np.full(len(self.first), np.iinfo(np.int64).max)
        high = np.full(len(self.first), -1)
        np.minimum.at(low, piece[hit], offset[hit])
        np.maximum.at(high, piece[hit], offset[hit] + window)
        some = high >= 0
        columns = (self.anchors[some], self.contexts[some], low[some], high[some])
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "context", "low", "high"])


def build_shard(anchors: list[int], contexts: list[int], pieces: list[bytes], window: int) -> Shard:
    sizes = np.array([len(p) for p in pieces], np.int64)
    text, first = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes
    counts = sizes - window + 1
    return Shard(np.array(anchors), np.array(contexts), text, first, counts, *repeated_windows(text, first, counts, window))


def _anchored(docs: DataFrame, window: int) -> DataFrame:
    """(_row, anchor, context, start, size): every anchor's windows by place and by hash."""

    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = batch.column("_row").to_numpy()
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for row, data in zip(rows, batch.column("text").cast(pa.binary()).to_pylist()):
                found = find_anchors(data or b"", window)
                n = len(found.places)
                ends = found.last + window
                anchors = [xxhash.xxh3_64_intdigest(data[p : p + ANCHOR]) for p in found.places.tolist()]
                contexts = [xxhash.xxh3_64_intdigest(data[s:e]) for s, e in zip(found.first.tolist(), ends.tolist())]
                own = (np.full(n, row), np.array(anchors, np.uint64).view(np.int64), np.array(contexts, np.uint64).view(np.int64), found.first, ends - found.first)
                for column, values in zip(columns, own):
                    column.append(values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c).astype(np.int64 if k < 3 else np.int32)) for k, c in enumerate(columns)],
                ["_row", "anchor", "context", "start", "size"],
            )

    return docs.select("_row", "text").mapInArrow(anchored, "_row long, anchor long, context long, start int, size int")


def _compared(pieces: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """What repeats of each context, in bytes from its start: (anchor, context, low, high)."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier: list[Shard] = []  # shards that the current anchor has already filled
        held: tuple[list[int], list[int], list[bytes]] = ([], [], [])
        size = 0

        def close(going_on: bool) -> Iterator[pa.RecordBatch]:
            shard = build_shard(*held, window)
            for other in earlier:
                shared = merge_shards(other.text, other.order, shard.text, shard.order, window)
                other.repeated[shared[0]] = shard.repeated[shared[1]] = True
            if not going_on or shard.anchors[0] != shard.anchors[-1]:
                yield from (s.covers(window) for s in earlier)
                earlier.clear()
            if going_on:
                earlier.append(shard)
            else:
                yield shard.covers(window)
            for column in held:
                column.clear()

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "context", "piece"))):
                if size >= shard_bytes:
                    yield from close(row[0] == held[0][-1])
                    size = 0
                for column, value in zip(held, row):
                    column.append(value)
                size += len(row[2])
        if held[0]:
            yield from close(False)

    dealt = pieces.repartition("anchor").sortWithinPartitions("anchor", "context")
    return dealt.mapInArrow(compared, "anchor long, context long, low long, high long")


def _dealt_by_window(pieces: DataFrame, window: int) -> DataFrame:
    """The same as ``_compared``, for anchors in any number of places."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.column("piece").to_pylist()
            counts = np.array([len(d) - window + 1 for d in data], np.int64)
            windows = [xxhash.xxh3_64_intdigest(d[i : i + window]) for d in data for i in range(len(d) - window + 1)]
            row = np.repeat(np.arange(len(data)), counts)
            low = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            own = [batch.column(c).take(pa.array(row)) for c in ("anchor", "context")]
            hashes = pa.array(np.array(windows, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([*own, pa.array(low), hashes], ["anchor", "context", "low", "window"])

    windows = pieces.mapInArrow(cut, "anchor long, context long, low long, window long")
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return windows.join(twice, "window").select("anchor", "context", "low", (F.col("low") + window).alias("high"))


def _pieces(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The text of one place for each context in ``wanted`` (_row, start, size, anchor, context).

    All columns of ``docs`` go along, so that Spark reuses the same shuffle of
    the texts when the spans are joined back to them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            rows = [
                (w["anchor"], w["context"], data[w["start"] : w["start"] + w["size"]])
                for data, places in zip(texts, batch.column("_places").to_pylist())
                for w in places
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["anchor", "context", "piece"])

    by_row = wanted.groupBy("_row").agg(F.collect_list(F.struct("start", "size", "anchor", "context")).alias("_places"))
    return docs.join(by_row, "_row").mapInArrow(cut, "anchor long, context long, piece binary")


def repeated_spans(
    docs: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES, many: int = MANY
) -> DataFrame:
    """Spans of bytes covered by repeated windows: (_row, _spans), for rows that have any.

    ``docs`` has (_row, text), where equal rows hold equal texts. Spans may
    overlap and come in any order.
    """
    anchored = _anchored(docs, window)
    # Computed by itself, so that the join below can divide a very common anchor.
    repeated = settled(
        anchored.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("context") != F.max("context")).alias("differs"))
        .where("n > 1")
        .select("anchor", "differs", (F.col("n") > many).alias("crowded"))
    )
    places = settled(anchored.join(repeated, "anchor"))
    contexts = (
        places.where("differs")
        .groupBy("anchor", "context", "crowded")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("_row", "start", "size")).alias("at"))
    )
    wanted = contexts.select("at.*", "anchor", "context", "crowded")
    compared = _compared(_pieces(docs, wanted.where("not crowded")), window, shard_bytes).unionByName(
        _dealt_by_window(_pieces(docs, wanted.where("crowded")), window)
    )
    twice = contexts.where("n > 1").select("anchor", "context", F.lit(0).cast("long").alias("low"), F.col("at.size").cast("long").alias("high"))
    # Joined by one key that the grouping does not have, so that the join shuffles both sides
    # and can divide a passage found in very many places.
    passage = F.struct("anchor", "context").alias("passage")
    covers = (
        compared.unionByName(twice)
        .groupBy("anchor", "context")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .select(passage, "low", "high")
    )
    same = places.where("not differs").select("_row", "start", (F.col("start") + F.col("size")).alias("end"))
    partly = places.where("differs").select("_row", "start", passage).join(covers, "passage").select(
        "_row", (F.col("start") + F.col("low")).cast("int").alias("start"), (F.col("start") + F.col("high")).cast("int").alias("end")
    )
    return same.unionByName(partly).groupBy("_row").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))


def without_spans(data: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int]:
    """``data`` without ``spans``, and how many separate runs they make."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not runs:
            runs += 1
            kept.append(data[at:start])
        at = max(at, end)
    return b"".join([*kept, data[at:]]), runs


def without_repeats(
    docs: DataFrame, window: int = WINDOW, shard_bytes: int = SHARD_BYTES, many: int = MANY
) -> DataFrame:
    """``docs`` with the columns rest (binary), n_removed and n_spans, replacing any of those names.

    ``rest`` is what remains of the text's UTF-8 bytes without every byte
    covered by a string of ``window`` bytes that also starts anywhere else in the
    corpus, the same document included. Repeated rows are texts like any
    other. Null and short texts have nothing to remove; a null text leaves no bytes.
    """
    docs = docs.drop("rest", "n_removed", "n_spans", "_row", "_spans", "_places")
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    joined = keyed.join(repeated_spans(keyed, window, shard_bytes, many), "_row", "left")
    shape = docs.select("*", F.lit(b"").alias("rest"), F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans")).schema
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]
            rests = [without_spans(t, s or []) for t, s in zip(texts, batch.column("_spans").to_pylist())]
            removed = [len(t) - len(r) for t, (r, _) in zip(texts, rests)]
            added = [pa.array([r for r, _ in rests], pa.binary()), pa.array(removed, pa.int64()), pa.array([n for _, n in rests], pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *added], names=shape.names)

    return joined.mapInArrow(cut, shape)


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages cut out of the text; other texts stay as they are.

    Letters of which a cut takes a part are dropped, and so are documents that
    a cut leaves without words.
    """
    rest = F.replace(F.make_valid_utf8(F.col("rest").cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = F.col("n_removed") > 0
    found = without_repeats(docs, window).withColumn("text", F.when(cut, rest).otherwise(F.col("text")))
    return found.where(~cut | F.col("text").rlike(r"\S")).select(*docs.columns)


def deduplicated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What remains of every document without passages that repeat in the corpus."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id",
        (F.length("rest") + F.col("n_removed")).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("rest", 256).alias("kept_sha256"),
    )
