"""Removing lines that many documents share, such as menus, notices and footers.

Two Bloom filters find what may repeat without moving any text: one of hashes seen
once, one of hashes seen again. Each task fills its own pair, and pairs are
merged by block. A bit that two tasks have in the first filter belongs into the
second, so no repeated line can be missed. Only hashes in the second one are
shuffled, to count exactly how many documents hold a line and which one keeps it.

The filters have one size. With more lines than they can tell apart, more
hashes of single lines are counted too; results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import stored
from tripwise.llm.words import slices

#: Code points from which a line counts, and documents that must hold it for it to go.
LEAST_LENGTH, LEAST_DOCUMENTS = 40, 5
#: Bits of a filter as a power of two, 32 MB, and how many blocks it is merged in, likewise.
FILTER_BITS, BLOCKS = 28, 8
#: Share of all suspected lines from which a line's count is sent to all tasks: 100,000 lines at most.
COMMON = 1e-5
_BLANKS = "\t\n\x0b\x0c\r "


class Lines(NamedTuple):
    """The lines of some texts, and which of them are long.

    ``starts`` holds where each text's lines start, one more at the end. For
    each long line there are its place, its text and its number among the
    distinct ones, whose 128-bit digests are the rows of ``digests``.
    """

    all: pa.Array
    starts: np.ndarray
    place: np.ndarray
    text: np.ndarray
    number: np.ndarray
    digests: np.ndarray


def split_lines(texts: pa.Array, least_length: int) -> Lines:
    """Lines end at a line feed; blanks around them and the case of A-Z make no difference. Null is an empty text."""
    lists = pc.split_pattern(pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")]), "\n")
    lines, starts = lists.values, lists.offsets.to_numpy()
    keys = pc.ascii_lower(pc.ascii_trim(lines, characters=_BLANKS))
    place = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), least_length).to_numpy(zero_copy_only=False))
    coded = keys.take(pa.array(place)).dictionary_encode()
    digests = b"".join(xxhash.xxh3_128_digest(k) for k in coded.dictionary.cast(pa.binary()).to_pylist())
    return Lines(
        lines,
        starts,
        place,
        np.searchsorted(starts, place, side="right") - 1,
        coded.indices.to_numpy(zero_copy_only=False).astype(np.int64),
        np.frombuffer(digests, np.int64).reshape(-1, 2),
    )


def bits_of(digests: np.ndarray, filter_bits: int) -> np.ndarray:
    """The two bits that each digest has in a filter of ``2 ** filter_bits``."""
    return digests.view(np.uint64) >> np.uint64(64 - filter_bits)


def seen_twice(docs: DataFrame, least_length: int, filter_bits: int) -> np.ndarray:
    """The filter of lines in ``docs`` (text) that occur in more than one text, as packed bits."""
    block_bits = filter_bits - BLOCKS

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 64 << 20):
            own = split_lines(batch.column("text"), least_length)
            # A line counts once for each text.
            held = np.unique(own.text * len(own.digests) + own.number) % max(len(own.digests), 1)
            bits, n = np.unique(bits_of(own.digests, filter_bits)[held], return_counts=True)
            block, at = bits >> np.uint64(block_bits), (bits & np.uint64((1 << block_bits) - 1)).astype(np.uint32)
            names, first = np.unique(block, return_index=True)
            edges = [*first.tolist(), len(bits)]
            parts = [(at[a:b].tobytes(), at[a:b][n[a:b] > 1].tobytes()) for a, b in zip(edges, edges[1:])]
            once, twice = zip(*parts) if parts else ((), ())
            columns = [pa.array(names.astype(np.int32)), pa.array(once, pa.binary()), pa.array(twice, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["block", "once", "twice"])

    def merged(own: pa.Table) -> pa.Table:
        once, twice = np.zeros((2, 1 << block_bits), bool)
        for seen, again in zip(own["once"], own["twice"]):
            at = np.frombuffer(seen.as_py(), np.uint32)
            twice[at] |= once[at]
            once[at] = True
            twice[np.frombuffer(again.as_py(), np.uint32)] = True
        bits = pa.array([np.packbits(twice).tobytes()], pa.binary())
        return pa.table({"block": own["block"][:1], "twice": bits})

    parts = docs.select("text").mapInArrow(filled, "block int, once binary, twice binary")
    blocks = parts.groupBy("block").applyInArrow(merged, "block int, twice binary").toArrow()
    bits = np.zeros((1 << BLOCKS, 1 << (block_bits - 3)), np.uint8)
    for block, found in zip(blocks["block"].to_pylist(), blocks["twice"]):
        bits[block] = np.frombuffer(found.as_py(), np.uint8)
    return bits.reshape(-1)


def suspected_lines(docs: DataFrame, least_length: int, filter_bits: int) -> DataFrame:
    """(doc_id, high, low): digests of the long lines of each row of ``docs`` that other texts may hold too."""
    sent = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, least_length, filter_bits))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            own = split_lines(batch.column("text"), least_length)
            bits = bits_of(own.digests, filter_bits)
            found = (sent.value[bits >> np.uint64(3)] << (bits & np.uint64(7)).astype(np.uint8) & 128).all(axis=1)
            held = np.unique((own.text * len(own.digests) + own.number)[found[own.number]])
            text, number = np.divmod(held, max(len(own.digests), 1))
            columns = [batch.column("doc_id").take(pa.array(text)), *(pa.array(own.digests[number, k]) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "high", "low"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(suspected, f"doc_id {kind}, high long, low long")


def lines_to_drop(docs: DataFrame, least_length: int, least_documents: int, filter_bits: int) -> DataFrame:
    """(holder, lines): for each document the digests of the lines that it loses.

    Of the documents that hold a line, the one with the largest id keeps it.
    """
    held = stored(suspected_lines(docs, least_length, filter_bits), "suspected-lines")
    without_id = F.max(F.when(F.col("doc_id").isNull(), 1).otherwise(0))
    repeated = stored(
        held.groupBy("high", "low")
        .agg((F.count_distinct("doc_id") + without_id).alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= least_documents),
        "repeated-lines",
    )
    # Lines that very many documents hold would each fill one task of a join.
    common = F.col("documents") >= COMMON * held.count()
    sent, kept = F.broadcast(repeated.where(common)), repeated.where(~common)
    digest = ["high", "low"]
    lost = held.join(sent, digest).unionByName(held.join(sent, digest, "left_anti").join(kept, digest))
    return (
        lost.where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc_id").alias("holder"))
        .agg(F.collect_set(F.struct("high", "low")).alias("lines"))
    )


def without_lines(texts: pa.Array, dropped: pa.Array, least_length: int) -> pa.Array:
    """Each text without the lines whose digests are listed for it, with its number of lines and of dropped ones."""
    own = split_lines(texts, least_length)
    stays = np.ones(len(own.all), bool)
    listed = dropped.is_valid().to_numpy(zero_copy_only=False)
    sets = {t: {(d["high"], d["low"]) for d in dropped[t].as_py()} for t in np.flatnonzero(listed).tolist()}
    affected = listed[own.text]
    for place, text, digest in zip(
        own.place[affected].tolist(), own.text[affected].tolist(), own.digests[own.number[affected]].tolist()
    ):
        stays[place] = tuple(digest) not in sets[text]
    before = np.concatenate([[0], np.cumsum(stays)])[own.starts]
    kept = pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), own.all.filter(pa.array(stays)))
    n_lines = np.diff(own.starts).astype(np.int64)
    return pa.StructArray.from_arrays(
        [pc.binary_join(kept, "\n"), pa.array(n_lines), pa.array(n_lines - np.diff(before))],
        ["text", "n_lines", "n_dropped"],
    )


def drop_repeated_lines(
    docs: DataFrame,
    least_length: int = LEAST_LENGTH,
    least_documents: int = LEAST_DOCUMENTS,
    filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the long lines that several documents hold.

    A line of at least ``least_length`` code points, without the blanks around
    it, that is found in ``least_documents`` documents stays only in the one
    with the largest id, as often as it stands there. Adds ``n_lines``, the
    lines before that, and ``n_dropped``; columns of these names are replaced,
    all others stay. Rows with one id are one document, as are all rows
    without an id, which never keep a line. Null and empty texts are one empty
    line, and come back as an empty text.
    """
    dropped = lines_to_drop(docs, least_length, least_documents, filter_bits)

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def cleaned(texts: pa.Array, lines: pa.Array) -> pa.Array:
        return without_lines(texts, lines, least_length)

    found = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["holder"]), "left").select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"), cleaned(docs["text"], dropped["lines"]).alias("cleaned")
    )
    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    columns = [F.col("cleaned.text") if c == "text" else F.col("row")[c].alias(c) for c in own]
    return found.select(*columns, "cleaned.n_lines", "cleaned.n_dropped")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document, those dropped because others hold them, and a hash of what is left."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
