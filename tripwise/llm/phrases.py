"""Words that stand together more often than chance: the set phrases of each language.

Every phrase gets a Rabin-Karp fingerprint, taken from prefix polynomials over whole
blocks of text. Fingerprints are counted first, packed by range, so that a range has
a bounded size however large the corpus. Those that are frequent are marked in a
filter of bounded size. The texts are then read again for the phrases behind marked
fingerprints. Whether two phrases with equal fingerprints are the same is decided by
comparing their words, within a block of text and between blocks, so the counts are
those of the words whatever fingerprints collide.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.storage import stored
from tripwise.llm.words import slices, split_words

#: Words of the longest phrases, how often a phrase occurs at least, and phrases returned for a language.
LONGEST, LEAST_COUNT, BEST = 3, 10, 2000
#: Percentage of a phrase's occurrences that lie in a longer one, from which only that one is kept.
INSIDE = 50
#: What stands for no language.
UNDETERMINED = "und"
#: Bytes of text for each range of fingerprints, and the least number of ranges as a power of two.
RANGE_BYTES, RANGES = 8 << 20, 6
#: Bytes of text that a task takes through at a time.
BLOCK_BYTES = 3 << 20
#: The filter has about a bit for every so many bytes of text, and at most two to this power.
BYTES_A_BIT, FILTER_BITS = 8, 29
_BLANKS, _ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
_LOWERED = bytes(0x20 if b in _BLANKS + _ENDS else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_BASE, _MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """The words of some texts in order: the distinct ones, which of them each word is, and where each text starts."""

    distinct: pa.Array
    codes: np.ndarray
    starts: np.ndarray


class Phrases(NamedTuple):
    """Phrases of some texts: first word, number of words and fingerprint."""

    first: np.ndarray
    size: np.ndarray
    fingerprint: np.ndarray

    def rows(self, chosen: np.ndarray) -> Phrases:
        return Phrases(*(column[chosen] for column in self))


class Layout(NamedTuple):
    """How fingerprints are dealt out: the powers of two of their number of ranges and of the bits of the filter."""

    ranges: int
    marks: int

    @classmethod
    def of(cls, text_bytes: int) -> Layout:
        ranges = max(RANGES, (text_bytes // RANGE_BYTES).bit_length())
        return cls(ranges, max(ranges + 3, min(FILTER_BITS, (text_bytes // BYTES_A_BIT).bit_length())))

    def part(self, fingerprint: np.ndarray) -> np.ndarray:
        return (fingerprint >> np.uint64(64 - self.ranges)).astype(np.int64)

    def place(self, fingerprint: np.ndarray) -> np.ndarray:
        """Each fingerprint's bit in the filter."""
        return (fingerprint >> np.uint64(64 - self.marks)).astype(np.int64)


def pieces(texts: pa.Array, starts: np.ndarray) -> np.ndarray:
    """A number for each word that is equal within a piece of text without punctuation or line ends."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data or b"", np.uint8)[at[0] : at[-1]]
    ends, parts = (np.isin(np.arange(256), list(kind))[content] for kind in (_ENDS, _ENDS + _BLANKS))
    begins = np.append(True, parts)[:-1] if len(content) else np.zeros(0, bool)
    begins[(at[:-1] - at[0])[np.diff(at) > 0]] = True
    before = np.cumsum(ends, dtype=np.int32)[begins & ~parts]
    return before + np.repeat(np.arange(len(texts)), np.diff(starts))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def phrases_of(texts: pa.Array, languages: np.ndarray, longest: int, bits: int) -> tuple[Words, Iterator[Phrases]]:
    """The words of ``texts`` and all phrases of 1 to ``longest`` of them, size by size; ``languages`` holds a hash for each text."""
    texts = pa.concat_arrays([pc.fill_null(texts.cast(pa.string()), "")])
    split, starts = split_words(texts, _LOWERED)
    piece, coded = pieces(texts, starts), split.dictionary_encode()
    words = Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), starts)
    distinct = [xxhash.xxh3_64_intdigest(w) for w in words.distinct.cast(pa.binary()).to_pylist()]
    powers, inverses = (_powers(base, len(piece) + 1) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    terms = np.array(distinct, np.uint64)[words.codes] * powers[:-1]
    prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
    tongue = np.repeat(languages.view(np.uint64), np.diff(starts))
    unused = np.uint64(64 - bits)

    def of_size(size: int) -> Phrases:
        first = np.flatnonzero(piece[size - 1 :] == piece[: len(piece) - size + 1]).astype(np.int32)
        value = (prefix[first + size] - prefix[first]) * inverses[first]
        value = ((value + np.uint64(size)) * _MIX ^ tongue[first]) * _MIX
        return Phrases(first, np.full(len(first), size, np.int8), value >> unused << unused)

    return words, map(of_size, range(1, longest + 1))


def frequent_fingerprints(docs: DataFrame, layout: Layout, least: int, longest: int, bits: int) -> np.ndarray:
    """The filter, in which every fingerprint is marked that occurs ``least`` times in ``docs`` (tongue, text)."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            _, own = phrases_of(batch.column("text"), batch.column("tongue").to_numpy(), longest, bits)
            fingerprint, n = np.unique(np.concatenate([p.fingerprint for p in own]), return_counts=True)
            parts, first = np.unique(layout.part(fingerprint), return_index=True)
            rows = []
            for start, end in zip(first, np.append(first, len(n))[1:]):
                # Bytes of equal weight side by side: the first ones of sorted numbers hardly change.
                planes = np.ascontiguousarray(fingerprint[start:end].view(np.uint8).reshape(-1, 8).T)
                rows.append((planes.tobytes(), n[start:end].astype(np.uint32).tobytes()))
            columns = [pa.array([row[k] for row in rows], pa.binary()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(parts), *columns], ["part", "fingerprint", "n"])

    def marked(own: pa.Table) -> pa.Table:
        planes = [np.frombuffer(p, np.uint8).reshape(8, -1).T for p in own["fingerprint"].to_pylist()]
        fingerprint = np.ascontiguousarray(np.concatenate(planes)).view(np.uint64)[:, 0]
        order = np.argsort(fingerprint)
        fingerprint, n = fingerprint[order], np.frombuffer(b"".join(own["n"].to_pylist()), np.uint32)[order]
        first = np.flatnonzero(np.append(True, fingerprint[1:] != fingerprint[:-1]))
        often = fingerprint[first][np.add.reduceat(n, first, dtype=np.int64) >= least]
        marks = np.zeros(1 << (layout.marks - layout.ranges), bool)
        marks[layout.place(often) & (len(marks) - 1)] = True
        return pa.table({"part": own["part"][:1], "marks": [np.packbits(marks, bitorder="little").tobytes()]})

    rows = docs.mapInArrow(packed, "part long, fingerprint binary, n binary")
    found = np.zeros((1 << layout.ranges, 1 << (layout.marks - layout.ranges - 3)), np.uint8)
    for part, marks in rows.groupBy("part").applyInArrow(marked, "part long, marks binary").collect():
        found[part] = np.frombuffer(marks, np.uint8)
    return found.ravel()


def same_words(words: Words, tongue: np.ndarray, phrases: Phrases) -> np.ndarray:
    """Whether each phrase but the first has the language and the words of the one before; ``tongue`` is each word's language."""
    before, after, size = phrases.first[:-1], phrases.first[1:], phrases.size[1:]
    same = (phrases.size[:-1] == size) & (tongue[before] == tongue[after])
    for k in range(phrases.size.max(initial=0)):
        going = np.flatnonzero(same & (size > k))
        same[going] = words.codes[before[going] + k] == words.codes[after[going] + k]
    return same


def frequent_phrases(docs: DataFrame, least: int, longest: int, bits: int) -> DataFrame:
    """(lang, size, phrase, n) of every phrase that occurs ``least`` times in ``docs`` (lang, tongue, text).

    Size 0 stands for all words of a language.
    """
    layout = Layout.of(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    marks = docs.sparkSession.sparkContext.broadcast(frequent_fingerprints(docs.drop("lang"), layout, least, longest, bits))

    def frequent(own: Phrases) -> Phrases:
        place = layout.place(own.fingerprint)
        return own.rows(np.flatnonzero(marks.value[place >> 3] >> (place & 7).astype(np.uint8) & 1))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            words, own = phrases_of(batch.column("text"), batch.column("tongue").to_numpy(), longest, bits)
            langs, sizes = batch.column("lang").dictionary_encode(), np.diff(words.starts)
            lang = langs.indices.to_numpy()
            tongue = np.repeat(lang, sizes)
            own = Phrases(*map(np.concatenate, zip(*map(frequent, own))))
            own = own.rows(np.argsort(own.fingerprint))
            new = np.flatnonzero(np.append(True, ~same_words(words, tongue, own))[: len(own.first)])
            n, own = np.diff(np.append(new, len(own.first))), own.rows(new)
            # One row for each range and language.
            key = layout.part(own.fingerprint) * len(langs.dictionary) + tongue[own.first]
            order = np.argsort(key, kind="stable")
            key, n, own = key[order], n[order].astype(np.uint32), own.rows(order)
            offsets = np.concatenate([[0], np.cumsum(own.size, dtype=np.int32)]).astype(np.int32)
            taken = np.arange(offsets[-1]) + np.repeat(own.first - offsets[:-1], own.size)
            listed = pa.ListArray.from_arrays(pa.array(offsets), words.distinct.take(pa.array(words.codes[taken])))
            keys, first = np.unique(key, return_index=True)
            edges = np.append(first, len(key)).astype(np.int32)
            phrases = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges), pc.binary_join(listed, " ")), "\n")
            counts = [n[start:end].tobytes() for start, end in zip(edges, edges[1:])]
            part, tongues = np.divmod(keys, max(1, len(langs.dictionary)))
            columns = [pa.array(part), langs.dictionary.take(pa.array(tongues)), phrases, pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)
            every = np.bincount(lang, sizes, len(langs.dictionary)).astype(np.uint32)
            columns = [pa.array(np.zeros(len(every), np.int64)), langs.dictionary, pa.array([""] * len(every)), pa.array([x.tobytes() for x in every], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names)

    def merged(own: pa.Table) -> pa.Table:
        own = own.combine_chunks()
        lists = pc.split_pattern(own["phrases"], "\n").combine_chunks()
        n = np.frombuffer(b"".join(own["n"].to_pylist()), np.uint32).astype(np.int64)
        each = pa.table({"lang": own["lang"].take(pc.list_parent_indices(lists)), "phrase": lists.flatten(), "n": n})
        found = each.group_by(["lang", "phrase"], use_threads=False).aggregate([("n", "sum")])
        found = found.filter(pc.greater_equal(found["n_sum"], least))
        size = pc.if_else(pc.equal(found["phrase"], ""), 0, pc.add(pc.count_substring(found["phrase"], " "), 1))
        return pa.table({"lang": found["lang"], "size": size.cast(pa.int32()), "phrase": found["phrase"], "n": found["n_sum"]})

    names = ["part", "lang", "phrases", "n"]
    rows = docs.mapInArrow(packed, "part long, lang string, phrases string, n binary")
    return rows.groupBy("part").applyInArrow(merged, "lang string, size int, phrase string, n long")


def collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, best: int = BEST, bits: int = 64
) -> DataFrame:
    """The ``best`` phrases of 2 to ``longest`` words for each language of ``docs`` (text, lang).

    A-Z are lower-cased; phrases do not reach over punctuation or line ends, and
    occur ``least`` times. ``score`` is a million times the square of a phrase's
    count ``a`` over the product of those of its parts, ``l`` and ``r``, for
    the cut that gives the least; ``n`` counts all words of the language. A
    phrase that mostly stands within a longer frequent one is left out. No
    language counts as ``und``. Null and empty texts have no words; repeated
    rows count each time; ties go by count and then by phrase. ``bits`` is the
    length of fingerprints, on which results do not depend.
    """
    lang = F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang")
    texts = docs.select(lang, "text").select("lang", F.xxhash64("lang").alias("tongue"), "text")
    phrases = stored(frequent_phrases(texts, least, longest, bits), "frequent-phrases")
    return best_phrases(phrases, best)


def best_phrases(phrases: DataFrame, best: int) -> DataFrame:
    """The ``best`` phrases of each language by score, from the counts of all frequent ones (lang, size, phrase, n)."""
    words = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = "array_join(slice(words, {}, {}), ' ')".format
    cuts = words.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).select(
        "lang", "phrase", F.col("n").alias("a"), "k",
        F.expr(part(1, "k")).alias("left"), F.expr(part("k + 1", "size - k")).alias("right"),
    )
    for side, count in (("left", "l"), ("right", "r")):
        counts = phrases.where("size > 0").select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.join(counts, ["lang", side])
    # Up to 10^15 occurrences, whose squares times a million fit into 38 digits.
    exact = "(1000000 * cast(a as decimal(16)) * cast(a as decimal(16))) div (cast(l as decimal(16)) * cast(r as decimal(16)))"
    lowest = F.min(F.struct(F.expr(exact).alias("score"), "k", "a", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase").agg(lowest)
    within = (
        words.where("size > 2")
        .withColumn("length", F.explode(F.expr("sequence(2, size - 1)")))
        .withColumn("start", F.explode(F.expr("sequence(1, size - length + 1)")))
        .groupBy("lang", F.expr(part("start", "length")).alias("phrase"))
        .agg(F.max("n").alias("longer"))
    )
    kept = scored.join(within, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < INSIDE * F.col("cut.a"), F.lit(True))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    first = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return first.join(phrases.where("size = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "cut.a", "cut.l", "cut.r", "n", "cut.score"
    )


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The set phrases of every language in the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet"))
