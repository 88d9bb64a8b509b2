"""Removing benchmark passages from training text.

The words of all test items form one generalised suffix automaton. Each
document's words are streamed through it; the state tells how many of the last
words occur together in some item. Passages at least as long as a window are
marked, down to which items they come from.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.words import ALPHANUMERIC, slices, split_words, word_codes

WINDOW = 10
#: Benchmark text is taken through the documents in blocks of about so many bytes.
BLOCK_BYTES = 1 << 20
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class SuffixAutomaton:
    """Longest matches of a stream of words with any of the items, and the items they come from."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW) -> None:
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]
        coded = [
            (item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]) for item, words in items if words
        ]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        #: Items by the state of each of their windows, and by length for short items.
        self._owners: dict[tuple[int, int], set[str]] = {}
        self.lengths = sorted({min(window, len(codes)) for _, codes in coded})
        for item, codes in coded:
            size = min(window, len(codes))
            state, length = 0, 0
            for code in codes:
                state, length = self.step(state, length, code)
                if length >= size:
                    self._owners.setdefault((self._shortened(state, size), size), set()).add(item)

    def _new(self, length: int) -> int:
        self._next.append({})
        self._link.append(-1)
        self._length.append(length)
        return len(self._next) - 1

    def _split(self, state: int, code: int) -> int:
        """The state after ``code`` from ``state``, made its own if longer strings share it."""
        target = self._next[state][code]
        if self._length[target] == self._length[state] + 1:
            return target
        own = self._new(self._length[state] + 1)
        self._next[own] = dict(self._next[target])
        self._link[own], self._link[target] = self._link[target], own
        while state >= 0 and self._next[state].get(code) == target:
            self._next[state][code] = own
            state = self._link[state]
        return own

    def _extend(self, last: int, code: int) -> int:
        if code in self._next[last]:
            return self._split(last, code)
        new = self._new(self._length[last] + 1)
        state = last
        while state >= 0 and code not in self._next[state]:
            self._next[state][code] = new
            state = self._link[state]
        self._link[new] = 0 if state < 0 else self._split(state, code)
        return new

    def step(self, state: int, length: int, code: int) -> tuple[int, int]:
        """State and length of the longest match that ends with ``code``."""
        while state and code not in self._next[state]:
            state = self._link[state]
            length = self._length[state]
        following = self._next[state].get(code)
        return (0, 0) if following is None else (following, length + 1)

    def _shortened(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a match."""
        while self._length[self._link[state]] >= size:
            state = self._link[state]
        return state

    def passages(self, codes: list[int]) -> tuple[np.ndarray, set[str]]:
        """Which of ``codes`` lie in a window of an item, and those items."""
        hit, items = np.zeros(len(codes), bool), set()
        state = length = 0
        for at, code in enumerate(codes):
            state, length = self.step(state, length, code) if code >= 0 else (0, 0)
            if length >= self.lengths[0]:
                for size in self.lengths:
                    if size > length:
                        break
                    owners = self._owners.get((self._shortened(state, size), size))
                    if owners:
                        hit[at + 1 - size : at + 1] = True
                        items |= owners
        return hit, items


def marked_words(texts: pa.Array, automaton: SuffixAutomaton) -> Iterator[tuple[np.ndarray, set[str]]]:
    """For each text which of its words are hit, and the items found."""
    words, starts = split_words(texts, ALPHANUMERIC)
    codes, distinct = word_codes(words) if len(words) else (np.zeros(0, np.int64), [])
    known = np.array([automaton.vocabulary.get(w, -1) for w in distinct] or [-1])
    codes = known[codes]
    shortest = min(automaton.lengths, default=len(codes) + 1)
    # Only runs of words that occur in items, long enough for a window, are streamed.
    for start, end in zip(starts, starts[1:]):
        hit, items = np.zeros(end - start, bool), set()
        edges = np.flatnonzero(np.diff(np.concatenate([[False], codes[start:end] >= 0, [False]]).astype(np.int8)))
        for low, high in zip(edges[::2], edges[1::2]):
            if high - low >= shortest:
                hit[low:high], found = automaton.passages(codes[start + low : start + high].tolist())
                items |= found
        yield hit, items


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items' words in blocks of bounded size, fetched one after the other."""
    size, block = 0, []
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").where("text is not null")
    for item, text in rows.toLocalIterator():
        block.append((item, text.encode().translate(ALPHANUMERIC).split()))
        size += len(text)
        if size >= BLOCK_BYTES:
            yield block
            size, block = 0, []
    if block:
        yield block


def with_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with hit_words and hit_items, replacing columns of those names.

    hit_words has one byte for each word of the text, 1 if it lies in ``window``
    consecutive words of an item of ``benchmark`` (item_id, text), or in all
    words of a shorter item. hit_items are those items as strings, sorted.
    Null texts and items have no words; a null item_id counts as empty text;
    items with one id count as one.
    """
    marked, last = _marked_but_for_last(docs, benchmark, window)
    return marked.mapInArrow(last, marked.schema)


def _marked_but_for_last(docs: DataFrame, benchmark: DataFrame, window: int) -> tuple[DataFrame, Step]:
    """``docs`` as marked by all blocks of ``benchmark`` but the last, and the step that marks them by that one.

    What follows can then share a Python worker with the last step.
    """
    marked = docs.drop("hit_words", "hit_items").select(
        "*", F.lit(None).cast("binary").alias("hit_words"), F.array().cast("array<string>").alias("hit_items")
    )
    *others, last = [*_blocks(benchmark)] or [[]]
    for items in others:
        marked = marked.mapInArrow(_marker(items, window), marked.schema)
    return marked, _marker(last, window)


def _marker(items: list[tuple[str, list[bytes]]], window: int) -> Step:
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SuffixAutomaton(items, window)
        for batch in slices(batches, "text", 1 << 20):
            before = zip(batch.column("hit_words").to_pylist(), batch.column("hit_items").to_pylist())
            words, found = [], []
            for (hit, own), (was, others) in zip(marked_words(batch.column("text"), automaton), before):
                words.append((hit if was is None else hit | np.frombuffer(was, bool)).tobytes())
                found.append(sorted(own.union(others)))
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {"hit_words": pa.array(words, pa.binary()), "hit_items": pa.array(found, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return mark


def without_words(text: str, hit: bytes) -> str:
    """``text`` without its passages of hit words, from the first to the last letter of each."""
    data, kept, at = text.encode(), [], 0
    words = list(_WORD.finditer(data))
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.frombuffer(hit, np.int8), [0]])))
    for low, high in zip(edges[::2], edges[1::2]):
        kept.append(data[at : words[low].start()])
        at = words[high - 1].end()
    return b"".join([*kept, data[at:]]).decode()


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_share: float = 0.5
) -> DataFrame:
    """``docs`` without benchmark passages; other texts stay as they are.

    Passages are cut out of the text. A document of which more than
    ``max_share`` of the words are hit is dropped, as little of it would make
    sense on its own.
    """
    (marked, mark), names = _marked_but_for_last(docs, benchmark, window), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in mark(batches):
            hits, texts = batch.column("hit_words").to_pylist(), batch.column("text").to_pylist()
            clean = [without_words(t, h) if t and any(h) else t for t, h in zip(texts, hits)]
            keep = pa.array([not h or sum(h) <= max_share * len(h) for h in hits])
            columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(clean, pa.string())}
            yield pa.RecordBatch.from_arrays([columns[c] for c in names], names=names).filter(keep)

    return marked.mapInArrow(cut, docs.schema)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    marked = with_passages(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    hits = F.length(F.regexp_replace(F.hex("hit_words"), "0", ""))
    return marked.select(
        "doc_id",
        F.length("hit_words").cast("long").alias("n_words"),
        hits.cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.sort_array("hit_items")), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"),
    )
