"""Stretches of text that repeat a group of words over and over, and their removal.

A run is a stretch whose words recur after a fixed number of words, its period.
Runs of every period are found on a grid: a run that holds its period four times
covers a point of each grid two periods wide, so the pairs of points to look at
add up to a harmonic series. How far the words after two points agree tells
where a run ends and where it starts.

That comes from a difference cover. Any two positions reach sampled ones by the
same number of steps, fewer than the cover's size. Only suffixes at sampled
positions are sorted. Two positions are compared word by word up to there, and
the rest is the least common prefix between two sorted suffixes, which a sparse table
gives at once. So a run of any length costs as much as a short one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.words import slices, split_words

#: Words and times its period that a run has at least.
LEAST_LENGTH, LEAST_TIMES = 6, 4
#: Size of the difference cover. The powers of two modulo 73 differ by every number below it once.
SIZE = 73
COVER = sorted({pow(2, k, SIZE) for k in range(SIZE)})
#: Pairs of positions that are compared at once.
PAIRS = 1 << 19
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b" " * 5)


class CommonPrefixes:
    """How many words agree after any two positions of one text.

    ``words`` holds numbers above 0 and a 0 after each text; ``text`` says which
    text each position belongs to.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray):
        blocks = len(words) // SIZE + 2
        self.words = np.concatenate([words, np.zeros(blocks * SIZE + SIZE - len(words), words.dtype)])
        self.place = np.full(SIZE, -1)
        self.place[COVER] = np.arange(len(COVER))
        self.meet = np.zeros(SIZE, np.int64)
        for a in COVER:
            self.meet[(np.array(COVER) - a) % SIZE] = a
        samples = (np.arange(blocks)[:, None] * SIZE + COVER).reshape(-1)
        # What fills the last block is compared with nothing.
        text = np.concatenate([text, text.max(initial=-1) + 1 + np.arange(len(self.words) - len(text))])
        self.rank, levels = self._sorted(samples, text[samples])
        self.table = [self._neighbours(samples, text[samples], levels)]
        width = 1
        while 2 * width <= len(samples):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _sorted(self, samples: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The rank of each sampled suffix within its text, and ranks by the first 73, 146, 292 ... words.

        Suffixes of different texts are never compared. Equal ranks of a level
        mean equal words, and only suffixes that share a rank are sorted on.
        """
        first = np.flatnonzero(np.diff(text, prepend=-1))
        rank = np.repeat(first, np.diff(first, append=len(text))).astype(np.int32)
        tied = np.arange(len(rank))
        bits = max(int(self.words.max()).bit_length(), 1)
        packed = 63 // bits
        for start in range(0, SIZE, packed):
            key = np.zeros(len(tied), np.int64)
            for k in range(start, min(start + packed, SIZE)):
                key = key << bits | self.words[samples[tied] + k]
            tied = _refined(rank, tied, key)
        levels, step = [], len(COVER)
        while len(tied):
            levels.append(rank.copy())
            # Words past a text's end are never reached, as its end differs from all of them.
            tied = _refined(rank, tied, levels[-1][np.minimum(tied + step, len(rank) - 1)].astype(np.int64))
            step *= 2
        return rank, levels

    def _neighbours(self, samples: np.ndarray, text: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words that each sorted suffix shares with the one before it; none across texts."""
        order = np.empty(len(samples), np.int64)
        order[self.rank] = np.arange(len(samples))
        same = np.flatnonzero(text[order[1:]] == text[order[:-1]]) + 1
        a, b = order[same - 1], order[same]
        shared = np.zeros(len(same), np.int64)
        for k in reversed(range(len(levels))):
            step, level = len(COVER) << k, levels[k]
            equal = level[a] == level[b]
            a, b, shared = a + step * equal, b + step * equal, shared + (SIZE << k) * equal
        shared += self._compared(samples[order[same - 1]] + shared, samples[order[same]] + shared, np.full(len(same), SIZE))
        out = np.zeros(len(samples), np.int32)
        out[same] = shared
        return out

    def _compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on, up to ``most`` for each pair."""
        shared, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(SIZE):
            going = going[most[going] > k]
            going = going[self.words[a[going] + k] == self.words[b[going] + k]]
            if not len(going):
                break
            shared[going] = k + 1
        return shared

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Words that agree from ``a`` and from ``b`` on, where ``a`` lies before ``b`` in the same text."""
        steps = (self.meet[(b - a) % SIZE] - a) % SIZE
        shared = self._compared(a, b, steps)
        met = np.flatnonzero(shared == steps)
        low, high = np.sort([self._rank_at((p + steps)[met]) for p in (a, b)], axis=0)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            own, table = level == k, self.table[k]
            shared[met[own]] += np.minimum(table[low[own] + 1], table[high[own] + 1 - (1 << k)])
        return shared

    def _rank_at(self, position: np.ndarray) -> np.ndarray:
        return self.rank[position // SIZE * len(COVER) + self.place[position % SIZE]].astype(np.int64)


def _refined(rank: np.ndarray, tied: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Gives those ``tied`` in ``rank`` new ranks by ``key``, and returns those that are still tied.

    A rank is the place of the first of its suffixes among all sorted ones.
    """
    order = np.lexsort((key, rank[tied]))
    tied, key, old = tied[order], key[order], rank[tied[order]]
    place = np.arange(len(tied))
    new_rank = np.diff(old, prepend=-1) != 0
    new_key = new_rank | (np.diff(key, prepend=0) != 0)
    group = np.maximum.accumulate(np.where(new_key, place, 0))
    rank[tied] = old + group - np.maximum.accumulate(np.where(new_rank, place, 0))
    alone = new_key & np.append(new_key[1:], True)
    return tied[~alone]


def find_runs(words: np.ndarray, text: np.ndarray, least_length: int, least_times: int) -> np.ndarray:
    """Rows of (start, end, period) of all runs in ``words``, by start and then period.

    ``words`` and ``text`` are as in :class:`CommonPrefixes`.
    """
    prefixes = CommonPrefixes(words, text)
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    longest = int(np.diff(starts, append=len(text)).max(initial=0)) - 1
    found, points, periods, waiting = [np.zeros((0, 3), np.int64)], [], [], 0
    for period in range(1, longest // least_times + 1):
        step = (least_times - 2) * period
        first, second, third = (words[k * period :: step] for k in range(3))
        n = len(third)
        at = np.flatnonzero((first[:n] == second[:n]) & (second[:n] == third) & (third > 0)) * step
        points.append(at)
        periods.append(np.full(len(at), period))
        waiting += len(at)
        if waiting > PAIRS or period == longest // least_times:
            at, every = np.concatenate(points), np.concatenate(periods)
            for k in range(0, len(at), PAIRS):
                part = slice(k, k + PAIRS)
                found.append(_runs_at(prefixes, at[part], every[part], starts, text, least_length, least_times))
            points, periods, waiting = [], [], 0
    runs = np.concatenate(found)
    # A stretch found with several periods has the smallest; the others are its multiples.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _runs_at(
    prefixes: CommonPrefixes,
    at: np.ndarray,
    period: np.ndarray,
    starts: np.ndarray,
    text: np.ndarray,
    least_length: int,
    least_times: int,
) -> np.ndarray:
    """The runs whose first grid point is in ``at``."""
    step = (least_times - 2) * period
    here = text[at] == text[at + 2 * period]
    at, period, step = at[here], period[here], step[here]
    end = at + period + prefixes.after(at, at + period)
    long = end - at > (least_times * period - step)
    at, period, step, end = at[long], period[long], step[long], end[long]
    # If words recur from the grid point before this one on, the run was found there.
    begin = starts[text[at]]
    before = np.maximum(at - step, begin)
    new = (at - step < begin) | (prefixes.after(before, before + period) < at - before)
    at, period, end, low = at[new], period[new], end[new], np.maximum(at - step + 1, begin)[new]
    high = at.copy()
    # The run starts at the first position from which words recur up to the grid point.
    while (low < high).any():
        middle = (low + high) // 2
        reaches = prefixes.after(middle, middle + period) >= at - middle
        low, high = np.where(reaches, low, middle + 1), np.where(reaches, middle, high)
    return np.stack([low, end, period], axis=1)[end - low >= np.maximum(least_length, least_times * period)]


def collapsed(texts: pa.Array, least_length: int, least_times: int) -> pa.Array:
    """The runs of each text, and its words without those that repeat the first period of a run."""
    flat, starts = split_words(texts, _SPACES)
    sizes = np.diff(starts)
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    numbers = flat.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1
    runs = find_runs(np.insert(numbers, starts[1:], 0), text, least_length, least_times)
    owner = text[runs[:, 0]]
    # Positions count the ends of earlier texts.
    begin, end = (runs[:, k] - owner for k in (0, 1))
    edges = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(edges, begin + runs[:, 2], 1)
    np.add.at(edges, end, -1)
    stays = np.cumsum(edges)[:-1] == 0
    before = np.concatenate([[0], np.cumsum(stays)])[starts]
    kept = pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), flat.filter(pa.array(stays)))
    columns = [begin - starts[owner], end - begin, runs[:, 2]]
    listed = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pc.binary_join(kept, " "), pa.ListArray.from_arrays(pa.array(offsets), listed)], ["text", "runs"]
    )


def collapse_runs(docs: DataFrame, least_length: int = LEAST_LENGTH, least_times: int = LEAST_TIMES) -> DataFrame:
    """``docs`` (text, ...) with every run of words cut down to its first period, and the runs found.

    Words are what stands between blanks. A run is a stretch of at least
    ``least_length`` words, and ``least_times`` (3 or more) its smallest period,
    that cannot be extended. Texts come back with one blank between words.
    Adds ``runs``, ordered by start and then period, with starts counted from
    word 0; a column of this name is replaced, all others stay. Null and empty
    texts have no runs and come back empty; repeated rows are treated alike.
    """
    if least_times < 3:
        raise ValueError("runs must hold their period three times at least")

    @F.arrow_udf(f"struct<text: string, runs: {RUNS}>")
    def cut(texts: pa.Array) -> pa.Array:
        rows: Iterator[pa.RecordBatch] = iter([pa.RecordBatch.from_arrays([texts], ["text"])])
        parts = [collapsed(part.column("text"), least_length, least_times) for part in slices(rows, "text")]
        return pa.concat_arrays(parts) if parts else collapsed(texts, least_length, least_times)

    found = docs.select(F.struct(*docs.columns).alias("row"), cut("text").alias("cut"))
    own = [c for c in docs.columns if c != "runs"]
    return found.select(*[F.col("cut.text") if c == "text" else F.col("row")[c].alias(c) for c in own], "cut.runs")
