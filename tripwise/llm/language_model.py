"""Scoring text with an interpolated n-gram model.

The probability of a word after another mixes three estimates: how often the
pair follows from its first word, how often the word occurs at all, and an equal
share for every word. The mixture depends on how often the first word occurs
(deleted interpolation); its weights are learned by expectation-maximisation
on documents whose words the estimates have not seen.

Every word and every pair of the corpus is counted, whatever its size. Texts are
turned into blocks of word numbers, stored once. Each block asks for the totals
of its own words and pairs, packed by range of their hashes. Totals are added
up range by range and answered in the order in which they were asked for, so a block
then holds all that learning the mixture and scoring its texts need. A common
word is asked for once a block, so it is no hot key, and nothing is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.folds import remainder
from tripwise.llm.storage import stored
from tripwise.llm.words import slices, split_words, word_codes

#: Training documents left out of the estimates while their mixture is learned: one fold of these.
FOLDS = 10
#: Bytes of text in a block and for each range of hashes, and ranges at least.
BLOCK_BYTES, RANGE_BYTES, RANGES = 4 << 20, 8 << 20, 32
#: Steps of a factor of two into which ratios of estimates are cut for learning the mixture.
FINENESS = 8
ROUNDS = 60
END = b""
#: What a ratio of zero is cut to.
NEVER = -1000
WORDS, PAIRS = 0, 1


class Totals(NamedTuple):
    """Words learned from, without and with the left-out fold, and distinct ones."""

    fit: int
    every: int
    distinct: int


def packed(numbers: np.ndarray) -> bytes:
    """Compressed, with bytes of equal weight side by side."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), -1).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind)[:, 0]


class Block:
    """Some texts as numbers of words, one after the other, each closed by an end.

    ``tokens`` number the distinct words, of which the last is the end. ``folds``
    says for each text whether its words are learned from (1), and only after
    the mixture is (2), or not at all (0).
    """

    def __init__(self, tokens: np.ndarray, folds: np.ndarray):
        self.folds, self.word = folds, tokens.astype(np.int64)
        end = self.word.max()
        ends = self.word == end
        self.text = np.cumsum(ends) - ends
        # A text begins after the end of the one before.
        pairs, self.pair = np.unique(np.roll(self.word, 1) * (end + 1) + self.word, return_inverse=True)
        self.before, self.after = np.divmod(pairs, end + 1)

    def asked(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For words and then pairs: the kind, their hashes, and which of them each token is."""
        first, second = hashes[self.before], hashes[self.after]
        yield WORDS, hashes, self.word
        yield PAIRS, (first << np.uint64(1) | first >> np.uint64(63)) ^ second, self.pair


def text_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, fold) as blocks of word numbers: (block, ids, folds, tokens, hashes)."""

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", BLOCK_BYTES):
            words, starts = split_words(batch.column("text"))
            codes, distinct = word_codes(words) if len(words) else (np.zeros(0, np.int64), [])
            tokens = np.insert(codes.astype(np.uint32), starts[1:], len(distinct))
            hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in (*distinct, END)], np.uint64)
            folds = batch.column("fold").to_numpy().astype(np.uint8)
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id"))
            columns = [pa.array([block]), ids, *(pa.array([packed(c)], pa.binary()) for c in (folds, tokens, hashes))]
            yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "folds", "tokens", "hashes"])
            block += 1

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(numbered, f"block long, ids array<{kind}>, folds binary, tokens binary, hashes binary")


def blocks_of(batch: pa.RecordBatch) -> Iterator[Block]:
    for tokens, folds in zip(batch.column("tokens"), batch.column("folds")):
        yield Block(unpacked(tokens.as_py(), np.uint32), unpacked(folds.as_py(), np.uint8))


def in_ranges(hashes: np.ndarray, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that sorts ``hashes``, and the ranges they lie in with where each starts, one more at the end."""
    order = np.argsort(hashes, kind="stable")
    part = (hashes[order] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    parts, first = np.unique(part, return_index=True)
    return order, parts.astype(np.int64), np.append(first, len(part))


def answered_totals(blocks: DataFrame, ranges: int) -> DataFrame:
    """(block, kind, part, fit, every, of_fit, of_every, distinct): totals of what each block asked for.

    ``every`` counts all texts learned from, ``fit`` those without the left-out
    fold. The last three columns add up, over all rows, to :class:`Totals`.
    """

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, data, own in zip(batch.column("block").to_pylist(), batch.column("hashes"), blocks_of(batch)):
                fold, rows = own.folds[own.text], []
                for kind, hashes, which in own.asked(unpacked(data.as_py(), np.uint64)):
                    every = np.bincount(which[fold > 0], minlength=len(hashes)).astype(np.uint32)
                    fit = np.bincount(which[fold == 1], minlength=len(hashes)).astype(np.uint32)
                    order, parts, first = in_ranges(hashes, ranges)
                    for part, start, end in zip(parts.tolist(), first, first[1:]):
                        chosen = order[start:end]
                        rows.append((number, kind, part, *(packed(c[chosen]) for c in (hashes, fit, every))))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["block", "kind", "part", "hashes", "fit", "every"])

    def added(own: pa.Table) -> pa.Table:
        hashes = [unpacked(x.as_py(), np.uint64) for x in own["hashes"]]
        distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
        edges, columns, sums = np.cumsum([0, *map(len, hashes)]), {}, {}
        for name in ("fit", "every"):
            n = np.concatenate([unpacked(x.as_py(), np.uint32) for x in own[name]])
            totals = np.bincount(at, n, len(distinct)).astype(np.int64)
            columns[name] = pa.array([packed(totals[at[a:b]]) for a, b in zip(edges, edges[1:])], pa.binary())
            sums[name] = int(totals.sum())
        words, rest = own["kind"][0].as_py() == WORDS, [0] * (own.num_rows - 1)
        once = (sums["fit"], sums["every"], int((totals > 0).sum()))
        return pa.table({
            **{c: own[c] for c in ("block", "kind", "part")}, **columns,
            **{c: pa.array([n * words, *rest], pa.int64()) for c, n in zip(("of_fit", "of_every", "distinct"), once)},
        })

    key = "block long, kind long, part long"
    rows = blocks.select("block", "folds", "tokens", "hashes").mapInArrow(asked, f"{key}, hashes binary, fit binary, every binary")
    return rows.groupBy("kind", "part").applyInArrow(
        added, f"{key}, fit binary, every binary, of_fit long, of_every long, distinct long"
    )


def with_totals(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """(ids, folds, tokens, totals): ``blocks`` with what they asked for in place of the hashes.

    ``totals`` holds, for words and then pairs, those of ``fit`` and how much
    larger those of ``every`` are.
    """
    listed = answers.groupBy("block").agg(F.collect_list(F.struct("kind", "part", "fit", "every")).alias("answers"))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = []
            for data, rows, own in zip(batch.column("hashes"), batch.column("answers").to_pylist(), blocks_of(batch)):
                totals.append([])
                for kind, hashes, _ in own.asked(unpacked(data.as_py(), np.uint64)):
                    parts, order = sorted((r for r in rows if r["kind"] == kind), key=lambda r: r["part"]), in_ranges(hashes, 1)[0]
                    fit, every = np.empty((2, len(hashes)), np.int64)
                    fit[order], every[order] = (np.concatenate([unpacked(r[c], np.int64) for r in parts]) for c in ("fit", "every"))
                    totals[-1] += [packed(fit), packed(every - fit)]
            columns = [*(batch.column(c) for c in ("ids", "folds", "tokens")), pa.array(totals, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["ids", "folds", "tokens", "totals"])

    ids = blocks.schema["ids"].dataType.simpleString()
    joined = blocks.join(listed, "block").select("ids", "folds", "tokens", "hashes", "answers")
    return joined.mapInArrow(placed, f"ids {ids}, folds binary, tokens binary, totals array<binary>")


class Estimates(NamedTuple):
    """For each token the bucket of the word before, the share of the pair, and the word's share and count."""

    bucket: np.ndarray
    pair: np.ndarray
    word: np.ndarray
    count: np.ndarray


def estimates(own: Block, totals: list[bytes], total: int, every: bool) -> Estimates:
    """From the ``totals`` of a block, of ``every`` text learned from or without the left-out fold."""
    counts = [unpacked(data, np.int64) for data in totals]
    words, pairs = (fit + more if every else fit for fit, more in (counts[:2], counts[2:]))
    before, count = words[own.before], words[own.word]
    # 0 for a word never seen, then one for each doubling.
    bucket = np.frexp(before.astype(float))[1].astype(np.int64)
    return Estimates(bucket[own.pair], (pairs / np.maximum(before, 1))[own.pair], count / max(total, 1), count)


def cut(ratio: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return np.where(ratio > 0, np.round(np.log2(np.maximum(ratio, 1e-300)) * FINENESS), NEVER).astype(np.int64)


def learn_mixture(blocks: DataFrame, totals: Totals) -> np.ndarray:
    """Weights of (pair, word, equal share) for every bucket, from the words of the fold left out."""
    names, equal = ["bucket", "pair", "share", "n"], 1 / (totals.distinct + 1)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, counts in zip(blocks_of(batch), batch.column("totals")):
                found, left_out = estimates(own, counts.as_py(), totals.fit, False), own.folds[own.text] == 2
                rows = np.stack([found.bucket, cut(found.pair / equal), cut(found.word / equal)], axis=1)[left_out]
                rows, n = np.unique(rows, axis=0, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*rows.T.copy(), n)], names)

    rows = blocks.mapInArrow(compared, ", ".join(f"{c} long" for c in names))
    table = rows.groupBy(*names[:3]).agg(F.sum("n").alias("n")).orderBy(*names[:3]).toArrow()
    columns = [table[c].to_numpy().astype(float) for c in names]
    return maximise(columns[0].astype(int), np.stack([columns[1], columns[2]]), columns[3])


def maximise(bucket: np.ndarray, cuts: np.ndarray, n: np.ndarray, buckets: int = 64) -> np.ndarray:
    """Mixture weights by expectation-maximisation, a row for each bucket.

    ``cuts`` are the logarithms of the pair's and the word's estimates over the
    equal share. Buckets start from the mixture of all and keep a little of it,
    which also serves buckets without words.
    """
    ratios = np.vstack([np.where(cuts > NEVER, 2.0 ** (np.maximum(cuts, -4000) / FINENESS), 0.0), np.ones(len(n))]).T
    mean = np.full(3, 1 / 3)
    for _ in range(ROUNDS):
        parts = ratios * mean
        mean = (parts / parts.sum(axis=1, keepdims=True) * n[:, None]).sum(axis=0) + 1e-3
        mean /= mean.sum()
    weights = np.tile(mean, (buckets, 1))
    for _ in range(ROUNDS):
        parts = ratios * weights[bucket]
        parts *= (n / parts.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, parts[:, k], buckets) for k in range(3)], axis=1) + mean
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, may_learn: Column) -> DataFrame:
    """Log probabilities of every text of ``docs`` (doc_id, text), learned from those ``may_learn`` allows.

    Returns (doc_id, n_tokens, n_known, train_tokens, base_score, score).
    Tokens are the words and one end; known ones occur in the training texts.
    ``base_score`` is that of single words, a tenth added to each count;
    ``score`` the model's. Both are base-10 logarithms. A null text is an empty
    one; repeated rows are scored each. Rows for which ``may_learn`` is null
    are not learned from.
    """
    left_out = F.pmod(F.xxhash64("doc_id", "text"), F.lit(FOLDS)) == 0
    fold = F.when(may_learn, F.when(left_out, 2).otherwise(1)).otherwise(0).alias("fold")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = stored(text_blocks(docs.select("doc_id", "text", fold)), "text-blocks")
    answers = stored(answered_totals(blocks, max(RANGES, size // RANGE_BYTES)), "totals")
    totals = Totals(*(n or 0 for n in answers.agg(F.sum("of_fit"), F.sum("of_every"), F.sum("distinct")).first()))
    blocks = stored(with_totals(blocks, answers), "counted-blocks")
    mixture = learn_mixture(blocks, totals)
    equal, unseen = 1 / (totals.distinct + 1), totals.every + 0.1 * (totals.distinct + 1)
    names = ["n_tokens", "n_known", "base_score", "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, ids, counts in zip(blocks_of(batch), batch.column("ids"), batch.column("totals")):
                found = estimates(own, counts.as_py(), totals.every, True)
                weights = mixture[found.bucket]
                model = weights[:, 0] * found.pair + weights[:, 1] * found.word + weights[:, 2] * equal
                values = (found.count > 0, np.log10((found.count + 0.1) / unseen), np.log10(model))
                sums = [np.bincount(own.text), *(np.bincount(own.text, v) for v in values)]
                kinds = (np.int64, np.int64, np.float64, np.float64)
                columns = [ids.values, *(pa.array(c.astype(k)) for c, k in zip(sums, kinds))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = blocks.mapInArrow(scored, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return found.select("doc_id", "n_tokens", "n_known", F.lit(totals.every).cast("long").alias("train_tokens"), *names[2:])


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Log probabilities of every document; a tenth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    fold = remainder(F.col("doc_id"), 10)
    held_out = F.coalesce(fold == 0, F.lit(False)).alias("held_out")
    return score_texts(docs, fold != 0).select("doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score")
