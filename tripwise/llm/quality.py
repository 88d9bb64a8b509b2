"""Text quality by a factorisation machine.

A document's features are its hashed words and a few statistics of its
structure. Besides a weight, every feature has a short vector, and the product
of two vectors weighs the pair. The sum over all pairs takes linear time, as
half of the squared sum less the sum of squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.fitting import sigmoid
from tripwise.llm.folds import remainder, sampled_labels
from tripwise.llm.words import BY_WHITESPACE, slices, split_words, word_codes

#: Buckets of hashed words; structure features follow them.
WORD_BUCKETS = 1 << 14
#: Steps into which each statistic is cut.
STEPS = 12
RANK = 8
#: Labelled documents the machine is fitted on, and passes over them.
SAMPLE, PASSES, BATCH = 12_000, 8, 64


def statistics(text: str, words: int, distinct: int) -> np.ndarray:
    """Statistics of a text's structure, each from 0 to 1."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    size = max(len(data), 1)
    kinds = np.bincount(data, minlength=256)
    lines = [line for line in text.split("\n") if line]
    return np.array(
        [
            np.log1p(words) / 12,
            np.log1p(len(text)) / 14,
            kinds[0x41:0x5B].sum() / size,
            kinds[0x30:0x3A].sum() / size,
            (kinds[0x21:0x30].sum() + kinds[0x3A:0x41].sum() + kinds[0x5B:0x61].sum() + kinds[0x7B:0x7F].sum()) / size * 3,
            kinds[0x80:].sum() / size,
            size / max(words, 1) / 20,
            distinct / max(words, 1),
            len(set(lines)) / max(len(lines), 1),
            np.log1p(len(lines)) / 8,
            kinds.max() / size,
        ]
    )


STATISTICS = len(statistics("", 0, 0))
FEATURES = WORD_BUCKETS + STATISTICS * (STEPS + 1)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all texts in one row after the other: numbers, values, and where each text starts.

    Null counts as empty text, which still has its statistics.
    """
    words, starts = split_words(texts, BY_WHITESPACE)
    codes, distinct = word_codes(words) if len(words) else (np.zeros(0, np.int64), [])
    buckets = np.fromiter((zlib.crc32(w) % WORD_BUCKETS for w in distinct), np.int64, len(distinct))
    numbers, values, ends = [], [], [0]
    for i, text in enumerate(texts.to_pylist()):
        own = codes[starts[i] : starts[i + 1]]
        kinds = np.unique(buckets[own]) if len(own) else np.zeros(0, np.int64)
        steps = np.clip(statistics(text or "", len(own), len(np.unique(own))) * STEPS, 0, STEPS).astype(np.int64)
        numbers += [kinds, WORD_BUCKETS + np.arange(STATISTICS) * (STEPS + 1) + steps]
        values += [np.full(len(kinds), 1 / np.sqrt(max(len(kinds), 1))), np.full(STATISTICS, 1 / np.sqrt(STATISTICS))]
        ends.append(ends[-1] + len(kinds) + STATISTICS)
    return np.concatenate(numbers), np.concatenate(values), np.array(ends)


class FactorisationMachine(NamedTuple):
    """``weights`` has a row for each feature: its weight, then its vector."""

    bias: float
    weights: np.ndarray

    def logits(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The machine's sums for each row, and each row's summed vectors."""
        weighed = self.weights[numbers] * values[:, None]
        sums = np.add.reduceat(weighed, starts[:-1])
        squares = np.add.reduceat(np.square(weighed[:, 1:]).sum(axis=1), starts[:-1])
        return self.bias + sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - squares) / 2, sums[:, 1:]


def fit_machine(
    numbers: np.ndarray, values: np.ndarray, starts: np.ndarray, labels: np.ndarray, seed: int = 0, penalty: float = 1e-4
) -> FactorisationMachine:
    """Adagrad on small batches of rows, in an order drawn from ``seed``."""
    chance = np.random.default_rng(seed)
    weights = np.column_stack([np.zeros(FEATURES), chance.normal(0, 0.05, (FEATURES, RANK))])
    bias, bias_seen, seen, rate = 0.0, 1e-8, np.full(weights.shape, 1e-8), 0.1
    for _ in range(PASSES):
        order = chance.permutation(len(labels))
        for k in range(0, len(order), BATCH):
            rows = order[k : k + BATCH]
            sizes = starts[rows + 1] - starts[rows]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            at = np.repeat(starts[rows] - ends[:-1], sizes) + np.arange(ends[-1])
            own, x, row = numbers[at], values[at][:, None], np.repeat(np.arange(len(rows)), sizes)
            logits, sums = FactorisationMachine(bias, weights).logits(own, values[at], ends)
            error = (sigmoid(logits) - labels[rows]) / len(rows)
            slope = np.column_stack([x, x * (sums[row] - weights[own, 1:] * x)]) * error[row, None]
            touched, where = np.unique(own, return_inverse=True)
            by_feature = np.argsort(where, kind="stable")
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(where[by_feature])) + 1])
            step = np.add.reduceat(slope[by_feature], cuts) + penalty * weights[touched]
            seen[touched] += step**2
            weights[touched] -= rate * step / np.sqrt(seen[touched])
            bias_seen += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(bias_seen)
    return FactorisationMachine(float(bias), weights.astype(np.float32))


def fit_quality(docs: DataFrame, labels: DataFrame) -> FactorisationMachine:
    """A machine fitted on ``labels`` (doc_id, label), a bounded sample, from the text of ``docs`` alone."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            numbers, values, starts = features(batch.column("text"))
            lists = [pa.ListArray.from_arrays(starts.astype(np.int32), pa.array(v)) for v in (numbers.astype(np.int32), values.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), *lists], ["doc_id", "label", "numbers", "values"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    chosen = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("doc_id", "label", "text")
    rows = chosen.mapInArrow(listed, f"doc_id {kind}, label int, numbers array<int>, values array<float>").toArrow()
    if not rows.num_rows:
        return FactorisationMachine(0.0, np.zeros((FEATURES, RANK + 1), np.float32))
    rows = rows.sort_by("doc_id").combine_chunks()
    numbers, values = rows["numbers"].combine_chunks(), rows["values"].combine_chunks()
    starts = np.concatenate([[0], np.cumsum(numbers.value_lengths().to_numpy())])
    return fit_machine(
        numbers.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy(), starts, rows["label"].to_numpy().astype(float)
    )


def score_quality(docs: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """(doc_id, score) of every row: how likely its text is good."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            logits, _ = machine.logits(*features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sigmoid(logits.astype(float)))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def scored_quality(spark: SparkSession, tables: str) -> DataFrame:
    """A quality score for every document; a fifth of the documents is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    fold = remainder(F.col("doc_id"), 5)
    machine = fit_quality(docs, sampled_labels(labels, "quality", fold != 0, SAMPLE))
    return score_quality(docs, machine).select(
        "doc_id",
        F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
