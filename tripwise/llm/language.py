"""Language identification by rank-order profiles.

A language's profile is the ranking of its most frequent letter n-grams. A
document is ranked the same way, and its distance to a profile adds up how far
each of its n-grams is out of place there. The nearest profile names the
language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwise.llm.folds import remainder
from tripwise.llm.words import slices

UNDETERMINED = "und"
#: N-grams of 1 to this many letters.
ORDER = 3
#: Ranks of a profile and of a document.
RANKS = 400
#: Documents learned from in each language; enough for stable ranks.
SAMPLE = 4_000
_BLANK = 0x20


@cache
def _folded() -> np.ndarray:
    """For every code point its lower-case letter, or a blank if it is no letter."""
    points = np.full(0x110000, _BLANK, np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            points[point] = ord(lower) if len(lower) == 1 else point
    return points


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the letters of ``text``, most frequent first, and their counts.

    Words are joined by single blanks; an n-gram may begin or end at a word's
    edge but not span two words. Each is a number of 21 bits per letter. Equal
    counts are ordered by that number.
    """
    text = unicodedata.normalize("NFC", text)
    points = _folded()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    points = np.concatenate([[_BLANK], points, [_BLANK]]).astype(np.uint64)
    letter = points != _BLANK
    keep = letter | np.concatenate([[True], letter[:-1]])
    points, letter = points[keep], letter[keep]
    found, codes = [points[letter]], points
    for n in range(2, ORDER + 1):
        codes = (codes[:-1] << np.uint64(21)) | points[n - 1 :]
        within = np.ones(len(codes), bool)
        for k in range(1, n - 1):
            within &= letter[k : k + len(codes)]
        if n == 2:
            within = letter[:-1] | letter[1:]
        found.append(codes[within])
    grams, counts = np.unique(np.concatenate(found), return_counts=True)
    order = np.argsort(-counts, kind="stable")
    return grams[order], counts[order]


class Profiles(NamedTuple):
    """Ranks of all profiles: ``ranks[i, j]`` is the rank of ``grams[j]`` in ``languages[i]``."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def nearest(self, text: str | None) -> tuple[str | None, float]:
        """The nearest language and a score from 0 (nothing in place) to 1 (all in place).

        A text without letters is undetermined; one with letters has no language
        if there is no profile to compare it with.
        """
        grams, _ = ngrams(text or "")
        if not len(grams):
            return UNDETERMINED, 0.0
        if not self.languages:
            return None, 0.0
        top = grams[:RANKS]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == top, self.ranks[:, at], RANKS)
        away = np.where(ranks < RANKS, np.abs(ranks - np.arange(len(top))), RANKS).sum(axis=1)
        best = int(np.argmin(away))
        return self.languages[best], 1.0 - float(away[best]) / (RANKS * len(top))


def learn_profiles(docs: DataFrame, may_learn: Column, sample: int = SAMPLE) -> Profiles:
    """Profiles from the text and lang of those rows of ``docs`` that ``may_learn`` allows.

    Each language is learned from about ``sample`` documents, all if it has no
    more, the same ones on every run, whole texts each. Rows without a language are left out.
    """
    known = docs.where(may_learn & F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    # One row for each language, of which there are a few thousand at most.
    sizes = known.groupBy(F.col("lang").alias("_lang")).agg(F.count(F.lit(1)).alias("_documents"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    texts = (
        known.select("doc_id", "lang", "text")
        .join(F.broadcast(sizes), F.col("lang") == F.col("_lang"))
        .where(chance * F.col("_documents") < sample)
        .select("lang", "text")
    )

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            langs = np.array(batch.column("lang").to_pylist(), object)
            every = [ngrams(t or "") for t in batch.column("text").to_pylist()]
            for lang in sorted(set(langs)):
                own = [every[i] for i in np.flatnonzero(langs == lang)]
                grams, at = np.unique(np.concatenate([g for g, _ in own]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([c for _, c in own]), len(grams)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"],
                )

    counts = texts.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(by_count) - 1).where(F.col("rank") < RANKS)
    rows = top.select("lang", "gram", "rank").toPandas()
    languages = sorted(rows["lang"].unique())
    grams, at = np.unique(rows["gram"].to_numpy(np.int64).astype(np.uint64), return_inverse=True)
    ranks = np.full((len(languages), len(grams)), RANKS, np.int64)
    ranks[np.searchsorted(languages, rows["lang"]), at] = rows["rank"]
    return Profiles(languages, grams, ranks)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """``docs`` with lang_pred and lang_score, from the text alone.

    ``und`` with score 0 stands for a text that is null or has no letter, null
    with score 0 for any other text if ``profiles`` has no language.
    Columns of those names that ``docs`` already has are replaced.
    """
    kept = docs.drop("lang_pred", "lang_score")
    schema = kept.select("*", F.lit(None).cast("string").alias("lang_pred"), F.lit(0.0).alias("lang_score")).schema

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(t) for t in batch.column("text").to_pylist()]
            langs, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, langs, scores], names=schema.names)

    return kept.mapInArrow(named, schema)


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a third of the documents is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    fold = remainder(F.col("doc_id"), 3)
    found = identify(docs.select("doc_id", "text"), learn_profiles(docs, fold != 1))
    return found.select(
        "doc_id",
        F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )
