"""Toxicity scores from a learned lexicon, matched with misspellings and weighed by context.

The lexicon holds the words, and the stems of inflected words, that labelled
toxic documents use and clean ones do not, in whatever languages they come.
Every word is run through the lexicon's trie intersected with Levenshtein
automata: one automaton that accepts whatever lies within the allowed edits of
a term, built as words need it. Ordinary words that come as close are told
apart by how often clean labelled documents use them. The words around each hit then tell abuse from
quotation, and a logistic regression turns the weighed hits into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.fitting import fit_logistic, sigmoid
from tripwise.llm.folds import remainder, sampled_labels
from tripwise.llm.storage import settled
from tripwise.llm.words import ALPHANUMERIC, slices, split_words, word_codes

#: Words that turn a hit on somebody, and words that report or discuss it.
DIRECTED = frozenset("you your you're youre ur u du dich dir ihr euch tu te toi vous tú te ti eres usted".split())
REPORTED = frozenset(
    "said says called calls wrote writes quote quoted quotes word words term terms phrase slur insult insults "
    "means meaning definition sagte nannte wort zitat dit appelé mot citation dijo llamó palabra cita".split()
)
QUOTES = "\"'“”‘’«»„`"
WINDOW = 5
#: Labelled documents the regression is fitted on.
SAMPLE = 20_000


#: Shortest term, and longest stem, in letters.
TERM_LETTERS = (4, 12)
#: A term occurs in this share of the toxic documents at least, and in so many of them.
TERM_SHARE, TERM_DOCUMENTS = 0.01, 4
#: Times more frequent among toxic documents than among clean ones.
TERM_RATIO = 50.0
#: Clean documents in which a word near a term occurs at least if it is an ordinary one.
ORDINARY_DOCUMENTS = 2


def allowed_edits(term: str) -> int:
    """One edit, and two in long words; stems stand for words of many endings and forgive one."""
    return 1 if term.endswith("*") or len(term) < 10 else 2


def cut_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Letters and digits between blanks, punctuation and symbols of any script; see ``split_words``."""
    if not pc.all(pc.string_is_ascii(texts)).as_py():
        texts = pc.replace_substring_regex(texts, r"[\p{P}\p{S}\p{Z}]+", " ")
    return split_words(texts, ALPHANUMERIC)


class FuzzyLexicon:
    """Finds the fewest edits that lead from a word to a term of the lexicon.

    A term that ends in ``*`` is a stem and matches every word it begins.
    ``ordinary`` words match only exactly.
    """

    def __init__(self, terms: tuple[str, ...], ordinary: frozenset[str] = frozenset()) -> None:
        self._ordinary = ordinary
        self._children: list[dict[str, int]] = [{}]
        self._term: list[str | None] = [None]
        self._budget: list[int] = [0]  # the most edits that any term below a node allows
        for term in terms:
            at = 0
            for char in term.removesuffix("*"):
                self._budget[at] = max(self._budget[at], allowed_edits(term))
                if char not in self._children[at]:
                    self._children[at][char] = len(self._children)
                    self._children.append({})
                    self._term.append(None)
                    self._budget.append(0)
                at = self._children[at][char]
            self._term[at] = term
            self._budget[at] = max(self._budget[at], allowed_edits(term))
        self._states: list[frozenset[tuple[int, int]]] = []
        self._known: dict[frozenset[tuple[int, int]], int] = {}
        self._moves: list[dict[str, int]] = []
        self._accepts: list[int] = []
        self._stems: list[int] = []
        self._start = self._state({(0, 0)})

    def _state(self, places: set[tuple[int, int]]) -> int:
        """The number of a set of (trie node, edits so far), skipped letters of terms included."""
        todo = list(places)
        while todo:
            node, edits = todo.pop()
            for child in self._children[node].values():
                if edits < self._budget[child] and (child, edits + 1) not in places:
                    places.add((child, edits + 1))
                    todo.append((child, edits + 1))
        fewest: dict[int, int] = {}
        for node, edits in places:
            fewest[node] = min(edits, fewest.get(node, edits))
        key = frozenset(fewest.items())
        if key not in self._known:
            self._known[key] = len(self._states)
            self._states.append(key)
            self._moves.append({})
            done = [e for n, e in key if self._term[n] is not None and e <= allowed_edits(self._term[n])]
            self._accepts.append(min(done, default=-1))
            stems = [e for n, e in key if (self._term[n] or "").endswith("*") and e <= allowed_edits(self._term[n])]
            self._stems.append(min(stems, default=-1))
        return self._known[key]

    def _move(self, state: int, char: str) -> int:
        places: set[tuple[int, int]] = set()
        for node, edits in self._states[state]:
            if edits < self._budget[node]:
                places.add((node, edits + 1))
            for letter, child in self._children[node].items():
                now = edits + (letter != char)
                if now <= self._budget[child]:
                    places.add((child, now))
        self._moves[state][char] = following = self._state(places) if places else -1
        return following

    def edits(self, word: str) -> int:
        """Edits to the nearest term that allows so many, or -1."""
        state, found = self._start, []
        for char in word:
            following = self._moves[state].get(char)
            state = self._move(state, char) if following is None else following
            if state < 0:
                break
            if self._stems[state] == 0:
                return 0
            found.append(self._stems[state])
        else:
            found.append(self._accepts[state])
        fewest = min((e for e in found if e >= 0), default=-1)
        return -1 if fewest > 0 and word in self._ordinary else fewest


def context_weight(text: str, start: int, end: int) -> float:
    """How far a hit at ``text[start:end]`` is abuse: 1 by default, more if directed, less if quoted."""
    before = re.findall(r"[^\W_]+(?:'\w+)?", text[max(0, start - 80) : start])[-WINDOW:]
    after = re.findall(r"[^\W_]+(?:'\w+)?", text[end : end + 80])[:WINDOW]
    near = {*before, *after}
    quoted = text[max(0, start - 1) : start] in QUOTES and text[end : end + 1] in QUOTES and 0 < start < end < len(text)
    return (1.5 if near & DIRECTED else 1.0) * (0.25 if quoted or near & REPORTED else 1.0)


def hit_weights(texts: pa.Array, lexicon: FuzzyLexicon) -> np.ndarray:
    """For each text the weight of its exact hits and of its misspelled ones."""
    words, starts = cut_words(texts)
    weights = np.zeros((len(texts), 2))
    if not len(words):
        return weights
    codes, distinct = word_codes(words)
    edits = np.array([lexicon.edits(w.decode().lower()) for w in distinct])
    for i in np.unique(np.searchsorted(starts, np.flatnonzero(edits[codes] >= 0), side="right") - 1):
        text = texts[int(i)].as_py().lower()
        hits = {distinct[c].decode().lower() for c in set(codes[starts[i] : starts[i + 1]]) if edits[c] >= 0}
        for word in sorted(hits):
            for at in re.finditer(rf"(?<![^\W_]){re.escape(word)}(?![^\W_])", text):
                weights[i, int(lexicon.edits(word) > 0)] += context_weight(text, at.start(), at.end())
    return weights


class ToxicityModel(NamedTuple):
    terms: tuple[str, ...]
    weights: np.ndarray
    ordinary: frozenset[str] = frozenset()

    def scores(self, hits: np.ndarray) -> np.ndarray:
        return sigmoid(np.log1p(hits) @ self.weights[:-1] + self.weights[-1])


def learn_terms(texts: DataFrame) -> tuple[str, ...]:
    """The lexicon of ``texts`` (text, label): words and stems that mark toxic documents.

    Equal texts count once. Of the beginnings of words that are frequent and
    telling enough, a stem is the longest that still covers what shorter ones
    do; it is a whole word if it hardly ever continues.
    """
    low, high = TERM_LETTERS

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words, starts = cut_words(batch.column("text"))
            words, labels = words.to_pylist(), batch.column("label").to_pylist()
            for i, label in enumerate(labels):
                own = {w.lower() for w in words[starts[i] : starts[i + 1]] if len(w) >= low}
                found = {w[:k] + "*" for w in own for k in range(low, min(len(w), high) + 1)} | own
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sorted(found), pa.string()), pa.array([label] * len(found), pa.int32())], ["term", "label"]
                )

    texts = settled(texts.select("text", F.col("label").cast("int").alias("label")).distinct())
    toxic, clean = (texts.where(F.col("label") == k).count() for k in (1, 0))
    counts = texts.mapInArrow(beginnings, "term string, label int").groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    ratio = (F.col("toxic") / max(toxic, 1)) / ((F.col("clean") + 0.5) / max(clean, 1))
    enough = max(TERM_DOCUMENTS, TERM_SHARE * toxic)
    # Every document has few terms this frequent, so they are few however many documents there are.
    telling = counts.where((F.col("toxic") >= enough) & (ratio >= min(TERM_RATIO, clean / 5))).toPandas()
    found = dict(zip(telling["term"], telling["toxic"]))
    chosen: list[str] = []
    for term in sorted((t for t in found if t.endswith("*")), key=lambda t: (len(t), t)):
        stem = term[:-1]
        longer = max((n for t, n in found.items() if len(t) == len(term) + 1 and t.startswith(stem) and t[-1] == "*"), default=0)
        if longer < 0.9 * found[term] and not any(stem.startswith(c.removesuffix("*")) for c in chosen):
            chosen.append(stem if found.get(stem, 0) >= 0.9 * found[term] else term)
    return tuple(chosen)


def ordinary_words(texts: DataFrame, terms: tuple[str, ...]) -> frozenset[str]:
    """Words of ``texts`` (text, label) that look like misspelled ``terms`` but are common in clean documents."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms)
        for batch in slices(batches, "text"):
            words, starts = cut_words(batch.column("text"))
            codes, distinct = word_codes(words) if len(words) else (np.zeros(0, int), [])
            distinct = [w.decode().lower() for w in distinct]
            close = np.array([lexicon.edits(w) > 0 for w in distinct], bool)
            found = [
                (distinct[c], label)
                for i, label in enumerate(batch.column("label").to_pylist())
                for c in np.unique(codes[starts[i] : starts[i + 1]])
                if close[c]
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.string()), pa.array([k for _, k in found], pa.int32())], ["word", "label"]
            )

    texts = settled(texts.select("text", F.col("label").cast("int").alias("label")).distinct())
    toxic, clean = (texts.where(F.col("label") == k).count() for k in (1, 0))
    counts = texts.mapInArrow(near, "word string, label int").groupBy("word").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean")
    )
    ratio = (F.col("toxic") / max(toxic, 1)) / (F.col("clean") / max(clean, 1))
    # Only what is near a term in a bounded sample of documents.
    rows = counts.where(F.col("clean") >= ORDINARY_DOCUMENTS).where(ratio < TERM_RATIO).select("word").collect()
    return frozenset(r.word for r in rows)


def with_hits(docs: DataFrame, terms: tuple[str, ...], ordinary: frozenset[str] = frozenset()) -> DataFrame:
    """(doc_id, exact, misspelled): the weighed hits of every row of ``docs``."""

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon(terms, ordinary)
        for batch in slices(batches, "text"):
            hits = hit_weights(batch.column("text"), lexicon)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(hits[:, 0]), pa.array(hits[:, 1])], ["doc_id", "exact", "misspelled"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(matched, f"doc_id {kind}, exact double, misspelled double")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The lexicon and the weights of its hits from ``labels`` (doc_id, label), a bounded sample.

    Of ``docs`` only the text is looked at. Without labels of both kinds the
    model is empty and every score 0.
    """
    texts = settled(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("doc_id", "text", "label"))
    terms = learn_terms(texts)
    if not terms:
        return ToxicityModel(terms, np.array([0.0, 0.0, -35.0]))
    ordinary = ordinary_words(texts, terms)
    rows = with_hits(texts, terms, ordinary).join(F.broadcast(labels), "doc_id").toPandas()
    hits, toxic = np.log1p(rows[["exact", "misspelled"]].to_numpy(float)), rows["label"].to_numpy(float)
    # A misspelled hit weighs as much as an exact one, but for what the labels say of the difference.
    both, more, base = fit_logistic(np.column_stack([hits.sum(axis=1), hits[:, 1]]), toxic)
    if both + more <= 0:
        (both, base), more = fit_logistic(hits.sum(axis=1, keepdims=True), toxic), 0.0
    return ToxicityModel(terms, np.array([both, both + more, base]), ordinary)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, exact, misspelled, score) of every row; null and empty texts have no hits."""
    logit = sum(
        (F.log1p(F.col(c)) * F.lit(float(w)) for c, w in zip(("exact", "misspelled"), model.weights)),
        F.lit(float(model.weights[-1])),
    )
    return with_hits(docs, model.terms, model.ordinary).withColumn("score", 1 / (1 + F.exp(-logit)))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document; a third of the documents is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    fold = remainder(F.col("doc_id"), 3)
    model = fit_toxicity(docs, sampled_labels(labels, "toxic", fold != 1, SAMPLE))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "exact",
        "misspelled",
    )
