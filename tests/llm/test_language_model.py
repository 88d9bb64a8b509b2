"""The n-gram model: exact counts and base scores, and a mixture that helps."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripwise.llm import language_model


def tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), ""]


def check_base(docs, rows, learned):
    counts = Counter(t for r in rows if learned(r[0]) for t in tokens(r[1]))
    total, distinct = sum(counts.values()), len(counts)
    expected = []
    for doc, text, *_ in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own)
        expected.append((doc, len(own), sum(counts[t] > 0 for t in own), total, base))
    scored = language_model.score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(scored) == len(rows)
    for found, own in zip(sorted(scored, key=_order), sorted(expected, key=_order)):
        assert tuple(found)[:4] == own[:4]
        assert found.base_score == pytest.approx(own[4])
        assert found.score < 0 and math.isfinite(found.score)
    return scored


def _order(row):
    return (row[0] is None, row[0] or 0, row[1], row[2], row[4])


def sentences(seed: int, n: int) -> list[tuple]:
    """Texts in which each word mostly follows from the one before."""
    chance = random.Random(seed)
    follow = {w: chance.choices(range(200), k=3) for w in range(200)}
    rows = []
    for i in range(n):
        word, text = chance.randrange(200), []
        for _ in range(chance.randint(5, 120)):
            text.append(f"W{word}")
            word = chance.choice(follow[word]) if chance.random() < 0.9 else chance.randrange(200)
        rows.append((i, " ".join(text), "en", "web"))
    return rows


def test_counts_and_gain_over_single_words(documents):
    rows = sentences(1, 400)
    scored = check_base(documents(rows), rows, lambda i: i % 5 != 0)
    held_out = [r for r in scored if r.doc_id % 5 == 0]
    assert sum(r.score for r in held_out) > 0.75 * sum(r.base_score for r in held_out)


def plain_scores(docs, rows, learned):
    """The interpolated model from plain counts; only the mixture comes from the library's own fit."""
    left_out = docs.selectExpr("doc_id", f"pmod(xxhash64(doc_id, text), {language_model.FOLDS}) = 0 as out")
    out = {r.doc_id for r in left_out.collect() if r.out}

    def counted(chosen):
        words, pairs = Counter(), Counter()
        for r in rows:
            if chosen(r[0]):
                words.update(tokens(r[1]))
                pairs.update(zip(["", *tokens(r[1])], tokens(r[1])))
        return words, pairs, sum(words.values())

    every, fit = counted(learned), counted(lambda i: learned(i) and i not in out)
    equal = 1 / (len(every[0]) + 1)

    def parts(before, word, counts):
        words, pairs, total = counts
        return words[before].bit_length(), pairs[before, word] / max(words[before], 1), words[word] / total

    seen = Counter()
    for r in rows:
        if learned(r[0]) and r[0] in out:
            for before, word in zip(["", *tokens(r[1])], tokens(r[1])):
                bucket, pair, single = parts(before, word, fit)
                seen[(bucket, *language_model.cut(np.array([pair, single]) / equal).tolist())] += 1
    table = np.array([(*k, n) for k, n in sorted(seen.items())])
    mixture = language_model.maximise(table[:, 0], table[:, 1:3].T.astype(float), table[:, 3].astype(float))
    scores = {}
    for r in rows:
        scores[r[0]] = 0.0
        for before, word in zip(["", *tokens(r[1])], tokens(r[1])):
            bucket, pair, single = parts(before, word, every)
            scores[r[0]] += math.log10(mixture[bucket] @ [pair, single, equal])
    return scores


@pytest.mark.parametrize("partitions", [1, 7])
def test_scores_are_those_of_plain_counts(documents, partitions):
    """However texts are divided into blocks, every pair counts."""
    rows = sentences(2, 300)
    docs = documents(rows).repartition(partitions)
    scored = check_base(docs, rows, lambda i: i % 5 != 0)
    expected = plain_scores(docs, rows, lambda i: i % 5 != 0)
    assert {r.doc_id: r.score for r in scored} == pytest.approx(expected)


def test_odd_rows(documents, odd_rows):
    docs = documents(odd_rows).selectExpr("*", "1 as row", "2 as word", "3 as bucket", "4 as left_out")
    check_base(docs, odd_rows, lambda i: i is not None and i % 5 != 0)


def test_empty_tables(documents):
    assert language_model.score_texts(documents([]), F.lit(True)).count() == 0
    scored = language_model.score_texts(documents([(5, "nothing to learn from", "en", "web")]), F.col("doc_id") % 5 != 0)
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in scored.collect()] == [(5, 0, 0)]


def test_chances_of_different_texts_add_up(documents):
    """Texts exclude each other, so their chances stay below 1 together, and short ones of a small language come near it."""
    chance = random.Random(3)
    learned = [(i * 5 + 1, " ".join(chance.choices("ab", k=chance.choice([0, 0, 1, 1, 2]))), "en", "web") for i in range(400)]
    texts = ["", *"ab", *(f"{x} {y}" for x in "ab" for y in "ab"), *(f"{x} {y} {z}" for x in "ab" for y in "ab" for z in "ab")]
    asked = [((i + 1) * 5, text, "en", "web") for i, text in enumerate(texts)]
    scored = language_model.score_texts(documents(learned + asked), F.col("doc_id") % 5 != 0).where("doc_id % 5 = 0").collect()
    assert len(scored) == len(texts) and 0.8 < sum(10**r.score for r in scored) < 1


def test_expectation_maximisation_finds_the_mixture():
    chance = np.random.default_rng(4)
    truth = np.array([0.6, 0.3, 0.1])
    estimates = chance.dirichlet(np.full(8, 0.4), 3)
    estimates[2] = 1 / 8
    n = chance.multinomial(2_000_000, truth @ estimates)
    cuts = language_model.cut(estimates[:2] * 8)
    weights = language_model.maximise(np.zeros(8, int), cuts, n.astype(float), buckets=2)
    assert weights.sum(axis=1) == pytest.approx([1, 1])
    mixed = weights[0] @ estimates
    assert (n * np.log(mixed)).sum() > (n * np.log(truth @ estimates)).sum() - 0.005 * n.sum()
