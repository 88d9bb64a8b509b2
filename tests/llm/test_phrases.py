"""Set phrases, against a version that counts every phrase by its text."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from tripwise.llm import phrases


def expected(rows, longest, least, best):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        frequent = {p: n for p, n in own.items() if n >= least and len(p) > 1}
        kept = []
        for p, a in frequent.items():
            cuts = [(1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            longer = (n for q, n in frequent.items() if len(q) > len(p) and f" {' '.join(p)} " in f" {' '.join(q)} ")
            if not any(100 * n >= 50 * a for n in longer):
                kept.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


def made_rows(seed, n):
    """Texts from a few words, some of which mostly follow each other."""
    chance = random.Random(seed)
    sets = ["New York", "new york city", "São Paulo", "é à", "as well as", "a b c d"]
    rows = []
    for i in range(n):
        parts = [chance.choice(sets) if chance.random() < 0.3 else chance.choice("a b c d é x y city as ☃".split(" ")) for _ in range(40)]
        text = "".join(p + chance.choice([" "] * 8 + [". ", ",", "\n", "\t", " ! ", "\r\n"]) for p in parts)
        rows.append((i, text, chance.choice(["en", "en", "pt", None, "und"]), "web"))
    return rows


@pytest.mark.parametrize("seed,longest,best,bits", [(1, 3, 2000, 64), (2, 4, 7, 64), (3, 3, 2000, 10)])
def test_phrases_of_each_language(spark, documents, seed, longest, best, bits):
    """With fingerprints of 10 bits most collide, and are told apart by their words."""
    rows = made_rows(seed, 120)
    found = phrases.collocations(documents(rows + rows[:9]).repartition(5), longest, 4, best, bits)
    assert sorted(map(tuple, found.collect())) == expected(rows + rows[:9], longest, 4, best)


def test_equal_fingerprints_are_compared_by_words(spark, documents):
    """With one bit, hundreds of phrases share each fingerprint; none may be taken for another."""
    rows = [(i, ". ".join(f"a{k} b{k * 7 % 1500}" for k in range(i % 3, 1500, 2)), "en", "web") for i in range(6)]
    found = phrases.collocations(documents(rows), least=2, bits=1)
    assert sorted(map(tuple, found.collect())) == expected(rows, 3, 2, 2000)


def test_odd_rows(spark, documents, odd_rows):
    docs = documents(odd_rows * 2).selectExpr("*", "1 as doc", "map('a', 1) as phrase", "2 as n")
    found = phrases.collocations(docs, least=2)
    assert sorted(map(tuple, found.collect())) == expected(odd_rows * 2, 3, 2, 2000)


def test_empty_table(spark, documents):
    assert phrases.collocations(documents([])).collect() == []


def test_large_counts_are_exact(spark):
    """Counts made up so that their products pass 64 bits."""
    a, left, right = 3_000_000_019, 3_000_000_037, 4_000_000_007
    rows = [("en", 0, "", 10**13), ("en", 1, "x", left), ("en", 1, "y", right), ("en", 2, "x y", a)]
    found = phrases.best_phrases(spark.createDataFrame(rows, "lang string, size int, phrase string, n long"), 5)
    assert list(map(tuple, found.collect())) == [("en", 1, "x y", a, left, right, 10**13, 1_000_000 * a * a // (left * right))]
