"""Benchmark passages, against a version that looks up every window of words."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from tripwise.llm import decontamination

BENCHMARK = "item_id long, text string"


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_hits(text, items, window):
    words = words_of(text)
    hit, found = [0] * len(words), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit[i : i + size] = [1] * size
                found.add("" if item is None else str(item))
    return bytes(hit), sorted(found)


def check_hits(spark, docs, rows, items, window):
    marked = decontamination.with_passages(docs, spark.createDataFrame(items, BENCHMARK), window)
    found = [(r.doc_id, bytes(r.hit_words), r.hit_items) for r in marked.collect()]
    expected = [(r[0], *expected_hits(r[1], items, window)) for r in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("seed,block_bytes", [(1, 1 << 20), (2, 1 << 20), (3, 60)])
def test_every_window_is_found(spark, documents, monkeypatch, seed, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    chance = random.Random(seed)

    def text(n):
        return chance.choice([" ", ", ", "-"]).join(chance.choices(["a", "B", "cé", "7", "d"], k=n))

    items = [(i % 17, text(chance.choice([0, 1, 3, 4, 5, 9, 14]))) for i in range(20)] + [(None, text(6)), (50, None)]
    rows = [(i, text(chance.choice([0, 2, 5, 30, 80])), "en", "web") for i in range(60)]
    check_hits(spark, documents(rows), rows, items, window=5)


def test_odd_rows(spark, documents, odd_rows):
    items = [(1, "word1 another word2 another"), (1, "row of text"), (2, "!!")]
    docs = documents(odd_rows).selectExpr("*", "1 as hit_words", "2 as hit_items")
    check_hits(spark, docs, odd_rows, items, window=10)


def test_empty_tables(spark, documents, odd_rows):
    nothing = spark.createDataFrame([], BENCHMARK)
    docs = documents(odd_rows)
    assert decontamination.with_passages(documents([]), nothing).count() == 0
    assert all(not any(r.hit_words) for r in decontamination.with_passages(docs, nothing).collect())
    assert decontamination.decontaminate(docs, nothing).count() == len(odd_rows)


def test_passages_are_cut_and_leaked_items_dropped(spark, documents):
    leak = "one two three four five six seven eight nine ten eleven"
    own = " ".join(f"own{i}" for i in range(20))
    rows = [
        (1, f"{own} start: {leak.upper()}. The end", "en", "web"),
        (2, leak, "en", "web"),
        (3, f"{own} one two three four five six seven eight nine", "en", "web"),
        (4, None, "en", "web"),
    ]
    clean = decontamination.decontaminate(documents(rows), spark.createDataFrame([(1, leak)], BENCHMARK))
    kept = {r.doc_id: r.text for r in clean.collect()}
    assert kept == {1: f"{own} start: . The end", 3: rows[2][1], 4: None}


def test_marking_and_cutting_share_a_python_worker(spark, documents, capsys):
    clean = decontamination.decontaminate(documents([(1, "a b", "en", "web")]), spark.createDataFrame([(1, "a")], BENCHMARK))
    clean.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_longest_matches_of_the_automaton():
    chance = random.Random(4)
    items = [(str(i), [chance.choice([b"a", b"b", b"c"]) for _ in range(12)]) for i in range(6)]
    automaton = decontamination.SuffixAutomaton(items, window=3)
    inside = {tuple(w[i:j]) for _, w in items for i in range(13) for j in range(i + 1, 13)}
    stream = [chance.choice([b"a", b"b", b"c"]) for _ in range(300)]
    state = length = 0
    for at, word in enumerate(stream):
        state, length = automaton.step(state, length, automaton.vocabulary[word])
        longest = max(n for n in range(min(at + 1, 12) + 1) if n == 0 or tuple(stream[at + 1 - n : at + 1]) in inside)
        assert length == longest
    assert isinstance(automaton.passages([0, 1, 2])[0], np.ndarray)
