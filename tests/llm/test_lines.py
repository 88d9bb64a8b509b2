"""Lines that many documents share, against a version that counts them one by one."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from tripwise.llm import lines

BLANKS = " \t\n\x0b\x0c\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def expected(rows, length, documents):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key_of(line)) >= length:
                holders[key_of(line)].add(doc_id)
    keeper = {k: max(i for i in ids if i is not None) for k, ids in holders.items() if len(ids) >= documents}
    found = []
    for doc_id, text, *_ in rows:
        own = (text or "").split("\n")
        left = [x for x in own if key_of(x) not in keeper or keeper[key_of(x)] == doc_id]
        found.append((doc_id, "\n".join(left), len(own), len(own) - len(left)))
    return sorted(found, key=repr)


def found(docs, length, documents, **options):
    cleaned = lines.drop_repeated_lines(docs, length, documents, **options)
    return sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in cleaned.collect()], key=repr)


@pytest.mark.parametrize("seed,filter_bits", [(1, 28), (2, 28), (3, 11)])
def test_shared_lines_go(spark, documents, seed, filter_bits):
    """A filter of 2,048 bits suspects many single lines; counting still tells them apart."""
    chance = random.Random(seed)
    common = ["Menu | Home | About", " menu | home | ABOUT\t", "é" * 8, "É" * 8, "short", "", "\x0b", "All rights reserved\r"]

    def text():
        own = [f"line {chance.randrange(200)} of text" for _ in range(chance.randrange(6))]
        return "\n".join(chance.sample(own + chance.choices(common, k=4), k=len(own) + 3))

    rows = [(chance.randrange(100), text(), "en", "web") for _ in range(120)]
    assert found(documents(rows).repartition(7), 8, 4, filter_bits=filter_bits) == expected(rows, 8, 4)


def test_a_line_that_is_common(spark, documents, monkeypatch):
    monkeypatch.setattr(lines, "COMMON", 0.2)
    rows = [(i, f"the same line everywhere\nrepeated by a few {i // 6}\nown {i} line of text", "en", "web") for i in range(60)]
    assert found(documents(rows), 10, 5) == expected(rows, 10, 5)


def test_odd_rows(spark, documents, odd_rows):
    shared = "a line that stands in the odd documents, in all of them"
    rows = [(i, f"{shared}\n{t}\n{shared}" if t is not None else t, *rest) for i, t, *rest in odd_rows]
    rows += [(i, shared, "en", "web") for i in (11, 12, 13)]
    docs = documents(rows).selectExpr("*", "'x' as n_lines", "map('a', 1) as row", "1 as holder", "2 as lines")
    assert found(docs, 40, 5) == expected(rows, 40, 5)
    cleaned = lines.drop_repeated_lines(docs)
    assert cleaned.columns == ["doc_id", "text", "lang", "source", "n_chars", "row", "holder", "lines", "n_lines", "n_dropped"]
    assert {(r.holder, r.lines) for r in cleaned.collect()} == {(1, 2)}


def test_empty_table(spark, documents):
    assert found(documents([]), 40, 5) == []
