"""SimHash fingerprints and groups, against a version that compares all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash
from tripwise.llm import simhash


def fingerprint(text: str | None, shingle: int = 3) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(len(words) - shingle + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids: list, marks: list[int], max_bits: int = 3) -> list:
    """The smallest id reachable from each row over links between any two rows."""
    group = list(range(len(marks)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= max_bits:
                group[root(i)] = root(j)
    least = {}
    for i, doc in enumerate(ids):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return [least.get(root(i)) for i in range(len(marks))]


def check_groups(docs, rows):
    marks = [fingerprint(r[1]) for r in rows]
    roots = components([r[0] for r in rows], marks)
    expected = sorted(((r[0], f"{m:016x}", c) for r, m, c in zip(rows, marks, roots)), key=repr)
    found = simhash.near_duplicates(docs).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, found), key=repr) == expected


def test_groups_equal_those_of_all_pairs(documents):
    chance = random.Random(1)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        words = chance.choices(vocabulary, k=chance.choice([1, 2, 3, 40, 300]))
        for _ in range(chance.choice([1, 1, 4])):
            words = words[:]
            words[chance.randrange(len(words))] = chance.choice(vocabulary)
            rows.append((len(rows), " ".join(words), "en", "web"))
    chance.shuffle(rows)
    check_groups(documents(rows), rows)


def test_odd_rows(documents, odd_rows):
    check_groups(documents(odd_rows).selectExpr("*", "1 as fingerprint", "2 as root"), odd_rows)


def test_links_connect_what_all_pairs_would(spark):
    """Chains of fingerprints, where the ends differ by many bits, and one dense cluster."""
    chance = random.Random(2)
    marks = set()
    for _ in range(30):
        mark = chance.getrandbits(64)
        for _ in range(12):
            marks.add(mark)
            for bit in chance.sample(range(64), chance.choice([1, 2, 3, 4])):
                mark ^= 1 << bit
    centre = chance.getrandbits(64)
    marks |= {centre ^ 1 << a ^ 1 << b for a in range(40) for b in range(a)}
    marks = sorted(marks)
    signed = [int(np.uint64(m).view(np.int64)) for m in marks]
    links = simhash.fingerprint_links(spark.createDataFrame([(m,) for m in signed], "fingerprint long"))
    pairs = links.collect()
    assert all((a ^ b & (1 << 64) - 1).bit_count() <= 64 for a, b in pairs)
    assert len(pairs) < 40 * len(marks)
    group = {m: m for m in signed}

    def root(m):
        while group[m] != m:
            m = group[m]
        return m

    for a, b in pairs:
        assert ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3
        group[root(a)] = root(b)
    expected = components(list(range(len(marks))), marks)
    found = [root(m) for m in signed]
    assert len(set(zip(found, expected))) == len(set(found)) == len(set(expected))


def test_large_entries_are_divided_exactly():
    chance = np.random.default_rng(3)
    centre = np.uint64(0x0123456789ABCDEF)
    bits = np.uint64(1) << chance.integers(0, 64, (6000, 2)).astype(np.uint64)
    marks = np.unique(centre ^ bits[:, 0] ^ bits[:, 1] ^ (np.uint64(1) << chance.integers(0, 64, 6000).astype(np.uint64)))
    whole, simhash_from = simhash._forest(marks, 3), simhash.DIVIDE_FROM
    assert len(marks) > simhash_from
    divided = simhash.spanning_links(marks, 3)

    def count_groups(links):
        group = {int(m): int(m) for m in marks}

        def root(m):
            while group[m] != m:
                group[m] = group[group[m]]
                m = group[m]
            return m

        for a, b in links.T.tolist():
            group[root(a)] = root(b)
        return len({root(int(m)) for m in marks})

    assert count_groups(divided) == count_groups(whole)


def test_one_document_of_each_group_stays(documents, odd_rows):
    text = "the quick brown fox jumps over the lazy dog near the old river bank today"
    rows = [(10, text, "en", "web"), (11, text.upper(), "en", "web"), (12, "something else entirely is written here", "en", "web")]
    docs = documents(rows + [(10, text, "en", "web")])
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [10, 12]
    odd = documents(odd_rows)
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    # Texts 1 to 3 have no words and are one group.
    assert sorted((r.doc_id or 0, r.text) for r in kept.where("doc_id is null or doc_id > 3").collect()) == sorted(
        {(r[0] or 0, r[1]) for r in odd_rows if r[0] not in (1, 2, 3)}
    )
    assert kept.where("doc_id <= 3").count() == 1


def test_unrelated_texts_without_an_id_stay(documents):
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("river", "stone", "cloud")]
    docs = documents([(None, text, "en", "web") for text in [*texts, texts[0]]])
    assert sorted(r.text for r in simhash.drop_near_duplicates(docs).collect()) == sorted(texts)


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).count() == 0
    assert simhash.drop_near_duplicates(documents([])).count() == 0
