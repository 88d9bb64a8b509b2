"""Repeated passages, against a version that looks up every window."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from tripwise.llm import repeats


def expected_rest(texts: list[bytes], window: int) -> list[tuple[bytes, int, int]]:
    """What remains of each text, the bytes removed and the runs they make."""
    starts = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    result = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if starts[text[i : i + window]] > 1:
                gone[i : i + window] = b"\x01" * window
        runs = sum(1 for a, b in zip(b"\x00" + gone, gone) if b and not a)
        result.append((bytes(c for c, g in zip(text, gone) if not g), sum(gone), runs))
    return result


def check_rest(docs, rows, window, **options):
    texts = [(r[1] or "").encode() for r in rows]
    expected = sorted(((r[0], *e) for r, e in zip(rows, expected_rest(texts, window))), key=repr)
    found = repeats.without_repeats(docs, window, **options).select("doc_id", "rest", "n_removed", "n_spans").collect()
    assert sorted(((r[0], bytes(r[1]), r[2], r[3]) for r in found), key=repr) == expected


def corpus(seed: int) -> list[tuple]:
    """Texts made of shared passages between their own letters, some passages periodic."""
    chance = random.Random(seed)
    letters = "abé "
    passages = ["".join(chance.choices(letters, k=k)) for k in (30, 45, 60, 90, 200)]
    passages += ["a" * 70, "xyz" * 40, " " * 55]
    rows = []
    for i in range(80):
        parts = []
        for _ in range(chance.randint(0, 5)):
            parts.append("".join(chance.choices("cdefgh", k=chance.randint(0, 80))))
            parts.append(chance.choice(passages)[chance.choice([0, 0, 3]) :])
        rows.append((i, "".join(parts), "en", "web"))
    return rows


@pytest.mark.parametrize("seed,shard_bytes", [(1, 1 << 20), (2, 700), (3, 200)])
def test_every_repeated_window_is_removed(documents, seed, shard_bytes):
    rows = corpus(seed)
    check_rest(documents(rows), rows, 40, shard_bytes=shard_bytes)


def test_a_common_passage_in_different_surroundings(documents):
    """Its anchor has more contexts than are compared in one place."""
    chance = random.Random(4)
    passage = "".join(chance.choices("abcdefgh ", k=50))
    rows = [(i, "".join(chance.choices("klmnop", k=60)) + passage + "".join(chance.choices("klmnop", k=60)), "en", "web") for i in range(300)]
    rows += [(1000 + i, rows[i][1][20:130], "en", "web") for i in range(5)]
    check_rest(documents(rows), rows, 40, many=50)
    check_rest(documents(rows), rows, 40)


def test_odd_rows(documents, odd_rows):
    rows = [r for r in odd_rows if len(r[1] or "") < 1000] + [(9, "long " * 900, "en", "web")]
    check_rest(documents(rows).selectExpr("*", "1 as rest", "2 as anchor", "3 as context", "4 as start"), rows, repeats.WINDOW)


def test_empty_table(documents):
    assert repeats.without_repeats(documents([])).count() == 0


@pytest.mark.parametrize("text", [b"", b"a", b"banana", b"a" * 3000, b"ab" * 700, bytes(range(256)) * 9])
def test_suffix_array(text):
    order = repeats.suffix_array(np.frombuffer(text, np.uint8))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_memory_of_a_shard():
    """Comparing all windows of a shard takes less than 64 bytes for each byte of its text."""
    chance = random.Random(3)
    vocabulary = [chance.randbytes(6).hex().encode() for _ in range(300)]
    pieces = [b" ".join(chance.choices(vocabulary, k=23)) for _ in range(1700)]
    tracemalloc.start()
    try:
        shard = repeats.build_shard([1] * len(pieces), [*range(len(pieces))], pieces, repeats.WINDOW)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert not shard.repeated.any() and peak < 64 * len(shard.text)


def test_cut_texts_stay_valid(documents):
    """A passage may begin or end inside a letter of several bytes."""
    passage = "ü" * 120
    rows = [(1, "ä" + passage + " one", "de", "web"), (2, "ö" + passage + " two", "de", "web"), (3, passage, "de", "web"), (4, None, "de", "web")]
    docs = documents(rows)
    kept = {r.doc_id: r.text for r in repeats.drop_repeats(docs).collect()}
    assert set(kept) == {1, 2, 4} and kept[4] is None
    assert kept[1].endswith("one") and kept[2].endswith("two") and "�" not in kept[1] + kept[2]


def test_digest_of_what_remains(spark, documents, scratch_dir):
    rows = corpus(5)
    documents(rows).write.parquet(f"{scratch_dir}/documents.parquet")
    texts = [r[1].encode() for r in rows]
    expected = {
        r[0]: (len(t), n, k, hashlib.sha256(rest).hexdigest())
        for r, t, (rest, n, k) in zip(rows, texts, expected_rest(texts, repeats.WINDOW))
    }
    found = repeats.deduplicated_passages(spark, scratch_dir).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected
