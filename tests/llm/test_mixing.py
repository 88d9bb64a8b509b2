"""Source mixing: targets, whole passes and training positions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from tripwise.llm import mixing


def expected_targets(sizes: dict[str | None, int], most: float = 3.0) -> dict[str | None, float]:
    """Shares by weight; what exceeds a source's limit goes to the others, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    targets, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weights[s] for s in free)
        over = {s for s in free if level * weights[s] > most * sizes[s]}
        if not over:
            return targets | {s: level * weights[s] for s in free}
        for s in over:
            targets[s] = most * sizes[s]
            left -= targets[s]
        free -= over
    return targets


def check_mix(docs, rows):
    mixed = mixing.mix(docs).collect()
    assert len(mixed) == len(rows)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert 0 <= r.taken <= 3 * r.size
        assert (r.position is None) == (r.taken == 0)
        assert r.position is None or 0 <= r.position <= 1
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    texts = defaultdict(int)
    for _, text, _, source in rows:
        texts[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sizes == texts
    assert targets == pytest.approx(expected_targets(sizes))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 1
    return mixed


@pytest.mark.parametrize("seed", range(3))
def test_sources_meet_their_targets(documents, seed):
    chance = random.Random(seed)
    shares = {"a": 300, "b": 5, "c": 40, "D": 120, None: 2, "é": 1}
    rows = [
        (i, "w " * chance.randint(0, 60), "en", source)
        for i, source in enumerate(s for s, n in shares.items() for _ in range(n))
    ]
    docs = documents(rows)
    first = check_mix(docs, rows)
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)


def test_repeated_rows_are_laid_one_after_the_other(documents):
    rows = [(1, "one two three", "en", "small")] * 5 + [(i, "w " * 9, "en", "large") for i in range(2, 60)]
    check_mix(documents(rows), rows)


def test_every_pass_has_its_own_position(documents):
    """A small source is spread over the whole training, not only over its first pass."""
    rows = [(i, "one two three four", "en", "small") for i in range(10)] + [(i, "w " * 40, "en", "large") for i in range(10, 60)]
    mixed = mixing.mix(documents(rows))
    passes = mixing.each_pass(mixed).where("source = 'small'").collect()
    assert len(passes) == 30 and {r.taken for r in passes} == {4}
    positions = sorted(r.position for r in passes)
    assert positions[0] == 0 and 0.9 < positions[-1] < 1
    assert max(b - a for a, b in zip(positions, positions[1:])) < 0.05
    taken = {r.doc_id: r.taken for r in mixed.collect()}
    every = mixing.each_pass(mixed).groupBy("doc_id").sum("taken").collect()
    assert {r.doc_id: r["sum(taken)"] for r in every} == taken


def test_odd_rows_and_clashing_columns(documents, odd_rows):
    check_mix(documents(odd_rows).selectExpr("*", "1 as size", "2 as target", "3 as bucket"), odd_rows)


def test_empty_table(documents):
    assert mixing.mix(documents([])).count() == 0


def test_positions_follow_the_schedule(spark):
    """Half of a rising schedule's words are due later than half of the training."""
    frame = spark.createDataFrame([(0.0,), (0.5,), (1.0,)], "share double")
    for schedule in ((1.0,), (1.0, 3.0), (2.0, 2.0, 2.0), (1.5, 1.0, 0.5)):
        found = [r[0] for r in frame.select(mixing.progress_at(frame.share, schedule)).collect()]
        spent = [_integral_to(schedule, p) / mixing.integral(schedule) for p in found]
        assert spent == pytest.approx([0.0, 0.5, 1.0])


def _integral_to(schedule, progress, steps=20_000):
    pieces = max(len(schedule) - 1, 1)
    points = list(schedule) if len(schedule) > 1 else [schedule[0]] * 2

    def weight(x):
        k = min(int(x * pieces), pieces - 1)
        return points[k] + (points[k + 1] - points[k]) * (x * pieces - k)

    return sum(weight((i + 0.5) * progress / steps) for i in range(steps)) * progress / steps
