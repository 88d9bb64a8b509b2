"""Spellings, route sequences and suggestions, against plain searches and planted customers."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter, defaultdict

import numpy as np
from landed import tables_dir

from tripwise.operators.places import spelling_groups
from tripwise.operators.sequences import frequent_sequences
from tripwise.operators.suggestions import RoutePoints, RouteTastes, held_out_recall
from tripwise.plans import patterns, tables


def form_of(place):
    plain = (c for c in unicodedata.normalize("NFD", place) if not unicodedata.combining(c))
    return " ".join("".join(plain).casefold().split())


def one_letter_off(a, b):
    if len(a) == len(b):
        other = [(x, y) for x, y in zip(a, b) if x != y]
        return len(other) == 1 and all(c.isalpha() for c in other[0])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short and long[i].isalpha() for i in range(len(long)))


def expected_groups(uses):
    forms = Counter()
    for place, n in uses.items():
        forms[form_of(place)] += n
    long = [f for f in forms if len(f) >= 6]
    joined = {}
    for f in long:
        better = [(-forms[g], g) for g in long if forms[g] >= 10 * forms[f] and one_letter_off(f, g)]
        if better:
            joined[f] = min(better)[1]

    def end(f):
        return end(joined[f]) if f in joined else f

    usual = {}
    for place, n in uses.items():
        root = end(form_of(place))
        usual[root] = min(usual.get(root, (0, "")), (-n, place))
    return {(place, usual[end(form_of(place))][1], n) for place, n in uses.items()}


def test_misspellings_join_the_usual_name(spark):
    """Made-up misspellings: chains, ties, a digit, a missing blank, short names, accents in both Unicode forms."""
    uses = {
        "São Paulo": 5000, "SAO PAULO ": 40, unicodedata.normalize("NFD", "São Paulo"): 30, "Sao Paullo": 20, "Sao Paulllo": 2,
        "São  Paolo": 7, "Saopaulo": 1, "Santos 1": 900, "Santos 2": 3, "Lins": 800, "Linz": 1, "Marilia": 100, "Marilib": 100,
        "Marilic": 10, "Campinas": 400, "Campina": 41, "Cmpinas": 4, "Xampinas": 1, "": 5, " ": 2, "Straße 11": 50, "STRASSE 11": 60,
    }
    found = spelling_groups(spark.createDataFrame(list(uses.items()), "place string, uses long"))
    assert set(map(tuple, found.collect())) == expected_groups(uses)


def test_landed_places(spark):
    folder = tables_dir("sf0.01")
    uses = Counter()
    for row in spark.read.parquet(f"{folder}/ticket_purchases.parquet").select(*patterns.PLACES).collect():
        uses.update(p for p in row if p is not None)
    assert set(map(tuple, patterns.place_spelling_groups(spark, folder).collect())) == expected_groups(uses)


def expected_sequences(rows, needed, days=30):
    by_customer = defaultdict(list)
    for number, customer, date, route in rows:
        by_customer[customer].append((date.toordinal(), number, route))
    followed = defaultdict(set)
    for customer, own in by_customer.items():
        own.sort()
        ends = {(r[2],): {i} for i, r in enumerate(own)}
        ends = defaultdict(set)
        for i, r in enumerate(own):
            ends[(r[2],)].add(i)
        while ends:
            grown = defaultdict(set)
            for routes, places in ends.items():
                for i in places:
                    for j in range(i + 1, len(own)):
                        if own[j][0] - own[i][0] > days:
                            break
                        grown[routes + (own[j][2],)].add(j)
            ends = {r: p for r, p in grown.items() if len(r) <= 6}
            for routes in ends:
                followed[routes].add(customer)
    return {(r, len(r), len(c)) for r, c in followed.items() if len(c) >= needed}


def test_sequences_of_few_customers(spark):
    chance, day = random.Random(2), dt.date(2024, 1, 1)
    rows = [
        (i, f"c{chance.randrange(12)}", day + dt.timedelta(days=chance.randrange(200)), chance.choice(["A - B", "B - A", "C - A", "A - C"]))
        for i in range(90)
    ]
    # Several purchases on one day, which only their ids put in order.
    rows += [(1000 + 10 * c + k, f"c{c}", day, "A - B" if k % 2 else "B - A") for c in range(4) for k in range(3)]
    table = spark.createDataFrame(rows, "purchase_id long, fk_contact string, purchase_date date, route string")
    found = {(tuple(r.routes), r.length, r.customers) for r in frequent_sequences(table, least=4).collect()}
    assert found == expected_sequences(rows, 4) and max(r[1] for r in found) > 2


def test_sequences_of_an_account_that_buys_daily(spark):
    """Made-up accounts with several purchases of every route a day: their days, not their purchases, are compared."""
    day, routes = dt.date(2024, 1, 1), ["A - B", "B - A", "C - A"]
    rows = [(0, "other", day, "A - B")]
    for customer in "xyz":
        rows += [(len(rows) + i, customer, day + dt.timedelta(days=i // 9 * 12), routes[i % 3]) for i in range(45)]
    table = spark.createDataFrame(rows, "purchase_id long, fk_contact string, purchase_date date, route string")
    found = {(tuple(r.routes), r.customers) for r in frequent_sequences(table.where("purchase_id < 20 or fk_contact <> 'x'"), days=11, least=2).collect()}
    kept = [r for r in rows if r[0] < 20 or r[1] != "x"]
    assert {s for s in found if len(s[0]) <= 6} == {(r, n) for r, _, n in expected_sequences(kept, 2, 11)}


def test_landed_sequences_hold_their_parts(spark):
    folder = tables_dir("sf0.01")
    found = {tuple(r.routes): r.customers for r in patterns.frequent_route_sequences(spark, folder).collect()}
    assert found and all(n >= 3 for n in found.values())
    for routes, customers in found.items():
        if len(routes) > 2:
            assert min(found[routes[1:]], found[routes[:-1]]) >= customers


def test_suggestions_follow_planted_groups(spark):
    """Customers of three made-up groups buy a third of their group's 15 routes each; one account buys nearly all."""
    chance = random.Random(7)
    rows = [
        (f"g{g}-{c}", f"{g}: route {r}", chance.randint(1, 3)) for g in range(3) for c in range(60) for r in chance.sample(range(15), 5)
    ]
    rows += [("agency", f"{g}: route {r}", 5) for g in range(3) for r in range(15) if (g, r) not in ((0, 0), (1, 1))]
    bought = spark.createDataFrame(rows, "fk_contact string, route string, n long")
    found = defaultdict(list)
    for r in RouteTastes(bought).suggest().orderBy("fk_contact", "rank").collect():
        found[r.fk_contact].append((r["rank"], r.route, r.score))
    own = {(c, r) for c, r, _ in rows}
    assert {r for _, r, _ in found.pop("agency")} == {"0: route 0", "1: route 1"}
    assert len(found) == 180
    for customer, ranked in found.items():
        assert [r[0] for r in ranked] == [1, 2, 3] and len({r[1] for r in ranked}) == 3
        assert all(route[0] == customer[1] and (customer, route) not in own for _, route, _ in ranked)
        assert ranked == sorted(ranked, key=lambda r: -r[2])
    recall = {r.method: r.recall for r in held_out_recall(bought).collect()}
    assert recall["learned"] > recall["most bought"]


def test_best_routes_end_the_search_early_without_loss():
    """Made-up points of very different lengths, of which each customer has bought some or all but one."""
    chance = np.random.default_rng(3)
    points = (chance.normal(size=(3000, 4)) * chance.exponential(size=(3000, 1)) ** 3).astype(np.float32)
    order = np.argsort(-np.linalg.norm(points, axis=1))
    routes = RoutePoints(order.astype(np.int32), points[order], np.append(np.linalg.norm(points[order], axis=1), 0), np.argsort(order))
    customers = chance.normal(size=(50, 4)).astype(np.float32)
    own = [chance.choice(3000, 2999 if c == 7 else 40 * c, replace=False) for c in range(50)]
    item, score = routes.best(customers, np.repeat(np.arange(50), list(map(len, own))), np.concatenate(own), 3)
    for c in range(50):
        products = points @ customers[c]
        products[own[c]] = -np.inf
        best = [i for i in np.argsort(-products)[:3] if np.isfinite(products[i])]
        assert list(item[c][np.isfinite(score[c])]) == best


def test_most_bought_routes_leave_out_own_ones(spark):
    rows = [("a", "r1", 9), ("a", "r3", 7), ("b", "r2", 8), ("c", "r4", 7), ("c", "r1", 1), ("d", "r5", 1)]
    rows += [("e", f"r{i}", 1) for i in range(1, 5)]
    found = defaultdict(set)
    for r in RouteTastes(spark.createDataFrame(rows, "fk_contact string, route string, n long")).most_bought(2).collect():
        found[r.fk_contact].add(r.route)
    assert found == {"a": {"r2", "r4"}, "b": {"r1", "r3"}, "c": {"r2", "r3"}, "d": {"r1", "r2"}, "e": {"r5"}}


def test_every_landed_customer_gets_new_routes(spark):
    folder = tables_dir("sf0.001")
    clean = {(r.fk_contact, r.route) for r in tables.purchases_clean(spark, folder).collect()}
    found = patterns.new_route_suggestions(spark, folder).collect()
    assert Counter(r.fk_contact for r in found) == {c: 3 for c, _ in clean}
    assert not clean & {(r.fk_contact, r.route) for r in found}
