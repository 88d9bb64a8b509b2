"""Language, toxicity and quality: held-out accuracy on texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tripwise.llm import fitting, language, quality, toxicity
from tripwise.llm.folds import remainder, sampled_labels

LETTERS = {"aa": "aeioumnrst", "bb": "aeouzkwxyg", "cc": "äöüßklmntr"}
LABELS = "doc_id long, quality int, toxic int"


def made_up_texts(seed: int, n: int) -> list[tuple]:
    """Three invented languages, each with words of its own letters."""
    chance = random.Random(seed)
    words = {lang: ["".join(chance.choices(own, k=chance.randint(2, 7))) for _ in range(300)] for lang, own in LETTERS.items()}
    langs = chance.choices(list(words), k=n)
    return [(i, " ".join(chance.choices(words[lang], k=chance.randint(8, 60))), lang, "web") for i, lang in enumerate(langs)]


def test_languages_of_held_out_texts(documents):
    rows = made_up_texts(1, 300)
    docs = documents(rows)
    profiles = language.learn_profiles(docs, remainder(F.col("doc_id"), 3) != 1)
    assert profiles.languages == ["aa", "bb", "cc"]
    found = language.identify(docs, profiles).where(remainder(F.col("doc_id"), 3) == 1).collect()
    assert len(found) > 50
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_language_of_odd_rows(documents, odd_rows):
    docs = documents(odd_rows + [(9, "123 !?", "en", "web")]).selectExpr("*", "1 as lang_pred", "2 as gram")
    found = language.identify(docs, language.learn_profiles(docs, F.lit(True))).collect()
    assert len(found) == len(odd_rows) + 1
    for r in found:
        has_letter = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not has_letter)
    assert language.identify(documents([]), language.learn_profiles(documents([]), F.lit(True))).count() == 0


def test_ngrams_keep_to_words():
    grams, counts = language.ngrams("Ab a")

    def name(gram):
        return "".join(chr(int(gram) >> s & (1 << 21) - 1) for s in (42, 21, 0)).lstrip("\0")

    assert dict(zip(map(name, grams), counts.tolist())) == {
        "a": 2, "b": 1, " a": 2, "ab": 1, "b ": 1, "a ": 1, " ab": 1, "ab ": 1, " a ": 1
    }


def labelled(spark, rows, labels):
    return spark.createDataFrame([(i, *own) for i, own in labels.items()], LABELS), rows


def test_toxic_texts_are_caught_misspelled_too(spark, documents):
    """Insults here are invented words."""
    chance = random.Random(2)
    rows, labels = [], {}
    for i, text, lang, source in made_up_texts(3, 600):
        toxic = chance.random() < 0.2
        if toxic:
            term = chance.choice(["grumblewort", "snarfblat"])
            if i % 10 == 0:
                term = term[:4] + "q" + term[5:]
            text = f"{text} you {term} {text[:20]}"
        rows.append((i, text, lang, source))
        labels[i] = (None, int(toxic))
    docs, marks = documents(rows), spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS)
    fold = remainder(F.col("doc_id"), 3)
    model = toxicity.fit_toxicity(docs, sampled_labels(marks, "toxic", fold != 1, 10_000))
    scored = toxicity.score_toxicity(docs, model).where(fold == 1).collect()
    assert {t.removesuffix("*")[:4] for t in model.terms} == {"grum", "snar"}
    assert all((r.score >= 0.7) == labels[r.doc_id][1] for r in scored)


def test_context_tells_quotation_from_abuse():
    for text, weight in [("such a snarfblat here", 1.0), ("you are a snarfblat", 1.5), ("the word snarfblat is old", 0.25), ('a "snarfblat" again', 0.25)]:
        at = text.index("snarfblat")
        assert toxicity.context_weight(text, at, at + 9) == weight


def test_automata_find_the_fewest_edits():
    """Against the table of edit distances, for words near and far from each term."""
    chance = random.Random(5)
    terms = ("snarf", "grumble", "blatherskite", "stem*")
    lexicon = toxicity.FuzzyLexicon(terms)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    for _ in range(3000):
        word = list(chance.choice(["snarf", "grumble", "blatherskite", "stemming"]))
        for _ in range(chance.randint(0, 3)):
            at = chance.randrange(len(word) + 1)
            word[at : at + chance.randint(0, 1)] = chance.choices("abeglmnrsu", k=chance.randint(0, 1))
            word = word or ["a"]
        word = "".join(word)
        near = [d for t in terms if "*" not in t and (d := distance(word, t)) <= toxicity.allowed_edits(t)]
        near += [d for k in range(len(word) + 1) if (d := distance(word[:k], "stem")) <= toxicity.allowed_edits("stem*")]
        assert lexicon.edits(word) == min(near, default=-1), word


def test_short_terms_and_stems_are_found_misspelled():
    lexicon = toxicity.FuzzyLexicon(("snarf", "blem", "grum*"), frozenset(["scarf"]))
    assert [lexicon.edits(w) for w in ("snarf", "sn4rf", "bl3m", "gr0mbling", "grumbling", "scarf")] == [0, 1, 1, 1, 0, -1]


def test_words_end_at_punctuation_of_any_script():
    """Insults here are invented words."""
    lexicon = toxicity.FuzzyLexicon(("snarf",))
    texts = ["such a \u201csnarf\u201d here", "so\u2014snarf\u2014it is", "\u00a1snarf!", "\u00e9snarfing"]
    assert toxicity.hit_weights(pa.array(texts), lexicon)[:, 0].tolist() == [0.25, 1.0, 1.0, 0.0]


def test_ordinary_words_near_a_term_are_no_misspellings(spark):
    """Insults here are invented words."""
    rows = [("a warm scarf", 0), ("my scarf is red", 0), ("you sn4rf", 1), ("you snarf", 1), ("he wrote sn4rf", 0)]
    assert toxicity.ordinary_words(spark.createDataFrame(rows, "text string, label int"), ("snarf",)) == {"scarf"}


def test_good_texts_are_told_from_bad_ones(spark, documents):
    """Good texts are long and varied, bad ones repeat themselves; one pair of words is bad only together."""
    chance = random.Random(6)
    rows, labels = [], {}
    for i, text, lang, source in made_up_texts(7, 900):
        good = chance.random() < 0.5
        rows.append((i, text if good else " ".join(text.split()[:2] * 9) + "!!!", lang, source))
        labels[i] = (int(good), None)
    docs, marks = documents(rows), spark.createDataFrame([(i, *v) for i, v in labels.items()], LABELS)
    fold = remainder(F.col("doc_id"), 5)
    machine = quality.fit_quality(docs, sampled_labels(marks, "quality", fold != 0, 10_000))
    scored = quality.score_quality(docs, machine).where(fold == 0).collect()
    assert np.mean([(r.score >= 0.5) == labels[r.doc_id][0] for r in scored]) > 0.95


def test_pairs_are_summed_in_linear_time():
    chance = np.random.default_rng(8)
    machine = quality.FactorisationMachine(0.3, chance.normal(size=(20, 5)))
    numbers, values = np.array([1, 4, 7, 2, 2]), chance.normal(size=5)
    sums, _ = machine.logits(numbers, values, np.array([0, 3, 5]))
    for (low, high), found in zip([(0, 3), (3, 5)], sums):
        own = [(machine.weights[n], v) for n, v in zip(numbers[low:high], values[low:high])]
        pairs = sum(v * w * (a[1:] @ b[1:]) for i, (a, v) in enumerate(own) for b, w in own[:i])
        assert found == pytest.approx(0.3 + sum(a[0] * v for a, v in own) + pairs)


def test_scores_of_odd_rows(spark, documents, odd_rows):
    docs = documents(odd_rows).selectExpr("*", "1 as score", "2 as label", "3 as exact")
    marks = spark.createDataFrame([(1, 1, 0), (4, 0, 1), (4, 1, 0), (None, 1, 1), (6, None, None), (99, 0, 0)], LABELS)
    for label, scores in (
        ("toxic", lambda own: toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, own))),
        ("quality", lambda own: quality.score_quality(docs, quality.fit_quality(docs, own))),
    ):
        for own in (marks, marks.limit(0)):
            found = scores(sampled_labels(own, label, F.lit(True), 100)).collect()
            assert len(found) == len(odd_rows)
            assert all(0 <= r.score <= 1 for r in found)
    nothing = documents([])
    none = sampled_labels(marks, "toxic", F.lit(True), 100)
    assert toxicity.score_toxicity(nothing, toxicity.fit_toxicity(nothing, none)).count() == 0
    assert quality.score_quality(nothing, quality.fit_quality(nothing, none)).count() == 0


def test_logistic_regression_finds_the_slope():
    chance = np.random.default_rng(9)
    x = chance.normal(size=(50_000, 2))
    y = chance.random(50_000) < fitting.sigmoid(x @ [1.5, -0.5] + 0.2)
    assert fitting.fit_logistic(x, y.astype(float)) == pytest.approx([1.5, -0.5, 0.2], abs=0.06)
