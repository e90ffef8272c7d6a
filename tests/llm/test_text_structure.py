"""Signature trees, n-gram join, periodic runs and spelling variants against plain versions; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from lexnest.llm import near_duplicates, ngram_join, spellings
from lexnest.llm.ngram_join import similar_documents
from lexnest.llm.signature_tree import group_places, similar_pairs
from lexnest.llm.spellings import long_words, near_words, spelling_variants
from lexnest.llm.word_runs import collapse_runs, periodic_runs


def alike(a: set, b: set, percent: int) -> bool:
    return bool(a and b) and 100 * len(a & b) >= percent * len(a | b)


@pytest.mark.parametrize("percent", [75, 90])
def test_signature_tree_finds_every_pair(percent):
    rng = np.random.default_rng(percent)
    for _ in range(60):
        base, sets = rng.integers(0, 400, 60), []
        for _ in range(rng.integers(1, 60)):
            one, k = base.copy(), rng.integers(0, 25)
            one[rng.integers(0, 60, k)] = rng.integers(0, 2000, k)
            sets.append(np.unique(one[: rng.integers(0, 61)] if rng.random() < 0.3 else one).astype(np.uint64))
        a, b = similar_pairs(sets, percent)
        plain = [set(one.tolist()) for one in sets]
        want = {(i, j) for j in range(len(sets)) for i in range(j) if alike(plain[i], plain[j], percent)}
        assert Counter((min(p), max(p)) for p in zip(a.tolist(), b.tolist())) == Counter(want)
        group = list(range(len(sets)))
        for _ in sets:
            for i, j in want:
                group[i] = group[j] = min(group[i], group[j])
        assert group_places(len(sets), a, b).tolist() == group


def test_forests_miss_next_to_nothing():
    assert near_duplicates.FOREST.chance_to_miss(75) < 1e-8
    assert ngram_join.FOREST.chance_to_miss(90) < 1e-8


def test_ngram_join_matches_all_pairs(spark, monkeypatch):
    """Copies with up to twelve changed words, of which some are linked through others only."""
    rng = random.Random(5)
    base, texts = [f"w{rng.randrange(900)}" for _ in range(150)], [None, "", "One two", "one TWO", "one", " \n"]
    for _ in range(90):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(150)] = f"v{rng.randrange(50)}"
        texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for _ in range(20):
        for i in group:
            for j in range(len(texts)):
                if alike(sets[i], sets[j], 90):
                    group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    for block in (400_000, 2_000):
        monkeypatch.setattr("lexnest.llm.similar_sets.FAMILY_BLOCK", block)
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
        assert found == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert similar_documents(docs.where("doc_id < 0")).count() == 0


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_periodic_runs_match_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(60))]
        start, period = rng.randrange(60), rng.randint(1, 8)
        words = [words[start + (i - start) % period] if i >= start + period else w for i, w in enumerate(words)]
        least = rng.choice([2, 4, 12])
        found = periodic_runs(np.array([*words, 99], dtype=np.uint64), least)
        assert list(zip(*(column.tolist() for column in found))) == plain_runs(words, least)


def test_texts_lose_the_repeats_in_runs(spark):
    texts = ["so it is " * 6 + "now", "a  b\nc", None, "", "x " * 40_000, "é ü " * 7]
    docs = spark.createDataFrame(list(enumerate(texts)), "runs long, text string")
    found = {r["doc"]["runs"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(docs).collect()}
    assert found == {
        0: ([(0, 18, 3)], "so it is now"),
        1: ([], "a b c"),
        2: ([], ""),
        3: ([], ""),
        4: ([(0, 40_000, 1)], "x"),
        5: ([(0, 14, 2)], "é ü"),
    }
    assert collapse_runs(docs.where("runs < 0")).count() == 0


@pytest.mark.parametrize("block", [20_000, 40])
def test_near_words_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spellings, "LIST_BLOCK", block)
    rng = random.Random(block)
    words = {"".join(rng.choices(["an", "tion", "er", "the", "é", "ou"], k=rng.randint(1, 6))) for _ in range(1500)}
    words |= {"".join(rng.choices("abc", k=rng.randint(2, 7))) for _ in range(500)} | {"a" * 300, "a" * 299 + "b"}
    words = {w for w in words if len(w) > 1}
    want = set()
    for word in words:
        for i in range(len(word) + 1):
            for letter in "abcehinotruoé":
                want |= {frozenset((word, other)) for other in (word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]) if other in words}
    want = {pair for pair in want if len(pair) == 2}
    found = [frozenset((r["a"], r["b"])) for r in near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()]
    assert Counter(found) == Counter(want)


def test_variants_lead_to_their_forms(spark):
    # Made-up misspellings, each ten times rarer than the next word.
    uses = {"judgement": 300, "judgment": 30, "judment": 3, "judmend": 2, "appeal": 50, "apeal": 49, "once": 1}
    rows = [(i, " ".join([word.capitalize()] * n)) for i, (word, n) in enumerate(uses.items())] + [(9, None), (10, "")]
    words = long_words(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(words).collect()}
    assert found == {
        "judgement": (None, "judgement", 300, 1, None),
        "judgment": ("judgement", "judgement", 30, 2, 300),
        "judment": ("judgment", "judgement", 3, 2, 30),
        "judmend": (None, "judmend", 2, 1, None),
        "appeal": (None, "appeal", 50, 1, None),
        "apeal": (None, "apeal", 49, 1, None),
    }
    assert spelling_variants(words.where("word = 'none'")).count() == 0
