"""Text statistics and duplicate search checked against brute force in plain Python."""

from __future__ import annotations

import itertools
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import regex
from pyspark.sql import functions as F

from lexnest.operators.entities import clean_opinions
from lexnest.plans import text_mining
from lexnest.tables import read_table

WORD = regex.compile(r"[\p{L}\p{N}]+")


def _texts(opinions):
    rows = clean_opinions(opinions).where(F.col("opinion_text").isNotNull()).select("opinion_id", "opinion_text")
    return dict((r[0], r[1]) for r in rows.collect())


def _shingles(text: str, n: int = 5):
    w = WORD.findall(text.lower())
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else None


def _with_edited_copies(spark, opinions):
    """The table plus made-up near copies: two opinions' plain text with one word appended."""
    picked = (
        opinions.where(F.length("plain_text") > 2000).dropDuplicates(["id"]).orderBy("id").limit(2)
    )
    edited = picked.withColumn("id", F.col("id") + 10**12).withColumn(
        "plain_text", F.concat("plain_text", F.lit(" appendedword"))
    )
    return opinions.unionByName(edited)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_near_duplicates_match_brute_force(spark, request, folder_fixture):
    opinions = _with_edited_copies(spark, read_table(spark, request.getfixturevalue(folder_fixture), "opinions"))
    got = {(r[0], r[1]): r[2] for r in text_mining.near_duplicate_opinions(opinions).collect()}
    assert len(got) == text_mining.near_duplicate_opinions(opinions).count(), "a pair is reported twice"
    sets = {i: s for i, s in ((i, _shingles(t)) for i, t in _texts(opinions).items()) if s is not None}
    must = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        sim = len(sa & sb) / len(sa | sb)
        if sim >= 0.9:
            must[(a, b)] = sim
    assert set(must) <= set(got)
    for (a, b), sim in got.items():
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert a < b and exact >= 0.7
        assert sim == pytest.approx(exact, abs=1e-9)
    assert any(b - a == 10**12 for a, b in got)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_term_document_frequency_matches_brute_force(spark, request, folder_fixture):
    opinions = read_table(spark, request.getfixturevalue(folder_fixture), "opinions")
    docs, uses = Counter(), Counter()
    for text in _texts(opinions).values():
        w = WORD.findall(text.lower())
        uses.update(w)
        docs.update(set(w))
    got = {r[0]: (r[1], r[2]) for r in text_mining.term_document_frequency(opinions).collect()}
    assert got == {t: (docs[t], uses[t]) for t in uses}


def test_band_hashes_of_a_long_text_need_little_memory():
    shingles = np.arange(100_000, dtype=np.int64) * 7919 - 10**8
    bands = text_mining.band_hasher(bands=20, rows=5)
    tracemalloc.start()
    try:
        got = bands(pd.Series([shingles, shingles[::-1], shingles[:1000]]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20_000_000
    assert list(got[0]) == list(got[1]) != list(got[2])
    # With one hash function, the hash of a set is that of one of its members.
    single = text_mining.band_hasher(bands=1, rows=1)
    members = single(pd.Series([[x] for x in shingles[:2000]]))
    assert single(pd.Series([shingles[:2000]]))[0][0] in {m[0] for m in members}
