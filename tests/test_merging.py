"""Merged duplicate cases against plain Python over the same records."""

from __future__ import annotations

import re

import pytest

from lexnest.plans.merging import merge_duplicate_cases, write_merged_cases
from lexnest.plans.versions import current_case_records
from lexnest.tables import CaseTables


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 50 else set()


def merge(records):
    """Group records case by case: smallest id -> (merged ids, labels, opinion ids)."""
    opinions = {o["opinion_id"]: (r["id"], shingles(o["opinion_text"] or "")) for r in records for o in r["opinions"] or ()}
    parent = {r["id"]: r["id"] for r in records}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    copies, ids = set(), sorted(opinions)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            (case_a, sa), (case_b, sb) = opinions[a], opinions[b]
            if sa and sb and len(sa & sb) >= 0.9 * len(sa | sb):
                copies.add(b)
                low, high = sorted((root(case_a), root(case_b)))
                parent[high] = low
    groups = {}
    for r in records:
        merged, labels, kept = groups.setdefault(root(r["id"]), (set(), set(), set()))
        merged.add(r["id"])
        labels.update(r["citations"] or ())
        kept.update(o["opinion_id"] for o in r["opinions"] or () if o["opinion_id"] not in copies)
    return {k: tuple(sorted(v) for v in value) for k, value in groups.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_merged_cases_match_pairwise_comparison(spark, data_root, folder):
    tables = CaseTables.load(spark, f"{data_root}/{folder}")
    expected = merge(current_case_records(tables).collect())
    records, merged = merge_duplicate_cases(tables)
    found = {
        r["id"]: (r["merged_ids"], r["citations"] or [], [o["opinion_id"] for o in r["opinions"] or ()]) for r in records.collect()
    }
    assert found == expected
    assert {r["id"]: r["merged_into"] for r in merged.collect()} == {i: k for k, (ids, _, _) in expected.items() for i in ids}


def test_merging_never_writes_into_an_existing_folder(spark, sf001, scratch_dir):
    spark.range(1).write.parquet(f"{scratch_dir}/there")
    with pytest.raises(FileExistsError):
        write_merged_cases(spark, CaseTables.load(spark, sf001), f"{scratch_dir}/there")
