"""Reports, searches and checks against plain Python over the case records they describe."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from lexnest.plans import queries
from lexnest.plans.search import ranked_case_search, search_case_records
from lexnest.tables import CaseTables

WORD = r"[^\W_]+"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def records(spark, folder):
    return [r.asDict(recursive=True) for r in queries.assemble_case_records(spark, folder).collect()]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def opinions(record):
    return record["opinions"] or []


def year(record):
    return record["date_filed"] and record["date_filed"].year


def ranked(groups, k, order):
    """(group, rank, item) of the first k items of each group."""
    return Counter((g, i, x) for g, items in groups.items() for i, x in enumerate(sorted(items, key=order)[:k], 1))


def strings(record):
    own = [v for v in record.values() if isinstance(v, str)]
    nested = [v for o in opinions(record) for v in o.values() if isinstance(v, str)]
    return " ".join([*own, *(record["citations"] or []), *nested]).lower()


def test_export_totals(spark, folder, records):
    texts = [o["opinion_text"] for r in records for o in opinions(r)]
    assert rows(queries.export_totals(spark, folder)) == Counter({
        ("case_rows", len(records)): 1,
        ("null_citations", sum(r["citations"] is None for r in records)): 1,
        ("citation_labels", sum(len(r["citations"] or []) for r in records)): 1,
        ("cases_with_opinions", sum(bool(opinions(r)) for r in records)): 1,
        ("opinion_structs", len(texts)): 1,
        ("null_opinion_text", texts.count(None)): 1,
        ("opinion_text_chars", sum(len(t or "") for t in texts)): 1,
        ("cases_without_court", sum(r["court_full_name"] is None for r in records)): 1,
        ("null_date_filed", sum(r["date_filed"] is None for r in records)): 1,
        ("approximate_dates", sum(r["date_filed_is_approximate"] for r in records)): 1,
    })


def test_cases_by_jurisdiction_year(spark, folder, records):
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for r in records:
        texted = sum(o["opinion_text"] is not None for o in opinions(r))
        for i, n in enumerate((1, len(opinions(r)), len(r["citations"] or []), texted)):
            expected[r["court_jurisdiction"], year(r)][i] += n
    assert rows(queries.cases_by_jurisdiction_year(spark, folder)) == Counter((*k, *v) for k, v in expected.items())


def test_facet_counts(spark, folder, records):
    counts = defaultdict(Counter)
    for r in records:
        counts["court_jurisdiction"][r["court_jurisdiction"]] += 1
        counts["filing_year"][year(r) and str(year(r))] += 1
        counts["opinion_type"].update({o["type"] for o in opinions(r)})
    expected = Counter()
    for field, values in counts.items():
        values.pop(None, None)
        expected.update((field, v, n) for v, n in sorted(values.items(), key=lambda x: (-x[1], x[0]))[:10])
    assert rows(queries.facet_counts(spark, folder)) == expected


def test_top_terms_by_jurisdiction(spark, folder, records):
    counts = defaultdict(Counter)
    for r in records:
        for o in opinions(r):
            if r["court_jurisdiction"] is not None:
                counts[r["court_jurisdiction"]].update(re.findall(WORD, (o["opinion_text"] or "").lower()))
    expected = ranked({j: c.items() for j, c in counts.items()}, 10, lambda x: (-x[1], x[0]))
    assert rows(queries.top_terms_by_jurisdiction(spark, folder)) == Counter((j, i, *x) for j, i, x in expected)


def test_latest_and_most_cited_cases(spark, folder, records):
    filed, cited = defaultdict(dict), defaultdict(dict)
    for r in records:
        if r["court_full_name"] is not None and r["date_filed"]:
            filed[r["court_full_name"]][r["id"]] = max(r["date_filed"], filed[r["court_full_name"]].get(r["id"], r["date_filed"]))
        if r["court_type"] is not None and r["citation_count"] is not None:
            cited[r["court_type"]][r["id"]] = max(r["citation_count"], cited[r["court_type"]].get(r["id"], 0))
    latest = ranked({c: ids.items() for c, ids in filed.items()}, 5, lambda x: (-x[1].toordinal(), x[0]))
    assert rows(queries.latest_cases_per_court(spark, folder)) == Counter((c, i, *x) for c, i, x in latest)
    expected = Counter()
    for court, ids in cited.items():
        levels = sorted(set(ids.values()), reverse=True)
        expected.update((court, i, n, levels.index(n) + 1) for i, n in ids.items())
    assert rows(queries.citation_count_rank_in_court_type(spark, folder)) == expected


def test_opinion_type_mix_and_distinct_people(spark, folder, records):
    names = {"010combined": 0, "020lead": 1, "030concurrence": 2, "040dissent": 3}
    mix, judges, authors = defaultdict(lambda: [0] * 6), defaultdict(set), defaultdict(set)
    for r in records:
        judges[r["court_type"]].add(r["judges"])
        for o in opinions(r):
            mix[r["court_type"]][names.get(o["type"], 4)] += 1
            mix[r["court_type"]][5] += 1
            authors[r["court_type"]].add(o["author_str"])
    assert rows(queries.opinion_type_mix_by_court_type(spark, folder)) == Counter((k, *v) for k, v in mix.items())
    for row in queries.approx_distinct_people_by_court_type(spark, folder).collect():
        for found, exact in ((row["judges"], judges), (row["authors"], authors)):
            assert found == pytest.approx(len(exact[row["court_type"]] - {None}), rel=0.1, abs=1)


def test_searches_read_every_string_of_a_record(spark, folder, records):
    tables = CaseTables.load(spark, folder)
    bags = [Counter(re.findall(WORD, strings(r))) for r in records]
    frequent = sorted(Counter(w for b in bags for w in b).items(), key=lambda x: (abs(x[1] - len(bags) // 3), x[0]))
    one, two = frequent[0][0], frequent[1][0]
    expected = Counter((r["id"], r["case_name"]) for r, b in zip(records, bags) if b[one] and b[two])
    assert expected and rows(search_case_records(tables, [one.upper(), two])) == expected
    assert search_case_records(tables, ["two words"]).isEmpty()

    mean = sum(sum(b.values()) for b in bags) / len(bags)
    scores = {}
    for r, bag in zip(records, bags):
        score = 0.0
        for term in {one, two}:
            df = sum(1 for b in bags if b[term])
            norm = 1.2 * (0.25 + 0.75 * sum(bag.values()) / mean)
            score += math.log(1 + (len(bags) - df + 0.5) / (df + 0.5)) * bag[term] * 2.2 / (bag[term] + norm)
        scores[r["id"]] = max(score, scores.get(r["id"], 0.0))
    best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:10]
    found = [(r["id"], r["score"]) for r in ranked_case_search(tables, f"{one}, {two}!").orderBy("rank").collect()]
    assert [s for _, s in found] == pytest.approx([s for _, s in best])
    assert all(scores[i] == pytest.approx(s) for i, s in found)


def test_narrow_reports_move_no_texts(spark, folder):
    for query in (queries.export_totals, queries.facet_counts, queries.search_case_records, queries.cases_by_jurisdiction_year):
        plan = query(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "collect_list" not in plan
        assert not re.search(r"Exchange.*opinion_text", plan)
