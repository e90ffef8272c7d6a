"""Checks of the raw tables, exact copies and citation links against plain Python over the same rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date

import pytest

from lexnest.operators.entities import clean_opinions
from lexnest.plans import queries
from lexnest.tables import read_table

DAY = r"\d{4}-\d{1,2}-\d{1,2}"
FORMS = {"empty": "", "year": r"\d{4}", "year_month": r"\d{4}-\d{1,2}", "date": DAY, "date_with_suffix": f"(?s:{DAY}[ T].*)"}
LINK = re.compile(r"""<a\b[^>]*?\shref\s*=\s*["']?/opinion/(\d+)/""")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(spark, folder):
    """Rows of every table that the checks read."""
    names = ("opinion_clusters", "opinions", "citations", "dockets", "courts", "court_info")
    return {name: read_table(spark, folder, name).collect() for name in names}


@pytest.fixture(scope="module")
def cases(raw):
    return [r for r in raw["opinion_clusters"] if r["blocked"] == "f"]


@pytest.fixture(scope="module")
def links(raw):
    """(opinion, its case, cited case) -> number of links."""
    opinions = {o["id"]: o for o in raw["opinions"]}.values()
    return Counter((o["id"], o["cluster_id"], int(c)) for o in opinions for c in LINK.findall(o["html_with_citations"] or ""))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def form(text):
    if text is None:
        return "null"
    return next((name for name, shape in FORMS.items() if re.fullmatch(shape, text.strip())), "other")


def filed(text):
    if form(text) in ("null", "empty", "other"):
        return None
    parts = [int(x) for x in re.match(r"(\d+)(?:-(\d+))?(?:-(\d+))?", text.strip()).groups(default="1")]
    try:
        return date(*parts)
    except ValueError:
        return None


def years(texts):
    """First and last year of the readable dates."""
    found = [d.year for d in map(filed, texts) if d]
    return (min(found), max(found)) if found else (None, None)


def test_filing_date_outcomes(spark, folder, raw):
    dates = [r["date_filed"] for r in raw["opinion_clusters"]]
    count, readable = Counter(map(form, dates)), Counter(form(d) for d in dates if filed(d))
    assert rows(queries.filing_date_outcomes(spark, folder)) == Counter((f, n, readable[f]) for f, n in count.items())


def test_duplicate_lookup_names(spark, folder, raw, cases):
    names, kinds = Counter(r["court_full_name"] for r in raw["court_info"]), defaultdict(set)
    for r in raw["court_info"]:
        kinds[r["court_full_name"]].add(r["jurisdiction"])
    court_names, docket_courts = {c["id"]: c["full_name"] for c in raw["courts"]}, {d["id"]: d["court_id"] for d in raw["dockets"]}
    courts = Counter(court_names.values())
    reached = Counter(court_names.get(docket_courts.get(c["docket_id"])) for c in cases)
    expected = {k: (n, sorted(kinds[k] - {None}), courts[k], reached[k]) for k, n in names.items() if n > 1}
    assert {r[0]: tuple(r)[1:] for r in queries.duplicate_lookup_names(spark, folder).collect()} == expected


def test_court_coverage(spark, folder, raw, cases):
    courts, dockets = {d["id"]: d["court_id"] for d in raw["dockets"]}, Counter(d["court_id"] for d in raw["dockets"])
    dates = defaultdict(list)
    for c in cases:
        dates[courts.get(c["docket_id"])].append(c["date_filed"])
    expected = Counter((c["id"], dockets[c["id"]], len(dates[c["id"]]), *years(dates[c["id"]])) for c in raw["courts"])
    assert rows(queries.court_coverage(spark, folder)) == expected


def test_reporter_label_counts(spark, folder, raw, cases):
    known, groups = {c["id"] for c in cases}, defaultdict(list)
    for c in raw["citations"]:
        if c["cluster_id"] in known:
            groups[c["reporter"]].append(c)
    expected = Counter()
    for reporter, cited in groups.items():
        volumes = [int(c["volume"]) for c in cited if c["volume"] is not None]
        expected[(reporter, len(cited), len({c["cluster_id"] for c in cited}), min(volumes, default=None), max(volumes, default=None))] = 1
    assert rows(queries.reporter_label_counts(spark, folder)) == expected


def test_author_workload(spark, folder, raw, cases):
    dates, work = defaultdict(list), defaultdict(dict)
    for c in cases:
        dates[c["id"]].append(c["date_filed"])
    for o in raw["opinions"]:
        if o["author_id"] is not None and o["cluster_id"] in dates:
            work[o["author_id"]][o["id"]] = o
    expected = Counter()
    for author, written in work.items():
        own = {o["cluster_id"] for o in written.values()}
        dissents = sum(o["type"] == "040dissent" for o in written.values())
        expected[(author, len(written), len(own), dissents, *years(d for c in own for d in dates[c]))] = 1
    assert rows(queries.author_workload(spark, folder)) == expected


def test_exact_duplicate_opinions(spark, folder):
    groups = defaultdict(dict)
    for o in clean_opinions(read_table(spark, folder, "opinions")).collect():
        if o["opinion_text"]:
            groups[o["opinion_text"]][o["opinion_id"]] = o["cluster_id"]
    expected = {min(ids): (sorted(ids), len(set(ids.values())), len(text)) for text, ids in groups.items() if len(ids) > 1}
    assert {r[0]: tuple(r)[1:] for r in queries.exact_duplicate_opinions(spark, folder).collect()} == expected


def test_citation_links_and_counts(spark, folder, raw, cases, links):
    ids, publishable = {r["id"] for r in raw["opinion_clusters"]}, {c["id"] for c in cases}
    assert links and rows(queries.citation_links(spark, folder)) == Counter((*k, n, k[2] in ids) for k, n in links.items())
    citing, total = defaultdict(set), Counter()
    for (_, case, cited), n in links.items():
        if case in publishable and case != cited:
            citing[cited].add(case)
            total[cited] += n
    expected = Counter((c, len(who), total[c], c in publishable) for c, who in citing.items())
    assert rows(queries.cited_by_counts(spark, folder)) == expected


def test_citation_components(spark, folder, cases, links):
    around = {c["id"]: set() for c in cases}
    for _, a, b in links:
        if a in around and b in around:
            around[a].add(b)
            around[b].add(a)
    expected, seen = Counter(), set()
    for start in sorted(around):
        group, todo = set(), [] if start in seen else [start]
        while todo:
            case = todo.pop()
            if case not in group:
                group.add(case)
                todo.extend(around[case])
        seen |= group
        expected.update((case, start, len(group)) for case in group)
    assert rows(queries.citation_components(spark, folder)) == expected
