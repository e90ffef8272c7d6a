"""Citations from texts and from the database's list, on hand-made rows and against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexnest.operators.entities import clean_opinions
from lexnest.plans import citation_graph, citation_sources, queries
from lexnest.tables import read_table


@pytest.fixture(scope="module")
def make(spark, sf001):
    """Rows of an input table; columns that are not given are null."""

    def rows(table, *values):
        schema = read_table(spark, sf001, table).schema
        return spark.createDataFrame([tuple(v.get(c) for c in schema.names) for v in values], schema)

    return rows


@pytest.fixture(scope="module")
def cases(make):
    return make("opinion_clusters", *[dict(id=i, blocked="f") for i in (1, 2, 3, 4)], dict(id=1, blocked="f"), dict(id=9, blocked="t"))


def test_the_longest_reporter_that_fits_wins():
    pattern = re.compile(citation_sources.longest_of(["A", "A. 2d", "A. 2d Supp.", "A. 3d", "B*"]))
    assert [pattern.match(text).group() for text in ("A. 2d Supp", "A. 2d Supp.", "A. 4d", "A", "B*B")] == ["A. 2d", "A. 2d Supp.", "A", "A", "B*"]
    assert pattern.match("B.") is None


def test_printed_citations_are_resolved_to_publishable_cases(make, cases):
    text = "See 5 Vld. 2d\n 10, 5 Vld. 2d 10; 7 Vld. 2 Vld. 3. Not x5 Vld. 1 or 5 Vld. 1a or 5 vld. 1. <i>8</i> Vld. 8"
    opinions = make(
        "opinions",
        *[dict(id=20, cluster_id=9, plain_text=text)] * 2,
        dict(id=21, cluster_id=1, plain_text="no citation"),
        dict(id=22, cluster_id=1),
    )
    citations = make(
        "citations",
        dict(id=1, volume="5", reporter=" Vld.  2d", page="10 ", cluster_id=3),
        dict(id=2, volume="5", reporter="Vld. 2d", page="10", cluster_id=2),
        dict(id=3, volume="8", reporter="Vld.", page="8", cluster_id=9),
        dict(id=4, cluster_id=2),
    )
    found = citation_sources.resolve_text_citations(opinions, citations, cases)
    assert sorted(tuple(r) for r in found.collect()) == [
        (20, 9, "5 Vld. 2d 10", 2, [2, 3]),
        (20, 9, "7 Vld. 2", 1, []),
        (20, 9, "8 Vld. 8", 1, []),
    ]
    assert citation_sources.resolve_text_citations(opinions, citations.where("id = 4"), cases).count() == 0


def test_printed_citations_equal_a_plain_search(spark, sf01):
    opinions = read_table(spark, sf01, "opinions")
    names = {" ".join(r[0].split()) for r in read_table(spark, sf01, "citations").select("reporter").distinct().collect() if r[0]}
    any_name = "|".join(re.escape(name) for name in sorted(names, key=len, reverse=True))
    pattern = re.compile(rf"(?<![^\W_])[0-9]+ (?:{any_name}) [0-9]+(?![^\W_])")
    want = Counter()
    for row in clean_opinions(opinions).select("opinion_id", "opinion_text").dropDuplicates(["opinion_id"]).collect():
        text = re.sub("[ \t\n\v\f\r]+", " ", row["opinion_text"] or "")
        want.update((row["opinion_id"], label) for label in pattern.findall(text))
    got = {(r["opinion_id"], r["label"]): r["mentions"] for r in queries.resolve_text_citations(spark, sf01).collect()}
    assert len(want) > 100 and got == dict(want)


LINKS = "opinion_id long, citing_case long, cited_case long, links int"


def test_text_links_are_held_against_known_citations(spark, make):
    opinions = make("opinions", dict(id=20, cluster_id=1), dict(id=20, cluster_id=1), dict(id=21, cluster_id=2), dict(id=22, cluster_id=2))
    links = spark.createDataFrame([(20, 1, 2, 3), (20, 1, 7, 1)], LINKS)
    known = make(
        "opinions_cited",
        *[dict(id=i, citing_opinion_id=a, cited_opinion_id=b, depth=d) for i, (a, b, d) in enumerate([(20, 21, 1), (20, 22, 4), (20, 98, 1), (20, 99, 1), (97, 20, 2)])],
    )
    found = citation_sources.compare_with_known_citations(links, known, opinions).collect()
    assert {tuple(r) for r in found} == {
        (20, 1, 2, 3, 5, "both"),
        (20, 1, 7, 1, 0, "text"),
        (20, 1, None, 0, 2, "dump"),
        (97, None, 1, 0, 2, "dump"),
    }
    assert len(found) == 4


def test_the_merged_graph_weighs_every_source(spark, cases):
    compared = spark.createDataFrame(
        [(20, 1, 2, 3, 5), (21, 1, 2, 0, 1), (20, 1, 1, 1, 0), (20, 1, 9, 1, 0), (20, 1, None, 0, 2), (97, None, 1, 0, 2)],
        "opinion_id long, citing_case long, cited_case long, links int, dump_depth long",
    )
    resolved = spark.createDataFrame(
        [(20, 1, "a", 2, [2]), (22, 1, "b", 1, [3]), (22, 1, "c", 1, [3, 4]), (22, 1, "d", 1, [])],
        "opinion_id long, citing_case long, label string, mentions long, case_ids array<bigint>",
    )
    edges = citation_sources.merged_citation_edges(compared, resolved, cases)
    assert sorted(tuple(r) for r in edges.collect()) == [(1, 2, 3, 6, 2, 2), (1, 3, 0, 0, 1, 1)]


def test_the_graph_is_written_with_all_nodes_and_never_replaced(spark, sf001, scratch_dir):
    edges = queries.export_citation_graph(spark, sf001, scratch_dir)
    nodes = spark.read.parquet(f"{scratch_dir}/{citation_sources.NODES_OUTPUT}")
    publishable = read_table(spark, sf001, "opinion_clusters").where("blocked = 'f'").select("id").distinct()
    assert nodes.count() == publishable.count() > edges.select("citing_case").distinct().count() > 0
    # Tables that cannot be read show that the check comes first.
    broken = spark.range(1)
    with pytest.raises(FileExistsError):
        citation_sources.export_citation_graph(broken, broken, broken, broken, broken, scratch_dir)


@pytest.mark.parametrize("block", [1, 500])
def test_related_cases_are_cited_together(spark, cases, monkeypatch, block):
    monkeypatch.setattr(citation_graph, "PAIR_BLOCK", block)
    cited = {1: [2, 3, 4, 9, 1], 2: [3, 4], 3: [1], 4: [2, 3], 9: [1, 2]}
    rows = [(10 * a + copy, a, b, 1) for a, others in cited.items() for b in others for copy in (0, 1)]
    related = citation_graph.related_cases(spark.createDataFrame(rows, LINKS), cases, k=1)
    assert sorted(tuple(r) for r in related.collect()) == [(2, 3, 2, 1), (3, 2, 2, 1), (4, 3, 2, 1)]
    every = citation_graph.related_cases(spark.createDataFrame(rows, LINKS), cases).orderBy("id", "rank")
    assert [tuple(r) for r in every.collect()] == [(2, 3, 2, 1), (2, 4, 1, 2), (3, 2, 2, 1), (3, 4, 2, 2), (4, 3, 2, 1), (4, 2, 1, 2)]
