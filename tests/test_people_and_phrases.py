"""Judges, opinion authors, phrase search, typical terms, lookup repairs and column drift on hand-made rows."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime

import pytest

from lexnest.operators.graph import require_checkpoint_dir
from lexnest.plans import checks, people, phrases, queries, search
from lexnest.tables import CASE_TABLES, CaseTables, read_table


@pytest.fixture(scope="module")
def make(spark, sf001):
    """Rows of an input table; columns that are not given are null."""

    def rows(table, *values):
        schema = read_table(spark, sf001, table).schema
        return spark.createDataFrame([tuple(v.get(c) for c in schema.names) for v in values], schema)

    return rows


@pytest.fixture(scope="module")
def persons(make):
    """Invented judges; 2 is another entry of 1, and 3 one of 2."""
    return make(
        "people",
        dict(id=1, name_first=" Ada", name_middle="", name_last="O'NEIL ", name_suffix="Jr."),
        dict(id=2, name_last="Oneil", is_alias_of_id=1),
        dict(id=3, name_first="Ada", name_middle="B.", name_last="Neil", is_alias_of_id=2),
        dict(id=4, name_first="Cyd", name_last="Neil", is_alias_of_id=99),
        dict(id=5, name_first="Eve", name_last=" "),
    )


def seats(make, *pairs):
    return make("cluster_panel", *[dict(id=i, cluster_id=case, person_id=person) for i, (case, person) in enumerate(pairs)])


def test_judges_are_counted_once_a_case(make, persons):
    clusters = make("opinion_clusters", dict(id=1, blocked="f"), dict(id=1, blocked="f"), dict(id=2, blocked="f"), dict(id=3, blocked="t"))
    panel = seats(make, (1, 1), (1, 2), (1, 2), (2, 3), (2, 4), (2, 77), (3, 4), (2, 5))
    opinions = make("opinions", dict(id=1, cluster_id=1, author_id=2), dict(id=2, cluster_id=2, author_id=1), dict(id=3, cluster_id=2))
    found = people.people_judge_facets(persons, panel, opinions, clusters)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "Ada O'NEIL Jr.", 2, 2),
        (2, "Oneil", 1, 0),
        (4, "Cyd Neil", 1, 0),
        (5, "Eve", 1, 0),
        (77, None, 1, 0),
    ]


def test_authors_are_found_by_name_and_panel(make, persons):
    names = {1: "NEIL", 2: "Neil", 3: "ada b neil", 4: "O'Neil,", 5: "Nobody", 6: " . ", 7: None, 8: "Eve"}
    opinions = make(
        "opinions",
        *[dict(id=i, cluster_id=i, author_str=name) for i, name in names.items()],
        dict(id=2, cluster_id=2, author_str="Neil"),
        dict(id=9, cluster_id=1, author_str="Neil", author_id=4),
    )
    found = people.resolve_opinion_authors(opinions, persons, seats(make, (1, 4), (1, 1), (3, 9)))
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, "NEIL", [2, 4], 4),
        (2, "Neil", [2, 4], None),
        (3, "ada b neil", [2], 2),
        (4, "O'Neil,", [1], 1),
        (5, "Nobody", [], None),
        (8, "Eve", [], None),
    ]


DAY = datetime(2020, 1, 1)


@pytest.fixture(scope="module")
def tables(make):
    rows = {
        "opinion_clusters": [dict(id=1, blocked="f", date_modified=DAY, case_name="Cert. denied", judges="cert"), dict(id=2, blocked="t", date_modified=DAY, case_name="cert denied")],
        "opinions": [dict(id=5, cluster_id=1, plain_text="No, no, no! cert is denied. CERT <b>—denied</b>", author_str="denied")] * 2,
        "citations": [dict(id=i, cluster_id=1, volume="1", reporter="No No", page="2") for i in (1, 2)],
    }
    return CaseTables(**{name: make(name, *rows.get(name, [])) for name in CASE_TABLES})


def test_phrases_stand_together_within_one_value(spark, tables, scratch_dir):
    phrases.write_word_index(tables, f"{scratch_dir}/index")
    index = phrases.read_word_index(spark, f"{scratch_dir}/index")
    found = phrases.find_phrases(index, ["cert DENIED", "no no", "denied cert", "cert denied denied", "...", "no no", "2"])
    assert sorted(tuple(r) for r in found.collect()) == [("2", 1, 2), ("cert DENIED", 1, 2), ("denied cert", 1, 1), ("no no", 1, 4)]


def test_phrases_equal_a_search_in_the_texts(spark, sf01):
    found = {(r["phrase"], r["id"]): r["occurrences"] for r in queries.case_phrase_index(spark, sf01).collect()}
    want = Counter()
    for row in queries.current_case_records(spark, sf01).dropDuplicates(["id"]).collect():
        values = [v for k, v in row.asDict().items() if isinstance(v, str) and not k.startswith("court_")] + (row["citations"] or [])
        values += [o[f] for o in row["opinions"] or [] for f in phrases.OPINION_FIELDS if o[f]]
        for value in values:
            spoken = " ".join(re.findall(r"[^\W_]+", value.lower()))
            for phrase in queries.PHRASES:
                want[phrase, row["id"]] += len(re.findall(rf"(?<!\S){phrase.lower()}(?!\S)", spoken))
    assert found == {key: n for key, n in want.items() if n} and len(found) > 5


def test_an_empty_table_holds_no_phrase(spark, make, scratch_dir):
    phrases.write_word_index(CaseTables(**{name: make(name) for name in CASE_TABLES}), f"{scratch_dir}/index")
    assert phrases.find_phrases(phrases.read_word_index(spark, f"{scratch_dir}/index"), ["no no"]).count() == 0


def test_a_search_reads_only_the_folders_of_its_words(spark, tables, scratch_dir):
    phrases.write_word_index(tables, f"{scratch_dir}/index")
    plan = phrases.find_phrases(phrases.read_word_index(spark, f"{scratch_dir}/index"), ["cert denied"])._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*folder", plan) and re.search(r"PushedFilters: \[[^\]]*word", plan)


def test_typical_terms_are_frequent_in_hits(spark):
    require_checkpoint_dir(spark)
    cases = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4)], "id long")
    texts = spark.createDataFrame(
        [(1, "Moot, the appeal moot"), (1, "rare"), (2, "moot the"), (3, "the appeal"), (4, None), (9, "moot rare")], "id long, opinion_text string"
    )
    found = {r["term"]: tuple(r)[1:] for r in search.search_result_terms(cases, texts, "MOOT").collect()}
    assert found == {"moot": (2, 2, 1.0), "the": (2, 3, pytest.approx(1 / 3)), "rare": (1, 1, 0.5)}
    assert search.search_result_terms(cases, texts, "absent").count() == 0
    assert search.search_result_terms(cases.where("id = 1"), texts, "moot").count() == 0


def test_lookup_repairs_keep_all_names_that_fit(make):
    info = [("first  COURT", "State"), (" First Court", "Federal"), (" First Court", None), ("Second Court", "State"), ("Other", "State")]
    tables = CaseTables(
        opinion_clusters=make("opinion_clusters", *[dict(id=i, docket_id=d, blocked=b) for i, d, b in [(1, 10, "f"), (1, 10, "f"), (2, 10, "t"), (3, 11, "f"), (4, 12, "f")]]),
        opinions=make("opinions"),
        citations=make("citations"),
        dockets=make("dockets", dict(id=10, court_id="a"), dict(id=11, court_id="a"), dict(id=12, court_id="b")),
        courts=make("courts", dict(id="a", full_name="First Court "), dict(id="b", full_name="Second Court"), dict(id="c", full_name="Third")),
        court_info=make("court_info", *[dict(court_full_name=name, jurisdiction=j) for name, j in info]),
    )
    assert sorted(tuple(r) for r in checks.court_lookup_repairs(tables).collect()) == [
        ("a", "First Court ", [" First Court", "first  COURT"], ["Federal", "State"], 2),
        ("c", "Third", [], [], 0),
    ]
