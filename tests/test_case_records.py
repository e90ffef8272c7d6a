"""Case records assembled from a few hand-made rows, with the expected records written out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lexnest.plans.records import assemble_case_records
from lexnest.plans.versions import current_case_records, export_diff
from lexnest.tables import CASE_TABLES, CaseTables, read_table

EARLY, LATE = datetime(2020, 1, 1), datetime(2021, 1, 1)
# All names and texts are invented; columns that are not given are null.
ROWS = {
    "opinion_clusters": [
        dict(id=1, docket_id=10, blocked="f", date_modified=EARLY, date_filed="1999-07", citation_count=" 7 ", slug="a-v-b"),
        dict(id=2, docket_id=10, blocked="t", date_modified=EARLY, slug="blocked"),
        dict(id=3, docket_id=99, blocked="f", date_modified=EARLY, date_filed="2001-02-30", citation_count="many", slug="old"),
        dict(id=3, docket_id=99, blocked="f", date_modified=LATE, date_filed="2001-02-03", citation_count="12.0", slug="new"),
    ],
    "opinions": [
        dict(id=6, cluster_id=1, type="040dissent", date_modified=EARLY, plain_text="a < b", extracted_by_ocr="t"),
        dict(id=5, cluster_id=1, type="020lead", date_modified=EARLY, html_with_citations="<p>See <a\nx>it</a></p>", plain_text="no"),
        dict(id=7, cluster_id=2, type="020lead", date_modified=EARLY, plain_text="hidden"),
    ],
    "citations": [
        dict(id=1, cluster_id=1, volume="5", reporter="Vld.", page="12"),
        dict(id=2, cluster_id=1, volume="1", reporter="Arb.", page="3"),
    ],
    "dockets": [dict(id=10, court_id="c1")],
    "courts": [dict(id="c1", short_name="First", full_name="First Court", jurisdiction="F")],
    "court_info": [dict(court_full_name="First Court", jurisdiction="Federal")],
}


@pytest.fixture(scope="module")
def tables(spark, sf001):
    def make(name):
        schema = read_table(spark, sf001, name).schema
        return spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in ROWS[name]], schema)

    return CaseTables(**{name: make(name) for name in CASE_TABLES})


def test_records_hold_clean_cases_with_their_parts(tables):
    records = assemble_case_records(tables).collect()
    assert sorted((r["id"], r["slug"]) for r in records) == [(1, "a-v-b"), (3, "new"), (3, "old")]
    one = next(r for r in records if r["id"] == 1)
    assert (one["date_filed"], one["citation_count"]) == (date(1999, 7, 1), 7)
    assert one["citations"] == ["1 Arb. 3", "5 Vld. 12"]
    assert [(o["opinion_id"], o["opinion_text"], o["ocr"]) for o in one["opinions"]] == [(5, "See <a\nx>it", False), (6, "a < b", True)]
    assert (one["court_short_name"], one["court_type"], one["court_jurisdiction"]) == ("First", "F", "Federal")
    old = next(r for r in records if r["slug"] == "old")
    assert (old["date_filed"], old["citation_count"], old["court_full_name"]) == (None, None, None)


def test_current_records_take_the_latest_version(tables):
    current = {r["id"]: r for r in current_case_records(tables).collect()}
    assert set(current) == {1, 3}
    assert (current[3]["slug"], current[3]["date_filed"], current[3]["citation_count"]) == ("new", date(2001, 2, 3), 12)
