"""Opinion reports on hand-made rows, and what their plans move."""

from __future__ import annotations

import datetime

import pytest

from lexnest.plans import queries, reports

TEXT_REPORTS = (
    queries.opinion_text_stats_by_court_type,
    queries.opinion_flags_by_decade,
    queries.longest_opinions,
    queries.opinion_type_mix_by_court_type,
    queries.opinion_length_quantiles,
)


def test_text_stats_count_opinions_without_text(spark):
    rows = spark.createDataFrame([("F", 4), ("F", 10), ("F", None), (None, None)], "court_type string, chars int")
    found = {tuple(r) for r in reports.opinion_text_stats_by_court_type(rows).collect()}
    assert found == {("F", 3, 2, 14, 4, 10, 7.0), (None, 1, 0, 0, None, None, None)}


def test_flags_by_decade(spark):
    day = datetime.date
    rows = [(day(1999, 1, 1), True, False), (day(1990, 5, 5), False, False), (None, True, True)]
    table = spark.createDataFrame(rows, "date_filed date, ocr boolean, per_curiam boolean")
    found = {tuple(r) for r in reports.opinion_flags_by_decade(table).collect()}
    assert found == {(1990, 2, 1, 0, 0.5, 0.0), (None, 1, 1, 1, 1.0, 1.0)}


def test_longest_opinions_break_ties_by_id(spark):
    rows = [("F", 1, 12, 5), ("F", 1, 11, 5), ("F", 2, 13, 9), ("F", 2, 13, 9), ("F", 3, 14, None), (None, 4, 15, 99)]
    table = spark.createDataFrame(rows, "court_type string, id long, opinion_id long, chars int")
    found = [tuple(r) for r in reports.longest_opinions(table, k=2).orderBy("rank").collect()]
    assert found == [("F", 1, 13, 2, 9), ("F", 2, 11, 1, 5)]


@pytest.mark.parametrize("query", TEXT_REPORTS, ids=lambda q: q.__name__)
def test_reports_shuffle_no_texts(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "collect_list" not in plan and "opinion_text" not in plan
