"""The history over dumps and parallel staging, on rows made up for the tests."""

from __future__ import annotations

import bz2
import random
import threading
from datetime import date

import pytest

from lexnest.plans.history import add_dump, build_history, read_history
from lexnest.sources.parallel_dump import stage_dump_in_parallel

DAYS = [date(2021, 1, 31), date(2022, 1, 31), date(2023, 1, 31)]


def dump(spark, rows, columns="id string, date_modified string, name string, court string"):
    return spark.createDataFrame(rows, columns)


def versions(spark, folder):
    return {(r["id"], r["name"], r["valid_from"], r["valid_to"], tuple(r["changed"])) for r in read_history(spark, folder).collect()}


def test_history_tells_when_rows_appeared_changed_and_vanished(spark, scratch_dir):
    folder = f"{scratch_dir}/history"
    first = [("1", "a", "same", None), ("2", "a", "old", "x"), ("3", "a", "gone", None), ("3", "a", "gone", None)]
    second = [("1", "b", "same", ""), ("2", "b", "new", "y"), ("4", "b", "late", None)]
    third = [("1", "b", "same", None), ("2", "b", "new", "y"), ("3", "a", "gone", None)]
    for day, rows in zip(DAYS, (first, second, third)):
        assert add_dump(spark, folder, dump(spark, rows), day)
    expected = {
        ("1", "same", DAYS[0], None, ()),
        ("2", "old", DAYS[0], DAYS[1], ()),
        ("2", "new", DAYS[1], None, ("court", "name")),
        ("3", "gone", DAYS[0], DAYS[1], ()),
        ("3", "gone", DAYS[2], None, ()),
        ("4", "late", DAYS[1], DAYS[2], ()),
    }
    assert versions(spark, folder) == expected
    assert not add_dump(spark, folder, dump(spark, first), DAYS[1])
    with pytest.raises(ValueError):
        add_dump(spark, folder, dump(spark, first), date(2022, 6, 30))
    assert versions(spark, folder) == expected


def test_history_follows_new_and_lost_columns(spark, scratch_dir):
    folder = f"{scratch_dir}/history"
    add_dump(spark, folder, dump(spark, [("1", "a", "n", "x"), ("2", "a", "n", None)]), DAYS[0])
    add_dump(spark, folder, dump(spark, [("1", "a", "n", "z"), ("2", "a", "n", None)], "id string, date_modified string, name string, kind string"), DAYS[1])
    rows = {(r["id"], r["court"], r["kind"], tuple(r["changed"])) for r in read_history(spark, folder).collect()}
    assert rows == {("1", "x", None, ()), ("1", None, "z", ("court", "kind")), ("2", None, None, ())}


def _quoted(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'
