"""The export, merge, history and index commands over a folder of dumps written from the tables."""

from __future__ import annotations

import bz2
import csv
import glob
import io
import json
from collections import Counter

import pytest

from lexnest.__main__ import main
from lexnest.plans.export import DATASET_TABLES
from lexnest.plans.history import read_history
from lexnest.plans.merging import merge_duplicate_cases
from lexnest.plans.records import assemble_case_records
from lexnest.sinks.search_index import read_captured_documents
from lexnest.tables import CaseTables, read_table


@pytest.fixture(scope="module")
def tables(spark, sf001):
    """The tables as a dump can hold them: empty fields are null."""
    loaded = CaseTables.load(spark, sf001)
    return loaded.with_tables(**{name: df.replace("", None) for name, df in vars(loaded).items()})


@pytest.fixture(scope="module")
def dumps(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("dumps")
    names = {table: f"{dataset}-2024-06-30.csv.bz2" for dataset, table in DATASET_TABLES.items()} | {"court_info": "court-info.csv"}
    for table, name in names.items():
        df, text = read_table(spark, sf001, table), io.StringIO()
        writer = csv.writer(text, lineterminator="\n")
        writer.writerow(df.columns)
        writer.writerows(df.collect())
        data = text.getvalue().encode()
        (folder / name).write_bytes(bz2.compress(data) if name.endswith("bz2") else data)
    return str(folder)


def contents(df):
    return Counter(json.dumps(r.asDict(recursive=True), default=str, sort_keys=True) for r in df.collect())


def test_merge_and_history(spark, tables, dumps, scratch_dir):
    main(["merge", dumps, f"{scratch_dir}/merged"])
    expected, _ = merge_duplicate_cases(tables)
    assert contents(spark.read.parquet(f"{scratch_dir}/merged/cases.parquet")) == contents(expected)
    for _ in range(2):
        main(["history", dumps, f"{scratch_dir}/history"])
    versions = read_history(spark, f"{scratch_dir}/history")
    assert versions.count() == tables.opinion_clusters.select("id").distinct().count()
