"""The export job: dump folder in, Parquet and JSON Lines case records out.

Steps: list the folder, choose the newest dump of each dataset by name, check their headers,
stage the chosen dumps as Parquet (concurrently, reusing complete copies), clean and nest them
into case records, print the plan, write at most ``max_files`` gzip Parquet files, and convert
the written Parquet (not the plan) to gzip JSON Lines.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lexnest.operators.graph import require_checkpoint_dir
from lexnest.plans.records import assemble_case_records
from lexnest.sinks.files import CODEC, MAX_FILES, export_case_jsonl, write_case_parquet
from lexnest.sources.csv_dump import read_court_lookup_csv
from lexnest.sources.files import list_folder, path_exists
from lexnest.sources.snapshots import (
    EXPORT_DATASETS,
    catalog_snapshots,
    latest_snapshots,
    require_datasets,
)
from lexnest.sources.staging import read_staged, require_columns, schema_drift, stage_dumps
from lexnest.tables import CaseTables

# Name of the undated court lookup file inside a dump folder.
LOOKUP_FILE = "court-info.csv"
PARQUET_OUTPUT = "cases.parquet"
JSONL_OUTPUT = "cases.jsonl"

# Dump dataset name to the table it holds.
DATASET_TABLES = {
    "opinion-clusters": "opinion_clusters",
    "opinions": "opinions",
    "citations": "citations",
    "dockets": "dockets",
    "courts": "courts",
}


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the session's shared checkpoint folder."""
    return f"{require_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def choose_dumps(spark: SparkSession, dump_dir: str) -> dict[str, str]:
    """Dataset -> path of its newest '.csv.bz2' dump in the folder; fails naming any missing."""
    latest = require_datasets(latest_snapshots(catalog_snapshots(list_folder(spark, dump_dir))))
    return {r["dataset"]: r["path"] for r in latest.collect()}


def staged_tables(spark: SparkSession, dump_dir: str) -> CaseTables:
    """Choose, check and stage the newest dumps; read the lookup CSV as it is."""
    dump_dir = dump_dir.rstrip("/")
    chosen = choose_dumps(spark, dump_dir)
    schema_drift(spark, chosen)
    require_columns(spark, chosen)
    staged = stage_dumps(spark, chosen)
    tables = {DATASET_TABLES[ds]: read_staged(spark, staged[ds]) for ds in EXPORT_DATASETS}
    lookup = read_court_lookup_csv(spark, f"{dump_dir}/{LOOKUP_FILE}")
    return CaseTables(court_info=lookup, **tables)


@dataclass(frozen=True)
class ExportPaths:
    parquet: str
    jsonl: str


def export_case_dataset(
    spark: SparkSession,
    dump_dir: str,
    out_dir: str | None = None,
    max_files: int = MAX_FILES,
    codec: str = CODEC,
    explain: bool = True,
) -> ExportPaths:
    """Run the whole export; outputs go to ``out_dir`` (the dump folder by default)."""
    dump_dir = dump_dir.rstrip("/")
    out = (out_dir or dump_dir).rstrip("/")
    paths = ExportPaths(f"{out}/{PARQUET_OUTPUT}", f"{out}/{JSONL_OUTPUT}")
    for path in (paths.parquet, paths.jsonl):
        if path_exists(spark, path):
            raise FileExistsError(f"the export would replace {path}")
    records: DataFrame = assemble_case_records(staged_tables(spark, dump_dir))
    if explain:
        records.explain(extended=True)
    write_case_parquet(records, paths.parquet, max_files=max_files, codec=codec)
    export_case_jsonl(spark, paths.parquet, paths.jsonl, max_files=max_files, codec=codec)
    return paths
