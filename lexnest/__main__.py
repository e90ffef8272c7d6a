"""Commands for the jobs that run on a schedule: ``python -m lexnest COMMAND``, or through spark-submit."""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lexnest.plans.export import export_case_dataset, staged_tables
from lexnest.plans.history import build_history
from lexnest.plans.merging import write_merged_cases
from lexnest.sinks.files import MAX_FILES, read_case_parquet
from lexnest.sinks.search_index import index_documents

# Environment variable with the password of the search index, which does not belong on a command line.
PASSWORD_VARIABLE = "SEARCH_INDEX_PASSWORD"


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexnest", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    export = commands.add_parser("export", help="write case records from the newest dumps of a folder")
    export.add_argument("dumps", help="folder with {dataset}-YYYY-MM-DD.csv.bz2 files and court-info.csv")
    export.add_argument("--out", help="folder for cases.parquet and cases.jsonl (default: the dump folder)")
    export.add_argument("--max-files", type=int, default=MAX_FILES, help="most files of each output")

    merge = commands.add_parser("merge", help="write current case records with duplicate cases merged")
    merge.add_argument("dumps", help="folder with dumps, as for export")
    merge.add_argument("out", help="new folder for the records and the table of merged ids")

    history = commands.add_parser("history", help="add new dumps of a dataset to its written history")
    history.add_argument("dumps", help="folder with dumps, as for export")
    history.add_argument("out", help="folder of the history")
    history.add_argument("--dataset", default="opinion-clusters")

    index = commands.add_parser("index", help="send a written export to a search index")
    index.add_argument("export", help="the export's cases.parquet")
    index.add_argument("--index", default="cases")
    index.add_argument("--by-case-id", action="store_true", help="name documents by case id, so that a rerun replaces them")
    target = index.add_mutually_exclusive_group(required=True)
    target.add_argument("--url", help="an Elasticsearch-compatible endpoint")
    target.add_argument("--dry-run", metavar="FOLDER", help="write the bulk requests to a folder instead")
    index.add_argument("--user", help=f"user name; the password is read from {PASSWORD_VARIABLE}")
    index.add_argument("--ca-file", help="certificates to trust besides the system's")
    return parser


def _index_options(args: argparse.Namespace) -> dict[str, str]:
    if args.dry_run:
        return {"transport": "file", "path": args.dry_run}
    options = {"transport": "http", "url": args.url, "user": args.user, "ca_file": args.ca_file}
    if args.user:
        options["password"] = os.environ[PASSWORD_VARIABLE]
    return {name: value for name, value in options.items() if value is not None}


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"lexnest-{args.command}").getOrCreate()
    if args.command == "export":
        export_case_dataset(spark, args.dumps, args.out, max_files=args.max_files)
    elif args.command == "merge":
        write_merged_cases(spark, staged_tables(spark, args.dumps), args.out)
    elif args.command == "history":
        build_history(spark, args.dumps, args.dataset, args.out)
    else:
        by_id = "id" if args.by_case_id else None
        index_documents(read_case_parquet(spark, args.export), args.index, _index_options(args), id_column=by_id)


if __name__ == "__main__":
    main()
