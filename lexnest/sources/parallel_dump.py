"""Staging one huge bzip2 dump with many tasks, its records numbered in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexnest.sources.csv_dump import read_numbered_dump
from lexnest.sources.files import is_complete


def stage_dump_in_parallel(spark: SparkSession, dump_path: str, target: str) -> DataFrame:
    """Stage a dump as Parquet at ``target`` with many tasks, and read the copy.

    Columns are those of ``read_dump_csv`` after ``record_number``, the record's place in the file from 1.
    A complete copy is reused; an incomplete one raises an error.
    """
    if not is_complete(spark, target):
        read_numbered_dump(spark, dump_path).write.parquet(target)
    return spark.read.parquet(target)
