"""Tables kept current by micro-batches: each batch writes a new complete version of the table.

A version is the folder ``v{batch:012d}.{attempt}`` under the table folder; it counts only once
Spark's completion marker is in it.  Readers take the newest complete version, so a batch that
stops half-way leaves a version nobody reads, and a batch that is replayed after a restart finds
its complete version and writes nothing.  Old versions are kept (nothing is deleted), which also
gives time travel by batch id.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lexnest.sources.files import SUCCESS_MARKER

_VERSION = re.compile(r"^v(\d{12})\.(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm.org.apache.hadoop.fs.Path


def _listing(spark: SparkSession, table_dir: str) -> list[tuple[int, int, bool]]:
    """(batch, attempt, complete) of every version folder of the table."""
    fs, root, Path = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory():
            done = fs.exists(Path(status.getPath(), SUCCESS_MARKER))
            out.append((int(m.group(1)), int(m.group(2)), done))
    return sorted(out)


def _name(batch: int, attempt: int) -> str:
    return f"v{batch:012d}.{attempt}"


def complete_versions(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """Batch number to folder of every complete version, oldest first."""
    return {b: f"{table_dir.rstrip('/')}/{_name(b, a)}" for b, a, done in _listing(spark, table_dir) if done}


def current_path(spark: SparkSession, table_dir: str) -> str | None:
    return next(reversed(complete_versions(spark, table_dir).values()), None)


def read_current(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """The newest complete version, or an empty table of ``schema`` before the first batch."""
    path = current_path(spark, table_dir)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_version(df: DataFrame, table_dir: str, batch: int, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` as the table's version for ``batch``; False when that version already exists."""
    listing = _listing(df.sparkSession, table_dir)
    if any(b == batch and done for b, _, done in listing):
        return False
    attempt = 1 + max([a for b, a, _ in listing if b == batch], default=-1)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{table_dir.rstrip('/')}/{_name(batch, attempt)}")
    return True


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str], removed: DataFrame | None = None) -> DataFrame:
    """``current`` without the rows whose keys appear in ``changes`` (or ``removed``), plus
    ``changes``; keys compare null-safely."""
    drop = changes.select(*keys)
    if removed is not None:
        drop = drop.unionByName(removed.select(*keys))
    drop = drop.distinct()
    kept = current.join(drop, _same_keys(current, drop, keys), "left_anti")
    return kept.unionByName(changes.select(*current.columns))
