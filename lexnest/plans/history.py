"""The history of a table over its dumps: when each row appeared, changed or vanished.

A dump shows a table at one day only.  The history keeps one row per version of an id, with all columns
of the dump, the day of the first dump that held it (``valid_from``), the day of the first later dump that
did not (``valid_to``, null while it lasts) and the columns that ``changed``.

Each dump is written as one version of a versioned table: the rows it closes, and those that last.
Adding a dump reads only what lasted until then, never older dumps or closed rows, so it costs the same
however long the history is.  A version counts once it is complete, so a job that stops half-way can be
run again.
"""

from __future__ import annotations

import re
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexnest.plans.versions import latest_rows
from lexnest.sources.files import list_folder
from lexnest.sources.snapshots import catalog_snapshots
from lexnest.sources.staging import read_staged, stage_dumps
from lexnest.streaming.versioned import complete_versions, write_version

HISTORY_COLUMNS = ("valid_from", "valid_to", "changed")
# Whether a row still lasted at its dump: the folders of a version.
LASTING = "lasting"
# A new modification time alone makes no new version.
MODIFIED = "date_modified"


def _batch(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def _lasts() -> Column:
    """The flag of a written row, which its folder's name holds as a word."""
    return F.col(LASTING).cast("boolean")


def next_versions(lasting: DataFrame, dump: DataFrame, day: date) -> DataFrame:
    """What the dump of ``day`` makes of the rows that lasted until then: rows with a flag ``lasting``.

    ``dump`` has one row per ``id``.  Null and empty values are equal.  A column that only one side has
    counts as null on the other.
    """
    columns = [*dump.columns, *[c for c in lasting.columns if c not in (*dump.columns, *HISTORY_COLUMNS, LASTING)]]
    old = lasting.select("id", F.struct("*").alias("old"))
    new = dump.select("id", F.struct("*").alias("new"))
    both = old.join(new, "id", "full_outer")

    def value(side: str, frame: DataFrame, name: str) -> Column:
        return F.col(side)[name].cast("string") if name in frame.columns else F.lit(None).cast("string")

    def differs(name: str) -> Column:
        before, after = (F.coalesce(value(*side, name), F.lit("")) for side in (("old", lasting), ("new", dump)))
        return F.when(before != after, F.lit(name))

    compared = sorted(set(columns) - {"id", MODIFIED})
    changed = F.array_compact(F.array(*[differs(c) for c in compared])) if compared else F.array().cast("array<string>")
    both = both.withColumn("diff", F.when(F.col("old").isNotNull() & F.col("new").isNotNull(), changed))

    def version(side: str, frame: DataFrame, start: Column, end: Column, changes: Column, lasts: bool) -> Column:
        values = [value(side, frame, c).alias(c) for c in columns]
        return F.struct(*values, start.alias("valid_from"), end.alias("valid_to"), changes.alias("changed"), F.lit(lasts).alias(LASTING))

    today, never, none = F.lit(day), F.lit(None).cast("date"), F.array().cast("array<string>")
    before = [F.col("old")[c] for c in ("valid_from", "changed")]
    same = F.size("diff") == 0
    kept = version("old", lasting, before[0], never, before[1], True)
    closed = version("old", lasting, before[0], today, before[1], False)
    opened = version("new", dump, today, never, F.coalesce("diff", none), True)
    rows = (
        F.when(F.col("new").isNull(), F.array(closed))
        .when(F.col("old").isNull(), F.array(opened))
        .when(same, F.array(kept))
        .otherwise(F.array(closed, opened))
    )
    return both.select(F.explode(rows).alias("row")).select("row.*")


def add_dump(spark: SparkSession, history_dir: str, dump: DataFrame, day: date) -> bool:
    """Add the dump of ``day`` to a written history; False if it is part of it already.

    Repeated ids count once, with their latest row.  Dumps are added in the order of their days.
    """
    written = complete_versions(spark, history_dir)
    if _batch(day) in written:
        return False
    if written and _batch(day) < max(written):
        raise ValueError(f"the history already holds dumps after {day}")
    dump = latest_rows(dump.select([F.col(c).cast("string").alias(c) for c in dump.columns]))
    if written:
        lasting = spark.read.parquet(written[max(written)]).where(_lasts())
    else:
        schema = "id string, valid_from date, valid_to date, changed array<string>, lasting boolean"
        lasting = spark.createDataFrame([], schema)
    return write_version(next_versions(lasting, dump, day), history_dir, _batch(day), partition_by=[LASTING])


def read_history(spark: SparkSession, history_dir: str) -> DataFrame:
    """All versions of a written history: closed ones of every dump and those the newest dump holds."""
    written = complete_versions(spark, history_dir)
    if not written:
        raise LookupError(f"no dump was added to {history_dir}")
    closed = [spark.read.parquet(path).where(~_lasts()) for path in written.values()]
    lasting = spark.read.parquet(written[max(written)]).where(_lasts())
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [lasting, *closed])
    return union.drop(LASTING)


def build_history(spark: SparkSession, dump_dir: str, dataset: str, history_dir: str) -> DataFrame:
    """Add every dated dump of ``dataset`` that the history lacks, oldest first, and read the history."""
    dumps = catalog_snapshots(list_folder(spark, dump_dir), [dataset]).select("name", "path").collect()
    days = {}
    for row in dumps:
        dated = re.fullmatch(re.escape(dataset) + r"-(\d{4}-\d{2}-\d{2})\.csv\.bz2", row["name"])
        if dated:
            days[date.fromisoformat(dated[1])] = row["path"]
    written = complete_versions(spark, history_dir)
    new = sorted(day for day in days if _batch(day) not in written)
    # Staging is most of the work and needs no order; only the versions build on one another.
    staged = stage_dumps(spark, {day.isoformat(): days[day] for day in new})
    for day in new:
        add_dump(spark, history_dir, read_staged(spark, staged[day.isoformat()]), day)
    return read_history(spark, history_dir)
