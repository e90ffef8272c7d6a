"""Versions and incremental maintenance of the export.

Dumps repeat rows and carry later versions of a case under the same id.  These plans reduce
tables to their latest version per id, find what changed after a cutoff, merge changed cases
into an existing export and compare two exports.  Reductions use ``max_by`` aggregations, which
combine map-side, so the shuffle carries one row per id per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexnest.operators.entities import cluster_columns, is_publishable
from lexnest.plans.records import RECORD_COLUMNS, nest_cases, record_hash
from lexnest.tables import CaseTables


def as_cutoff(cutoff: str):
    """A cutoff time literal comparable with the tables' UTC timestamps."""
    return F.lit(cutoff).cast("timestamp_ntz")


def latest_rows(df: DataFrame, key: str = "id", order: str = "date_modified") -> DataFrame:
    """One row per key: the row with the largest ``order`` value (copies are interchangeable)."""
    cols = df.columns
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("row"))
    return best.select(*[F.col("row")[c].alias(c) for c in cols])


def latest_cluster_versions(opinion_clusters: DataFrame) -> DataFrame:
    """Per case id: latest modification, row and version counts, and the latest blocked flag."""
    return opinion_clusters.groupBy("id").agg(
        F.max("date_modified").alias("latest_modified"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("date_modified").alias("versions"),
        F.max_by("blocked", "date_modified").alias("blocked"),
    ).select(
        "id",
        "latest_modified",
        "rows",
        "versions",
        "blocked",
        F.coalesce(is_publishable("blocked"), F.lit(False)).alias("publishable"),
    )


def current_case_records(tables: CaseTables) -> DataFrame:
    """Case records from the latest row of each case and one row per opinion id."""
    latest = latest_rows(tables.opinion_clusters)
    clusters = latest.where(is_publishable("blocked")).select(*cluster_columns(latest))
    return nest_cases(clusters, tables, distinct_opinions=True)


def tables_as_of(tables: CaseTables, cutoff: str) -> CaseTables:
    """The tables as they stood at ``cutoff``: case, opinion and docket rows modified at or before
    it (citations and the court tables carry no history and are kept whole)."""
    t = as_cutoff(cutoff)
    return tables.with_tables(
        opinion_clusters=tables.opinion_clusters.where(F.col("date_modified") <= t),
        opinions=tables.opinions.where(F.col("date_modified") <= t),
        dockets=tables.dockets.where(F.col("date_modified") <= t),
    )


def changed_cases_since(tables: CaseTables, cutoff: str) -> DataFrame:
    """Case ids whose own row, opinions or docket changed strictly after ``cutoff``."""
    t = as_cutoff(cutoff)
    oc = tables.opinion_clusters
    case_flags = oc.groupBy("id").agg(F.max(F.col("date_modified") > t).alias("case_changed"))
    ops = (
        tables.opinions.where(F.col("date_modified") > t)
        .select(F.col("cluster_id").alias("id"))
        .distinct()
        .withColumn("opinions_changed", F.lit(True))
    )
    changed_dockets = tables.dockets.where(F.col("date_modified") > t).select(
        F.col("id").alias("docket_id")
    ).distinct()
    dockets = (
        oc.select("id", "docket_id")
        .join(changed_dockets, "docket_id", "left_semi")
        .select("id")
        .distinct()
        .withColumn("docket_changed", F.lit(True))
    )
    flags = case_flags.join(ops, "id", "left").join(dockets, "id", "left").select(
        "id",
        F.coalesce("case_changed", F.lit(False)).alias("case_changed"),
        F.coalesce("opinions_changed", F.lit(False)).alias("opinions_changed"),
        F.coalesce("docket_changed", F.lit(False)).alias("docket_changed"),
    )
    return flags.where(F.col("case_changed") | F.col("opinions_changed") | F.col("docket_changed"))


def restrict_to_cases(tables: CaseTables, ids: DataFrame) -> CaseTables:
    """The tables cut down to the given case ids (cases and their children only)."""
    ids = ids.select("id").distinct()
    by_cluster = ids.withColumnRenamed("id", "cluster_id")
    return tables.with_tables(
        opinion_clusters=tables.opinion_clusters.join(ids, "id", "left_semi"),
        opinions=tables.opinions.join(by_cluster, "cluster_id", "left_semi"),
        citations=tables.citations.join(by_cluster, "cluster_id", "left_semi"),
    )


def refresh_case_export(existing: DataFrame, tables: CaseTables, cutoff: str) -> DataFrame:
    """Merge by case id: cases changed after ``cutoff`` are rebuilt from the current tables,
    dropped when their latest row is no longer publishable, and every other case is kept as is.

    Applying the merge again to its own result changes nothing.
    """
    changed = changed_cases_since(tables, cutoff).select("id")
    rebuilt = current_case_records(restrict_to_cases(tables, changed))
    kept = existing.join(changed, "id", "left_anti")
    return kept.select(*RECORD_COLUMNS).unionByName(rebuilt.select(*RECORD_COLUMNS))


def export_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ids whose multiset of records differs between two exports: added, removed or changed.

    Records are compared through a 64-bit hash of all their columns, so only (id, hash) pairs are
    shuffled rather than whole records.
    """
    def fingerprints(df: DataFrame) -> DataFrame:
        return df.select("id", record_hash(df).alias("h")).groupBy("id").agg(
            F.array_sort(F.collect_list("h")).alias("hs")
        )

    o = fingerprints(old).select(F.col("id").alias("old_id"), F.col("hs").alias("old"))
    n = fingerprints(new).select(F.col("id").alias("new_id"), F.col("hs").alias("new"))
    both = o.join(n, F.col("old_id").eqNullSafe(F.col("new_id")), "full_outer").select(
        F.coalesce("old_id", "new_id").alias("id"), "old", "new"
    )
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("old") != F.col("new"), "changed")
    )
    return both.select("id", change.alias("change")).where(F.col("change").isNotNull())


# Reference SQL (DuckDB dialect) for latest_cluster_versions; arg_max_null keeps a null blocked
# value of the latest row, as max_by does.
LATEST_CLUSTER_VERSIONS_SQL = """
SELECT id, max(date_modified) AS latest_modified, count(*) AS rows,
       count(DISTINCT date_modified) AS versions,
       arg_max_null(blocked, date_modified) AS blocked,
       coalesce(arg_max_null(blocked, date_modified) = 'f', false) AS publishable
FROM opinion_clusters GROUP BY id
"""
