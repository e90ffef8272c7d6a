"""Merging cases that are the same decision, taken from several sources, into one record each.

Cases are grouped through their opinions: two cases belong together when each has an opinion that is
a copy of the other's, also by way of further cases.  Groups are connected components over narrow id
tables; identical texts count as one node, so a text that thousands of cases share adds one link a
case, not one a pair.  Opinion texts move once, when the merged records are nested.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexnest.operators.entities import as_long, cluster_columns, is_publishable
from lexnest.operators.graph import connected_components, require_checkpoint_dir
from lexnest.plans.records import RECORD_COLUMNS, nest_cases
from lexnest.plans.text_mining import similar_text_classes
from lexnest.plans.versions import latest_rows
from lexnest.sources.files import path_exists
from lexnest.tables import CaseTables

# Opinions are copies from this similarity of their shingle sets on ...
COPY_SIMILARITY = 0.9
# ... if they have this many words: short orders are often worded alike.
COPY_MIN_WORDS = 50

RECORDS_OUTPUT = "cases.parquet"
MERGED_OUTPUT = "merged-cases.parquet"


def copied_opinions(case_ids: DataFrame, opinions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between cases with copied opinions, and the opinions that copy an earlier one.

    Returns (``src``, ``dst``) case ids and ``opinion_id``.  Only opinions of the given cases take part.
    """
    owned = opinions.withColumn("cluster_id", as_long(opinions, "cluster_id")).join(
        case_ids.select(F.col("id").alias("cluster_id")), "cluster_id", "left_semi"
    )
    members, similar = similar_text_classes(owned, COPY_SIMILARITY, COPY_MIN_WORDS)
    cases = owned.select(as_long(owned, "id").alias("opinion_id"), "cluster_id").distinct()
    members = members.join(cases, "opinion_id").checkpoint()
    similar = similar.select("ra", "rb").checkpoint()

    # One case stands for each text; every other case with the text links to it.
    stand_ins = members.groupBy("rep").agg(F.min("cluster_id").alias("stand_in"))
    same = members.join(stand_ins, "rep").select(F.col("cluster_id").alias("src"), F.col("stand_in").alias("dst"))
    alike = similar.join(stand_ins.toDF("ra", "src"), "ra").join(stand_ins.toDF("rb", "dst"), "rb").select("src", "dst")
    links = same.unionByName(alike).where("src != dst").distinct()
    copies = members.where("opinion_id != rep").select("opinion_id").union(similar.select("rb")).distinct()
    return links, copies


def merge_duplicate_cases(tables: CaseTables) -> tuple[DataFrame, DataFrame]:
    """Current case records with duplicates merged, and the case id that each case went into.

    A merged record is that of the group's smallest case id, with the distinct citation labels of the
    whole group, its opinions without copies of earlier ones, and ``merged_ids``, the ids of its cases.
    The second table has ``id`` and ``merged_into`` for every current case.
    """
    require_checkpoint_dir(tables.opinions.sparkSession)
    latest = latest_rows(tables.opinion_clusters)
    clusters = latest.where(is_publishable()).select(*cluster_columns(latest))
    case_ids = clusters.select("id").checkpoint()
    links, copies = copied_opinions(case_ids, tables.opinions)
    merged = connected_components(case_ids, links).select("id", F.col("label").alias("merged_into"))
    groups = merged.groupBy(F.col("merged_into").alias("id")).agg(F.sort_array(F.collect_list("id")).alias("merged_ids"))

    # Few cases move, so the tables of moved cases and copied opinions are small next to the children.
    moved = merged.where("id != merged_into").select(F.col("id").alias("cluster_id"), "merged_into")

    def regrouped(children: DataFrame) -> DataFrame:
        keyed = children.withColumn("cluster_id", as_long(children, "cluster_id")).join(moved, "cluster_id", "left")
        return keyed.withColumn("cluster_id", F.coalesce("merged_into", "cluster_id")).select(*children.columns)

    opinions = tables.opinions
    kept = opinions.join(copies, as_long(opinions, "id") == copies["opinion_id"], "left_anti")
    children = tables.with_tables(opinions=regrouped(kept), citations=regrouped(tables.citations))
    leaders = clusters.join(groups.select("id"), "id", "left_semi")
    records = nest_cases(leaders, children, distinct_opinions=True)
    records = records.withColumn("citations", F.array_distinct("citations")).join(groups, "id")
    return records.select(*RECORD_COLUMNS, "merged_ids"), merged


def write_merged_cases(spark: SparkSession, tables: CaseTables, target: str, max_files: int = 32) -> None:
    """Write merged records and the table of merged ids into the folder ``target``, which must not exist."""
    if path_exists(spark, target):
        raise FileExistsError(f"the merged export would be mixed with {target}")
    records, merged = merge_duplicate_cases(tables)
    merged.write.parquet(f"{target}/{MERGED_OUTPUT}")
    records.repartition(max_files, "id").write.option("compression", "gzip").parquet(f"{target}/{RECORDS_OUTPUT}")
