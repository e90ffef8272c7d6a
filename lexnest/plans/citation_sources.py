"""Who cites whom, from three sources: links in opinion texts, citations printed in them, and the
database's own list of opinions that cite each other.

Each source alone misses citations.  Here printed citations are resolved to cases, the text links are
held against the database's list, and all of them are merged into one weighted graph.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexnest.functions import squeeze_spaces
from lexnest.operators.entities import clean_citations, clean_opinions
from lexnest.plans.checks import publishable_ids
from lexnest.sources.files import path_exists

# Reporters are a hand-kept list that does not grow with the cases; all of them go into one pattern.
MAX_REPORTERS = 50_000

EDGES_OUTPUT = "edges.parquet"
NODES_OUTPUT = "cases.parquet"

_NO_WORD_BEFORE = "(?<![\\p{L}\\p{N}])"
_NO_WORD_AFTER = "(?![\\p{L}\\p{N}])"


def longest_of(names: Sequence[str]) -> str:
    """A pattern for the longest of ``names`` that fits; beginnings that names share are tried once.

    ``names`` are sorted and distinct.
    """
    longer = [name for name in names if name]
    branches = []
    for _, group in groupby(longer, key=lambda name: name[0]):
        alike = list(group)
        head = commonprefix(alike)
        branches.append(re.escape(head) + longest_of([name[len(head) :] for name in alike]))
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)})" + ("?" if len(longer) < len(names) else "")


def reporter_names(citations: DataFrame) -> list[str]:
    """Every reporter that labels use, sorted; fails when there are too many for one pattern."""
    names = citations.select(squeeze_spaces("reporter").alias("name")).where("name != ''").distinct()
    found = [row["name"] for row in names.limit(MAX_REPORTERS + 1).collect()]
    if len(found) > MAX_REPORTERS:
        raise ValueError(f"more than {MAX_REPORTERS} different reporters; is the reporter column filled correctly?")
    return sorted(found)


def printed_citations(opinions: DataFrame, reporters: Sequence[str]) -> DataFrame:
    """Volume-reporter-page citations printed in each opinion's text, with how often each stands there.

    The longest reporter that fits wins, and citations do not overlap.  Repeated opinion rows count once.
    """
    pattern = f"{_NO_WORD_BEFORE}[0-9]+ {longest_of(reporters)} [0-9]+{_NO_WORD_AFTER}" if reporters else "(?!)"
    found = F.regexp_extract_all(squeeze_spaces("opinion_text"), F.lit(pattern), F.lit(0))
    # Texts shrink to their citations in the scan; only those are shuffled.
    citing = clean_opinions(opinions).select("opinion_id", F.col("cluster_id").alias("citing_case"), found.alias("labels"))
    once = citing.where(F.size("labels") > 0).dropDuplicates(["opinion_id"])
    labels = once.select("opinion_id", "citing_case", F.explode("labels").alias("label"))
    return labels.groupBy("opinion_id", "citing_case", "label").agg(F.count(F.lit(1)).alias("mentions"))


def resolve_text_citations(opinions: DataFrame, citations: DataFrame, opinion_clusters: DataFrame) -> DataFrame:
    """Printed citations with the publishable cases that carry their label (an empty array if none does)."""
    printed = printed_citations(opinions, reporter_names(citations))
    labels = clean_citations(citations).select("cluster_id", squeeze_spaces("label").alias("label"))
    # Labels without a volume or page can't be printed; many cases share them.
    printable = labels.where(F.col("label").rlike("^[0-9]+ .* [0-9]+$"))
    cases = publishable_ids(opinion_clusters).withColumnRenamed("id", "cluster_id")
    carried = (
        printable.join(cases, "cluster_id", "left_semi")
        .groupBy("label")
        .agg(F.array_sort(F.collect_set("cluster_id")).alias("case_ids"))
    )
    none = F.array().cast("array<bigint>")
    return printed.join(carried, "label", "left").select(
        "opinion_id", "citing_case", "label", "mentions", F.coalesce("case_ids", none).alias("case_ids")
    )


def compare_with_known_citations(links: DataFrame, opinions_cited: DataFrame, opinions: DataFrame) -> DataFrame:
    """Text links and the database's own citations side by side, per opinion and cited case.

    The database names cited opinions and texts name cases, so cited opinions are first taken to
    their case, which is null for an opinion that is not in the dump.
    """
    case_of = opinions.select(F.col("id").alias("opinion_id"), F.col("cluster_id").alias("case_id")).dropDuplicates(["opinion_id"])
    cited = case_of.select(F.col("opinion_id").alias("cited_opinion_id"), F.col("case_id").alias("cited_case"))
    known = opinions_cited.join(cited, "cited_opinion_id", "left").select(
        F.col("citing_opinion_id").alias("opinion_id"), "cited_case", F.lit(None).cast("int").alias("links"), "depth"
    )
    linked = links.select("opinion_id", "cited_case", "links", F.lit(None).cast("int").alias("depth"))
    both = linked.unionByName(known).groupBy("opinion_id", "cited_case").agg(
        F.sum("links").cast("int").alias("links"), F.sum("depth").alias("depth")
    )
    found = F.when(F.col("depth").isNull(), "text").when(F.col("links").isNull(), "dump").otherwise("both")
    return both.join(case_of, "opinion_id", "left").select(
        "opinion_id",
        F.col("case_id").alias("citing_case"),
        "cited_case",
        F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("depth", F.lit(0)).cast("bigint").alias("dump_depth"),
        found.alias("found"),
    )


def merged_citation_edges(compared: DataFrame, resolved: DataFrame, opinion_clusters: DataFrame) -> DataFrame:
    """One weighted edge for each pair of publishable cases of which one cites the other by any source.

    ``compared`` holds text links and known citations, ``resolved`` printed citations; a printed label
    that several cases share gives no edge.
    """
    zero = F.lit(0).cast("bigint")
    listed = compared.select(
        "opinion_id", "citing_case", "cited_case", F.col("links").cast("bigint").alias("links"), "dump_depth", zero.alias("printed")
    )
    clear = resolved.where(F.size("case_ids") == 1).select(
        "opinion_id",
        "citing_case",
        F.col("case_ids")[0].alias("cited_case"),
        zero.alias("links"),
        zero.alias("dump_depth"),
        F.col("mentions").alias("printed"),
    )
    weights = ("links", "dump_depth", "printed")
    per_opinion = (
        listed.unionByName(clear)
        .where(F.col("citing_case") != F.col("cited_case"))
        .groupBy("citing_case", "cited_case", "opinion_id")
        .agg(*[F.sum(w).alias(w) for w in weights])
    )
    edges = per_opinion.groupBy("citing_case", "cited_case").agg(
        *[F.sum(w).alias(w) for w in weights], F.count(F.lit(1)).alias("opinions")
    )
    nodes = publishable_ids(opinion_clusters)
    for end in ("citing_case", "cited_case"):
        edges = edges.join(nodes.withColumnRenamed("id", end), end, "left_semi")
    return edges.select("citing_case", "cited_case", *weights, "opinions")


def export_citation_graph(
    links: DataFrame, opinions_cited: DataFrame, opinions: DataFrame, citations: DataFrame, opinion_clusters: DataFrame, folder: str
) -> None:
    """Write the merged graph to ``folder``: an edge table, and a node table of all publishable cases.

    Fails before any other work when one of the two is there already.
    """
    spark = opinions.sparkSession
    edges_path, nodes_path = f"{folder}/{EDGES_OUTPUT}", f"{folder}/{NODES_OUTPUT}"
    for path in (edges_path, nodes_path):
        if path_exists(spark, path):
            raise FileExistsError(f"the export would replace {path}")
    compared = compare_with_known_citations(links, opinions_cited, opinions)
    resolved = resolve_text_citations(opinions, citations, opinion_clusters)
    merged_citation_edges(compared, resolved, opinion_clusters).write.parquet(edges_path)
    publishable_ids(opinion_clusters).write.parquet(nodes_path)
