"""The case citation graph: links extracted from citation-marked opinion text, in-link counts,
PageRank authority and connected groups of cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexnest.operators.graph import connected_components, pagerank, require_checkpoint_dir
from lexnest.operators.topk import top_k_per_group
from lexnest.plans.checks import case_status, publishable_ids

# An anchor whose href starts with '/opinion/{digits}/'; the digits are the cited case id.
LINK_PATTERN = "<a\\b[^>]*?(?<![\\w-])href\\s*=\\s*[\"']?/opinion/(\\d+)/"

# Cited cases of one citing case that a task pairs at once with as many others.
PAIR_BLOCK = 500


def citation_links(opinions: DataFrame, opinion_clusters: DataFrame) -> DataFrame:
    """One row per opinion and cited case id, with the number of links and whether the case is known."""
    # Texts shrink to their links in the scan; only those are shuffled to drop repeated rows.
    cited = F.transform(
        F.regexp_extract_all("html_with_citations", F.lit(LINK_PATTERN), 1), lambda digits: digits.try_cast("bigint")
    )
    linking = opinions.select("id", "cluster_id", cited.alias("cited")).where(F.size("cited") > 0).dropDuplicates(["id"])
    links = linking.select(
        F.col("id").alias("opinion_id"), F.col("cluster_id").alias("citing_case"), F.explode("cited").alias("cited_case")
    )
    per_pair = links.where(F.col("cited_case").isNotNull()).groupBy("opinion_id", "citing_case", "cited_case").agg(
        F.count(F.lit(1)).cast("int").alias("links")
    )
    known = opinion_clusters.select(F.col("id").alias("cited_case")).distinct()
    return per_pair.join(
        known.withColumn("cited_known", F.lit(True)), "cited_case", "left"
    ).select(
        "opinion_id",
        "citing_case",
        "cited_case",
        "links",
        F.coalesce("cited_known", F.lit(False)).alias("cited_known"),
    )


def related_cases(links: DataFrame, opinion_clusters: DataFrame, k: int = 10) -> DataFrame:
    """For each case the ``k`` cases most often cited together with it, ties by smaller id.

    Two cases are cited together by every case that cites both.  A case that cites very many others
    is dealt in blocks, so that its pairs are made by many tasks.
    """
    require_checkpoint_dir(links.sparkSession)
    edges = case_graph(links, opinion_clusters)[1].checkpoint()
    cited = F.count(F.lit(1))
    sizes = edges.groupBy("src").agg(F.ceil(cited / PAIR_BLOCK).alias("blocks"), cited.alias("n")).where("n > 1").drop("n")
    dealt = edges.join(sizes, "src").withColumn("own", F.pmod(F.xxhash64("dst"), F.col("blocks")))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = dealt.select("src", F.col("own").alias("i"), every.alias("j"), F.col("dst").alias("id"))
    right = dealt.select("src", every.alias("i"), F.col("own").alias("j"), F.col("dst").alias("related_id"))
    pairs = left.join(right, ["src", "i", "j"]).where("id < related_id")
    counts = pairs.groupBy("id", "related_id").agg(F.count(F.lit(1)).alias("together"))
    # Each pair was counted once and serves both of its cases.
    sides = F.array(F.struct("id", "related_id"), F.struct(F.col("related_id").alias("id"), F.col("id").alias("related_id")))
    both = counts.select("together", F.explode(sides).alias("pair")).select("pair.*", "together")
    top = top_k_per_group(both, ["id"], [F.col("together").desc(), F.col("related_id").asc()], k)
    return top.select("id", "related_id", "together", F.col("rank").cast("int"))


def cited_by_counts(links: DataFrame, opinion_clusters: DataFrame) -> DataFrame:
    """Per cited case: distinct publishable citing cases, total links, and its own status."""
    citing = publishable_ids(opinion_clusters).withColumnRenamed("id", "citing_case")
    kept = links.where(F.col("citing_case") != F.col("cited_case")).join(
        citing, "citing_case", "left_semi"
    )
    counts = kept.groupBy("cited_case").agg(
        F.countDistinct("citing_case").alias("citing_cases"),
        F.sum("links").cast("bigint").alias("links"),
    )
    status = case_status(opinion_clusters).withColumnRenamed("case_id", "cited_case")
    return counts.join(status, "cited_case", "left").select(
        "cited_case", "citing_cases", "links", F.coalesce("publishable", F.lit(False)).alias("publishable")
    )


def case_graph(links: DataFrame, opinion_clusters: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (publishable case ids) and distinct directed edges between different nodes."""
    nodes = publishable_ids(opinion_clusters)
    edges = (
        links.select(F.col("citing_case").alias("src"), F.col("cited_case").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
        .join(nodes.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(nodes.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    return nodes, edges


def case_authority_rank(links: DataFrame, opinion_clusters: DataFrame) -> DataFrame:
    """PageRank (damping 0.85) of every publishable case over the citation graph."""
    nodes, edges = case_graph(links, opinion_clusters)
    return pagerank(nodes, edges, damping=0.85, tolerance=1e-12)


def citation_components(links: DataFrame, opinion_clusters: DataFrame) -> DataFrame:
    """Connected groups of publishable cases (links undirected): smallest id and group size."""
    nodes, edges = case_graph(links, opinion_clusters)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy(F.col("label").alias("component")).agg(
        F.count(F.lit(1)).alias("size")
    )
    return labels.select("id", F.col("label").alias("component")).join(
        sizes, "component"
    ).select("id", "component", "size")
