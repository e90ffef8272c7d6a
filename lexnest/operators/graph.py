"""Iterative graph algorithms on DataFrames: PageRank and connected components.

Both iterate joins and grouped aggregations and return only finished results.  Edges are computed
once, however costly the query behind them.  A node with very many edges is no hot task: messages
combine before they are shuffled, and adaptive execution splits the join.  Every few steps the current
state is written with ``checkpoint()`` to the session's checkpoint folder, which cuts the
lineage (the plan would otherwise grow with every step) and lets a lost executor resume from the
last written state instead of replaying all steps.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Steps planned between two convergence checks (and checkpoints).
STEPS_PER_CHECK = 8
# Rows in a partition of a written graph, about.  A small graph in few partitions writes few files.
ROWS_PER_PARTITION = 200_000
# Tasks that even a small graph is spread over between the joins of a step.
LEAST_TASKS = 8


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    The folder comes from ``spark.checkpoint.dir``.  Only when that is unset and Spark runs in
    local mode (one machine, so a local folder is shared by every task) a new folder of its own is
    taken; on a cluster the job fails early, naming the setting.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="lexnest-checkpoints-")
    if not configured:
        raise ValueError("jobs that checkpoint or write intermediate tables need spark.checkpoint.dir")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def _written(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, in no more partitions than its rows need."""
    saved = df.checkpoint()
    return saved.coalesce(1 + saved.count() // ROWS_PER_PARTITION)


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_steps: int = 1000,
) -> DataFrame:
    """PageRank with dangling mass spread uniformly; ranks sum to 1.

    ``nodes`` has ``id``; ``edges`` has distinct ``src``, ``dst`` pairs between nodes.  The fixed
    point rank = (1-d)/N + d * (M rank + D/N) equals y / sum(y) for the solution y of
    y = 1/N + d * M y (M the column-substochastic link matrix), which needs no global sum per
    step.  Steps run until no normalised rank moves by more than ``tolerance`` / 10; ranks that still
    move after ``max_steps`` raise an error.
    """
    spark = nodes.sparkSession
    require_checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    node_ids = nodes.select("id").checkpoint()
    edges = edges.select("src", "dst").checkpoint()
    out_degree = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = (
        edges.join(out_degree, "src")
        .select("src", "dst", (F.lit(damping) / F.col("deg")).alias("w"))
        .checkpoint()
    )
    base = 1.0 / n
    y = node_ids.select("id", F.lit(base).alias("y"))
    steps = 0
    while True:
        prev = y
        for _ in range(STEPS_PER_CHECK):
            contrib = (
                weighted.join(y.withColumnRenamed("id", "src"), "src")
                .groupBy(F.col("dst").alias("id"))
                .agg(F.sum(F.col("w") * F.col("y")).alias("c"))
            )
            y = node_ids.join(contrib, "id", "left").select(
                "id", (F.lit(base) + F.coalesce(F.col("c"), F.lit(0.0))).alias("y")
            )
        steps += STEPS_PER_CHECK
        y = y.checkpoint()
        # One action: the total mass (for normalising) and the largest move of the last block.
        stats = (
            y.join(prev.withColumnRenamed("y", "y0"), "id")
            .agg(F.sum("y").alias("total"), F.max(F.abs(F.col("y") - F.col("y0"))).alias("move"))
            .first()
        )
        if stats["move"] / stats["total"] <= tolerance / 10:
            return y.select("id", (F.col("y") / F.lit(stats["total"])).alias("rank"))
        if steps >= max_steps:
            raise RuntimeError(f"ranks still move after {steps} steps")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id of its (undirected) connected component.

    Min-label propagation with pointer jumping: each step a node takes the smallest label among
    itself and its neighbours, then the label of that label, until no label changes.  ``nodes`` has ``id``; ``edges`` has
    ``src``, ``dst`` (either direction).
    """
    spark = nodes.sparkSession
    require_checkpoint_dir(spark)
    edges = _written(edges.select("src", "dst"))
    both = _written(
        edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    labels = _written(nodes.select("id", F.col("id").alias("label")))
    # Joins of a small graph are gathered in few tasks, or their many small files outgrow its data.
    tasks = LEAST_TASKS + (both.count() + labels.count()) // ROWS_PER_PARTITION
    while True:
        neighbour_min = (
            both.join(labels.withColumnRenamed("id", "src"), "src")
            .coalesce(tasks)
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("m"))
        )
        hop = labels.join(neighbour_min, "id", "left").coalesce(tasks).select(
            "id", F.col("label").alias("old"), F.least("label", F.coalesce("m", "label")).alias("label")
        )
        # Pointer jumping: adopt the label of the node named by the label.
        named = hop.select(F.col("id").alias("label"), F.col("label").alias("ll"))
        jumped = hop.join(named, "label", "left").select(
            "id", "old", F.least("label", F.coalesce("ll", "label")).alias("label")
        )
        step = _written(jumped.coalesce(tasks))
        labels = step.select("id", "label")
        if step.where("label != old").isEmpty():
            return labels
