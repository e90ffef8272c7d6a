"""Mixing sources to target weights: capped water-filling and seeded whole and partial repeats.

A mix of a given total size is shared out by source weight.  No source may be repeated more than
``max_epochs`` times; what a capped source cannot take is shared among the others by weight until
no target exceeds its cap.  Every document of a source is then taken as many whole times as the
target allows, and a seeded random part of the documents once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexnest.llm.word_arrays import saved
from lexnest.operators.nesting import broadcast_if_small

# Documents whose random order is resolved one by one in a single task, about.
ROWS_PER_CELL = 20_000
# Places in the seeded order run from 0 to this number, which a double still holds exactly.
PLACES = 2**53


def fill_targets(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a saved table of ``source``, ``size`` and ``weight``.

    Targets sum to ``total``, or to ``max_epochs`` times all sizes if that is less.  The level at
    which uncapped sources stand (target / weight) only rises from pass to pass, so the loop ends
    when no further source reaches its cap.  Only two sums reach the driver in each pass.
    """
    cap = F.col("size") * F.lit(float(max_epochs))
    capped, level = -1, 0.0
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        now = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("full_size"),
            F.coalesce(F.sum(F.when(~full, F.col("weight").cast("double"))), F.lit(0.0)).alias("free_weight"),
            F.count_if(full).alias("capped"),
        ).first()
        if now["capped"] == capped or not now["free_weight"]:
            return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if now["free_weight"] else cap)
        capped, level = now["capped"], max(level, (total - now["full_size"]) / now["free_weight"])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    share: float,
    max_epochs: float = 2.0,
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """Decide how often the mix takes each row of ``docs``.

    ``weights`` has one row per ``source`` with its ``weight`` (null is a source like any other; a
    source without weight is not taken), ``size`` measures a row, and the mix holds ``share`` times
    the size of all rows.  Returns ``doc`` (the input row), ``size``, ``source_size``, ``target``
    and ``repeats``.  The partial repeat follows a seeded order of the rows and stops at the row
    that brings the source closest to its target, so reruns agree and equal rows are treated alike.
    An empty table gives an empty result, and rows of size 0 take part without counting.
    """
    hashed = F.xxhash64(F.lit(seed), *[docs[c] for c, kind in docs.dtypes if not kind.startswith("map")])
    order = F.shiftrightunsigned(hashed, 11)
    rows = docs.select(
        F.struct("*").alias("doc"), docs[source_col].alias("source"), size.cast("long").alias("size"), order.alias("o")
    )
    narrow = saved(rows.select("source", "size", "o"))
    totals = narrow.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
    named = weights.select(F.col("source").alias("w_source"), F.col("weight").cast("double").alias("weight"))
    sources = saved(
        totals.join(named, F.col("source").eqNullSafe(F.col("w_source")), "left").select(
            "source", "size", "n", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    )
    all_size = sources.agg(F.sum("size")).first()[0] or 0
    epochs = F.when(F.col("size") > 0, F.col("target") / F.col("size")).otherwise(F.lit(0.0))
    plan = (
        fill_targets(sources, share * all_size, max_epochs)
        .withColumn("whole", F.floor(epochs))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("size"))
        .withColumn("cells", F.ceil(F.col("n") / ROWS_PER_CELL))
        .select(F.struct("source", "size", "target", "whole", "rest", "cells").alias("plan"))
    )
    plan = broadcast_if_small(saved(plan))
    repeats = F.col("plan.whole") + F.when(F.col("o") <= F.col("last"), 1).otherwise(0)
    last = _last_taken(narrow, plan)
    taken = saved(plan.join(last, F.col("plan.source").eqNullSafe(F.col("l_source")), "left"))
    return rows.join(broadcast_if_small(taken), F.col("source").eqNullSafe(F.col("plan.source"))).select(
        "doc",
        rows["size"],
        F.col("plan.size").alias("source_size"),
        F.col("plan.target").alias("target"),
        repeats.cast("long").alias("repeats"),
    )


def _last_taken(narrow: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source, the last place in the seeded order that the partial repeat reaches.

    The order is cut into cells of even hash width.  Sums over cells find the one in which a source
    reaches its target, and only the rows of that cell are then added up one by one.
    """
    by_source = F.col("source").eqNullSafe(F.col("plan.source"))
    width = F.lit(float(PLACES)) / F.col("plan.cells")
    placed = narrow.join(plan, by_source).withColumn("cell", F.floor(F.col("o") / width))
    cells = placed.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"), F.first("plan.rest").alias("rest"))
    upto = F.sum("cell_size").over(Window.partitionBy("source").orderBy("cell"))
    reached = saved(
        cells.withColumn("before", upto - F.col("cell_size"))
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") > 0))
        .groupBy("source")
        .agg(F.max_by(F.struct("cell", "before", "rest"), "cell").alias("at"))
        .select(F.col("source").alias("c_source"), "at")
    )
    inside = placed.join(
        broadcast_if_small(reached),
        F.col("source").eqNullSafe(F.col("c_source")) & (F.col("cell") == F.col("at.cell")),
    )
    # Rows that are equal share a place in the order, so the running sum counts them together.
    running = F.col("at.before") + F.sum("size").over(Window.partitionBy("source").orderBy("o"))
    fits = running - F.col("size") / 2 <= F.col("at.rest")
    found = inside.withColumn("fits", fits).groupBy("source").agg(F.max(F.when(F.col("fits"), F.col("o"))).alias("o"))
    # With no fitting row in the cell, every row of the cells before it is still taken.
    start = F.ceil(F.col("at.cell") * width) - 1
    starts = reached.join(plan, F.col("c_source").eqNullSafe(F.col("plan.source"))).select("c_source", start.alias("start"))
    return starts.join(found, F.col("c_source").eqNullSafe(F.col("source")), "left").select(
        F.col("c_source").alias("l_source"), F.when(F.col("o").isNull(), F.col("start")).otherwise(F.col("o")).alias("last")
    )


def cycling_weights(docs: DataFrame, weights: tuple[float, ...], source_col: str = "source") -> DataFrame:
    """Weigh sources in code-point order, null last, by ``weights`` over and over."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    names = docs.select(F.col(source_col).alias("source")).distinct()
    return names.select("source", F.get(values, place % len(weights)).alias("weight"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: every input row as often as it is taken."""
    times = F.explode(F.array_repeat(F.lit(0), F.col("repeats").cast("int")))
    return mixed.select("doc", times.alias("copy")).select("doc.*")
