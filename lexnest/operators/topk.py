"""Ranking operators that stay safe when one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """The first k rows of each group in ``order``, numbered 1..k in a ``rank`` column.

    ``row_number() <= k`` over a window is planned with a partial group limit before the
    shuffle, so every task sends at most k rows per group however large the group is.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def dense_rank_within(
    df: DataFrame, group_cols: Sequence[str], value: str, descending: bool = True
) -> DataFrame:
    """Add a dense ``rank`` of ``value`` within each group without sorting whole groups.

    Only the distinct (group, value) pairs are ranked; the ranks are then joined back.
    """
    keys = [*group_cols, value]
    values = df.select(*keys).distinct()
    order = F.col(value).desc() if descending else F.col(value).asc()
    ranked = values.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(*group_cols).orderBy(order))
    )
    return df.join(ranked, on=keys, how="inner")
