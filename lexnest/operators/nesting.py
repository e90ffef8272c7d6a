"""Generic operators that attach dimensions to rows and fold child rows into arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimension tables with at most this many rows are broadcast to every task; larger ones fall
# back to a shuffled join.  A broadcast copy is held in memory once per executor.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcasting only after checking that it holds at most ``max_rows`` rows.

    The check runs a count (a metadata read for a plain Parquet scan); a larger table is returned
    unmarked so the planner keeps a shuffled join for it.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def enrich(
    df: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    broadcast_max_rows: int | None = None,
) -> DataFrame:
    """Equi-join ``dim`` onto ``df``; null keys never match and repeated dim keys multiply rows.

    With ``broadcast_max_rows`` the dimension is broadcast when a count proves it small enough.
    """
    if broadcast_max_rows is not None:
        dim = broadcast_if_small(dim, broadcast_max_rows)
    return df.join(dim, on=on, how=how)


def collect_children(
    children: DataFrame,
    key: str,
    item: Column,
    name: str,
    order_by: Column | None = None,
    key_alias: str | None = None,
) -> DataFrame:
    """Fold child rows into one array per parent key.

    Elements keep duplicates.  Without ``order_by`` they are sorted by their own value; with it,
    by ``order_by`` first and the value second, so the order never depends on the shuffle.
    Rows with a null key are dropped, since they can never match a parent.
    """
    keyed = children.where(F.col(key).isNotNull())
    if order_by is None:
        agg = F.sort_array(F.collect_list(item))
    else:
        pairs = F.sort_array(F.collect_list(F.struct(order_by.alias("k"), item.alias("v"))))
        agg = F.transform(pairs, lambda p: p["v"])
    out = keyed.groupBy(key).agg(agg.alias(name))
    return out.withColumnRenamed(key, key_alias) if key_alias else out
