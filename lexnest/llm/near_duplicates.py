"""Near-duplicate documents: texts that share most of their word shingles, in groups of which one stays.

Candidates come from a MinHash forest (see ``similar_sets``); links are confirmed on the full sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexnest.llm.similar_sets import Forest, similar_text_groups
from lexnest.llm.word_arrays import saved
from lexnest.operators.nesting import broadcast_if_small

SHINGLE = 5
# Sets that share 75% of their union meet in some tree in all but 1 of 100 million cases.
FOREST = Forest(trees=34, depth=3)


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose shingle sets share ``percent`` of their union or more, directly or through others.

    Returns for each row its id under its own name, ``n_shingles``, ``component_id`` (the smallest id
    in its group) and ``kept`` (whether it is that one).  A text without words, null included, is
    linked with nothing.  Rows without an id are linked with nothing either and are kept; rows that
    repeat an id and text are answered alike.  An empty table gives an empty result.
    """
    groups = similar_text_groups(docs, percent, SHINGLE, FOREST, id_col, text_col)
    return groups.withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True)))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near duplicates of a kept document; columns stay as they are."""
    gone = near_duplicates(docs, id_col=id_col, text_col=text_col).where("not kept").select(F.col(id_col).alias("gone_id"))
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(broadcast_if_small(saved(gone)), F.col("doc").getField(id_col) == F.col("gone_id"), "left_anti").select("doc.*")
