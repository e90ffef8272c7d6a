"""Self-join of documents on their word n-grams, by Jaccard similarity, through signature trees.

``similar_sets`` deals the documents into families that no pair crosses; ``signature_tree`` joins each
family.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexnest.llm.similar_sets import Forest, similar_text_groups

NGRAM = 3
# Sets that share 90% of their union meet in some tree in all but 1 of 100 million cases.
FOREST = Forest(trees=21, depth=5)


def similar_documents(docs: DataFrame, percent: int = 90, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that share ``percent`` of their 3-word shingles or more, directly or through others.

    ``percent`` is 90 or more.  Returns for each row its id under its own name, ``n_shingles`` and
    ``component_id``, the smallest id of its group.  A text without words, null included, is linked
    with nothing, and neither are rows without an id; rows that repeat an id and text are answered
    alike.  An empty table gives an empty result.
    """
    return similar_text_groups(docs, percent, NGRAM, FOREST, id_col, text_col)
