"""A written index of every word of the current cases with its place, and phrase search on it.

The index holds one row per word occurrence.  It is laid out in folders by a hash of the word and
sorted by word within each file, so a search reads only the row groups that hold its words.  A word
that occurs everywhere is dealt to several files by case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lexnest.functions import words
from lexnest.operators.entities import clean_citations, clean_opinions, cluster_columns, is_publishable
from lexnest.plans.versions import latest_rows
from lexnest.tables import CaseTables

OPINION_FIELDS = ("author_str", "type", "download_url", "opinion_text")
# Folders of the index, and files that the rows of one folder are spread over at most.
FOLDERS = 32
FILES_PER_FOLDER = 32
INDEX_SCHEMA = "id bigint, field string, part bigint, place int, word string, folder int"


def _folder(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def _fields(names: Sequence[str]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("text")) for name in names]))


def searched_values(tables: CaseTables) -> DataFrame:
    """Every searchable text of the current cases: ``id`` of the case, ``field``, ``part`` and ``text``.

    ``part`` tells values of one field apart.  Texts are the case's own strings, its citation labels and
    the strings of its opinions; an opinion row that is repeated comes repeated, under the same ``part``.
    """
    latest = latest_rows(tables.opinion_clusters).where(is_publishable("blocked"))
    cases = latest.select(*cluster_columns(latest))
    own = [f.name for f in cases.schema.fields if isinstance(f.dataType, StringType)]
    values = cases.select("id", F.lit(0).cast("bigint").alias("part"), _fields(own).alias("value"))
    # Numbered in the scan: equal labels of a case are values of their own.
    labels = clean_citations(tables.citations).select(
        F.col("cluster_id").alias("id"),
        F.monotonically_increasing_id().alias("part"),
        F.struct(F.lit("citations").alias("field"), F.col("label").alias("text")).alias("value"),
    )
    opinions = clean_opinions(tables.opinions).select(
        F.col("cluster_id").alias("id"), F.col("opinion_id").alias("part"), _fields(OPINION_FIELDS).alias("value")
    )
    children = labels.unionByName(opinions).join(cases.select("id"), "id", "left_semi")
    return values.unionByName(children).select("id", "part", "value.*")


def write_word_index(tables: CaseTables, path: str) -> None:
    """Write the index of all words of the current cases; fails if ``path`` exists."""
    placed = searched_values(tables).select("id", "field", "part", F.posexplode(words("text")).alias("place", "word"))
    slices = F.pmod(F.xxhash64("id"), F.lit(FILES_PER_FOLDER))
    rows = placed.withColumn("folder", _folder("word")).repartition("folder", slices)
    rows.sortWithinPartitions("folder", "word", "id").write.partitionBy("folder").parquet(path)


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    """A written index; the one of an empty table is empty."""
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def find_phrases(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Cases that hold each phrase, and how often, answered from the word index alone.

    The words of a phrase must follow one another within one value; case and punctuation do not matter.
    A phrase without words is found nowhere.
    """
    spark = index.sparkSession
    asked = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string").select(
        "phrase", F.size(words("phrase")).alias("length"), F.posexplode(words("phrase")).alias("offset", "word")
    )
    wanted = asked.withColumn("folder", _folder("word")).collect()
    hits = index.where(
        F.col("folder").isin(sorted({row["folder"] for row in wanted})) & F.col("word").isin(sorted({row["word"] for row in wanted}))
    )
    # Each word votes for the place where the phrase would begin; a full vote is an occurrence.
    votes = hits.join(F.broadcast(asked), "word").withColumn("start", F.col("place") - F.col("offset"))
    begins = votes.groupBy("phrase", "length", "id", "field", "part", "start").agg(F.countDistinct("offset").alias("votes"))
    return begins.where("votes = length").groupBy("phrase", "id").agg(F.count(F.lit(1)).alias("occurrences"))
