"""From raw documents to packed training sequences, one stage after another.

Each stage reads what the one before it kept.  Between stages the documents are written as Parquet
to the folder that ``spark.checkpoint.dir`` names, so a lost executor never sends the job back to
an earlier stage.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexnest.llm.mixing import cycling_weights, mix_sources, repeat_rows
from lexnest.llm.near_duplicates import keep_one_of_each
from lexnest.llm.packing import pack_documents
from lexnest.llm.quality import keep_good_texts
from lexnest.llm.queries import MAX_EPOCHS, MIX_SHARE, SOURCE_WEIGHTS, tokenizer_file, word_count
from lexnest.llm.secret_scan import redact_secrets
from lexnest.operators.graph import require_checkpoint_dir
from lexnest.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet every quality rule."""
    return keep_good_texts(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts and count their characters anew."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source until sources stand in their target weights."""
    size = F.when(F.col("text").isNull(), 0).otherwise(word_count(F.col("text")))
    return repeat_rows(mix_sources(docs, cycling_weights(docs, SOURCE_WEIGHTS), size, MIX_SHARE, MAX_EPOCHS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, tokenizer_file(), max_tokens=1024, end_id=0)


STAGES = [
    ("quality_rules", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{require_checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
