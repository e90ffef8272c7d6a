"""Corpus jobs as functions of a session and a folder of ``{table}.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexnest.llm.html_text import extract_main_text
from lexnest.llm.language import fit_languages, predict_language
from lexnest.llm.mixing import cycling_weights, mix_sources
from lexnest.llm.near_duplicates import near_duplicates
from lexnest.llm.neighbours import nearest_vectors
from lexnest.llm.ngram_join import similar_documents
from lexnest.llm.packing import pack_documents
from lexnest.llm.quality import SPACE, judge_texts
from lexnest.llm.repeats import strip_repeats
from lexnest.llm.secret_scan import secret_spans
from lexnest.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
# Source weights, given in turn to the sources by name, and the size of the mix to all documents.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.size(F.array_remove(F.split(text, SPACE), "")), F.lit(0)).cast("long")


def tokenizer_file() -> str:
    """The tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    size = F.when(F.col("text").isNull(), 0).otherwise(word_count(F.col("text")))
    mixed = mix_sources(docs, cycling_weights(docs, SOURCE_WEIGHTS), size, MIX_SHARE, MAX_EPOCHS)
    return mixed.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "repeats"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, F.col("vec_id") % 100 == 0, k=10)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans and a checksum of the basic kinds."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", secret_spans(docs["text"]).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text(pages["html"]).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of at most 1024."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), max_tokens=1024, end_id=0)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is passages of 35 words or more found elsewhere too, and what is left."""
    docs = read_table(spark, data_dir, "documents")
    stripped = strip_repeats(docs, window=35, keep=lambda kept: F.sha2(kept, 256))
    return stripped.select("doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs.where(~held_out))
    answer = docs.select("doc_id", held_out.alias("held_out"), predict_language(docs["text"], model).alias("p"))
    return answer.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_texts(docs).select(
        "doc.doc_id",
        *[f"measures.{m}" for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed",
        (F.size("failed") == 0).alias("kept"),
        F.array_join("failed", ",").alias("failed_rules"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their 5-word shingles or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), percent=75)


def similar_ngram_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their 3-word shingles or more."""
    return similar_documents(read_table(spark, data_dir, "documents"), percent=90)
