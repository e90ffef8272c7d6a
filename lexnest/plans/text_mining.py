"""Text statistics and duplicate detection over opinion texts, judge facets and topic groups.

Words are maximal runs of Unicode letters and digits in the lower-cased text, extracted by one
JVM regular expression.  Counting uses map-side combining, so a word that occurs everywhere
(such as 'the') costs one partial count per task rather than a hot reducer.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexnest.functions import code_points, words
from lexnest.operators.entities import as_long, clean_clusters, clean_opinions
from lexnest.operators.graph import require_checkpoint_dir
from lexnest.operators.topk import top_k_per_group

# Near-duplicate detection: shingles of this many words, MinHash with BANDS x ROWS hashes.
SHINGLE_WORDS = 5
LSH_BANDS = 20
LSH_ROWS = 5
# Pairs at or above this exact Jaccard similarity are reported.
NEAR_DUPLICATE_THRESHOLD = 0.8


def distinct_texted_opinions(opinions: DataFrame) -> DataFrame:
    """Cleaned opinions with a text, one row per opinion id (repeated dump rows once)."""
    return (
        clean_opinions(opinions)
        .where(F.col("opinion_text").isNotNull())
        .select("opinion_id", "cluster_id", "opinion_text")
        .dropDuplicates(["opinion_id"])
    )


def term_document_frequency(opinions: DataFrame) -> DataFrame:
    """Per word: the opinions containing it and its total occurrences."""
    ops = distinct_texted_opinions(opinions).select(words("opinion_text").alias("w"))
    per_doc = ops.select(F.explode(F.array_distinct("w")).alias("term"), F.lit(1).alias("d"), F.lit(0).alias("o"))
    per_use = ops.select(F.explode("w").alias("term"), F.lit(0).alias("d"), F.lit(1).alias("o"))
    return (
        per_doc.unionByName(per_use)
        .groupBy("term")
        .agg(F.sum("d").cast("bigint").alias("documents"), F.sum("o").cast("bigint").alias("occurrences"))
    )


def top_terms_by_jurisdiction(opinions: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent words of each court jurisdiction's opinion texts (ties by word).

    ``opinions`` has ``court_jurisdiction`` and ``opinion_text``.
    """
    known = opinions.where(F.col("court_jurisdiction").isNotNull())
    terms = known.select("court_jurisdiction", F.explode(words("opinion_text")).alias("term"))
    counts = terms.groupBy("court_jurisdiction", "term").agg(F.count(F.lit(1)).alias("occurrences"))
    top = top_k_per_group(
        counts, ["court_jurisdiction"], [F.col("occurrences").desc(), F.col("term").asc()], k
    )
    return top.select("court_jurisdiction", F.col("rank").cast("int"), "term", "occurrences")


def text_fingerprint(text: Column) -> Column:
    """SHA-256 of the text with its length: equal fingerprints mean equal texts."""
    return F.concat_ws(":", F.sha2(text, 256), code_points(text).cast("string"))


def exact_duplicate_opinions(opinions: DataFrame) -> DataFrame:
    """Texts shared by two or more opinion ids; only fingerprints are shuffled, not texts."""
    ops = clean_opinions(opinions).where(F.col("opinion_text") != "").select(
        "opinion_id",
        "cluster_id",
        text_fingerprint(F.col("opinion_text")).alias("fp"),
        code_points("opinion_text").alias("chars"),
    ).dropDuplicates(["opinion_id"])
    groups = ops.groupBy("fp").agg(
        F.min("opinion_id").alias("first_opinion_id"),
        F.array_sort(F.collect_list("opinion_id")).alias("opinion_ids"),
        F.countDistinct("cluster_id").alias("cases"),
        F.first("chars").alias("chars"),
    )
    return groups.where(F.size("opinion_ids") >= 2).select(
        "first_opinion_id", "opinion_ids", "cases", F.col("chars").cast("int")
    )


def shingle_set(w: Column, n: int = SHINGLE_WORDS) -> Column:
    """The distinct hashed n-word shingles of a word array (null below n words).

    The i-th shingle is the i-th element of n shifted slices zipped together, so each text costs
    n linear slices rather than one slice per position.
    """
    count = F.greatest(F.size(w) - F.lit(n - 1), F.lit(0))
    zipped = F.arrays_zip(*[F.slice(w, i + 1, count) for i in range(n)])
    return F.when(F.size(w) >= n, F.array_distinct(F.transform(zipped, lambda t: F.xxhash64(t))))


def band_hasher(bands: int, rows: int) -> Callable[[pd.Series], pd.Series]:
    """The function from shingle hashes to one hash per band of their MinHash signature.

    Shingles are taken in short slices, so that the products with all hash functions stay in the
    processor's cache and a long text needs no more memory than a short one.  The function body only
    refers to numpy and pandas, so executors need nothing of this package to run it.
    """
    count, step = bands * rows, 512

    def band_hashes(s: pd.Series) -> pd.Series:
        rng = np.random.default_rng(7)
        mult = rng.integers(1, 2**63 - 1, size=count, dtype=np.int64).astype(np.uint64) | np.uint64(1)
        add = rng.integers(0, 2**63 - 1, size=count, dtype=np.int64).astype(np.uint64)
        out, products = [], np.empty((count, step), dtype=np.uint64)
        with np.errstate(over="ignore"):
            for keys in s:
                x = np.asarray(keys, dtype=np.int64).astype(np.uint64)
                sig = np.full(count, np.iinfo(np.uint64).max, dtype=np.uint64)
                for start in range(0, len(x), step):
                    part = x[start : start + step]
                    hashed = np.multiply(mult[:, None], part, out=products[:, : len(part)])
                    hashed += add[:, None]
                    np.minimum(sig, hashed.min(axis=1), out=sig)
                sig >>= np.uint64(32)
                band = np.zeros(bands, dtype=np.uint64)
                for value in sig.reshape(bands, rows).T:
                    band = (band ^ value) * np.uint64(0x9E3779B97F4A7C15)
                    band ^= band >> np.uint64(32)
                out.append(band.astype(np.int64))
        return pd.Series(out)

    return band_hashes


def minhash_bands(shingles: Column, bands: int = LSH_BANDS, rows: int = LSH_ROWS) -> Column:
    """One hash per band of a MinHash signature of ``bands * rows`` multiply-shift hash functions.

    The signature is computed per Arrow batch with numpy; the banding and bucket joins that use it
    stay in Spark.
    """
    return F.pandas_udf(band_hasher(bands, rows), "array<bigint>")(shingles)


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def similar_text_classes(
    opinions: DataFrame, threshold: float, min_words: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Opinions by identical text, and which of these texts are nearly the same.

    Texts with fewer than ``min_words`` words take no part.

    Returns the members (``rep``, ``opinion_id``), where ``rep`` is the smallest opinion id with the same
    text, and the pairs (``ra`` < ``rb``, ``similarity``) of representatives whose 5-word shingle sets
    have a Jaccard similarity >= ``threshold``.  Copies are never expanded into pairs.

    One map-side pass over the texts keeps, per opinion, only a text fingerprint and the MinHash
    band hashes (locality-sensitive hashing with 20 bands of 5 rows: a pair of similarity 0.9 is
    missed with probability about 2e-8).  Representatives sharing a band bucket become candidates;
    only the candidates' shingle sets are rebuilt from the texts, so every reported similarity is
    the exact Jaccard and no pair below the threshold is reported.
    """
    require_checkpoint_dir(opinions.sparkSession)

    def shingled(rows: DataFrame) -> DataFrame:
        # The shuffle behind the distinct rows also keeps the planner from repeating the work on each text.
        texts = distinct_texted_opinions(rows).select(
            "opinion_id", text_fingerprint(F.col("opinion_text")).alias("fp"), words("opinion_text").alias("w")
        )
        return texts.where(F.size("w") >= max(min_words, SHINGLE_WORDS)).select("opinion_id", "fp", shingle_set(F.col("w")).alias("s"))

    signed = shingled(opinions).select("opinion_id", "fp", minhash_bands(F.col("s")).alias("bands")).checkpoint()
    reps = signed.groupBy("fp").agg(F.min("opinion_id").alias("rep"), F.first("bands").alias("bands"))
    members = signed.select("fp", "opinion_id").join(reps.select("fp", "rep"), "fp").select("rep", "opinion_id")

    banded = reps.select("rep", F.posexplode("bands").alias("band", "bucket"))
    candidates = (
        banded.alias("a")
        .join(banded.alias("b"), ["band", "bucket"])
        .where(F.col("a.rep") < F.col("b.rep"))
        .select(F.col("a.rep").alias("ra"), F.col("b.rep").alias("rb"))
        .distinct()
    )
    needed = candidates.select(F.col("ra").alias("rep")).union(candidates.select(F.col("rb").alias("rep"))).distinct()
    # Candidates are picked before their texts are cleaned, so the other texts are not worked on again.
    picked = opinions.join(needed, as_long(opinions, "id") == needed["rep"], "left_semi")
    sets = shingled(picked).select(F.col("opinion_id").alias("rep"), "s")
    scored = (
        candidates.join(sets.toDF("ra", "sa"), "ra")
        .join(sets.toDF("rb", "sb"), "rb")
        .select("ra", "rb", jaccard(F.col("sa"), F.col("sb")).alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    return members, scored


def near_duplicate_opinions(
    opinions: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Pairs of opinions whose 5-word shingle sets have Jaccard similarity >= ``threshold``.

    Opinions with the same text have similarity 1; their pairs come from an equi-join on their
    representative (AQE splits a hot one).
    """
    members, scored = similar_text_classes(opinions, threshold)
    across = (
        scored.join(members.toDF("ra", "x"), "ra")
        .join(members.toDF("rb", "y"), "rb")
        .select("x", "y", "similarity")
    )
    within = (
        members.alias("a")
        .join(members.alias("b"), "rep")
        .where(F.col("a.opinion_id") < F.col("b.opinion_id"))
        .select(F.col("a.opinion_id").alias("x"), F.col("b.opinion_id").alias("y"), F.lit(1.0).alias("similarity"))
    )
    return across.unionByName(within).select(
        F.least("x", "y").alias("opinion_a"), F.greatest("x", "y").alias("opinion_b"), "similarity"
    )


# Judicial titles written after a name in a judges line ('GILALIS, C.J.'), dropped when splitting.
JUDGE_TITLE = "(?i)^(c\\.?\\s*j\\.?|j\\.?|jj\\.?|p\\.?\\s*j\\.?|a\\.?\\s*c\\.?\\s*j\\.?|chief\\s+(judge|justice)|judge|justice)$"
JUDGE_SEPARATORS = "\\s*(?:,|;|&|\\band\\b)\\s*"


def judge_name_counts(opinion_clusters: DataFrame) -> DataFrame:
    """Individual judges from each publishable case's judges line, with distinct cases per judge."""
    cases = clean_clusters(opinion_clusters).select("id", "judges").where(F.col("judges").isNotNull())
    names = cases.select("id", F.explode(F.split("judges", JUDGE_SEPARATORS)).alias("judge")).select(
        "id", F.trim("judge").alias("judge")
    )
    kept = names.where((F.col("judge") != "") & ~F.col("judge").rlike(JUDGE_TITLE))
    return kept.groupBy("judge").agg(F.countDistinct("id").alias("cases"))
