"""Exploring the export without a search server: whole-word search, facet counts and ranked
(BM25) search, each as one distributed DataFrame job.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lexnest.functions import words
from lexnest.operators.entities import clean_citations, clean_clusters, clean_opinions
from lexnest.operators.graph import require_checkpoint_dir
from lexnest.operators.topk import top_k_per_group
from lexnest.plans.records import cases_with_courts
from lexnest.tables import CaseTables

# A character that never belongs to a word; joining values with it keeps their words apart.
_SEPARATOR = " "


def measured_records(
    tables: CaseTables, prepare: Callable[[Column], Column], measure: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """``id`` and ``case_name`` of every case record with numbers summed over all its string values.

    ``measure`` maps a text, once ``prepare`` has worked on it, to named numbers.  It is applied where the texts are read, to the case with
    its court, to its citation labels and to its opinions, so only numbers are shuffled.
    """
    def numbers(df: DataFrame, *keep: Column | str) -> DataFrame:
        strings = [F.col(f.name) for f in df.schema.fields if isinstance(f.dataType, StringType)]
        text = F.array(prepare(F.concat_ws(_SEPARATOR, *strings)))
        # As the variable of a function, the prepared text is computed once for all numbers.
        numbers_of = lambda t: F.struct(*[value.cast("long").alias(name) for name, value in measure(t).items()])
        return df.select(*keep, F.explode(F.transform(text, numbers_of)).alias("numbers")).select("*", "numbers.*").drop("numbers")

    cases = cases_with_courts(clean_clusters(tables.opinion_clusters), tables)
    records = numbers(cases, "id", "case_name")
    names = records.columns[2:]
    children = [clean_opinions(tables.opinions), clean_citations(tables.citations)]
    parts = reduce(DataFrame.unionByName, [numbers(c, F.col("cluster_id").alias("id")) for c in children])
    sums = parts.groupBy("id").agg(*[F.sum(name).alias(f"{name}_in_children") for name in names])
    total = [(F.col(name) + F.coalesce(f"{name}_in_children", F.lit(0))).alias(name) for name in names]
    return records.join(sums, "id", "left").select("id", "case_name", *total)


def _whole_word(term: str) -> str:
    return "(?<![\\p{L}\\p{N}])" + re.escape(term) + "(?![\\p{L}\\p{N}])"


def search_case_records(tables: CaseTables, terms: Sequence[str]) -> DataFrame:
    """Records containing every term as a whole word (case-insensitive) in some string value."""
    patterns = {f"term_{i}": _whole_word(t.lower()) for i, t in enumerate(terms)}
    # A term that is not one word is found in no record.
    possible = all(re.fullmatch(r"[^\W_]+", t) for t in terms)
    found = measured_records(tables, F.lower, lambda text: {name: text.rlike(p) for name, p in patterns.items()})
    every = reduce(lambda a, b: a & b, [F.col(name) > 0 for name in patterns], F.lit(possible))
    return found.where(every).select("id", "case_name")


def facet_counts(cases: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent values (ties by value) of court jurisdiction, opinion type and filing
    year, counting records; an opinion type counts once per record.  Takes ``records.case_sizes``."""
    fields = {
        "court_jurisdiction": F.array("court_jurisdiction"),
        "opinion_type": F.coalesce("opinion_types", F.array()),
        "filing_year": F.array(F.year("date_filed").cast("string")),
    }
    pairs = [F.transform(values, lambda v: F.struct(F.lit(field).alias("field"), v.alias("value"))) for field, values in fields.items()]
    values = cases.select(F.explode(F.concat(*pairs)).alias("v")).select("v.*").where(F.col("value").isNotNull())
    counts = values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["field"], [F.col("n").desc(), F.col("value").asc()], k)
    return top.select("field", "value", "n")


def search_result_terms(case_ids: DataFrame, opinions: DataFrame, term: str) -> DataFrame:
    """Words more frequent among the cases whose opinions hold ``term`` than among all cases.

    ``opinions`` holds ``id`` (the case) and ``opinion_text``.  ``score`` favours words that are frequent
    in the hits and rare elsewhere.  Every case is counted, also one without text.
    """
    require_checkpoint_dir(opinions.sparkSession)
    case_ids = case_ids.select("id").distinct()
    spoken = opinions.select("id", F.explode(F.array_distinct(words("opinion_text"))).alias("term"))
    # The words of a case are a set, which stays small however many opinions the case has.
    cases = spoken.join(case_ids, "id", "left_semi").groupBy("id").agg(F.collect_set("term").alias("terms"))
    is_hit = F.array_contains("terms", term.lower())
    counts = (
        cases.select(is_hit.cast("int").alias("hit"), F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("hit").alias("hits"), F.count(F.lit(1)).alias("cases"))
        .checkpoint()
    )
    own = counts.where(F.col("term") == term.lower()).first()
    n_hits, n_cases = own["hits"] if own else 1, max(case_ids.count(), 1)
    among_hits, among_all = F.col("hits") / F.lit(float(n_hits)), F.col("cases") / F.lit(float(n_cases))
    # Whole numbers decide, so that equal shares never differ by a rounding.
    typical = F.col("hits") * F.lit(n_cases) > F.col("cases") * F.lit(n_hits)
    score = (among_hits - among_all) * among_hits / among_all
    return counts.where(typical & F.lit(own is not None)).select("term", "hits", "cases", score.alias("score"))


# BM25 parameters.
BM25_K1 = 1.2
BM25_B = 0.75


def ranked_case_search(tables: CaseTables, query: str, k: int = 10) -> DataFrame:
    """The k cases best matching a free-text query by BM25 over all of a record's text.

    A case's score is that of its best record.  Texts are reduced to their length and the counts of the
    query's words where they are read.
    """
    terms = sorted(set(re.findall(r"[^\W_]+", query.lower())))

    def measure(found: Column) -> dict[str, Column]:
        return {"length": F.size(found)} | {
            f"term_{i}": F.size(F.filter(found, lambda w: w == t)) for i, t in enumerate(terms)
        }

    require_checkpoint_dir(tables.opinions.sparkSession)
    records = measured_records(tables, words, measure).checkpoint()
    counts = [F.col(f"term_{i}") for i in range(len(terms))]
    frequencies = [F.count(F.when(c > 0, 1)) for c in counts]
    n_docs, mean_length, *in_records = records.agg(F.count(F.lit(1)), F.avg("length"), *frequencies).first()
    norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / F.lit(mean_length or 1.0))
    score = F.lit(0.0)
    for count, df in zip(counts, in_records):
        idf = math.log(1.0 + (n_docs - df + 0.5) / (df + 0.5))
        score = score + F.lit(idf) * count * (BM25_K1 + 1) / (count + norm)
    matching = records.where(reduce(lambda a, b: a | b, [c > 0 for c in counts], F.lit(False)))
    scored = matching.select("id", "case_name", score.alias("score")).groupBy("id").agg(
        F.max_by("case_name", "score").alias("case_name"), F.max("score").alias("score")
    )
    top = top_k_per_group(
        scored.withColumn("all", F.lit(1)), ["all"], [F.col("score").desc(), F.col("id").asc()], k
    )
    return top.select(F.col("rank").cast("int"), "id", "case_name", "score")
