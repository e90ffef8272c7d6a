"""Summaries over case records and their opinions: totals, sizes, mixes and per-group top lists.

All of them aggregate with partial (map-side) aggregation before the shuffle, so a court type or
jurisdiction holding a large share of the cases costs one pre-aggregated row per task, not a hot
task.  Per-group top-k lists use a ranking window under a ``rank <= k`` filter, which Spark plans
as a partial group limit before the shuffle, so a hot group ships at most k rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexnest.operators.topk import dense_rank_within, top_k_per_group


def export_totals(cases: DataFrame) -> DataFrame:
    """Reconciliation counts of an export, one row per measure, from ``records.case_sizes``."""
    per_record = cases.select(
        F.lit(1).alias("case_rows"),
        (F.col("citations") == 0).cast("int").alias("null_citations"),
        F.col("citations").alias("citation_labels"),
        (F.col("opinions") > 0).cast("int").alias("cases_with_opinions"),
        F.col("opinions").alias("opinion_structs"),
        (F.col("opinions") - F.col("texted")).alias("null_opinion_text"),
        F.col("chars").alias("opinion_text_chars"),
        F.col("court_full_name").isNull().cast("int").alias("cases_without_court"),
        F.col("date_filed").isNull().cast("int").alias("null_date_filed"),
        F.col("date_filed_is_approximate").cast("int").alias("approximate_dates"),
    )
    measures = per_record.columns
    sums = per_record.agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    stack = "stack({n}, {pairs}) as (measure, value)".format(
        n=len(measures), pairs=", ".join(f"'{m}', coalesce(`{m}`, 0L)" for m in measures)
    )
    return sums.selectExpr(stack)


def opinion_text_stats_by_court_type(opinions: DataFrame) -> DataFrame:
    """Opinion counts and text-size statistics per court type (null type its own group).

    ``opinions`` has ``court_type`` and ``chars``, which is null without a text.
    """
    return opinions.groupBy("court_type").agg(
        F.count(F.lit(1)).alias("opinions"),
        F.count("chars").alias("texted"),
        F.coalesce(F.sum("chars"), F.lit(0)).cast("bigint").alias("chars_total"),
        F.min("chars").cast("int").alias("chars_min"),
        F.max("chars").cast("int").alias("chars_max"),
        F.avg("chars").alias("chars_mean"),
    )


def opinion_flags_by_decade(opinions: DataFrame) -> DataFrame:
    """OCR and per-curiam shares of opinions per filing decade of their case.

    ``opinions`` has the case's ``date_filed`` and the flags ``ocr`` and ``per_curiam``.
    """
    year = F.year("date_filed")
    agg = opinions.groupBy((year - F.pmod(year, F.lit(10))).alias("decade")).agg(
        F.count(F.lit(1)).alias("opinions"),
        F.count(F.when(F.col("ocr"), 1)).alias("ocr"),
        F.count(F.when(F.col("per_curiam"), 1)).alias("per_curiam"),
    )
    return agg.select(
        "decade",
        "opinions",
        "ocr",
        "per_curiam",
        (F.col("ocr") / F.col("opinions")).alias("ocr_share"),
        (F.col("per_curiam") / F.col("opinions")).alias("per_curiam_share"),
    )


def latest_cases_per_court(records: DataFrame, k: int = 5) -> DataFrame:
    """The k most recently filed cases of each court (ties by id)."""
    pairs = (
        records.where(F.col("court_full_name").isNotNull() & F.col("date_filed").isNotNull())
        .groupBy("court_full_name", "id")
        .agg(F.max("date_filed").alias("date_filed"))
    )
    top = top_k_per_group(
        pairs, ["court_full_name"], [F.col("date_filed").desc(), F.col("id").asc()], k
    )
    return top.select("court_full_name", "rank", "id", "date_filed")


def citation_count_rank_in_court_type(records: DataFrame) -> DataFrame:
    """Dense rank of every case within its court type by citation count, highest first."""
    pairs = (
        records.where(F.col("court_type").isNotNull() & F.col("citation_count").isNotNull())
        .groupBy("court_type", "id")
        .agg(F.max("citation_count").alias("citation_count"))
    )
    ranked = dense_rank_within(pairs, ["court_type"], "citation_count", descending=True)
    return ranked.select("court_type", "id", "citation_count", "rank")


def longest_opinions(opinions: DataFrame, k: int = 10) -> DataFrame:
    """The k longest opinion texts of each court type (ties by opinion id).

    ``opinions`` has ``court_type``, the case's ``id``, ``opinion_id`` and ``chars``.
    """
    ops = (
        opinions.where(F.col("court_type").isNotNull() & F.col("chars").isNotNull())
        .select("court_type", "opinion_id", F.col("id").alias("case_id"), "chars")
        .dropDuplicates(["court_type", "opinion_id"])
    )
    top = top_k_per_group(ops, ["court_type"], [F.col("chars").desc(), F.col("opinion_id").asc()], k)
    return top.select("court_type", "rank", "opinion_id", "case_id", "chars")


# Opinion kind codes and the column each is counted in.
OPINION_KINDS = (
    ("010combined", "combined"),
    ("020lead", "lead"),
    ("030concurrence", "concurrence"),
    ("040dissent", "dissent"),
)


def opinion_type_mix_by_court_type(opinions: DataFrame) -> DataFrame:
    """Opinion kinds (``type``) cross-tabulated against court type."""
    kinds = [code for code, _ in OPINION_KINDS]
    return opinions.groupBy("court_type").agg(
        *[F.count(F.when(F.col("type") == code, 1)).alias(name) for code, name in OPINION_KINDS],
        F.count(F.when(~F.col("type").isin(kinds) | F.col("type").isNull(), 1)).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def status_mix_by_court_type(records: DataFrame) -> DataFrame:
    """Cases per precedential status within each court type, with the share of the type."""
    pairs = records.groupBy("court_type", "precedential_status").agg(
        F.count(F.lit(1)).alias("cases")
    )
    per_type = Window.partitionBy("court_type")
    return pairs.select(
        "court_type",
        "precedential_status",
        "cases",
        (F.col("cases") / F.sum("cases").over(per_type)).alias("share"),
    )


def cases_by_jurisdiction_year(cases: DataFrame) -> DataFrame:
    """Cases, opinions and citations per court jurisdiction and filing year, from ``records.case_sizes``."""
    return cases.groupBy("court_jurisdiction", F.year("date_filed").alias("filing_year")).agg(
        F.count(F.lit(1)).alias("cases"),
        F.sum("opinions").cast("bigint").alias("opinions"),
        F.sum("citations").cast("bigint").alias("citations"),
        F.sum("texted").cast("bigint").alias("texted_opinions"),
    )


def approx_distinct_people_by_court_type(cases: DataFrame, opinions: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimates of distinct judges lines and opinion authors per court type."""
    judges = cases.groupBy("court_type").agg(
        F.approx_count_distinct("judges", rsd).alias("judges")
    )
    authors = opinions.groupBy("court_type").agg(F.approx_count_distinct("author_str", rsd).alias("authors"))
    return judges.join(authors, on=judges["court_type"].eqNullSafe(authors["court_type"]), how="left").select(
        judges["court_type"],
        judges["judges"].cast("bigint").alias("judges"),
        F.coalesce(authors["authors"], F.lit(0)).cast("bigint").alias("authors"),
    )


# Quantiles reported for opinion text lengths.
LENGTH_QUANTILES = (0.5, 0.9, 0.99)


def opinion_length_quantiles(opinions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and tail text lengths (``chars``) per court type (Greenwald-Khanna sketches)."""
    qs = opinions.where(F.col("chars").isNotNull()).groupBy("court_type").agg(
        F.percentile_approx("chars", list(LENGTH_QUANTILES), accuracy).alias("values")
    )
    return qs.select(
        "court_type",
        F.posexplode("values").alias("i", "chars"),
    ).select(
        "court_type",
        F.element_at(F.array(*[F.lit(q) for q in LENGTH_QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("chars").cast("int").alias("chars"),
    )


# Reference SQL (DuckDB dialect) for status_mix_by_court_type: records are publishable case rows
# joined to their docket's court (a repeated lookup name repeats the record).
STATUS_MIX_BY_COURT_TYPE_SQL = """
WITH known AS (
    SELECT c.id AS court_id, c.jurisdiction AS court_type
    FROM courts c JOIN court_info i ON c.full_name = i.court_full_name
),
docket_types AS (
    SELECT d.id AS docket_id, k.court_type FROM dockets d LEFT JOIN known k ON d.court_id = k.court_id
),
recs AS (
    SELECT t.court_type, oc.precedential_status
    FROM opinion_clusters oc LEFT JOIN docket_types t ON oc.docket_id = t.docket_id
    WHERE oc.blocked = 'f'
)
SELECT court_type, precedential_status, count(*) AS cases,
       count(*) / sum(count(*)) OVER (PARTITION BY court_type) AS share
FROM recs GROUP BY court_type, precedential_status
"""
