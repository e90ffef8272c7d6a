"""Case records: each publishable case nested with its citations, opinions and court.

The plan is one lazy DataFrame expression.  Join and shuffle layout:

* courts and the court lookup are small, fixed-size tables: they are joined to each other and
  broadcast into the docket scan after a row-count check, so dockets are never shuffled for them;
* the cases are joined to their docket's court first (shuffle on ``docket_id``), then shuffled
  once on ``id``; the citation and opinion roll-ups are aggregated on the same key and type, so
  both joins reuse that partitioning and the opinion text crosses the network exactly once;
* children are rolled up before joining, so citations and opinions never multiply each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from lexnest.operators.entities import (
    CLUSTER_COLUMNS,
    clean_citations,
    clean_clusters,
    clean_court_lookup,
    clean_courts,
    clean_dockets,
    clean_opinions,
)
from lexnest.operators.nesting import broadcast_if_small, collect_children
from lexnest.tables import CaseTables

OPINION_STRUCT = StructType(
    [
        StructField("author_str", StringType()),
        StructField("per_curiam", BooleanType()),
        StructField("type", StringType()),
        StructField("page_count", IntegerType()),
        StructField("download_url", StringType()),
        StructField("author_id", LongType()),
        StructField("opinion_text", StringType()),
        StructField("ocr", BooleanType()),
        StructField("opinion_id", LongType()),
    ]
)

COURT_COLUMNS = ("court_short_name", "court_full_name", "court_type", "court_jurisdiction")

_CASE_TYPES = {
    "id": LongType(),
    "date_filed": DateType(),
    "date_filed_is_approximate": BooleanType(),
    "citation_count": IntegerType(),
}

# The exported case record, column for column.
RECORD_SCHEMA = StructType(
    [StructField(name, _CASE_TYPES.get(name, StringType())) for name in CLUSTER_COLUMNS]
    + [
        StructField("citations", ArrayType(StringType())),
        StructField("opinions", ArrayType(OPINION_STRUCT)),
    ]
    + [StructField(name, StringType()) for name in COURT_COLUMNS]
)
RECORD_COLUMNS = tuple(RECORD_SCHEMA.fieldNames())

# Court tables do not grow with the case tables; above this size they are joined by shuffle.
COURT_BROADCAST_MAX_ROWS = 100_000


def court_lookup_join(courts: DataFrame, court_info: DataFrame) -> DataFrame:
    """Courts with the lookup jurisdiction, matched on the exact full name (inner join)."""
    lookup = broadcast_if_small(clean_court_lookup(court_info), COURT_BROADCAST_MAX_ROWS)
    return clean_courts(courts).join(lookup, on="court_full_name", how="inner").select(
        "court_id", "court_short_name", "court_full_name", "court_type", "court_jurisdiction"
    )


def docket_courts(dockets: DataFrame, courts: DataFrame, court_info: DataFrame) -> DataFrame:
    """Every docket with its court's names, type and lookup jurisdiction (null when unknown)."""
    known = broadcast_if_small(court_lookup_join(courts, court_info), COURT_BROADCAST_MAX_ROWS)
    return clean_dockets(dockets).join(known, on="court_id", how="left").select(
        "docket_id", "court_id", *COURT_COLUMNS
    )


def citation_arrays(citations: DataFrame) -> DataFrame:
    """One sorted array of citation labels per case id, duplicates and empty labels kept."""
    return collect_children(
        clean_citations(citations), "cluster_id", F.col("label"), "citations", key_alias="id"
    )


def opinion_structs(opinions: DataFrame) -> DataFrame:
    """Cleaned opinions as record structs, keyed by their case id."""
    cleaned = clean_opinions(opinions)
    return cleaned.select(
        "cluster_id",
        F.struct(*[F.col(f.name) for f in OPINION_STRUCT.fields]).alias("opinion"),
    )


def opinion_arrays(opinions: DataFrame, distinct: bool = False) -> DataFrame:
    """One array of opinion structs per case id, ordered by opinion id.

    With ``distinct`` repeated opinion rows (identical copies) count once; the repeats are
    dropped by the map-side part of the aggregation, so the text is still shuffled only once.
    """
    structs = opinion_structs(opinions)
    if not distinct:
        return collect_children(
            structs,
            "cluster_id",
            F.col("opinion"),
            "opinions",
            order_by=F.col("opinion.opinion_id"),
            key_alias="id",
        )
    pairs = F.sort_array(F.collect_set(F.struct(F.col("opinion.opinion_id").alias("k"), F.col("opinion").alias("v"))))
    return (
        structs.where(F.col("cluster_id").isNotNull())
        .groupBy("cluster_id")
        .agg(F.transform(pairs, lambda p: p["v"]).alias("opinions"))
        .withColumnRenamed("cluster_id", "id")
    )


def case_citation_arrays(tables: CaseTables) -> DataFrame:
    """Each publishable case with its sorted citation labels (null when it has none)."""
    cases = clean_clusters(tables.opinion_clusters).select("id")
    return cases.join(citation_arrays(tables.citations), on="id", how="left")


def case_opinion_arrays(tables: CaseTables) -> DataFrame:
    """Each publishable case with its opinion structs by opinion id (null when it has none)."""
    cases = clean_clusters(tables.opinion_clusters).select("id")
    return cases.join(opinion_arrays(tables.opinions), on="id", how="left")


def cases_with_courts(clusters: DataFrame, tables: CaseTables) -> DataFrame:
    """Clean case rows (with ``docket_id``) joined to their docket's court columns."""
    courts = docket_courts(tables.dockets, tables.courts, tables.court_info).drop("court_id")
    return clusters.join(courts, on="docket_id", how="left")


def case_opinions(cases: DataFrame, opinions: DataFrame, *values: Column | str) -> DataFrame:
    """``cases`` repeated for each of their opinions, with ``values`` of the cleaned opinion.

    The values are taken in the scan, before anything is shuffled: a report on text lengths moves
    numbers, not texts.
    """
    return cases.join(clean_opinions(opinions).select(F.col("cluster_id").alias("id"), *values), on="id")


def case_sizes(tables: CaseTables) -> DataFrame:
    """Case records with numbers in place of their citations and opinions, for reports on the export.

    ``citations`` and ``opinions`` count the children, ``texted`` the opinions with a text and ``chars`` their
    code points; ``opinion_types`` holds the distinct opinion types.  No text leaves its scan.
    """
    opinions = clean_opinions(tables.opinions).select(
        F.col("cluster_id").alias("id"), "type", F.char_length("opinion_text").alias("chars")
    )
    per_case = opinions.groupBy("id").agg(
        F.count(F.lit(1)).alias("opinions"),
        F.count("chars").alias("texted"),
        F.sum("chars").alias("chars"),
        F.collect_set("type").alias("opinion_types"),
    )
    labels = clean_citations(tables.citations).groupBy(F.col("cluster_id").alias("id")).agg(F.count(F.lit(1)).alias("citations"))
    cases = cases_with_courts(clean_clusters(tables.opinion_clusters), tables)
    return (
        cases.select("id", "date_filed", "date_filed_is_approximate", *COURT_COLUMNS)
        .join(labels, "id", "left")
        .join(per_case, "id", "left")
        .fillna(0, ["citations", "opinions", "texted", "chars"])
    )


def case_courts(tables: CaseTables) -> DataFrame:
    """Each publishable case with the court names, type and jurisdiction of its docket."""
    clusters = clean_clusters(tables.opinion_clusters)
    return cases_with_courts(clusters, tables).select("id", *COURT_COLUMNS)


def nest_cases(clusters: DataFrame, tables: CaseTables, distinct_opinions: bool = False) -> DataFrame:
    """Nest already-cleaned case rows with their court, citations and opinions.

    With ``distinct_opinions`` an opinion id repeated in the dump appears once per case.
    """
    with_court = cases_with_courts(clusters, tables)
    cits = citation_arrays(tables.citations)
    ops = opinion_arrays(tables.opinions, distinct=distinct_opinions)
    nested = with_court.join(cits, on="id", how="left").join(ops, on="id", how="left")
    return nested.select(*RECORD_COLUMNS)


def assemble_case_records(tables: CaseTables) -> DataFrame:
    """The export: one record per publishable case row (repeats and versions kept)."""
    return nest_cases(clean_clusters(tables.opinion_clusters), tables)


# Reference SQL (DuckDB dialect) for court_lookup_join: an exact-name inner join, repeats kept.
COURT_LOOKUP_JOIN_SQL = """
SELECT c.id AS court_id, c.short_name AS court_short_name, c.full_name AS court_full_name,
       c.jurisdiction AS court_type, i.jurisdiction AS court_jurisdiction
FROM courts c JOIN court_info i ON c.full_name = i.court_full_name
"""


# Reference SQL (DuckDB dialect) for docket_courts: every docket, once per matching known court.
DOCKET_COURTS_SQL = """
WITH known AS (
    SELECT c.id AS court_id, c.short_name AS court_short_name, c.full_name AS court_full_name,
           c.jurisdiction AS court_type, i.jurisdiction AS court_jurisdiction
    FROM courts c JOIN court_info i ON c.full_name = i.court_full_name
)
SELECT d.id AS docket_id, d.court_id, k.court_short_name, k.court_full_name, k.court_type,
       k.court_jurisdiction
FROM dockets d LEFT JOIN known k ON d.court_id = k.court_id
"""

# Reference SQL (DuckDB dialect) for case_courts: publishable case rows with their docket's court.
CASE_COURTS_SQL = """
WITH known AS (
    SELECT c.id AS court_id, c.short_name AS court_short_name, c.full_name AS court_full_name,
           c.jurisdiction AS court_type, i.jurisdiction AS court_jurisdiction
    FROM courts c JOIN court_info i ON c.full_name = i.court_full_name
),
dc AS (
    SELECT d.id AS docket_id, k.court_short_name, k.court_full_name, k.court_type, k.court_jurisdiction
    FROM dockets d LEFT JOIN known k ON d.court_id = k.court_id
)
SELECT oc.id, dc.court_short_name, dc.court_full_name, dc.court_type, dc.court_jurisdiction
FROM opinion_clusters oc LEFT JOIN dc ON oc.docket_id = dc.docket_id
WHERE oc.blocked = 'f'
"""


def record_hash(df: DataFrame):
    """A 64-bit hash over every record column, nested values and element order included."""
    # Hash functions skip nulls, so the values are first written out with their names.
    return F.xxhash64(F.to_json(F.struct(*RECORD_COLUMNS), {"ignoreNullFields": "false"}))
