"""Data checks that run before an export is published: broken links, unreadable values, orphaned
children, repeated lookup names and coverage per court.

Every check is a set of joins and grouped counts.  Key tables are reduced to their distinct keys
before joining, so a repeated case row never multiplies the rows being counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexnest.functions import first_present, lenient_date, lenient_int, squeeze_spaces, strip_tags
from lexnest.operators.entities import (
    TEXT_PRIORITY,
    clean_citations,
    clean_clusters,
    clean_opinions,
    is_publishable,
)
from lexnest.operators.nesting import broadcast_if_small
from lexnest.plans.records import CASE_COURTS_SQL, COURT_BROADCAST_MAX_ROWS, case_courts
from lexnest.tables import CaseTables

_TRIM = "^\\s+|\\s+$"


def _trimmed(c: str):
    return F.regexp_replace(F.col(c), _TRIM, "")


def case_status(opinion_clusters: DataFrame) -> DataFrame:
    """One row per case id: ``publishable`` when any of its rows has blocked exactly 'f'."""
    return opinion_clusters.groupBy(F.col("id").alias("case_id")).agg(
        F.max(is_publishable("blocked").cast("int")).eqNullSafe(1).alias("publishable")
    )


def publishable_ids(opinion_clusters: DataFrame) -> DataFrame:
    """Distinct ids of publishable cases."""
    return opinion_clusters.where(is_publishable("blocked")).select("id").distinct()


def orphan_children(tables: CaseTables) -> DataFrame:
    """Opinion and citation rows by whether their case is exported, blocked or unknown."""
    status = case_status(tables.opinion_clusters)
    children = tables.opinions.select(F.lit("opinions").alias("child"), "cluster_id").unionByName(
        tables.citations.select(F.lit("citations").alias("child"), "cluster_id")
    )
    labelled = children.join(status, children["cluster_id"] == status["case_id"], "left").select(
        "child",
        "cluster_id",
        F.when(F.col("publishable"), "exported")
        .when(F.col("case_id").isNotNull(), "blocked")
        .otherwise("unknown")
        .alias("status"),
    )
    counts = labelled.groupBy("child", "status").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("cluster_id").alias("cases")
    )
    grid = (
        labelled.sparkSession.createDataFrame(
            [(c, s) for c in ("opinions", "citations") for s in ("exported", "blocked", "unknown")],
            "child string, status string",
        )
    )
    return grid.join(counts, on=["child", "status"], how="left").select(
        "child",
        "status",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
    )


def _measure(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("value")).select(F.lit(name).alias("measure"), "value")


def referential_gaps(tables: CaseTables) -> DataFrame:
    """Counts of broken links between cases, dockets, courts and the court lookup."""
    clusters = clean_clusters(tables.opinion_clusters)
    docket_ids = tables.dockets.select(F.col("id").alias("docket_id")).distinct()
    court_ids = tables.courts.select(F.col("id").alias("court_id")).distinct()
    court_names = tables.courts.select(F.col("full_name").alias("name")).distinct()
    lookup_names = tables.court_info.groupBy(F.col("court_full_name").alias("name")).agg(
        F.count(F.lit(1)).alias("n")
    )
    parts = [
        _measure("cases_without_docket", clusters.join(docket_ids, "docket_id", "left_anti")),
        _measure(
            "dockets_unknown_court",
            tables.dockets.select("court_id").join(court_ids, "court_id", "left_anti"),
        ),
        _measure(
            "courts_missing_lookup",
            tables.courts.select(F.col("full_name").alias("name")).join(
                lookup_names.select("name"), "name", "left_anti"
            ),
        ),
        _measure("lookup_names_repeated", lookup_names.where(F.col("n") >= 2)),
        _measure("lookup_names_unused", lookup_names.join(court_names, "name", "left_anti")),
        _measure(
            "cases_without_court", case_courts(tables).where(F.col("court_full_name").isNull())
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("measure", F.col("value").cast("bigint"))


def duplicate_lookup_names(tables: CaseTables) -> DataFrame:
    """Lookup names given more than once, with the courts and cases each would duplicate."""
    repeated = (
        tables.court_info.groupBy("court_full_name")
        .agg(
            F.count(F.lit(1)).alias("lookup_rows"),
            F.array_sort(F.collect_set("jurisdiction")).alias("jurisdictions"),
        )
        .where(F.col("lookup_rows") >= 2)
    )
    courts = tables.courts.select(F.col("id").alias("court_id"), F.col("full_name").alias("court_full_name"))
    named = broadcast_if_small(repeated.select("court_full_name"), COURT_BROADCAST_MAX_ROWS).join(
        courts, "court_full_name"
    )
    court_counts = named.groupBy("court_full_name").agg(F.count(F.lit(1)).alias("courts"))
    dockets = tables.dockets.select(F.col("id").alias("docket_id"), "court_id").join(
        broadcast_if_small(named, COURT_BROADCAST_MAX_ROWS), "court_id"
    )
    cases = (
        clean_clusters(tables.opinion_clusters)
        .select("docket_id")
        .join(dockets, "docket_id")
        .groupBy("court_full_name")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    return (
        repeated.join(court_counts, "court_full_name", "left")
        .join(cases, "court_full_name", "left")
        .select(
            "court_full_name",
            "lookup_rows",
            "jurisdictions",
            F.coalesce("courts", F.lit(0)).cast("bigint").alias("courts"),
            F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
        )
    )


def court_lookup_repairs(tables: CaseTables) -> DataFrame:
    """Courts that the lookup misses by exact name, with the lookup names that differ only in case or spaces.

    ``cases`` counts the publishable cases whose court columns a repair would fill.  Two or more
    ``jurisdictions`` need a decision first.
    """
    lookup = tables.court_info
    exact = lookup.select(F.col("court_full_name").alias("full_name"))
    missed = tables.courts.join(broadcast_if_small(exact), "full_name", "left_anti").select(F.col("id").alias("court_id"), "full_name")
    plain = lambda name: F.lower(squeeze_spaces(name)).alias("plain_name")
    alike = missed.select("court_id", plain("full_name")).join(
        broadcast_if_small(lookup.select(plain("court_full_name"), "court_full_name", "jurisdiction")), "plain_name"
    )
    names = alike.groupBy("court_id").agg(
        F.array_sort(F.collect_set("court_full_name")).alias("lookup_names"),
        F.array_sort(F.collect_set("jurisdiction")).alias("jurisdictions"),
    )
    dockets = tables.dockets.select(F.col("id").alias("docket_id"), "court_id")
    dockets = dockets.join(broadcast_if_small(missed.select("court_id")), "court_id", "left_semi")
    # One row per case and court first, so that a court with very many cases is counted by many tasks.
    heard = clean_clusters(tables.opinion_clusters).select("id", "docket_id").join(dockets, "docket_id")
    cases = heard.select("court_id", "id").distinct().groupBy("court_id").agg(F.count(F.lit(1)).alias("cases"))
    none = F.array().cast("array<string>")
    return missed.join(names, "court_id", "left").join(cases, "court_id", "left").select(
        "court_id",
        "full_name",
        F.coalesce("lookup_names", none).alias("lookup_names"),
        F.coalesce("jurisdictions", none).alias("jurisdictions"),
        F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
    )


# Reasons a raw case row is set aside, in the order they are reported (ascending).
QUARANTINE_REASONS = (
    "bad_approx_flag",
    "bad_blocked",
    "bad_citation_count",
    "bad_date",
    "unknown_docket",
)


def quarantine_bad_clusters(opinion_clusters: DataFrame, dockets: DataFrame) -> DataFrame:
    """Raw case rows with unreadable values or an unknown docket, with the reasons."""
    known = dockets.select(F.col("id").alias("known_docket")).distinct()
    rows = opinion_clusters.join(
        known, opinion_clusters["docket_id"] == known["known_docket"], "left"
    )
    checks = {
        "bad_approx_flag": ~F.coalesce(F.col("date_filed_is_approximate").isin("t", "f"), F.lit(False)),
        "bad_blocked": ~F.coalesce(F.col("blocked").isin("t", "f"), F.lit(False)),
        "bad_citation_count": (_trimmed("citation_count") != "")
        & lenient_int("citation_count").isNull(),
        "bad_date": (_trimmed("date_filed") != "") & lenient_date("date_filed").isNull(),
        "unknown_docket": F.col("known_docket").isNull(),
    }
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in QUARANTINE_REASONS])
    )
    return (
        rows.select("id", "date_modified", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


def court_docket_counts(tables: CaseTables) -> DataFrame:
    """Dockets per stored court id, their share, whether the court is known, and their cases."""
    per_court = tables.dockets.groupBy("court_id").agg(F.count(F.lit(1)).alias("dockets"))
    known = tables.courts.select(F.col("id").alias("court_id"), F.lit(True).alias("known")).distinct()
    cases = (
        clean_clusters(tables.opinion_clusters)
        .select("docket_id")
        .join(tables.dockets.select(F.col("id").alias("docket_id"), "court_id"), "docket_id")
        .groupBy("court_id")
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    # The grouped table has one row per distinct court id, so a global window over it is small.
    everything = Window.partitionBy()
    return (
        per_court.join(known, "court_id", "left")
        .join(cases, "court_id", "left")
        .select(
            "court_id",
            "dockets",
            (F.col("dockets") / F.sum("dockets").over(everything)).alias("share"),
            F.coalesce("known", F.lit(False)).alias("known"),
            F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
        )
    )


def cases_per_docket(tables: CaseTables) -> DataFrame:
    """Dockets holding two or more distinct publishable cases."""
    clusters = clean_clusters(tables.opinion_clusters).select("docket_id", "id").distinct()
    multi = (
        clusters.groupBy("docket_id")
        .agg(F.count(F.lit(1)).alias("cases"), F.array_sort(F.collect_list("id")).alias("case_ids"))
        .where(F.col("cases") >= 2)
    )
    known = tables.dockets.select(F.col("id").alias("docket_id"), F.lit(True).alias("in_dockets")).distinct()
    return multi.join(known, "docket_id", "left").select(
        "docket_id", "cases", "case_ids", F.coalesce("in_dockets", F.lit(False)).alias("in_dockets")
    )


def citation_label_index(tables: CaseTables) -> DataFrame:
    """Non-empty citation labels of publishable cases and the case ids carrying each."""
    ids = clean_clusters(tables.opinion_clusters).select(F.col("id").alias("cluster_id")).distinct()
    cits = clean_citations(tables.citations).where(F.col("label") != "").join(ids, "cluster_id", "left_semi")
    per_label = cits.groupBy("label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.array_sort(F.collect_set("cluster_id")).alias("case_ids"),
    )
    return per_label.select("label", "case_ids", "rows", (F.size("case_ids") >= 2).alias("shared"))


def court_coverage(tables: CaseTables) -> DataFrame:
    """Per court: dockets, publishable case rows and the span of their filing years."""
    dockets = tables.dockets.select(F.col("id").alias("docket_id"), "court_id")
    docket_counts = dockets.groupBy("court_id").agg(F.count(F.lit(1)).alias("dockets"))
    case_stats = (
        clean_clusters(tables.opinion_clusters)
        .select("docket_id", F.year("date_filed").alias("year"))
        .join(dockets, "docket_id")
        .groupBy("court_id")
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    return (
        tables.courts.select(F.col("id").alias("court_id"))
        .join(docket_counts, "court_id", "left")
        .join(case_stats, "court_id", "left")
        .select(
            "court_id",
            F.coalesce("dockets", F.lit(0)).cast("bigint").alias("dockets"),
            F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
            F.col("first_year").cast("int"),
            F.col("last_year").cast("int"),
        )
    )


# Raw filing-date forms, tested in this order on the trimmed text (first match wins).
DATE_FORMS = (
    ("year", "^\\d{4}$"),
    ("year_month", "^\\d{4}-\\d{1,2}$"),
    ("date", "^\\d{4}-\\d{1,2}-\\d{1,2}$"),
    ("date_with_suffix", "(?s)^\\d{4}-\\d{1,2}-\\d{1,2}[ T].*$"),
)


def filing_date_outcomes(opinion_clusters: DataFrame) -> DataFrame:
    """Raw filing-date forms and how many of each the lenient date rule reads."""
    t = _trimmed("date_filed")
    form = F.when(F.col("date_filed").isNull(), "null").when(t == "", "empty")
    for name, pattern in DATE_FORMS:
        form = form.when(t.rlike(pattern), name)
    form = form.otherwise("other")
    return (
        opinion_clusters.select(form.alias("form"), lenient_date("date_filed").alias("d"))
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("d").alias("readable"))
    )


def reporter_label_counts(tables: CaseTables) -> DataFrame:
    """Citation rows of publishable cases per reporter, with cases and volume range."""
    ids = clean_clusters(tables.opinion_clusters).select(F.col("id").alias("cluster_id")).distinct()
    cits = tables.citations.join(ids, "cluster_id", "left_semi")
    return cits.groupBy("reporter").agg(
        F.count(F.lit(1)).alias("labels"),
        F.countDistinct("cluster_id").alias("cases"),
        F.min(lenient_int("volume")).alias("min_volume"),
        F.max(lenient_int("volume")).alias("max_volume"),
    )


def opinion_text_sources(opinions: DataFrame) -> DataFrame:
    """Which rendition supplies each opinion's text, and how often it strips to ''."""
    source = F.coalesce(
        *[F.when(F.col(c).isNotNull(), F.lit(c)) for c in TEXT_PRIORITY], F.lit("none")
    )
    text = strip_tags(first_present(*TEXT_PRIORITY))
    return (
        opinions.select(source.alias("source"), (text == "").alias("empty"))
        .groupBy("source")
        .agg(
            F.count(F.lit(1)).alias("opinions"),
            F.count(F.when(F.col("empty"), 1)).alias("empty_after_strip"),
        )
    )


def author_workload(tables: CaseTables) -> DataFrame:
    """Per author: distinct opinions and cases on publishable cases, dissents and filing years."""
    ops = (
        clean_opinions(tables.opinions)
        .where(F.col("author_id").isNotNull())
        .select("opinion_id", "cluster_id", "author_id", "type")
        .dropDuplicates(["opinion_id"])
        .join(publishable_ids(tables.opinion_clusters).withColumnRenamed("id", "cluster_id"), "cluster_id", "left_semi")
    )
    years = (
        clean_clusters(tables.opinion_clusters)
        .groupBy(F.col("id").alias("cluster_id"))
        .agg(F.min(F.year("date_filed")).alias("y0"), F.max(F.year("date_filed")).alias("y1"))
    )
    return (
        ops.join(years, "cluster_id", "left")
        .groupBy("author_id")
        .agg(
            F.countDistinct("opinion_id").alias("opinions"),
            F.countDistinct("cluster_id").alias("cases"),
            F.count(F.when(F.col("type") == "040dissent", 1)).alias("dissents"),
            F.min("y0").cast("int").alias("first_year"),
            F.max("y1").cast("int").alias("last_year"),
        )
    )



# Reference SQL (DuckDB dialect) for court_docket_counts.
COURT_DOCKET_COUNTS_SQL = """
WITH per_court AS (SELECT court_id, count(*) AS dockets FROM dockets GROUP BY court_id),
cases AS (
    SELECT d.court_id, count(*) AS cases
    FROM opinion_clusters oc JOIN dockets d ON oc.docket_id = d.id
    WHERE oc.blocked = 'f'
    GROUP BY d.court_id
)
SELECT p.court_id, p.dockets, p.dockets / (SELECT count(*) FROM dockets) AS share,
       p.court_id IN (SELECT id FROM courts) AS known, coalesce(c.cases, 0) AS cases
FROM per_court p LEFT JOIN cases c ON p.court_id = c.court_id
"""


# Reference SQL (DuckDB dialect) for cases_per_docket.
CASES_PER_DOCKET_SQL = """
SELECT docket_id, count(DISTINCT id) AS cases, list_sort(list(DISTINCT id)) AS case_ids,
       docket_id IN (SELECT id FROM dockets) AS in_dockets
FROM opinion_clusters WHERE blocked = 'f'
GROUP BY docket_id HAVING count(DISTINCT id) >= 2
"""


# Reference SQL (DuckDB dialect) for orphan_children: six rows, zero counts included.
ORPHAN_CHILDREN_SQL = """
WITH status_of AS (
    SELECT id, CASE WHEN bool_or(blocked IS NOT DISTINCT FROM 'f') THEN 'exported' ELSE 'blocked' END AS status
    FROM opinion_clusters GROUP BY id
),
children AS (
    SELECT 'opinions' AS child, cluster_id FROM opinions
    UNION ALL
    SELECT 'citations' AS child, cluster_id FROM citations
),
labelled AS (
    SELECT c.child, coalesce(s.status, 'unknown') AS status, c.cluster_id
    FROM children c LEFT JOIN status_of s ON c.cluster_id = s.id
),
grid AS (
    SELECT child, status FROM (VALUES ('opinions'), ('citations')) a(child),
                              (VALUES ('exported'), ('blocked'), ('unknown')) b(status)
)
SELECT g.child, g.status, count(l.cluster_id) AS rows, count(DISTINCT l.cluster_id) AS cases
FROM grid g LEFT JOIN labelled l ON g.child = l.child AND g.status = l.status
GROUP BY g.child, g.status
"""


# Reference SQL (DuckDB dialect) for citation_label_index.
CITATION_LABEL_INDEX_SQL = """
WITH labelled AS (
    SELECT cluster_id, concat_ws(' ', volume, reporter, page) AS label FROM citations
    WHERE cluster_id IN (SELECT id FROM opinion_clusters WHERE blocked = 'f')
)
SELECT label, list_sort(list(DISTINCT cluster_id)) AS case_ids, count(*) AS rows,
       count(DISTINCT cluster_id) >= 2 AS shared
FROM labelled WHERE label <> '' GROUP BY label
"""


# Reference SQL (DuckDB dialect) for referential_gaps.
REFERENTIAL_GAPS_SQL = f"""
WITH cases AS (SELECT * FROM opinion_clusters WHERE blocked = 'f'),
case_courts AS ({CASE_COURTS_SQL}),
names AS (SELECT court_full_name, count(*) AS n FROM court_info GROUP BY court_full_name)
SELECT 'cases_without_docket' AS measure,
       (SELECT count(*) FROM cases c WHERE NOT EXISTS (SELECT 1 FROM dockets d WHERE d.id = c.docket_id)) AS value
UNION ALL SELECT 'dockets_unknown_court',
       (SELECT count(*) FROM dockets d WHERE NOT EXISTS (SELECT 1 FROM courts c WHERE c.id = d.court_id))
UNION ALL SELECT 'courts_missing_lookup',
       (SELECT count(*) FROM courts c WHERE NOT EXISTS (SELECT 1 FROM court_info i WHERE i.court_full_name = c.full_name))
UNION ALL SELECT 'lookup_names_repeated', (SELECT count(*) FROM names WHERE n >= 2)
UNION ALL SELECT 'lookup_names_unused',
       (SELECT count(*) FROM names n WHERE NOT EXISTS (SELECT 1 FROM courts c WHERE c.full_name = n.court_full_name))
UNION ALL SELECT 'cases_without_court', (SELECT count(*) FROM case_courts WHERE court_full_name IS NULL)
"""
