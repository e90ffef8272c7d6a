"""Clean entities: one projection (and at most one filter) per raw dump table.

Raw dumps hold strings only; these operators select the columns the export needs by name, type
them leniently and rename them for the case record.  Extra or reordered input columns are
harmless; a missing one fails analysis with its name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from lexnest.functions import (
    compose_label,
    decode_flag,
    first_present,
    lenient_date,
    lenient_int,
    strip_tags,
)

# Text renditions of an opinion, best first: the first non-null one becomes its text.
TEXT_PRIORITY = (
    "html_with_citations",
    "plain_text",
    "html",
    "html_lawbox",
    "html_columbia",
    "xml_harvard",
    "html_anon_2020",
)

# Case columns copied from the dump unchanged, in record order around the typed ones.
CLUSTER_COLUMNS = (
    "id",
    "judges",
    "date_filed",
    "date_filed_is_approximate",
    "slug",
    "case_name_short",
    "case_name",
    "case_name_full",
    "attorneys",
    "nature_of_suit",
    "posture",
    "syllabus",
    "headnotes",
    "summary",
    "disposition",
    "history",
    "other_dates",
    "cross_reference",
    "correction",
    "citation_count",
    "precedential_status",
    "arguments",
    "headmatter",
)

# Columns each dump must provide for the export (checked by name before any work starts).
REQUIRED_COLUMNS = {
    "opinion-clusters": (
        "id", "judges", "date_filed", "date_filed_is_approximate", "slug", "case_name_short",
        "case_name", "case_name_full", "attorneys", "nature_of_suit", "posture", "syllabus",
        "headnotes", "summary", "disposition", "history", "other_dates", "cross_reference",
        "correction", "citation_count", "precedential_status", "blocked", "docket_id",
        "arguments", "headmatter",
    ),
    "opinions": (
        "id", "author_str", "per_curiam", "type", "page_count", "download_url", "plain_text",
        "html", "html_lawbox", "html_columbia", "html_anon_2020", "xml_harvard",
        "html_with_citations", "extracted_by_ocr", "author_id", "cluster_id",
    ),
    "citations": ("id", "volume", "reporter", "page", "cluster_id"),
    "dockets": ("id", "court_id"),
    "courts": ("id", "short_name", "full_name", "jurisdiction"),
}

PUBLISHABLE_FLAG = "f"


def as_long(df: DataFrame, name: str) -> Column:
    """An id column as bigint: integral columns are widened, strings read leniently."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, IntegralType):
        return F.col(name).cast("bigint")
    if isinstance(dtype, StringType):
        return lenient_int(F.col(name), "bigint")
    return F.col(name).try_cast("bigint")


def is_publishable(flag: Column | str = "blocked") -> Column:
    """The export's only row filter: the blocked flag is exactly 'f' (null, 't', 'F' fail)."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return c == F.lit(PUBLISHABLE_FLAG)


def cluster_columns(df: DataFrame) -> list[Column]:
    """The typed case columns of a raw cluster row, in record order, plus ``docket_id``."""
    typed = {
        "id": as_long(df, "id").alias("id"),
        "date_filed": lenient_date("date_filed").alias("date_filed"),
        "date_filed_is_approximate": decode_flag("date_filed_is_approximate").alias(
            "date_filed_is_approximate"
        ),
        "summary": strip_tags("summary").alias("summary"),
        "citation_count": lenient_int("citation_count").alias("citation_count"),
    }
    cols = [typed.get(name, F.col(name)) for name in CLUSTER_COLUMNS]
    return cols + [as_long(df, "docket_id").alias("docket_id")]


def clean_clusters(opinion_clusters: DataFrame) -> DataFrame:
    """Publishable cases with typed, cleaned columns; repeated rows and versions are kept."""
    return opinion_clusters.where(is_publishable("blocked")).select(*cluster_columns(opinion_clusters))


def opinion_text(df: DataFrame) -> Column:
    """The best text rendition with its tags stripped; null when all seven are null."""
    return strip_tags(first_present(*TEXT_PRIORITY))


def clean_opinions(opinions: DataFrame) -> DataFrame:
    """One row per opinion row: the chosen text, decoded flags and typed counts."""
    return opinions.select(
        as_long(opinions, "id").alias("opinion_id"),
        as_long(opinions, "cluster_id").alias("cluster_id"),
        F.col("author_str"),
        decode_flag("per_curiam").alias("per_curiam"),
        F.col("type"),
        lenient_int("page_count").alias("page_count"),
        F.col("download_url"),
        as_long(opinions, "author_id").alias("author_id"),
        opinion_text(opinions).alias("opinion_text"),
        decode_flag("extracted_by_ocr").alias("ocr"),
    )


def clean_citations(citations: DataFrame) -> DataFrame:
    """One printable 'volume reporter page' label per citation row."""
    return citations.select(
        as_long(citations, "id").alias("id"),
        as_long(citations, "cluster_id").alias("cluster_id"),
        compose_label("volume", "reporter", "page").alias("label"),
    )


def clean_dockets(dockets: DataFrame) -> DataFrame:
    """The bridge from docket id to the court id stored on the docket."""
    return dockets.select(as_long(dockets, "id").alias("docket_id"), F.col("court_id"))


def clean_courts(courts: DataFrame) -> DataFrame:
    """Court names with a ``court_`` prefix; the court's jurisdiction code is its court type."""
    return courts.select(
        F.col("id").alias("court_id"),
        F.col("short_name").alias("court_short_name"),
        F.col("full_name").alias("court_full_name"),
        F.col("jurisdiction").alias("court_type"),
    )


def clean_court_lookup(court_info: DataFrame) -> DataFrame:
    """The hand-kept lookup: its jurisdiction becomes the case's court jurisdiction."""
    return court_info.select(
        F.col("court_full_name"), F.col("jurisdiction").alias("court_jurisdiction")
    )


# Reference SQL (DuckDB dialect, over views named after the raw tables) that states the same
# results as the cleaners above; the test suite compares both.
CLEAN_CITATIONS_SQL = "SELECT id, cluster_id, concat_ws(' ', volume, reporter, page) AS label FROM citations"
CLEAN_DOCKETS_SQL = "SELECT id AS docket_id, court_id FROM dockets"
CLEAN_COURTS_SQL = (
    "SELECT id AS court_id, short_name AS court_short_name, full_name AS court_full_name,"
    " jurisdiction AS court_type FROM courts"
)
CLEAN_COURT_LOOKUP_SQL = "SELECT court_full_name, jurisdiction AS court_jurisdiction FROM court_info"
