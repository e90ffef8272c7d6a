"""Named queries over a folder of input tables.

Each function takes a SparkSession and the folder holding the tables as
``{folder}/{table}.parquet`` and returns a lazy DataFrame; nothing runs until the caller acts on
it.  The functions are thin recipes over the operators and plans of this package.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexnest.functions import code_points
from lexnest.operators import entities
from lexnest.plans import records as rec
from lexnest.plans import checks, citation_graph, citation_sources, learning, merging, people, phrases, reports, search, text_mining, versions
from lexnest.plans.export import scratch_folder
from lexnest.sinks import search_index
from lexnest.tables import CaseTables, read_table


def _tables(spark: SparkSession, data_dir: str) -> CaseTables:
    return CaseTables.load(spark, data_dir)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return rec.assemble_case_records(_tables(spark, data_dir))


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records' own and court columns: one row a record, without its citations and opinions."""
    t = _tables(spark, data_dir)
    return rec.cases_with_courts(entities.clean_clusters(t.opinion_clusters), t)


def _court_opinions(tables: CaseTables, *values: Column | str) -> DataFrame:
    return rec.case_opinions(rec.case_courts(tables), tables.opinions, *values)


# --- clean entities and joins -------------------------------------------------------------


def clean_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishable cases with typed, cleaned columns."""
    return entities.clean_clusters(read_table(spark, data_dir, "opinion_clusters"))


def clean_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinions with their chosen, tag-stripped text and typed flags and counts."""
    return entities.clean_opinions(read_table(spark, data_dir, "opinions"))


def clean_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation rows as printable labels."""
    return entities.clean_citations(read_table(spark, data_dir, "citations"))


def clean_dockets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Docket id to court id."""
    return entities.clean_dockets(read_table(spark, data_dir, "dockets"))


def clean_courts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courts renamed for the export."""
    return entities.clean_courts(read_table(spark, data_dir, "courts"))


def clean_court_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The court name lookup renamed for the export."""
    return entities.clean_court_lookup(read_table(spark, data_dir, "court_info"))


def court_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courts known to the lookup, with its jurisdiction."""
    t = _tables(spark, data_dir)
    return rec.court_lookup_join(t.courts, t.court_info)


def docket_courts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every docket with its court columns."""
    t = _tables(spark, data_dir)
    return rec.docket_courts(t.dockets, t.courts, t.court_info)


def case_citation_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publishable case with its sorted citation labels."""
    return rec.case_citation_arrays(_tables(spark, data_dir))


def case_opinion_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publishable case with its opinion structs."""
    return rec.case_opinion_arrays(_tables(spark, data_dir))


def case_courts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publishable case with its court columns."""
    return rec.case_courts(_tables(spark, data_dir))


def assemble_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested case export (flagship query)."""
    return _records(spark, data_dir)


# --- reports over the export --------------------------------------------------------------


def export_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation counts of the export."""
    return reports.export_totals(rec.case_sizes(_tables(spark, data_dir)))


def opinion_text_stats_by_court_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinion text sizes per court type."""
    ops = _court_opinions(_tables(spark, data_dir), code_points("opinion_text").alias("chars"))
    return reports.opinion_text_stats_by_court_type(ops)


def opinion_flags_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """OCR and per-curiam shares per filing decade."""
    t = _tables(spark, data_dir)
    # Without courts: a court listed twice in the lookup would count its opinions twice.
    cases = entities.clean_clusters(t.opinion_clusters).select("id", "date_filed")
    return reports.opinion_flags_by_decade(rec.case_opinions(cases, t.opinions, "ocr", "per_curiam"))


def latest_cases_per_court(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five latest-filed cases of each court."""
    return reports.latest_cases_per_court(_cases(spark, data_dir), k=5)


def citation_count_rank_in_court_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of cases by citation count within their court type."""
    return reports.citation_count_rank_in_court_type(_cases(spark, data_dir))


def longest_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten longest opinions of each court type."""
    ops = _court_opinions(_tables(spark, data_dir), "opinion_id", code_points("opinion_text").alias("chars"))
    return reports.longest_opinions(ops, k=10)


def opinion_type_mix_by_court_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinion kinds against court type."""
    ops = _court_opinions(_tables(spark, data_dir), "type")
    return reports.opinion_type_mix_by_court_type(ops)


def status_mix_by_court_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precedential status mix per court type."""
    return reports.status_mix_by_court_type(_cases(spark, data_dir))


def cases_by_jurisdiction_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, opinions and citations per jurisdiction and filing year."""
    return reports.cases_by_jurisdiction_year(rec.case_sizes(_tables(spark, data_dir)))


def approx_distinct_people_by_court_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct judges lines and authors per court type."""
    authors = _court_opinions(_tables(spark, data_dir), "author_str")
    return reports.approx_distinct_people_by_court_type(_cases(spark, data_dir), authors)


def opinion_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate opinion length quantiles per court type."""
    ops = _court_opinions(_tables(spark, data_dir), code_points("opinion_text").alias("chars"))
    return reports.opinion_length_quantiles(ops)



# --- checks before publishing -------------------------------------------------------------


def orphan_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinion and citation rows by the status of their case."""
    return checks.orphan_children(_tables(spark, data_dir))


def referential_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken links between cases, dockets, courts and the lookup."""
    return checks.referential_gaps(_tables(spark, data_dir))


def court_lookup_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup names that would repair courts the lookup misses."""
    return checks.court_lookup_repairs(_tables(spark, data_dir))


def duplicate_lookup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup names listed more than once and what they duplicate."""
    return checks.duplicate_lookup_names(_tables(spark, data_dir))


def quarantine_bad_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw case rows that cannot be read, with reasons, written to a side table and read back."""
    t = _tables(spark, data_dir)
    target = scratch_folder(spark, "quarantined-cases.parquet")
    checks.quarantine_bad_clusters(t.opinion_clusters, t.dockets).write.parquet(target)
    return spark.read.parquet(target)


def court_docket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dockets per stored court id."""
    return checks.court_docket_counts(_tables(spark, data_dir))


def cases_per_docket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dockets with several publishable cases."""
    return checks.cases_per_docket(_tables(spark, data_dir))


def citation_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation label to the publishable cases carrying it."""
    return checks.citation_label_index(_tables(spark, data_dir))


def court_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dockets, cases and filing years per court."""
    return checks.court_coverage(_tables(spark, data_dir))


def filing_date_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw filing-date forms and how many are readable."""
    return checks.filing_date_outcomes(read_table(spark, data_dir, "opinion_clusters"))


def reporter_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citation labels per reporter on publishable cases."""
    return checks.reporter_label_counts(_tables(spark, data_dir))


def opinion_text_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which rendition supplies each opinion's text."""
    return checks.opinion_text_sources(read_table(spark, data_dir, "opinions"))


def author_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinions, cases, dissents and active years per author."""
    return checks.author_workload(_tables(spark, data_dir))


# --- citation graph ----------------------------------------------------------------------


def _links(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return citation_graph.citation_links(t.opinions, t.opinion_clusters)


def citation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinion to cited case links from citation-marked text."""
    return _links(spark, data_dir)


def cited_by_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct publishable citing cases per cited case."""
    return citation_graph.cited_by_counts(
        _links(spark, data_dir), read_table(spark, data_dir, "opinion_clusters")
    )


def case_authority_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of publishable cases over the citation graph."""
    return citation_graph.case_authority_rank(
        _links(spark, data_dir), read_table(spark, data_dir, "opinion_clusters")
    )


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of publishable cases in the citation graph."""
    return citation_graph.citation_components(
        _links(spark, data_dir), read_table(spark, data_dir, "opinion_clusters")
    )


def related_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cases most often cited together with each case."""
    return citation_graph.related_cases(_links(spark, data_dir), read_table(spark, data_dir, "opinion_clusters"))


def resolve_text_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citations printed in opinion texts, resolved to cases by their labels."""
    t = _tables(spark, data_dir)
    return citation_sources.resolve_text_citations(t.opinions, t.citations, t.opinion_clusters)


def citing_opinion_dump_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links in opinion texts against the database's own list of citations."""
    cited = read_table(spark, data_dir, "opinions_cited")
    return citation_sources.compare_with_known_citations(_links(spark, data_dir), cited, read_table(spark, data_dir, "opinions"))


def export_citation_graph(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the citation graph merged from all sources and read its edges back."""
    target = target or scratch_folder(spark, "citation-graph")
    t = _tables(spark, data_dir)
    cited = read_table(spark, data_dir, "opinions_cited")
    citation_sources.export_citation_graph(_links(spark, data_dir), cited, t.opinions, t.citations, t.opinion_clusters, target)
    return spark.read.parquet(f"{target}/{citation_sources.EDGES_OUTPUT}")


# --- people -----------------------------------------------------------------------------------


def people_judge_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per judge, with judges resolved through the people table."""
    names = ("people", "cluster_panel", "opinions", "opinion_clusters")
    return people.people_judge_facets(*[read_table(spark, data_dir, name) for name in names])


# --- versions and incremental maintenance --------------------------------------------------

# Cutoff of the incremental refresh and export comparison.
REFRESH_CUTOFF = "2023-01-01 00:00:00"


def latest_cluster_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version, repeats and versions per case id."""
    return versions.latest_cluster_versions(read_table(spark, data_dir, "opinion_clusters"))


def current_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case records from the latest version of each case and opinion."""
    return versions.current_case_records(_tables(spark, data_dir))


def changed_cases_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases whose row, opinions or docket changed after the cutoff."""
    return versions.changed_cases_since(_tables(spark, data_dir), REFRESH_CUTOFF)


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases added, removed or changed between the export as of the cutoff and now."""
    t = _tables(spark, data_dir)
    old = versions.current_case_records(versions.tables_as_of(t, REFRESH_CUTOFF))
    return versions.export_diff(old, versions.current_case_records(t))


def merge_duplicate_cases(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the current case records with duplicate cases merged and read them back."""
    target = target or scratch_folder(spark, "merged-cases")
    merging.write_merged_cases(spark, _tables(spark, data_dir), target)
    return spark.read.parquet(f"{target}/{merging.RECORDS_OUTPUT}")


# --- dump listings ----------------------------------------------------------------------------


# --- written exports ------------------------------------------------------------------------


# Sampling parameters of the preview file.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 17


# --- text, search and models ------------------------------------------------------------------

# Terms of the whole-word search and the free-text query of the ranked search.
SEARCH_TERMS = ("Holdings", "CAFÉ")
PHRASES = ("breach of contract", "Board of Education", "appeal dismissed as moot")
TYPICAL_TERMS_OF = "Dismissed"
RANKED_QUERY = "breach of contract damages jury"


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinions containing each word, and its occurrences."""
    return text_mining.term_document_frequency(read_table(spark, data_dir, "opinions"))


def top_terms_by_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent words of each jurisdiction's opinions."""
    return text_mining.top_terms_by_jurisdiction(_court_opinions(_tables(spark, data_dir), "opinion_text"), k=10)


def exact_duplicate_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opinion texts shared by several opinion ids."""
    return text_mining.exact_duplicate_opinions(read_table(spark, data_dir, "opinions"))


def near_duplicate_opinions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of opinions with nearly the same text."""
    return text_mining.near_duplicate_opinions(read_table(spark, data_dir, "opinions"))


def judge_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Individual judges and their publishable cases."""
    return text_mining.judge_name_counts(read_table(spark, data_dir, "opinion_clusters"))


def opinion_topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant LDA topic of each opinion."""
    return learning.opinion_topic_groups(read_table(spark, data_dir, "opinions"))


def predict_precedential_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted Published/Unpublished for cases of unknown status."""
    return learning.predict_precedential_status(versions.current_case_records(_tables(spark, data_dir)))


# Name of the search index the export is loaded into.
SEARCH_INDEX = "cases"


def search_case_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases containing every search term as a whole word."""
    return search.search_case_records(_tables(spark, data_dir), SEARCH_TERMS)


def case_phrase_index(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the word index of the current cases and find phrases in it."""
    target = target or scratch_folder(spark, "word-index")
    phrases.write_word_index(_tables(spark, data_dir), target)
    return phrases.find_phrases(phrases.read_word_index(spark, target), PHRASES)


def search_result_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words typical of the cases whose opinions hold a term."""
    t = _tables(spark, data_dir)
    current = versions.latest_rows(t.opinion_clusters.select("id", "date_modified", "blocked")).where(entities.is_publishable())
    texts = entities.clean_opinions(t.opinions).select(F.col("cluster_id").alias("id"), "opinion_text")
    return search.search_result_terms(current, texts, TYPICAL_TERMS_OF)


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top values of jurisdiction, opinion type and filing year."""
    return search.facet_counts(rec.case_sizes(_tables(spark, data_dir)), k=10)


def ranked_case_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best BM25 matches of a free-text query."""
    return search.ranked_case_search(_tables(spark, data_dir), RANKED_QUERY, k=10)
