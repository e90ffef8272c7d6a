"""Judges as persons: who sat on and wrote which cases, resolved through the people table.

People may be listed under several entries.  An entry that names another one as its original is
replaced by it, once: chains of such entries are not followed further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexnest.functions import words
from lexnest.operators.nesting import broadcast_if_small
from lexnest.plans.checks import publishable_ids

_NAME_PARTS = ("name_first", "name_middle", "name_last", "name_suffix")


def person_name() -> Column:
    """The name parts joined by single spaces; null when none is filled."""
    parts = [F.nullif(F.trim(part), F.lit("")) for part in _NAME_PARTS]
    return F.nullif(F.concat_ws(" ", *parts), F.lit(""))


def replace_aliases(rows: DataFrame, people: DataFrame, person: str = "person_id") -> DataFrame:
    """``rows`` with alias entries in column ``person`` replaced by the entry they stand for, if that is listed."""
    listed = people.select(F.col("id").alias("is_alias_of_id"))
    aliases = people.join(listed, "is_alias_of_id").select(F.col("id").alias(person), F.col("is_alias_of_id").alias("original"))
    joined = rows.join(broadcast_if_small(aliases), person, "left")
    return joined.withColumn(person, F.coalesce("original", person)).drop("original")


def people_judge_facets(people: DataFrame, cluster_panel: DataFrame, opinions: DataFrame, opinion_clusters: DataFrame) -> DataFrame:
    """Per judge: publishable cases they sat on or wrote in, and those they wrote in.

    Cases are reduced to one row per judge before they are counted, so a judge with very many cases is
    counted by many tasks.
    """
    seats = cluster_panel.select("cluster_id", "person_id", F.lit(0).alias("wrote"))
    authors = opinions.where("author_id is not null").select("cluster_id", F.col("author_id").alias("person_id"), F.lit(1).alias("wrote"))
    cases = publishable_ids(opinion_clusters).withColumnRenamed("id", "cluster_id")
    judged = replace_aliases(seats.unionByName(authors).join(cases, "cluster_id", "left_semi"), people)
    once = judged.groupBy("person_id", "cluster_id").agg(F.max("wrote").alias("wrote"))
    counts = once.groupBy("person_id").agg(F.count(F.lit(1)).alias("cases"), F.sum("wrote").alias("authored"))
    names = people.select(F.col("id").alias("person_id"), person_name().alias("name"))
    return counts.join(broadcast_if_small(names), "person_id", "left").select("person_id", "name", "cases", "authored")


def _joined_words(*parts: str) -> Column:
    return F.array_join(words(F.concat_ws(" ", *parts)), " ")


def resolve_opinion_authors(opinions: DataFrame, people: DataFrame, cluster_panel: DataFrame) -> DataFrame:
    """Persons whose name fits the author's name of opinions that name no author id.

    A name fits as last name, as first and last name or as first, middle and last name, whatever
    its case and punctuation.  ``author_id`` is the only fitting person on the case's panel or, if
    nobody who fits is on it, the only fitting person; otherwise it stays null.
    """
    unnamed = (
        opinions.where("author_id is null")
        .select(F.col("id").alias("opinion_id"), "cluster_id", "author_str", _joined_words("author_str").alias("name"))
        .where("name != ''")
        .dropDuplicates(["opinion_id"])
    )
    forms = F.array(
        _joined_words("name_last"),
        _joined_words("name_first", "name_last"),
        _joined_words("name_first", "name_middle", "name_last"),
    )
    named = people.where(_joined_words("name_last") != "").select(F.col("id").alias("person_id"), F.explode(forms).alias("name"))
    fitting = unnamed.select("opinion_id", "cluster_id", "name").join(broadcast_if_small(replace_aliases(named, people).distinct()), "name")
    panel = replace_aliases(cluster_panel.select("cluster_id", "person_id"), people).distinct().withColumn("sat", F.lit(True))
    chosen = (
        fitting.join(panel, ["cluster_id", "person_id"], "left")
        .groupBy("opinion_id")
        .agg(
            F.array_sort(F.collect_set("person_id")).alias("candidates"),
            F.collect_set(F.when(F.col("sat"), F.col("person_id"))).alias("sitting"),
        )
    )
    only = F.when(F.size("sitting") == 1, F.col("sitting")[0]).when(
        (F.size("sitting") == 0) & (F.size("candidates") == 1), F.col("candidates")[0]
    )
    none = F.array().cast("array<bigint>")
    return unnamed.join(chosen, "opinion_id", "left").select(
        "opinion_id", "author_str", F.coalesce("candidates", none).alias("candidates"), only.alias("author_id")
    )
