"""Streaming jobs give the batch answer whatever the arrival order, and survive restarts."""

from __future__ import annotations

import json
import os
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from lexnest.plans.versions import current_case_records
from lexnest.streaming import jobs
from lexnest.streaming.versioned import read_current, upsert, write_version
from lexnest.tables import CaseTables, read_table


def _arrivals(df, folder, files=4):
    """Write ``df`` as ``files`` folders in reverse order of change, so older rows arrive late."""
    slot = F.ntile(files).over(Window.orderBy(F.col("date_modified").desc(), F.col("id")))
    ranked = df.withColumn("_f", slot).cache()
    paths = []
    for i in range(1, files + 1):
        path = os.path.join(folder, f"arrival-{i:03d}")
        ranked.where(F.col("_f") == i).drop("_f").write.parquet(path)
        paths.append(path)
    return paths


def _rows(df):
    return Counter(json.dumps(r.asDict(recursive=True), default=str, sort_keys=True) for r in df.collect())


def test_versioned_upsert_is_idempotent(spark, scratch_dir):
    table = os.path.join(scratch_dir, "t")
    schema = "k string, v int"
    base = spark.createDataFrame([("a", 1), (None, 2), ("c", 3)], schema)
    assert write_version(base, table, 0)
    change = spark.createDataFrame([("a", 10), (None, 20)], schema)
    merged = upsert(read_current(spark, table, schema), change, ["k"])
    assert write_version(merged, table, 1)
    assert not write_version(merged, table, 1)
    assert Counter(tuple(r) for r in read_current(spark, table, schema).collect()) == Counter(
        [("a", 10), (None, 20), ("c", 3)]
    )


def test_opinion_counts_stream_equals_batch_across_restart(spark, odd, scratch_dir):
    opinions = read_table(spark, odd, "opinions")
    clusters, dockets = read_table(spark, odd, "opinion_clusters"), read_table(spark, odd, "dockets")
    landing = os.path.join(scratch_dir, "landing")
    staged = os.path.join(scratch_dir, "staged")
    paths = _arrivals(opinions, staged)
    checkpoint, table = os.path.join(scratch_dir, "ck"), os.path.join(scratch_dir, "counts")
    os.makedirs(landing)
    for step, path in enumerate(paths):
        os.symlink(path, os.path.join(landing, os.path.basename(path)))  # the file lands
        stream = jobs.read_stream(spark, os.path.join(landing, "*"), opinions.schema, files_per_batch=1)
        q = jobs.opinion_counts_by_court_day(stream, clusters, dockets, checkpoint, table)
        q.awaitTermination()
        assert q.exception() is None, step
    got = read_current(spark, table, "court_id string, day date, opinions bigint")
    courts = jobs.cluster_courts(clusters, dockets)
    want = (
        opinions.dropDuplicates(["id"]).join(courts, "cluster_id", "left")
        .groupBy("court_id", F.to_date("date_modified").alias("day")).agg(F.count(F.lit(1)).alias("opinions"))
    )
    assert _rows(got) == _rows(want)


def test_case_updates_stream_equals_current_records(spark, odd, scratch_dir):
    tables = CaseTables.load(spark, odd)
    paths = _arrivals(tables.opinion_clusters, os.path.join(scratch_dir, "arrivals"))
    checkpoint, state, export = (os.path.join(scratch_dir, n) for n in ("ck", "latest", "export"))
    for upto in (2, len(paths)):
        landing = os.path.join(scratch_dir, f"landing-{upto}")
        os.makedirs(landing)
        for path in paths[:upto]:
            os.symlink(path, os.path.join(landing, os.path.basename(path)))
        stream = jobs.read_stream(spark, os.path.join(landing, "*"), tables.opinion_clusters.schema, files_per_batch=1)
        q = jobs.case_updates(stream, tables, checkpoint, state, export)
        q.awaitTermination()
        assert q.exception() is None
    want = current_case_records(tables)
    got = read_current(spark, export, want.schema)
    assert _rows(got) == _rows(want)
