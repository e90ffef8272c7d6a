"""Streaming jobs over files that land in folders.

Every job reads its changing table with ``readStream`` (new files in arrival order), keeps its
progress in a checkpoint folder and writes each micro-batch through ``foreachBatch`` into a
versioned table (``lexnest.streaming.versioned``) or the search index, so a restart resumes from
the last committed batch without losing or doubling work.  The whole tables a job joins with are
read as ordinary DataFrames.

* ``opinion_counts_by_court_day``: distinct opinion ids per court and day of change.  Repeated
  rows are dropped by streaming deduplication on the opinion id; a late row updates the count of
  its own day (update output mode, upserted by key).
* ``case_updates``: the latest cluster row per case id seen so far is kept as a table; each batch
  merges its rows in by largest ``date_modified`` (a late, older row never wins), rebuilds the
  records of the touched case ids only, and upserts them by case id into the export table,
  removing cases whose latest row is blocked.
* ``search_index_updates``: the same latest-row tracking, sending one document per touched case
  id (document id = case id) or a deletion when its latest row is not publishable.
* ``watch_dump_folder``: the newest dump per dataset over the listing seen so far (a streaming
  max aggregation), each newly chosen dump staged once; staging reuses complete copies, so a
  restart does not restage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexnest.plans.versions import current_case_records, latest_rows, restrict_to_cases
from lexnest.sinks import search_index
from lexnest.sources.snapshots import catalog_snapshots
from lexnest.sources.staging import stage_dump
from lexnest.streaming.versioned import read_current, upsert, write_version
from lexnest.tables import CaseTables


def read_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files under ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(folder)


def _start(df: DataFrame, checkpoint: str, handler, mode: str = "append", once: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()


def cluster_courts(opinion_clusters: DataFrame, dockets: DataFrame) -> DataFrame:
    """cluster_id -> court_id of the docket with the smallest docket id among the cluster's rows."""
    first_docket = opinion_clusters.groupBy(F.col("id").alias("cluster_id")).agg(F.min("docket_id").alias("docket_id"))
    bridge = dockets.select(F.col("id").alias("docket_id"), "court_id").dropDuplicates(["docket_id"])
    return first_docket.join(bridge, "docket_id", "left").select("cluster_id", "court_id")


def opinion_counts_by_court_day(
    opinion_stream: DataFrame, opinion_clusters: DataFrame, dockets: DataFrame, checkpoint: str, table: str,
    once: bool = True,
) -> StreamingQuery:
    courts = cluster_courts(opinion_clusters, dockets).cache()
    distinct = opinion_stream.select("id", "cluster_id", F.to_date("date_modified").alias("day")).dropDuplicates(["id"])
    counts = (
        distinct.join(courts, "cluster_id", "left")
        .groupBy("court_id", "day")
        .agg(F.count(F.lit(1)).alias("opinions"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = read_current(spark, table, batch.schema)
        write_version(upsert(current, batch, ["court_id", "day"]), table, batch_id)

    return _start(counts, checkpoint, handle, mode="update", once=once)


def _merge_latest(spark: SparkSession, batch: DataFrame, state: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of cluster rows into the latest-row table; returns (latest rows, touched ids)."""
    seen = read_current(spark, state, batch.schema)
    merged = latest_rows(seen.unionByName(batch))
    write_version(merged, state, batch_id)
    latest = read_current(spark, state, batch.schema)
    touched = batch.select("id").distinct()
    return latest, touched


def case_updates(
    cluster_stream: DataFrame, tables: CaseTables, checkpoint: str, state: str, export: str, once: bool = True
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest, touched = _merge_latest(spark, batch, state, batch_id)
        rebuilt = current_case_records(restrict_to_cases(tables.with_tables(opinion_clusters=latest), touched))
        current = read_current(spark, export, rebuilt.schema)
        write_version(upsert(current, rebuilt, ["id"], removed=touched), export, batch_id)

    return _start(cluster_stream, checkpoint, handle, once=once)


def search_index_updates(
    cluster_stream: DataFrame, tables: CaseTables, checkpoint: str, state: str, index: str, options: dict[str, str],
    once: bool = True,
) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest, touched = _merge_latest(spark, batch, state, batch_id)
        tables_now = restrict_to_cases(tables.with_tables(opinion_clusters=latest), touched)
        rebuilt = current_case_records(tables_now).dropDuplicates(["id"])
        docs = touched.join(rebuilt.withColumn("_present", F.lit(True)), "id", "left")
        docs = docs.withColumn("_deleted", F.col("_present").isNull()).drop("_present")
        search_index.index_documents(
            docs.select(*rebuilt.columns, "_deleted"), index, options, id_column="id",
            delete_flag="_deleted", sequence=batch_id,
        )

    return _start(cluster_stream, checkpoint, handle, once=once)


def watch_dump_folder(listing_stream: DataFrame, checkpoint: str, table: str, stage: bool = True,
                      once: bool = True) -> StreamingQuery:
    chosen = (
        catalog_snapshots(listing_stream)
        .groupBy("dataset")
        .agg(F.max(F.struct("name", "path")).alias("best"))
        .select("dataset", "best.name", "best.path")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if stage:
            # One row per dataset whose choice changed in this batch: a handful of paths.
            for row in batch.select("path").collect():
                stage_dump(spark, row["path"])
        current = read_current(spark, table, batch.schema)
        write_version(upsert(current, batch, ["dataset"]), table, batch_id)

    return _start(chosen, checkpoint, handle, mode="update", once=once)
