"""A search-index sink: each record becomes one JSON document sent through a bulk API.

Documents are serialised on the JVM side (``to_json``); the Python Data Source writer only groups
ready-made lines into bulk requests bounded by bytes, one stream of requests per task.  Any item the
index rejects fails the task, and so the job.

Two transports exist: ``http`` talks to an Elasticsearch-compatible bulk endpoint over HTTPS with
certificate verification on by default and the caller's credentials; ``file`` writes each bulk
request to a folder, for tests and dry runs, where ``read_captured_documents`` replays them.
"""

from __future__ import annotations

import base64
import json
import os
import ssl
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import LongType, StringType, StructField, StructType

FORMAT_NAME = "lexnest_search_index"

# Bulk requests are cut once they reach this many bytes.
DEFAULT_MAX_BULK_BYTES = 5 * 1024 * 1024

# Columns of the rows handed to the writer.
OP_COLUMN = "_op"
ID_COLUMN = "_doc_id"
DOC_COLUMN = "_doc"
SEQ_COLUMN = "_seq"


class RejectedItemsError(RuntimeError):
    """The index refused at least one document of a bulk request."""


@dataclass(frozen=True)
class BulkItem:
    op: str
    doc_id: str | None
    doc: str | None


def _bulk_body(index: str, items: list[BulkItem]) -> bytes:
    lines = []
    for it in items:
        meta = {"_index": index}
        if it.doc_id is not None:
            meta["_id"] = it.doc_id
        lines.append(json.dumps({it.op: meta}))
        if it.op != "delete":
            lines.append(it.doc)
    return ("\n".join(lines) + "\n").encode("utf-8")


class HttpTransport:
    """Bulk requests to ``{url}/_bulk`` over HTTP(S)."""

    def __init__(self, options: dict[str, str]):
        self.url = options["url"].rstrip("/")
        self.index = options["index"]
        self.headers = {"Content-Type": "application/x-ndjson"}
        user, password = options.get("user"), options.get("password")
        if user is not None:
            token = base64.b64encode(f"{user}:{password or ''}".encode()).decode()
            self.headers["Authorization"] = f"Basic {token}"
        self.context = ssl.create_default_context(cafile=options.get("ca_file"))
        if options.get("verify_certificates", "true").lower() == "false":
            self.context.check_hostname = False
            self.context.verify_mode = ssl.CERT_NONE

    def _call(self, method: str, path: str, body: bytes | None = None) -> tuple[int, bytes]:
        req = urllib.request.Request(self.url + path, data=body, method=method, headers=self.headers)
        try:
            with urllib.request.urlopen(req, context=self.context, timeout=120) as resp:
                return resp.status, resp.read()
        except urllib.error.HTTPError as err:
            return err.code, err.read()

    def ensure_index(self) -> None:
        status, _ = self._call("HEAD", f"/{self.index}")
        if status == 404:
            status, body = self._call("PUT", f"/{self.index}")
            if status >= 300 and b"resource_already_exists" not in body:
                raise RuntimeError(f"cannot create index {self.index}: {status} {body[:500]!r}")

    def bulk(self, items: list[BulkItem], seq: str) -> None:
        status, body = self._call("POST", "/_bulk", _bulk_body(self.index, items))
        if status >= 300:
            raise RejectedItemsError(f"bulk request failed: {status} {body[:500]!r}")
        reply = json.loads(body)
        if reply.get("errors"):
            bad = [i for i in reply.get("items", []) if next(iter(i.values())).get("error")]
            raise RejectedItemsError(f"{len(bad)} item(s) rejected, first: {bad[:1]}")


class FileTransport:
    """Captures bulk requests as files; rejects items a real index would (bad JSON, bad ids)."""

    def __init__(self, options: dict[str, str]):
        folder = options["path"].rstrip("/")
        # A local folder may come as a 'file:' URI (as Spark reports its checkpoint folder).
        self.folder = urllib.parse.urlparse(folder).path if folder.startswith("file:") else folder
        self.index = options["index"]

    def ensure_index(self) -> None:
        os.makedirs(self.folder, exist_ok=True)

    def bulk(self, items: list[BulkItem], seq: str) -> None:
        for it in items:
            if it.doc_id is not None and (it.doc_id == "" or len(it.doc_id.encode()) > 512):
                raise RejectedItemsError(f"item rejected: invalid document id {it.doc_id!r}")
            if it.op != "delete" and not isinstance(json.loads(it.doc), dict):
                raise RejectedItemsError("item rejected: document is not a JSON object")
        name = f"{self.folder}/{seq}-{uuid.uuid4().hex}.ndjson"
        lines = [
            json.dumps({"op": it.op, "id": it.doc_id, "seq": seq, "doc": it.doc}) for it in items
        ]
        tmp = name + ".tmp"
        with open(tmp, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        os.replace(tmp, name)


def make_transport(options: dict[str, str]):
    kind = options.get("transport", "http")
    if kind == "http":
        return HttpTransport(options)
    if kind == "file":
        return FileTransport(options)
    raise ValueError(f"unknown search index transport {kind!r}")


@dataclass
class _Sent(WriterCommitMessage):
    items: int


class SearchIndexWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str]):
        self.options = options
        self.max_bytes = int(options.get("max_bulk_bytes", DEFAULT_MAX_BULK_BYTES))

    def write(self, iterator: Iterator) -> _Sent:
        from pyspark import TaskContext

        transport = make_transport(self.options)
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        base_seq = self.options.get("sequence", "0")
        batch: list[BulkItem] = []
        size = sent = chunk = 0

        def flush() -> None:
            nonlocal batch, size, chunk
            if batch:
                transport.bulk(batch, f"{base_seq}-{part:05d}-{chunk:06d}")
                chunk += 1
            batch, size = [], 0

        for row in iterator:
            item = BulkItem(row[OP_COLUMN], row[ID_COLUMN], row[DOC_COLUMN])
            # An action line with its id, and the document, as they go over the wire.
            item_bytes = len((item.doc or "").encode()) + len(str(row[ID_COLUMN]).encode()) + 64
            if batch and size + item_bytes > self.max_bytes:
                flush()
            batch.append(item)
            size += item_bytes
            sent += 1
        flush()
        return _Sent(sent)


class SearchIndexDataSource(DataSource):
    """Write-only data source: ``df.write.format(FORMAT_NAME).options(...).mode("append").save()``."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def schema(self) -> str:
        return f"{OP_COLUMN} string, {ID_COLUMN} string, {DOC_COLUMN} string"

    def writer(self, schema, overwrite: bool) -> SearchIndexWriter:
        make_transport(self.options).ensure_index()
        return SearchIndexWriter(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(SearchIndexDataSource)


def index_documents(
    records: DataFrame,
    index: str,
    options: dict[str, str],
    id_column: str | None = None,
    delete_flag: str | None = None,
    sequence: int = 0,
) -> None:
    """Send every record as one document.

    Without ``id_column`` the index assigns ids, so a rerun adds the documents again.  With it,
    the document id is that column and a rerun replaces documents; null or repeated ids are
    refused before anything is sent.  Rows where ``delete_flag`` is true become deletions.
    """
    spark = records.sparkSession
    register(spark)
    doc_cols = [c for c in records.columns if c != delete_flag]
    if id_column is not None:
        bad = (
            records.groupBy(id_column)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col(id_column).isNull() | (F.col("n") > 1))
            .limit(1)
            .collect()
        )
        if bad:
            raise ValueError(f"document id column {id_column!r} has null or repeated values: {bad[0]}")
        doc_id = F.col(id_column).cast("string")
    else:
        doc_id = F.lit(None).cast("string")
    op = F.lit("index")
    doc = F.to_json(F.struct(*doc_cols))
    if delete_flag is not None:
        op = F.when(F.col(delete_flag), F.lit("delete")).otherwise(op)
        doc = F.when(F.col(delete_flag), F.lit(None).cast("string")).otherwise(doc)
    rows = records.select(op.alias(OP_COLUMN), doc_id.alias(ID_COLUMN), doc.alias(DOC_COLUMN))
    (
        rows.write.format(FORMAT_NAME)
        .options(index=index, sequence=f"{int(sequence):012d}", **options)
        .mode("append")
        .save()
    )


_CAPTURE_SCHEMA = StructType(
    [
        StructField("op", StringType()),
        StructField("id", StringType()),
        StructField("seq", StringType()),
        StructField("doc", StringType()),
    ]
)


def read_captured_documents(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Replay captured bulk requests into the documents an index would hold.

    Documents without an id are all kept; for an id the last operation in sequence order wins
    and a deletion removes it.
    """
    items = (
        spark.read.schema(_CAPTURE_SCHEMA).json(f"{path.rstrip('/')}/*.ndjson")
        .withColumn("pos", F.monotonically_increasing_id().cast(LongType()))
    )
    anonymous = items.where(F.col("id").isNull() & (F.col("op") != "delete"))
    latest = Window.partitionBy("id").orderBy(F.col("seq").desc(), F.col("pos").desc())
    keyed = (
        items.where(F.col("id").isNotNull())
        .withColumn("r", F.row_number().over(latest))
        .where((F.col("r") == 1) & (F.col("op") != "delete"))
    )
    docs = anonymous.select("doc").unionByName(keyed.select("doc"))
    return docs.select(F.from_json("doc", schema).alias("d")).select("d.*")
