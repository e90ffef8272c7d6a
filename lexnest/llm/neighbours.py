"""Approximate nearest neighbours by multi-index hashing.

Vectors become binary codes: principal components, turned by a learned rotation so that signs lose
little.  A code is split into bytes, and each byte has an index of its own.  Two codes within
Hamming radius r agree to within r / m bits in at least one of their m bytes, so probing the
nearby values of every byte finds all codes in the radius.  The codes found are ranked again by
exact distance.  Each vector is sent to one block, which is indexed once; the queries then stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexnest.llm.word_arrays import saved

_BITS = np.array([i.bit_count() for i in range(256)], dtype=np.uint8)
# Byte values by distance from each value: row v lists all 256 values, nearest first.
_NEARBY = np.argsort(_BITS[np.arange(256)[:, None] ^ np.arange(256)], axis=1, kind="stable")
_WITHIN = np.cumsum(np.bincount(_BITS, minlength=9))
# Blocks that even a small table is dealt to, so that several tasks search it.
LEAST_BLOCKS = 8


@dataclass(frozen=True)
class BinaryCodes:
    """Centre and rotation that turn vectors into codes, and the radius that holds true neighbours."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of bytes."""
        return np.packbits((vectors - self.centre) @ self.rotation > 0, axis=1)


def _nearest(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(axis=1))


def fit_codes(sample: np.ndarray, k: int, bits: int = 64, recall: float = 0.98, rounds: int = 40) -> BinaryCodes:
    """Learn codes from a sample of vectors.

    The radius is the Hamming distance within which ``recall`` of the ``k`` true neighbours lie in
    the sample.  Neighbours among all vectors are nearer than those in a sample, so it is a safe
    choice for larger sets.
    """
    centre = sample.mean(axis=0)
    _, axes = np.linalg.eigh((sample - centre).T @ (sample - centre))
    axes = axes[:, ::-1][:, :bits]
    projected = (sample - centre) @ axes
    rotation, _ = np.linalg.qr(np.random.default_rng(5).normal(size=(axes.shape[1], axes.shape[1])))
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation > 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    codes = BinaryCodes(centre, axes @ rotation, 0)
    encoded = codes.encode(sample)
    distances = []
    for i in range(0, len(sample), max(1, len(sample) // 200)):
        near = np.argsort(_nearest(sample, sample[i]), kind="stable")[: k + 1]
        distances.append(_BITS[encoded[near] ^ encoded[i]].sum(axis=1, dtype=int))
    return BinaryCodes(centre, axes @ rotation, int(np.quantile(np.concatenate(distances), recall, method="higher")))


class CodeIndex:
    """One block of codes with a sorted list of places for every byte position."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes = codes
        self.places = np.argsort(codes, axis=0, kind="stable")
        self.starts = np.stack([np.searchsorted(np.sort(c), np.arange(257)) for c in codes.T])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes within a Hamming radius."""
        found = np.zeros(len(self.codes), dtype=bool)
        probes = _WITHIN[min(radius // len(code), 8)]
        for j, value in enumerate(code):
            starts, places = self.starts[j], self.places[:, j]
            for near in _NEARBY[value, :probes]:
                found[places[starts[near] : starts[near + 1]]] = True
        places = np.flatnonzero(found)
        return places[_BITS[self.codes[places] ^ code].sum(axis=1, dtype=int) <= radius]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


class VectorBlock:
    """The vectors of one block, indexed by their codes."""

    def __init__(self, rows: pa.Table, codes: BinaryCodes) -> None:
        self.ids, self.vectors, self.codes = rows.column("id").to_numpy(), _matrix(rows.column("v")), codes
        self.index = CodeIndex(codes.encode(self.vectors))

    def search(self, asked: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Up to ``k`` nearest vectors of the block for each query."""
        ids, wanted = asked.column("id").to_numpy(), _matrix(asked.column("v"))
        out = []
        for query_id, query, code in zip(ids, wanted, self.codes.encode(wanted)):
            radius, enough = self.codes.radius, min(k + 1, len(self.ids))
            near = self.index.within(code, radius)
            while len(near) < enough:
                radius += len(code)
                near = self.index.within(code, radius)
            near = near[self.ids[near] != query_id]
            score = _nearest(self.vectors[near], query)
            best = np.lexsort((self.ids[near], score))[:k]
            out.append((np.full(len(best), query_id), self.ids[near][best], score[best]))
        columns = (np.concatenate(part) for part in zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Stretches of rows with the same block that are all vectors or all queries."""
    for batch in batches:
        block, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((np.diff(block) != 0) | (asks[1:] != asks[:-1])) + 1
        for start, end in zip([0, *edges], [*edges, len(block)]):
            if start < end:
                yield int(block[start]), bool(asks[start]), batch.slice(start, end - start)


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 4096,
    block_rows: int = 65_536,
) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, the neighbour's ``vec_id`` and ``score``, its Euclidean
    distance on the original vectors; ties go to the smaller id.  At most ``sample_rows`` vectors
    train the codes; all are indexed, about ``block_rows`` in a task's memory at once.  A query whose
    radius holds fewer than ``k`` vectors of a block looks further there, so only a table with fewer
    candidates gives shorter answers.

    Vectors that are null, zero, or hold null or non-finite numbers take no part, nor do rows without
    an id or with another length than most; rows that repeat an id count once.  An empty table gives
    an empty result.
    """
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    given = vectors.select(
        vectors[id_col].cast("long").alias("id"), vectors[vector_col].cast("array<double>").alias("v"), is_query.alias("q")
    ).where(F.col("id").isNotNull() & usable & F.exists("v", lambda x: x != 0))
    rows = saved(given.groupBy("id").agg(F.min("v").alias("v"), F.max("q").alias("q")))
    sizes = rows.groupBy(F.size("v").alias("dim")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), "dim").first()
    schema = "query_id bigint, vec_id bigint, score double"
    if most is None:
        return rows.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    rows = rows.where(F.size("v") == most["dim"])
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toArrow()
    codes = fit_codes(_matrix(sample.column("v")), k)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, block = None, [], None
        for at, asks, run in _runs(batches):
            if at != number:
                number, rows, block = at, [], None
            if not asks:
                rows.append(run)
            elif rows:
                block = block or VectorBlock(pa.Table.from_batches(rows), codes)
                yield block.search(run, k)

    blocks = max(LEAST_BLOCKS, -(-most["n"] // block_rows))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    dealt = rows.select("id", "v", own.alias("block"), F.lit(False).alias("asks")).unionByName(
        rows.where("q").select("id", "v", every.alias("block"), F.lit(True).alias("asks"))
    )
    # A block's vectors come before its queries, so only the vectors are held in memory.
    found = dealt.repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
