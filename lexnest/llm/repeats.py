"""Passages that repeat across a corpus, found by hashing and counting windows of words.

A passage repeats when a window of ``window`` words occurs more than once.  Each window is first
represented by the smallest hash among its runs of ``PREFIX`` words, so only about one in fifteen is
looked at.  Where that run occurs once, the windows it stands for are unique; only the rest are
hashed whole and counted.  Counts combine before the shuffle, so a passage found in a large part of
all texts is no hot group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexnest.llm.word_arrays import byte_slices, run_hashes, words_of

PREFIX = 6


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` consecutive values."""
    done = 1
    while done < n:
        step = min(done, n - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def window_prefixes(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all short runs of words, and for every window the smallest hash inside it."""
    size = min(PREFIX, window)
    runs = run_hashes(words, size)
    return runs, _smallest(runs, window - size + 1) if len(words) >= window else runs[:0]


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(r) for r in rows]).astype(np.int32)
    flat = np.concatenate(rows) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.int64)))


def _lookup(values: np.ndarray, column_value: pa.Scalar) -> np.ndarray:
    """Which hashes are in a list of signed 64-bit numbers; a null list holds none."""
    if not column_value.is_valid:
        return np.zeros(len(values), dtype=bool)
    return np.isin(values.view(np.int64), column_value.values.to_numpy())


def _open_windows(text: np.ndarray, leaves: pa.Scalar, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes, and the windows whose short prefix is not a leaf."""
    words = words_of(text)[2]
    _, prefixes = window_prefixes(words, window)
    return words, np.flatnonzero(~_lookup(prefixes, leaves))


def strip_repeats(
    docs: DataFrame,
    window: int = 35,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Callable[[Column], Column] = lambda kept: kept,
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts anywhere else.

    Returns for each row its id under its own name, ``n_words``, ``n_removed``, ``repeats`` (the
    longest repeated stretches as ``start`` and ``end`` word, end exclusive) and ``kept``: the words
    left, joined by one space, after ``keep`` (for instance a checksum).  All windows are judged on
    the input.  A null text has no words, and one with fewer than ``window`` words loses none.
    Repeated rows repeat each other's words.  An empty table gives an empty result.

    Texts and runs are compared by 64-bit hashes: among ten billion different texts a few would be
    taken for another.
    """
    key = F.xxhash64(F.coalesce(text_col, F.lit("")))
    texts = (
        docs.select(key.alias("key"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
        .groupBy("key")
        .agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    )

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_key, text in zip(batch.column(0).to_pylist(), byte_slices(batch.column(1))):
                runs, smallest = window_prefixes(words_of(text)[2], window)
                if not len(smallest):
                    continue
                found = np.unique(smallest)
                # A prefix may stand at several places of one text, which makes it no leaf.
                at = np.minimum(np.searchsorted(found, runs), len(found) - 1)
                times = np.bincount(at[found[at] == runs], minlength=len(found))
                columns = [pa.array(found.view(np.int64)), pa.array(np.full(len(found), text_key)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(columns, ["node", "key", "n"])

    def deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_key, text, leaves in zip(batch.column(0).to_pylist(), byte_slices(batch.column(1)), batch.column(2)):
                words, places = _open_windows(text, leaves, window)
                if len(places):
                    nodes = run_hashes(words, window)[places].view(np.int64)
                    columns = [pa.array(nodes), pa.array(np.full(len(nodes), text_key)), pa.array(places.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, ["node", "key", "place"])

    # A node with one leaf is found with that leaf's text and place, so nothing is joined back.
    short_leaves = (
        texts.select("key", "text")
        .mapInArrow(prefixes, "node bigint, key bigint, n bigint")
        .groupBy("node")
        .agg(F.sum("n").alias("n"), F.min("key").alias("key"))
        .where("n = 1")
        .groupBy("key")
        .agg(F.collect_list("node").alias("leaves"))
    )
    opened = texts.join(short_leaves, "key", "left")
    deep_leaves = (
        opened.select("key", "text", "leaves")
        .mapInArrow(deep_nodes, "node bigint, key bigint, place int")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key"), F.min("place").alias("place"))
        .where("n = 1")
        .groupBy("key")
        .agg(F.collect_list("place").alias("single"))
    )

    @F.arrow_udf("n_words bigint, n_removed bigint, repeats array<struct<start:bigint,end:bigint>>, kept string")
    def strip(text: pa.Array, copies: pa.Array, leaves: pa.Array, single: pa.Array) -> pa.Array:
        counts, spans, kept = [], [], []
        for data, n, unique, alone in zip(byte_slices(text), copies.to_pylist(), leaves, single):
            starts, ends, words = words_of(data)
            if n > 1:
                places = np.arange(max(0, len(words) - window + 1))
            else:
                places = _open_windows(data, unique, window)[1]
                places = places[~np.isin(places, alone.values.to_numpy())] if alone.is_valid else places
            depth = np.zeros(len(words) + 1, dtype=np.int64)
            depth[places] += 1
            depth[places + window] -= 1
            gone = np.cumsum(depth)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            counts.append((len(words), int(gone.sum())))
            spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            whole = data.tobytes()
            if not len(edges):
                kept.append(b" ".join(whole.split()))
            else:
                kept.append(b" ".join(whole[a:b] for a, b in zip(starts[~gone].tolist(), ends[~gone].tolist())))
        numbers = np.array(counts, dtype=np.int64).reshape(-1, 2)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(numbers[:, 0]), pa.array(numbers[:, 1]), pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary()).cast("string")],
            ["n_words", "n_removed", "repeats", "kept"],
        )

    results = (
        opened.join(deep_leaves, "key", "left")
        .select("key", strip("text", "copies", "leaves", "single").alias("r"))
        .select("key", "r.n_words", "r.n_removed", "r.repeats", keep(F.col("r.kept")).alias("kept"))
    )
    return (
        docs.select(docs[id_col].alias("id"), key.alias("key"))
        .join(results, "key")
        .select(F.col("id").alias(id_col), "n_words", "n_removed", "repeats", "kept")
    )
