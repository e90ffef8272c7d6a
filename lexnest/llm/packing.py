"""Packing tokenized documents into sequences of a fixed length, shortest pack first.

Documents are cut every ``max_tokens`` tokens.  The histogram of piece lengths, which has at most
``max_tokens`` entries, is packed on its own: lengths go longest first into the emptiest packs, and
only counts of packing patterns change.  Pieces then find their sequence by their rank among the
pieces of equal length.
"""

from __future__ import annotations

import heapq
import json
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexnest.llm.word_arrays import saved

# How the byte-level vocabulary splits a text before merging bytes.
WORD_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces of equal length that are ranked in one task, about.
ROWS_PER_RANK_GROUP = 50_000
# Bytes of text that are encoded together, about; a longer text is encoded alone.
BYTES_AT_ONCE = 2_000_000


@cache
def byte_encoder(definition: str) -> tiktoken.Encoding:
    """An encoder for the vocabulary of a byte-level BPE definition in JSON; it gives the same ids, faster."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("vocabulary", pat_str=WORD_SPLIT, mergeable_ranks=ranks, special_tokens=special)


# White space as the word split sees it.
_WHITE = r"[\s\x0b\x{85}\p{Z}]"


@cache
def _token_sizes(encoder: tiktoken.Encoding) -> np.ndarray:
    """Bytes that each id stands for."""
    sizes = np.zeros(encoder.n_vocab, dtype=np.int64)
    known = encoder.token_byte_values()
    sizes[[encoder.encode_single_token(token) for token in known]] = [len(token) for token in known]
    return sizes


def encode_texts(texts: pa.Array, encoder: tiktoken.Encoding) -> Iterator[np.ndarray]:
    """The ids of each text.

    No token reaches from a word into the white space after it.  Texts are therefore split at
    spaces, and each different piece is encoded once, with the space before it.  Texts with longer
    white space around a space or with special tokens are encoded as a whole.
    """
    special = "".join(f"|{re.escape(token)}" for token in sorted(encoder.special_tokens_set))
    whole = pc.match_substring_regex(texts, f"{_WHITE} ({_WHITE}|$){special}")
    pieces = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    coded = pieces.values.dictionary_encode()
    words = coded.dictionary

    # Words that start or end with white space would run into their neighbours in the joined text.
    rough = pc.match_substring_regex(words, f"^({_WHITE}|$)|{_WHITE}$")
    smooth = pc.if_else(rough, "x", words)
    text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], smooth), " ")[0].as_py()
    joined = encoder.encode_to_numpy(f" {text}", disallowed_special=())
    word_ends = np.cumsum(pc.binary_length(smooth).to_numpy().astype(np.int64) + 1)
    ends = np.searchsorted(np.cumsum(_token_sizes(encoder)[joined]), word_ends) + 1
    heads = pc.if_else(whole, texts, pc.list_element(pieces, 0)).to_pylist()
    alone = heads + [f" {word}" for word in words.filter(rough).to_pylist()]
    own = [encoder.encode_to_numpy(text, allowed_special="all") for text in alone]

    pool = np.concatenate([joined, *own])
    sizes = np.concatenate([np.diff(ends, prepend=0), [len(ids) for ids in own]]).astype(np.int64)
    place = np.arange(len(words))
    place[rough.to_numpy(zero_copy_only=False)] = np.arange(len(words) + len(heads), len(sizes))
    starts = np.cumsum(sizes) - sizes
    entries, edges = coded.indices.to_numpy(), pieces.offsets.to_numpy()
    for i, (first, last) in enumerate(zip(edges, edges[1:])):
        entry = place[entries[first:last]]
        entry[0] = len(words) + i
        n = sizes[entry]
        at = np.repeat(starts[entry] - np.cumsum(n) + n, n)
        yield pool[at + np.arange(len(at))]


def _small_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """``texts`` in runs of about ``BYTES_AT_ONCE``, so that memory does not grow with the batch."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
    edges = [0, *(np.flatnonzero(np.diff(ends // BYTES_AT_ONCE)) + 1).tolist(), len(texts)]
    for first, last in zip(edges, edges[1:]):
        if last > first:
            yield texts.slice(first, last - first)


PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>"


def token_pieces(text: Column, tokenizer_file: str, max_tokens: int, end_id: int) -> Column:
    """Tokenize a whole text, add ``end_id`` and cut it every ``max_tokens`` ids.

    A piece has its ``start`` in the document, ``length``, checksum ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit numbers, and ``doc_tokens``.  A null text counts as empty and has
    one piece with ``end_id`` alone.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    @F.arrow_udf(PIECES)
    def cut(column: pa.Array) -> pa.Array:
        parts: list[tuple] = []
        ends = [0]
        encoder = byte_encoder(definition)
        for text_ids in (ids for texts in _small_batches(column.fill_null("")) for ids in encode_texts(texts, encoder)):
            ids = np.append(text_ids, end_id).astype("<u4")
            for start in range(0, len(ids), max_tokens):
                piece = ids[start : start + max_tokens]
                parts.append((start, len(piece), zlib.crc32(piece), len(ids)))
            ends.append(len(parts))
        names = ("start", "length", "ids_crc32", "doc_tokens")
        columns = np.array(parts, dtype=np.int64).reshape(-1, 4)
        structs = pa.StructArray.from_arrays([pa.array(c) for c in columns.T.copy()], names)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs)

    return cut(text)


def pack_histogram(counts: dict[int, int], max_tokens: int) -> dict[tuple[int, ...], int]:
    """How many sequences follow each pattern of piece lengths.

    Lengths are placed longest first, each into the pack with most free space, in whole groups of
    equal packs; a new pack is opened only when no pack has room.  The work depends on the number
    of different lengths, not on the number of pieces.
    """
    packs: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)
    free_heap: list[int] = []

    def put(free: int, pattern: tuple[int, ...], count: int) -> None:
        if not packs[free]:
            heapq.heappush(free_heap, -free)
        packs[free][pattern] = packs[free].get(pattern, 0) + count

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            while free_heap and not packs[-free_heap[0]]:
                heapq.heappop(free_heap)
            free = -free_heap[0] if free_heap else 0
            if free < length:
                put(max_tokens - length, (length,), left)
                break
            pattern, count = packs[free].popitem()
            used = min(count, left)
            if count > used:
                packs[free][pattern] = count - used
            put(free - length, (*pattern, length), used)
            left -= used
    return {pattern: count for group in packs.values() for pattern, count in group.items()}


def sequence_slots(patterns: dict[tuple[int, ...], int]) -> dict[int, np.ndarray]:
    """For each length, rows of first rank, first sequence and offset, by rank.

    The pieces of a length with ranks from one row's first rank up to the next row's go to
    consecutive sequences from the first one, all at the same offset.
    """
    slots: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for pattern, count in sorted(patterns.items()):
        offset = 0
        for length in pattern:
            slots[length].append((ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return {length: np.array(rows, dtype=np.int64) for length, rows in slots.items()}


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_tokens: int = 1024,
    end_id: int = 0,
) -> DataFrame:
    """Pack whole documents into sequences of at most ``max_tokens`` tokens.

    Returns one row per piece: the document's id under its own name, ``start``, ``length``,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and ``offset``.  The pieces of a sequence follow
    each other from offset 0.  Repeated rows are packed as often as they occur, whatever their id;
    an empty table gives an empty result.
    """
    spark = docs.sparkSession
    cut = docs.select(docs[id_col].alias("id"), token_pieces(docs[text_col], tokenizer_file, max_tokens, end_id).alias("p"))
    # Every text has a piece.  A plain inline would filter on that, which encodes each text twice.
    pieces = saved(cut.select("id", F.inline_outer("p")))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = sequence_slots(pack_histogram(counts, max_tokens))

    # Ranks within a length: rows are counted by group first, so a common length is ranked in parts.
    groups = spark.createDataFrame(
        [(length, -(-n // ROWS_PER_RANK_GROUP)) for length, n in counts.items()], "length bigint, groups bigint"
    )
    group = F.pmod(F.xxhash64("id", "start", "ids_crc32"), F.col("groups"))
    grouped = pieces.join(F.broadcast(groups), "length").withColumn("g", group)
    before = F.sum("n").over(Window.partitionBy("length").orderBy("g")) - F.col("n")
    firsts = grouped.groupBy("length", "g").agg(F.count(F.lit(1)).alias("n")).select("length", "g", before.alias("first"))
    place = F.row_number().over(Window.partitionBy("length", "g").orderBy("id", "start", "ids_crc32", "doc_tokens"))
    ranked = grouped.withColumn("place", place).join(firsts, ["length", "g"])

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def find_slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        found = np.zeros((2, len(length)), dtype=np.int64)
        for one in np.unique(length):
            at, rows = np.flatnonzero(length == one), slots[int(one)]
            row = rows[np.searchsorted(rows[:, 0], rank[at], side="right") - 1]
            found[0, at] = row[:, 1] + rank[at] - row[:, 0]
            found[1, at] = row[:, 2]
        return pa.StructArray.from_arrays([pa.array(found[0]), pa.array(found[1])], ["sequence_id", "offset"])

    slot = find_slot(F.col("length"), F.col("first") + F.col("place") - 1)
    return ranked.withColumn("slot", slot).select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "slot.sequence_id", "slot.offset"
    )
