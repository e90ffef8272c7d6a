"""Groups of texts whose shingle sets are alike, at the size of a corpus.

Two steps narrow the search, a third one decides:

1. A forest of MinHash trees: texts that share the first values of a tree's signature meet in a node of
   it.  Within a node, texts whose whole signatures agree often enough are put into one family.  Both
   steps let a pair of alike texts slip with a chance below one in 100 million.
2. A family is a closed world: no text is like one outside its family.
3. Within each family a signature tree finds all pairs that are alike, on the full sets.

Every node and family is dealt to tasks in blocks of limited size, and a pair of blocks is a task of
its own, so no group of copies has to fit into one task.  Tasks return as few links as hold a group
together, so results grow with the texts and not with their pairs.  Texts with equal sets count as one
throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexnest.llm.signature_tree import group_places, similar_pairs
from lexnest.llm.word_arrays import byte_slices, mix, run_hashes, saved, words_of
from lexnest.operators.graph import connected_components
from lexnest.operators.nesting import broadcast_if_small

# Texts of one node, and shingles of one family, that a task holds at once; twice that for a pair of blocks.
NODE_BLOCK = 20_000
FAMILY_BLOCK = 400_000
# Chance that the signatures of alike texts agree too seldom.
SLIP = 1e-9


@dataclass(frozen=True)
class Forest:
    """``trees`` trees whose nodes share ``depth`` signature values."""

    trees: int
    depth: int

    def chance_to_miss(self, percent: int) -> float:
        """How likely two sets that share ``percent`` of their union meet in no tree."""
        return (1 - (percent / 100) ** self.depth) ** self.trees


def shingle_set(text: np.ndarray, width: int) -> np.ndarray:
    """Sorted hashes of the distinct ``width``-word shingles; a shorter text is one shingle, an empty one none."""
    words = words_of(text, lower=True)[2]
    if not len(words):
        return words
    return np.unique(run_hashes(words, min(width, len(words))))


def set_id(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int((mix(shingles ^ np.uint64(0xA0761D6478BD642F)).sum(dtype=np.uint64) ^ np.uint64(len(shingles))).view(np.int64))


def _signature(shingles: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values; two sets agree in one as often as they share shingles."""
    factors = mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    shifts, smallest = mix(factors), np.full(n, np.uint64(2**64 - 1))
    for start in range(0, len(shingles), 1024):
        smallest = np.minimum(smallest, (shingles[start : start + 1024, None] * factors + shifts).min(axis=0))
    return mix(smallest)


def _sketches(forest: Forest, width: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = mix(np.arange(1, forest.trees + 1, dtype=np.uint64))
        for batch in batches:
            sizes, ids, signatures, nodes = [], [], [], []
            for text in byte_slices(batch.column(1)):
                shingles = shingle_set(text, width)
                values = _signature(shingles, forest.trees * forest.depth)
                path = tree
                for level in values.reshape(forest.depth, forest.trees):
                    path = mix(path ^ level)
                sizes.append(len(shingles))
                ids.append(set_id(shingles))
                signatures.append(values.astype(np.uint8).tobytes())
                nodes.append(path.tobytes())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(signatures, pa.binary()), pa.array(nodes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set_id", "signature", "nodes"])

    return sketch


def _node_members(trees: int):
    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nodes = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.repeat(batch.column(0).to_numpy(), trees))], ["node", "id"])

    return members


def _in_blocks(rows: DataFrame, key: str, blocks: str) -> DataFrame:
    """``rows`` with a ``part``: rows of one ``key`` meet in one part, or in one part for each pair of ``blocks``."""
    own = F.pmod(F.xxhash64("id"), F.col(blocks))
    dealt = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
    part = F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))
    return dealt.withColumn("part", part).drop("own", "other", key, blocks)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list]]:
    """Ids and values of each part in a stream of (part, id, value) rows sorted by part."""
    last, ids, values = None, [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        part, own, value = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
        ends = [*(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        start = 0
        for end in ends:
            if last is not None and part[start] != last:
                yield np.concatenate(ids), values
                ids, values = [], []
            last = part[start]
            ids.append(own[start:end])
            values.extend(value[start:end].to_pylist())
            start = end
    if ids:
        yield np.concatenate(ids), values


def _links_of_parts(rows: DataFrame, find) -> DataFrame:
    """Links ``src``, ``dst`` that ``find`` returns for the ids and values of each part."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = [], 0
        for ids, values in _parts(batches):
            if len(ids) > 1:
                found.append(find(ids, values))
                n += len(found[-1][0])
            if n > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["src", "dst"])
                found, n = [], 0
        if n:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side)) for side in zip(*found)], ["src", "dst"])

    dealt = rows.select("part", "id", "value").repartition("part").sortWithinPartitions("part")
    return dealt.mapInArrow(links, "src bigint, dst bigint")


def _least_agreement(n: int, percent: int) -> int:
    """How many of ``n`` signature values alike sets share at least, but for a chance of ``SLIP``."""
    share, below = percent / 100, 0.0
    for k in range(n + 1):
        below += comb(n, k) * share**k * (1 - share) ** (n - k)
        if below > SLIP:
            return k
    return n


def _family_links(least: int):
    """Link texts whose signatures agree in ``least`` values, directly or through others, to the smallest id among them.

    The same text leads a family in most of its nodes, so nodes repeat each other's links.
    """

    def find(ids: np.ndarray, signatures: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        values = np.frombuffer(b"".join(signatures), dtype=np.uint8).reshape(len(ids), -1)
        first = np.arange(len(ids))
        left = np.argsort(ids, kind="stable")
        while len(left):
            leader, asking, left = left[0], [left[0]], left[1:]
            while asking and len(left):
                alike = (values[left] == values[asking.pop()]).sum(axis=1) >= least
                if alike.any():
                    first[left[alike]] = leader
                    asking.extend(left[alike].tolist())
                    left = left[~alike]
        joined = first != np.arange(len(ids))
        return ids[joined], ids[first[joined]]

    return find


def _similar_links(percent: int):
    def find(ids: np.ndarray, sets: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        a, b = similar_pairs([np.frombuffer(one, dtype=np.uint64) for one in sets], percent)
        first = group_places(len(ids), a, b)
        joined = first != np.arange(len(ids))
        return ids[joined], ids[first[joined]]

    return find


def similar_text_groups(docs: DataFrame, percent: int, width: int, forest: Forest, id_col: str, text_col: str) -> DataFrame:
    """Group texts whose sets of ``width``-word shingles share ``percent`` of their union, directly or through others.

    A-Z counts as a-z, and words are runs of anything but ASCII white space.  Returns for each row its
    id under its own name, ``n_shingles`` and ``component_id``, the smallest id of its group.  A text
    without words, null included, is linked with nothing.  Rows without an id are linked with nothing
    either and have no ``component_id``; rows that repeat an id and text are answered alike.  An empty
    table gives an empty result.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].cast("binary").alias("text"))
    schema = "id bigint, n_shingles bigint, set_id bigint, signature binary, nodes binary"
    sketches = saved(rows.mapInArrow(_sketches(forest, width), schema))
    # Texts with equal sets form a class, known by its smallest id.
    linked = sketches.where("n_shingles > 0 and id is not null")
    one = F.min(F.struct("id", "signature", "nodes"))
    classes = saved(linked.groupBy("set_id", "n_shingles").agg(one.alias("one")).select("set_id", "n_shingles", "one.*"))

    members = classes.select("id", "nodes").mapInArrow(_node_members(forest.trees), "node bigint, id bigint")
    crowded = members.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = members.join(crowded.select("node", F.ceil(F.col("n") / NODE_BLOCK).alias("blocks")), "node")
    signed = saved(met).join(classes.select("id", F.col("signature").alias("value")), "id")
    least = _least_agreement(forest.trees * forest.depth, percent)
    kin = saved(_links_of_parts(_in_blocks(signed, "node", "blocks"), _family_links(least)).distinct())

    asked = saved(kin.select(F.col("src").alias("id")).union(kin.select(F.col("dst").alias("id"))).distinct())
    families = connected_components(asked, kin).withColumnRenamed("label", "family")
    sized = saved(families.join(classes.select("id", "n_shingles"), "id"))
    blocks = sized.groupBy("family").agg(F.ceil(F.sum("n_shingles") / FAMILY_BLOCK).alias("blocks"))

    @F.arrow_udf("binary")
    def shingles(column: pa.Array) -> pa.Array:
        return pa.array([shingle_set(text, width).tobytes() for text in byte_slices(column)], pa.binary())

    texts = rows.join(broadcast_if_small(asked), "id", "left_semi").groupBy("id").agg(F.first("text").alias("text"))
    sets = texts.select("id", shingles("text").alias("value"))
    placed = sets.join(sized.select("id", "family").join(blocks, "family"), "id")
    links = saved(_links_of_parts(_in_blocks(placed, "family", "blocks"), _similar_links(percent)))
    groups = connected_components(asked, links)

    named = classes.join(groups, "id", "left").select("set_id", "n_shingles", F.coalesce("label", "id").alias("component_id"))
    answer = sketches.select("id", "n_shingles", "set_id").join(named, ["set_id", "n_shingles"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return answer.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"))
