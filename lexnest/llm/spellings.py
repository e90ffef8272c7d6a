"""Spelling variants: words one letter apart, and the common word that each rare one stands for.

Words are cut into grams of variable length.  A dictionary holds the grams that many words share; a
gram grows until it is no longer in it, so common letters end up in longer grams.  For each word it is
known how many of its grams one changed letter can touch at most.

The index lists words by the gram at their front and the one at their back, which one letter cannot
both touch.  Lists are merged pair by pair in numpy: a pair goes on only if each word lacks no more of
the other's grams than one letter can touch, and is then compared letter by letter.  Long lists are
dealt to tasks in blocks, and a pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexnest.llm.word_arrays import mix, saved
from lexnest.operators.nesting import broadcast_if_small

SHORTEST_GRAM, LONGEST_GRAM = 2, 5
# Grams in the dictionary at most; every task holds them.
DICTIONARY = 100_000
# Words of one list that a task merges at once; twice that for a pair of blocks.
LIST_BLOCK = 20_000
PAIRS_AT_ONCE = 1 << 21
# A form is at least this many times as frequent as its variant.
FORM_RATIO = 10
LETTER_RUN = "[A-Za-zÀ-ÿ]"
_BASE = 0x9E3779B97F4A7C15
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all words, each between a start and an end mark; where each begins, and its length with marks."""
    sizes = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
    text = "\x02" + "\x03\x02".join(words.to_pylist()) + "\x03"
    return np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32), np.cumsum(sizes) - sizes, sizes


class _Grams:
    """Hashes of all stretches of an array of letters."""

    def __init__(self, letters: np.ndarray):
        factor = np.full(len(letters) + 1, np.uint64(_BASE))
        back = np.full(len(letters) + 1, np.uint64(pow(_BASE, -1, 2**64)))
        factor[0] = back[0] = 1
        values = mix(letters.astype(np.uint64)) * np.multiply.accumulate(factor)[:-1]
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(values, dtype=np.uint64)])
        self.back = np.multiply.accumulate(back)

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * self.back[start] ^ np.uint64(1))


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        letters, _, sizes = _letters(batch.column(0))
        grams, rest = _Grams(letters), np.repeat(np.cumsum(sizes), sizes) - np.arange(len(letters))
        found = [grams(np.flatnonzero(rest >= n), n) for n in range(SHORTEST_GRAM, LONGEST_GRAM)]
        gram, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])


def common_grams(words: DataFrame) -> np.ndarray:
    """Sorted hashes of the grams that more than one in ``DICTIONARY`` of all grams is."""
    counts = saved(words.select("word").mapInArrow(_gram_counts, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = counts.where(F.col("n") > total / DICTIONARY).select("gram").toArrow()
    return np.sort(common.column("gram").to_numpy().view(np.uint64))


def _listed(common: np.ndarray):
    """Rows of the index: each word under its front and back gram, once for each length its partner may have."""

    def is_common(gram: np.ndarray) -> np.ndarray:
        if not len(common):
            return np.zeros(len(gram), dtype=bool)
        return common[np.minimum(np.searchsorted(common, gram), len(common) - 1)] == gram

    def grown(grams: _Grams, start: np.ndarray, most: np.ndarray, back: int = 0) -> np.ndarray:
        """Lengths of the grams at ``start``: the shortest that is not common, or ``most``; ``back`` is 1 if they end there."""
        length = np.minimum(SHORTEST_GRAM, most)
        for n in range(SHORTEST_GRAM, LONGEST_GRAM):
            grow = np.flatnonzero((length == n) & (most > n))
            length[grow[is_common(grams(start[grow] - back * n, n))]] += 1
        return length

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            letters, first, sizes = _letters(batch.column(0))
            grams, place = _Grams(letters), np.arange(len(letters))
            length = grown(grams, place, np.minimum(np.repeat(first + sizes, sizes) - place, LONGEST_GRAM))
            held = np.bitwise_or.reduceat(np.uint64(1) << (grams(place, length) & np.uint64(63)), first)
            depth = np.bincount(place, minlength=len(letters) + 1) - np.bincount(place + length, minlength=len(letters) + 1)
            touched = np.maximum.reduceat(np.cumsum(depth)[:-1], first)
            for partner in (-1, 0, 1):
                shorter = sizes - 2 + min(partner, 0)
                kind = mix((2 * sizes + partner).astype(np.uint64))
                keys = []
                for back, at, half in ((0, first, shorter - shorter // 2 + 1), (1, first + sizes, shorter // 2 + 1)):
                    n = grown(grams, at, half, back)
                    # Letters that are still common then are listed by the whole half.
                    n = np.where(n == LONGEST_GRAM, half, n)
                    keys.append(mix(grams(at - back * n, n) ^ kind ^ np.uint64(back)))
                for at_back in (False, True):
                    columns = [
                        pa.array(keys[at_back].view(np.int64)),
                        *batch.columns,
                        pa.array(held.view(np.int64)),
                        pa.array(touched.astype(np.int32)),
                        pa.array(keys[0].view(np.int64)),
                        pa.array(np.full(len(sizes), at_back)),
                        pa.array(np.full(len(sizes), partner != 0)),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["part", "word", "n", "held", "touched", "front", "at_back", "longer"])

    return listed


def _whole_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a stream sorted by its first column, cut only between different values."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column(0).to_numpy()
        last = int(np.argmax(part == part[-1]))
        if last or held and held[-1].column(0)[0].as_py() != part[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _shared_letters(letters: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many letters from places ``a`` and ``b`` on are the same, going by ``step``."""
    shared = np.zeros(len(a), dtype=np.int64)
    going = np.flatnonzero(most > 0)
    while len(going):
        at = step * shared[going]
        going = going[letters[a[going] + at] == letters[b[going] + at]]
        shared[going] += 1
        going = going[shared[going] < most[going]]
    return shared


def _near_pairs(lists: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the words of one list that are one inserted, deleted or replaced letter apart."""
    column = {name: lists.column(name).to_numpy() for name in ("part", "held", "touched", "front", "at_back", "longer", "block")}
    letters, first, sizes = _letters(lists.column("word").combine_chunks())
    bags = np.bitwise_xor.reduceat(np.uint64(1) << (mix(letters.astype(np.uint64)) & np.uint64(63)), first)
    held, touched = column["held"].view(np.uint64), column["touched"]
    part, place = column["part"], np.arange(len(sizes))
    new = np.flatnonzero(np.diff(part)) + 1
    end = np.append(new, len(part))[np.searchsorted(new, place, side="right")]
    following = end - place - 1
    done, upto = 0, np.cumsum(following)
    while done < len(place):
        before = upto[done - 1] if done else 0
        stop = max(done + 1, int(np.searchsorted(upto, before + PAIRS_AT_ONCE, side="right")))
        a = np.repeat(place[done:stop], following[done:stop])
        b = a + 1 + np.arange(len(a)) - np.repeat(upto[done:stop] - following[done:stop] - before, following[done:stop])
        done = stop
        # One letter changes at most two letters of the bag.
        near = np.bitwise_count(bags[a] ^ bags[b]) <= 2
        a, b = a[near], b[near]
        near = (np.bitwise_count(held[a] & ~held[b]) <= touched[a]) & (np.bitwise_count(held[b] & ~held[a]) <= touched[b])
        near &= (sizes[a] != sizes[b]) == column["longer"][a]
        # Each pair is found once: by the front gram if that is the same, and in one pair of blocks.
        near &= ~(column["at_back"][a] & (column["front"][a] == column["front"][b]))
        near &= (column["block"][a] != column["block"][b]) | (column["block"][a] < 0)
        a, b = a[near], b[near]
        least = np.minimum(sizes[a], sizes[b])
        ahead = _shared_letters(letters, first[a], first[b], least, 1)
        behind = _shared_letters(letters, first[a] + sizes[a] - 1, first[b] + sizes[b] - 1, least - ahead, -1)
        near = ahead + behind + (sizes[a] == sizes[b]) == least
        yield a[near], b[near]


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lists in _whole_lists(batches):
        word, n = lists.column("word").combine_chunks(), lists.column("n").combine_chunks()
        for a, b in _near_pairs(lists):
            if len(a):
                yield pa.RecordBatch.from_arrays([word.take(pa.array(a)), n.take(pa.array(a)), word.take(pa.array(b)), n.take(pa.array(b))], ["a", "n_a", "b", "n_b"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of different ``word`` values one letter apart, each once, with their ``n``.

    Words must be distinct and have two letters or more.
    """
    schema = "part bigint, word string, n bigint, held bigint, touched int, front bigint, at_back boolean, longer boolean"
    listed = words.select("word", "n").mapInArrow(_listed(common_grams(words)), schema)
    long = listed.groupBy("part").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > LIST_BLOCK)
    blocks = broadcast_if_small(saved(long.select("part", F.ceil(F.col("rows") / LIST_BLOCK).alias("blocks"))))
    own = F.pmod(F.xxhash64("word"), F.coalesce("blocks", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = listed.join(blocks, "part", "left").withColumn("own", own).withColumn("other", other)
    pair = F.xxhash64("part", F.least("own", "other"), F.greatest("own", "other"))
    dealt = dealt.withColumn("part", F.when(F.col("blocks").isNull(), F.col("part")).otherwise(pair))
    # Words of one block are compared in the part of that block alone.
    dealt = dealt.withColumn("block", F.when(F.col("own") == F.col("other"), F.lit(-1)).otherwise(F.col("own")))
    sent = dealt.select("part", "word", "n", "held", "touched", "front", "at_back", "longer", "block")
    return sent.repartition("part").sortWithinPartitions("part").mapInArrow(_merged, "a string, n_a bigint, b string, n_b bigint")


def long_words(docs: DataFrame, least: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``word`` of every maximal run of ``least`` Latin letters or more, A-Z lower-cased."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTER_RUN}{{{least},}}"), 0)
    found = docs.select(id_col, F.explode(runs).alias("word"))
    return found.withColumn("word", F.translate("word", _UPPER, _LOWER))


def spelling_variants(words: DataFrame, least_count: int = 2) -> DataFrame:
    """Each different ``word`` of a table with its near words and the word it is a variant of.

    Takes one row for each use of a word.  Returns ``word``, ``form`` (of the words one inserted, deleted
    or replaced letter away the most frequent one, ties to the smallest, if it is ten times as
    frequent), ``root`` (the last word that forms lead to, the word itself if it has none), ``n`` (its
    uses), ``n_near`` and ``form_n``.  Words used less than ``least_count`` times, null and words of one
    letter are left out.  An empty table gives an empty result.
    """
    counted = words.where(F.length("word") > 1).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = saved(counted.where(F.col("n") >= least_count))
    pairs = near_words(counted)
    both = F.array(F.struct(F.col("a").alias("word"), F.struct((-F.col("n_b")).alias("n"), F.col("b").alias("near")).alias("other")),
                   F.struct(F.col("b").alias("word"), F.struct((-F.col("n_a")).alias("n"), F.col("a").alias("near")).alias("other")))
    near = pairs.select(F.inline(both)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min("other").alias("best"))
    is_form = -F.col("best.n") >= FORM_RATIO * F.col("n")
    known = saved(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.n")).alias("form_n")
        )
    )
    # A form is ten times as frequent as its variant, so forms lead to an end after a few steps; each
    # round doubles the steps taken.
    roots = saved(known.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            break
    named = known.join(roots, "word", "left")
    return named.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
