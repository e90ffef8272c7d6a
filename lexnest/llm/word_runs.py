"""Periodic runs of words in a text: stretches in which a phrase is said again and again.

Texts are searched through an enhanced suffix array.  In every interval of suffixes that share their
first ``d`` words, the suffixes of the smaller side are asked whether the suffix ``d`` words further on
or back lies on the other side.  If it does, a phrase of ``d`` words stands there twice in a row and
does not go on.  Each such square is rotated to the left as far as it stays one, which gives the run.

Many texts share one array: words of different texts count as different, so no interval spans two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexnest.llm.word_arrays import byte_slices, mix, words_of

LEAST_WORDS = 12
# Words searched at once; a longer text is searched alone.
WORDS_AT_ONCE = 100_000
# Suffixes asked at once.
SUFFIXES_AT_ONCE = 1 << 20


def _prefix_ranks(words: np.ndarray) -> list[np.ndarray]:
    """Ranks of the places by their first 1, 2, 4, ... words, until all differ; the last ranks are the order of suffixes."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    new = np.concatenate([[True], words[order[1:]] != words[order[:-1]]])
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks, length = [rank], 1
    while True:
        open_places = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(open_places):
            return ranks
        following = np.minimum(open_places + length, n)
        second = np.where(following < n, rank[np.minimum(following, n - 1)] + 1, 0)
        order = np.lexsort((second, rank[open_places]))
        places, first, second = open_places[order], rank[open_places][order], second[order]
        head = np.concatenate([[True], first[1:] != first[:-1]])
        start = np.maximum.accumulate(np.where(head, np.arange(len(order)), 0))
        new = head | np.concatenate([[True], second[1:] != second[:-1]])
        rank = rank.copy()
        rank[places] = first + np.maximum.accumulate(np.where(new, np.arange(len(order)), 0)) - start
        ranks.append(rank)
        length *= 2


def _shared_ahead(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words from places ``a`` and ``b`` on are the same."""
    n, length = len(ranks[0]), np.zeros(len(a), dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        x, y = a + length, b + length
        same = (x < n) & (y < n)
        same[same] = ranks[k][x[same]] == ranks[k][y[same]]
        length += same * (1 << k)
    return length


def _shared_behind(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words before places ``a`` and ``b`` are the same; ``a`` lies before ``b``."""
    length = np.zeros(len(a), dtype=np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        x = a - length - (1 << k)
        same = x >= 0
        same[same] = ranks[k][x[same]] == ranks[k][(b - length - (1 << k))[same]]
        length += same * (1 << k)
    return length


def _reach(shared: np.ndarray, places: np.ndarray, above: np.ndarray) -> np.ndarray:
    """How many values of ``shared`` in a row, from each place on, are at least ``above``."""
    least, length = [shared], 1
    while length < len(shared) and (least[-1] > 0).any():
        last = least[-1]
        least.append(np.minimum(last, np.concatenate([last[length:], np.zeros(length, last.dtype)])))
        length *= 2
    reach = np.zeros(len(places), dtype=np.int64)
    for k in range(len(least) - 1, -1, -1):
        at = places + reach
        inside = at < len(shared)
        inside[inside] = least[k][at[inside]] >= above[inside]
        reach += inside * (1 << k)
    return reach


def _squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and phrase length of every phrase said twice in a row and then broken off."""
    place_of = ranks[-1]
    n = len(place_of)
    suffixes = np.empty(n, dtype=np.int64)
    suffixes[place_of] = np.arange(n)
    shared = np.zeros(n + 1, dtype=np.int64)
    alike = 1 + np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]])
    shared[alike] = _shared_ahead(ranks, suffixes[alike - 1], suffixes[alike])
    # Suffixes low to at - 1 and at to high - 1 share exactly ``depth`` words with each other.
    depth = shared[alike]
    high = alike + 1 + _reach(shared, alike + 1, depth)
    low = alike - 1 - _reach(shared[::-1], n - alike + 1, depth + 1)
    left = alike - low <= high - alike
    first, count = np.where(left, low, alike), np.where(left, alike - low, high - alike)
    other_low, other_high = np.where(left, alike, low), np.where(left, high, alike)

    starts, lengths, done = [], [], 0
    ends = np.cumsum(count)
    while done < len(count):
        stop = max(done + 1, int(np.searchsorted(ends, (ends[done - 1] if done else 0) + SUFFIXES_AT_ONCE)))
        part = slice(done, stop)
        node = np.repeat(np.arange(done, stop), count[part])
        within = np.arange(len(node)) - np.repeat(ends[part] - count[part] - (ends[done - 1] if done else 0), count[part])
        suffix, d = suffixes[first[node] + within], depth[node]
        for start, partner in ((suffix, suffix + d), (suffix - d, suffix - d)):
            real = (partner >= 0) & (partner < n)
            at = place_of[partner[real]]
            twice = (at >= other_low[node[real]]) & (at < other_high[node[real]])
            starts.append(start[real][twice])
            lengths.append(d[real][twice])
        done = stop
    none = suffixes[:0]
    return np.concatenate([none, *starts]), np.concatenate([none, *lengths])


def periodic_runs(words: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of all runs of ``least`` words or more, by start, then period.

    A run repeats with its period at least once in full and cannot be made longer on either side.
    The last word must differ from all others.
    """
    ranks = _prefix_ranks(words)
    square, period = _squares(ranks)
    start = square - _shared_behind(ranks, square, square + period)
    length = square + 2 * period - start
    long = length >= least
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # Phrases that are repetitions themselves give the same run again with a longer period.
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[new], length[new], period[new]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _search(texts: list[np.ndarray]) -> Iterator[tuple[list[dict], bytes]]:
    """Runs of each text, and the text without the repeats in them."""
    spans = [words_of(text) for text in texts]
    owner = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    # One more word, different everywhere, ends each text.
    words = [mix(np.append(hashes, np.uint64(k)) ^ owner[k]) for k, (_, _, hashes) in enumerate(spans)]
    first = np.cumsum([0] + [len(w) for w in words])
    start, length, period = periodic_runs(np.concatenate(words))
    cuts = np.searchsorted(start, first)
    for k, (text, (begins, ends, _)) in enumerate(zip(texts, spans)):
        own = slice(cuts[k], cuts[k + 1])
        own_start = start[own] - first[k]
        runs = [{"start": s, "length": n, "period": p} for s, n, p in zip(own_start.tolist(), length[own].tolist(), period[own].tolist())]
        whole = text.tobytes()
        if not runs:
            yield runs, b" ".join(whole.split())
            continue
        depth = np.zeros(len(begins) + 1, dtype=np.int64)
        np.add.at(depth, own_start + period[own], 1)
        np.add.at(depth, own_start + length[own], -1)
        kept = np.cumsum(depth)[:-1] == 0
        yield runs, b" ".join(whole[a:b] for a, b in zip(begins[kept].tolist(), ends[kept].tolist()))


def _batches_of_texts(column: pa.Array) -> Iterator[list[np.ndarray]]:
    texts, size = [], 0
    for text in byte_slices(column):
        if texts and size + len(text) > 6 * WORDS_AT_ONCE:
            yield texts
            texts, size = [], 0
        texts.append(text)
        size += len(text)
    if texts:
        yield texts


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc`` (the input row), its periodic ``runs`` and its text ``collapsed`` to one period of each run.

    Words are runs of anything but ASCII white space.  ``runs`` lists ``start`` (a word number from 0),
    ``length`` and ``period`` of every stretch of 12 words or more that says a phrase at least twice in
    a row, by start, then period.  A word goes if any run holds it behind that run's first period; the
    others are joined by one space.  A null or empty text has no runs and an empty collapsed text.
    Repeated rows are answered alike, and an empty table gives an empty result.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    @F.arrow_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def collapse(text: pa.Array) -> pa.Array:
        found = [one for texts in _batches_of_texts(text) for one in _search(texts)]
        runs = pa.array([runs for runs, _ in found], pa.list_(run))
        return pa.StructArray.from_arrays([runs, pa.array([kept for _, kept in found], pa.binary()).cast("string")], ["runs", "collapsed"])

    text: Column = F.coalesce(docs[text_col], F.lit("")).cast("binary")
    return docs.select(F.struct("*").alias("doc"), collapse(text).alias("found")).select("doc", "found.*")
