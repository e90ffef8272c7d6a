"""Words of a text as numpy arrays: boundaries, 64-bit hashes and hashes of word runs.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return.  Hashes depend only on the words, so equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexnest.operators.graph import require_checkpoint_dir

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_GRAM_BASE = 0xD6E8FEB86659FD93
_powers = np.ones(1, dtype=np.uint64)


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint folder, which every executor shares."""
    require_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)


def byte_slices(column: pa.Array) -> Iterator[np.ndarray]:
    """Each value of a binary Arrow column as a byte array without copying; null as no bytes."""
    width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=width)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield values[ends[i] : ends[i + 1]] if valid[i] else values[:0]


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, 2 * len(_powers), 64), _BASE, dtype=np.uint64)
        grown[0] = 1
        _powers = np.multiply.accumulate(grown)
    return _powers


def words_of(text: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word and its hash; ``lower`` folds A-Z first."""
    inside = np.zeros(len(text) + 2, dtype=np.int8)
    np.logical_not(_IS_SPACE[text], out=inside[1:-1].view(bool))
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, dtype=np.uint64)
    letters = text[inside[1:-1].view(bool)]
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = _BYTE_VALUES[_LOWER[letters] if lower else letters]
    values *= _powers_up_to(int(lengths.max()))[place]
    return starts, ends, mix(np.add.reduceat(values, first))


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words, by joining runs of doubling length."""
    if len(words) < n:
        return words[:0]
    out, done, run, length = None, 0, words, 1
    while True:
        if n & length:
            if out is None:
                out = run
            else:
                size = len(words) - (done + length) + 1
                out = out[:size] * np.uint64(pow(_GRAM_BASE, length, 2**64)) + run[done : done + size]
            done += length
        if 2 * length > n:
            return mix(out[: len(words) - n + 1])
        size = len(words) - 2 * length + 1
        run = run[:size] * np.uint64(pow(_GRAM_BASE, length, 2**64)) + run[length : length + size]
        length *= 2
