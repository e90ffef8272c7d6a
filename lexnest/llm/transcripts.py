"""Chat formatting: who speaks in a plain-text transcript, and the chat in canonical form.

A hidden Markov model reads the transcript line by line.  A state says which role speaks and whether
the line opens a turn or continues one.  What is seen of a line is its speaker marker, if any, the
blank lines before it, its length and its closing question mark.  All probabilities are counted on
transcripts with known roles, and the Viterbi path gives the most likely turns of a new one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Two states for each role: a line that opens a turn, then one that continues it.
STATES = tuple((role, opens) for role in ROLES for opens in (True, False))

# Names that transcripts give to the speakers of each role.
SPEAKERS = {
    "system": ("system", "instruction", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "prompt", "me"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "model", "agent"),
}
MARKER = re.compile(r"\s*[\[(<*#|]*\s*([^\W\d_]{1,20})\s*[\])>*|]*\s*(?:[:>]|(?<=[\])>*|]))\s*[*]*\s*")
# Sizes of the features below: marker (none, a role's or another name), gap, length and question.
SIZES = (len(ROLES) + 2, 2, 4, 2)


@dataclass(frozen=True)
class SpeakerModel:
    """Log probabilities of first states, state changes and features in each state."""

    first: np.ndarray
    change: np.ndarray
    features: tuple[np.ndarray, ...]


def _marker(line: str) -> tuple[int, int]:
    """Kind of speaker marker a line starts with, and where the text after it begins."""
    m = MARKER.match(line)
    if not m:
        return 0, 0
    for i, role in enumerate(ROLES):
        if m[1].lower() in SPEAKERS[role]:
            return i + 1, m.end()
    return len(ROLES) + 1, 0


def line_features(lines: list[str]) -> np.ndarray:
    """One row of feature values for every line that is not blank."""
    rows, gap = [], 0
    for line in lines:
        if not line.strip():
            gap = 1
            continue
        n = len(line.split())
        rows.append((_marker(line)[0], gap, int(n > 4) + int(n > 12) + int(n > 30), int(line.rstrip().endswith("?"))))
        gap = 0
    return np.array(rows, dtype=np.int64).reshape(-1, len(SIZES))


def fit_speakers(transcripts: DataFrame, text_col: str, states_col: str) -> SpeakerModel:
    """Count the model on transcripts with known states.

    ``states_col`` holds, for each line that is not blank, the place of its state in ``STATES``.
    Rows with a null in either column, or with another number of states than lines, teach nothing.
    """
    n = len(STATES)
    width = 1 + n + sum(SIZES)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((n, width), dtype=np.int64)
        for batch in batches:
            for text, states in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen = line_features(text.split("\n"))
                if not states or None in states or len(states) != len(seen):
                    continue
                table[states[0], 0] += 1
                np.add.at(table, (states[:-1], np.array(states[1:], dtype=np.int64) + 1), 1)
                start = 1 + n
                for feature, size in enumerate(SIZES):
                    np.add.at(table, (states, seen[:, feature] + start), 1)
                    start += size
        rows, columns = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(columns), pa.array(table[rows, columns])], ["s", "c", "n"])

    known = transcripts.select(F.col(text_col).alias("text"), F.col(states_col).cast("array<int>").alias("states")).dropna()
    sums = known.mapInArrow(count, "s bigint, c bigint, n bigint").groupBy("s", "c").agg(F.sum("n").alias("n")).collect()
    table = np.zeros((n, width))
    for row in sums:
        table[row["s"], row["c"]] = row["n"]
    never = table.sum(axis=1) == 0
    table += 0.1
    share = lambda part: np.log(part / part.sum(axis=-1, keepdims=True))
    change = share(table[:, 1 : 1 + n])
    first = share(table[:, 0])
    for i, (role, _) in enumerate(STATES):
        for j, (next_role, opens) in enumerate(STATES):
            if not opens and role != next_role:
                change[i, j] = -np.inf  # only the speaker can continue a turn
    first[[not opens for _, opens in STATES]] = -np.inf
    if not never.all():  # a role that no training text has is not guessed
        first[never] = change[:, never] = -np.inf
    cuts = np.cumsum([1 + n, *SIZES])
    return SpeakerModel(first, change, tuple(share(table[:, a:b]) for a, b in zip(cuts, cuts[1:])))


def best_states(seen: np.ndarray, model: SpeakerModel) -> list[int]:
    """Most likely state of every line (Viterbi); ties go to the earlier state."""
    if not len(seen):
        return []
    likely = sum(table[:, seen[:, i]] for i, table in enumerate(model.features)).T
    score, back = model.first + likely[0], []
    for line in likely[1:]:
        paths = score[:, None] + model.change
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0) + line
    path = [int(score.argmax())]
    for came_from in reversed(back):
        path.append(int(came_from[path[-1]]))
    return path[::-1]


def split_turns(text: str, model: SpeakerModel) -> list[dict[str, str]]:
    """Turns of a transcript with their role, without speaker markers."""
    lines = text.split("\n")
    states = iter(best_states(line_features(lines), model))
    turns: list[tuple[str, list[str]]] = []
    for line in lines:
        if not line.strip():
            if turns:
                turns[-1][1].append("")
            continue
        role, opens = STATES[next(states)]
        if opens:
            turns.append((role, [line[_marker(line)[1] :]]))
        else:
            turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(part).strip()} for role, part in turns]


def parse_transcript(text: Column, model: SpeakerModel) -> Column:
    """Array of ``role`` and ``text``, the turns of a whole transcript; none for a null or blank one."""

    @F.arrow_udf("array<struct<role:string,text:string>>")
    def parse(column: pa.Array) -> pa.Array:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        return pa.array([split_turns(value.as_py() or "", model) for value in column], pa.list_(turn))

    return parse(text)


def render_chat(turns: Column) -> Column:
    """Turns as one training text, each between a line with its role and an end mark."""
    parts = F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("<|end|>\n")))
    return F.array_join(parts, "")
