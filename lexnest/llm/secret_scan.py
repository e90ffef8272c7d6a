"""Secret scans with a trigram index.

Every rule is a regular expression.  Its parse tree tells which three-byte strings a match must
contain, as a Boolean query.  A block of documents is indexed by those trigrams only; a rule's query
intersects and joins their posting lists, and its expression then runs on the documents found.  A
rule that needs no trigram runs on every document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache
from itertools import product
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexnest.llm.word_arrays import byte_slices

SPANS = "array<struct<kind:string,start:int,end:int>>"
# Alternatives of a literal part that are spelled out before it counts as unknown text.
MAX_SPELLINGS = 64
# Bytes of text indexed together.
BLOCK_BYTES = 4_000_000


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters or more are secrets.

    Patterns match by ASCII rules: classes such as ``\\w`` and ignored case cover ASCII only.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# A private key runs through its END line.  If that is missing, it runs through its header fields and
# through what follows in base64: long runs, and short ones at the end of a line.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    r"|(?:(?:\\[nr]|[\s\"'>|,])*+(?:(?:Proc-Type|DEK-Info|Version|Comment): (?:[^\n\\]|\\(?![nr]))*+"
    r"|[A-Za-z0-9+/=]{20,}+|[A-Za-z0-9+/=]++(?=[\"',]*[^\S\n]*(?:\n|\\[nr]|\Z))))*+)"
)

SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("url_login", r"://[A-Za-z0-9._~%-]{1,64}:[^\s/:@]{3,64}@"),
)

# A query is a trigram code, ("all", queries) or ("any", queries); ("all", ()) holds for every text.
ALWAYS = ("all", ())


def _trigrams(text: str) -> tuple:
    data = "".join(c.lower() if c.isascii() else c for c in text).encode("utf-8", "surrogatepass")
    codes = {data[i] << 16 | data[i + 1] << 8 | data[i + 2] for i in range(len(data) - 2)}
    return ("all", tuple(sorted(codes)))


def _any_of(texts: set[str]) -> tuple:
    queries = {_trigrams(t) for t in texts}
    return ALWAYS if ALWAYS in queries or not queries else ("any", tuple(sorted(queries)))


def _spellings(op, arg) -> set[str] | None:
    """All texts one parsed part can match, or None if they are too many."""
    if op is kinds.LITERAL:
        return {chr(arg)}
    if op is kinds.IN and all(o is kinds.LITERAL for o, _ in arg):
        return {chr(c) for _, c in arg}
    if op is kinds.SUBPATTERN:
        return _texts(arg[3])
    if op is kinds.BRANCH:
        options = [_texts(option) for option in arg[1]]
        return None if None in options else set().union(*options)
    if op is kinds.MAX_REPEAT and arg[1] <= 1:
        once = _texts(arg[2])
        return None if once is None else once | ({""} if arg[0] == 0 else set())
    return {""} if op is kinds.AT else None


def _texts(parts) -> set[str] | None:
    found = {""}
    for op, arg in parts:
        more = _spellings(op, arg)
        if more is None or len(found) * len(more) > MAX_SPELLINGS:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(parts) -> tuple:
    """The trigrams that every match of a parsed expression contains, as a Boolean query."""
    needed, run = [], {""}
    for op, arg in parts:
        more = _spellings(op, arg)
        if more is not None and len(run) * len(more) <= MAX_SPELLINGS:
            run = {a + b for a, b in product(run, more)}
            continue
        needed.append(_any_of(run))
        run = more if more is not None and len(more) <= MAX_SPELLINGS else {""}
        if more is None and op is kinds.SUBPATTERN:
            needed.append(trigram_query(arg[3]))
        elif more is None and op is kinds.BRANCH:
            options = tuple(trigram_query(option) for option in arg[1])
            needed.append(ALWAYS if ALWAYS in options else ("any", options))
        elif more is None and op in (kinds.MAX_REPEAT, kinds.MIN_REPEAT) and arg[0] > 0:
            needed.append(trigram_query(arg[2]))
    needed.append(_any_of(run))
    return ("all", tuple(q for q in needed if q != ALWAYS))


def _codes(query) -> set[int]:
    return {query} if isinstance(query, int) else set().union(*map(_codes, query[1]))


def _search(query, postings: dict[int, np.ndarray], everything: np.ndarray) -> np.ndarray:
    if isinstance(query, int):
        return postings.get(query, everything[:0])
    found = [_search(q, postings, everything) for q in query[1]]
    if query[0] == "any":
        return np.unique(np.concatenate(found))
    result = everything
    for one in sorted(found, key=len):
        result = np.intersect1d(result, one, assume_unique=True)
    return result


@cache
def _compiled(rules: tuple[SecretRule, ...]):
    queries = [trigram_query(parser.parse(rule.pattern, re.ASCII)) for rule in rules]
    codes = np.array(sorted(set().union(*map(_codes, queries))), dtype=np.int32)
    wanted = np.zeros(1 << 24, dtype=bool)
    wanted[codes] = True
    return [re.compile(rule.pattern, re.ASCII) for rule in rules], queries, wanted


_LOWER = np.arange(256, dtype=np.int32)
_LOWER[65:91] += 32


def _index(texts: list[np.ndarray], wanted: np.ndarray) -> dict[int, np.ndarray]:
    """Posting lists (trigram code to places in ``texts``) of the wanted trigrams."""
    gap = np.zeros(2, dtype=np.uint8)  # keeps trigrams from running across two texts
    data = _LOWER[np.concatenate([part for text in texts for part in (text, gap)])]
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    hits = np.flatnonzero(wanted[codes])
    starts = np.cumsum([0] + [len(text) + 2 for text in texts])
    place = np.searchsorted(starts, hits, side="right") - 1
    pairs = np.unique(codes[hits].astype(np.int64) << 32 | place)
    found, first = np.unique(pairs >> 32, return_index=True)
    lists = np.split(pairs & 0xFFFFFFFF, first[1:])
    return dict(zip(found.tolist(), lists))


def scan_block(texts: list[np.ndarray], rules: tuple[SecretRule, ...]) -> list[list[dict]]:
    """Secrets of each UTF-8 text, by start and then by the order of the rules."""
    patterns, queries, wanted = _compiled(rules)
    postings = _index(texts, wanted)
    everything = np.arange(len(texts))
    found: list[list[tuple]] = [[] for _ in texts]
    decoded: dict[int, str] = {}
    for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
        for i in _search(query, postings, everything).tolist():
            text = decoded.get(i)
            if text is None:
                text = decoded[i] = texts[i].tobytes().decode("utf-8", "replace")
            for m in pattern.finditer(text):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found[i].append((m.start(), order, m.end()))
    return [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(spans)] for spans in found]


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = SECRET_RULES) -> Column:
    """Secrets in a whole text: array of ``kind``, ``start``, ``end`` (characters, end exclusive).

    Matches of one rule do not overlap; those of different rules may.  A null or empty text has
    none.
    """

    @F.arrow_udf(SPANS)
    def scan(column: pa.Array) -> pa.Array:
        out, block, size = [], [], 0
        for one in byte_slices(column):
            block.append(one)
            size += len(one)
            if size >= BLOCK_BYTES:
                out += scan_block(block, rules)
                block, size = [], 0
        if block:
            out += scan_block(block, rules)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(out, pa.list_(kind))

    return scan(text.cast("binary"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``; other columns stay as they are.

    Overlapping secrets are masked as one.  Texts without secrets, null included, do not change.
    """

    def cut(text: Column, spans: Column) -> Column:
        start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

        def step(state: Column, span: Column) -> Column:
            before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
            fresh = F.concat(state["out"], before, F.lit(mask))
            return F.struct(
                F.when(span["start"] < state["at"], state["out"]).otherwise(fresh).alias("out"),
                F.greatest(state["at"], span["end"]).alias("at"),
            )

        finish = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
        return F.aggregate(spans, start, step, finish)

    rows = docs.select(F.struct("*").alias("doc"), secret_spans(docs[text_col]).alias("spans"))
    text = F.col("doc").getField(text_col)
    clean = F.when(F.size("spans") > 0, cut(text, F.col("spans"))).otherwise(text)
    return rows.select(*[clean.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns])
