"""Quality rules: a table of thresholds on text statistics, compiled into one projection.

Every statistic is a column expression over the whole text and every rule is a row of numbers, so
a corpus is judged in one scan without shuffles or user functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"
SYMBOL = "[#*$%&|<>]"

# Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Polish and Swedish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "that", "is", "was", "for", "it", "with", "on", "by", "be", "are", "from",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "nicht", "ist", "ein", "eine", "für", "im", "auf",
    "le", "la", "les", "de", "des", "et", "un", "une", "du", "que", "est", "dans", "qui", "pour", "pas", "par",
    "el", "los", "las", "y", "en", "por", "con", "una", "se", "no", "su", "para", "es", "del", "como",
    "il", "di", "che", "per", "non", "sono", "gli", "os", "as", "do", "da", "em", "um", "uma", "não", "com",
    "de", "het", "een", "van", "niet", "dat", "met", "na", "się", "nie", "jest", "że", "och", "att", "det", "som", "på", "är",
)
# Texts with more bytes than this beyond one a character are in another script, which the list does not cover.
OTHER_SCRIPT = 0.25


@dataclass(frozen=True)
class Rule:
    """Texts whose ``measure`` lies outside ``least`` to ``most`` fail the rule ``name``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


# Rules every kept text must meet: enough words, and no more than half of them in repeated phrases.
BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "repeat_word_ratio", most=0.5),
)

# Rules on the form of the text; limits leave ordinary prose of any of the languages untouched.
FORM_RULES = (
    Rule("word_length", "mean_word_chars", least=2, most=12),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("stop_words", "stop_word_ratio", least=0.02),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, not once for each use."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_windows(words: Column, width: int) -> Column:
    """Number of words inside ``width``-word windows that occur more than once in the text."""

    def window(i: Column) -> Column:
        return F.struct(F.xxhash64(*[F.get(words, i + k) for k in range(width)]).alias("hash"), i.alias("place"))

    def covered(ordered: Column) -> Column:
        near = lambda w, k: F.coalesce(F.get(ordered, k)["hash"] == w["hash"], F.lit(False))
        repeats = F.filter(ordered, lambda w, k: near(w, k - 1) | near(w, k + 1))
        places = F.flatten(F.transform(repeats, lambda w: F.array(*[w["place"] + k for k in range(width)])))
        return F.size(F.array_distinct(places))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - width), window)
    return F.when(F.size(words) >= width, _let(F.sort_array(windows), covered)).otherwise(F.lit(0))


def text_measures(text: Column) -> Column:
    """Struct of counts and ratios of a text; a null text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in 3-word windows found more than
    once), and ratios of them.  Ratios of an empty text are 0; the share of stop words is null for a text in
    a script that the stop words do not cover.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
            _repeated_windows(words, 3).cast("long").alias("n_repeat_words"),
        )

    def ratios(m: Column, line: Column, n_symbols: Column) -> Column:
        per_word = lambda n: F.when(m["n_words"] > 0, n / m["n_words"]).otherwise(F.lit(0.0))
        return F.struct(
            m["n_words"].alias("n_words"),
            m["word_chars"].alias("word_chars"),
            n_symbols.alias("n_symbols"),
            line["dup"].alias("n_dup_lines"),
            m["n_repeat_words"].alias("n_repeat_words"),
            per_word(m["word_chars"]).alias("mean_word_chars"),
            per_word(n_symbols).alias("symbols_per_word"),
            F.when(~other_script, per_word(m["n_stop_words"])).alias("stop_word_ratio"),
            per_word(m["n_repeat_words"]).alias("repeat_word_ratio"),
            F.when(line["n"] > 0, line["dup"] / line["n"]).otherwise(F.lit(0.0)).alias("dup_line_ratio"),
        )

    line_counts = _let(
        lines,
        lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")),
    )
    other_script = F.octet_length(text) > (1 + OTHER_SCRIPT) * F.length(text)
    n_symbols = (F.size(F.split(text, SYMBOL)) - 1).cast("long")
    parts = F.struct(_let(words, measures).alias("m"), line_counts.alias("l"), n_symbols.alias("s"))
    return _let(parts, lambda p: ratios(p["m"], p["l"], p["s"]))


def failed_rules(measures: Column, rules: tuple[Rule, ...]) -> Column:
    """Names of the rules that a struct of measures fails, in the order of the table."""

    def fails(rule: Rule) -> Column:
        tests = []
        if rule.least is not None:
            tests.append(measures[rule.measure] < rule.least)
        if rule.most is not None:
            tests.append(measures[rule.measure] > rule.most)
        return F.when(reduce(Column.__or__, tests), F.lit(rule.name))

    return F.filter(F.array(*[fails(rule) for rule in rules]), lambda name: name.isNotNull())


def judge_texts(
    docs: DataFrame,
    text_col: str = "text",
    base_rules: tuple[Rule, ...] = BASE_RULES,
    form_rules: tuple[Rule, ...] = FORM_RULES,
) -> DataFrame:
    """Measure and judge every row: ``doc`` (the input row), ``measures``, ``base_failed``, ``failed``.

    ``failed`` lists all failed rules; a row with none is worth keeping.  A null or empty text has
    no words and fails as too short.  Repeated rows are judged alike, an empty table gives an empty
    result, and the input row stays in a struct of its own, so its column names cannot clash.
    """

    def verdict(m: Column) -> Column:
        return F.struct(
            m.alias("measures"),
            (F.size(failed_rules(m, base_rules)) > 0).alias("base_failed"),
            failed_rules(m, base_rules + form_rules).alias("failed"),
        )

    # One expression holds it all, so a filter on the verdict does not measure the text once per rule.
    judged = docs.select(F.struct("*").alias("doc"), _let(text_measures(docs[text_col]), verdict).alias("verdict"))
    return judged.select("doc", "verdict.*")


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that fail no quality rule, with their columns unchanged."""
    return judge_texts(docs).where(F.size("failed") == 0).select("doc.*")
