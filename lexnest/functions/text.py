"""Scalar column functions for raw dump strings.

Every function maps Columns to a Column with Spark built-ins only, so the expressions stay inside
whole-stage code generation and behave the same with ANSI mode on or off (no plain ``cast`` that
could throw on junk input).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A markup tag; one that spans a line break is kept, and so is a lone '<'.
TAG_PATTERN = "<.+?>"

# A word: a maximal run of Unicode letters and digits.
WORD_PATTERN = "[\\p{L}\\p{N}]+"

# Lenient integers: optional sign, digits, optional '.' and fraction, white space around.
_INT_SHAPE = "^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d*)\\s*$"
_INT_PARTS = "^\\s*([+-]?)(\\d*)"

# Lenient dates: 'YYYY', 'YYYY-M' or 'YYYY-M-D' (one or two digit month and day); a full date may
# be followed by a space or 'T' and anything at all.
_DATE_SHAPE = "(?s)^\\s*(\\d{4})(?:-(\\d{1,2})(?:-(\\d{1,2})(?:[ T].*)?)?)?\\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_present(*cols: Column | str) -> Column:
    """The first non-null value in priority order; an empty string counts as present."""
    return F.coalesce(*[_col(c) for c in cols])


def strip_tags(c: Column | str) -> Column:
    """Delete every markup tag, leaving text, entities and script bodies as they are."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def decode_flag(c: Column | str) -> Column:
    """True for exactly 't'; false for everything else, null included."""
    return _col(c).eqNullSafe(F.lit("t"))


def lenient_int(c: Column | str, to: str = "int") -> Column:
    """Read a raw count as an integer (32-bit unless ``to`` says otherwise), dropping a decimal
    fraction toward zero.

    ' 12 ', '12.7' and '12.' give 12, '-12.7' gives -12, '.5' and '.' give 0; anything else
    ('many', '1e3', '', '1.2.3') and values outside the target range give null.
    """
    s = _col(c)
    sign = F.regexp_extract(s, _INT_PARTS, 1)
    digits = F.regexp_extract(s, _INT_PARTS, 2)
    whole = F.concat(sign, F.lit("0"), digits)
    return F.when(s.rlike(_INT_SHAPE), whole.try_cast(to))


def lenient_date(c: Column | str) -> Column:
    """Read a raw filing date.

    'YYYY' gives January 1 and 'YYYY-M' the first of the month; 'YYYY-M-D' must be a real calendar
    date and may be followed by a space or 'T' and anything.  Everything else gives null.
    """
    s = _col(c)
    year = F.regexp_extract(s, _DATE_SHAPE, 1)
    month = F.regexp_extract(s, _DATE_SHAPE, 2)
    day = F.regexp_extract(s, _DATE_SHAPE, 3)

    def two(part: Column) -> Column:
        return F.lpad(F.when(part == "", F.lit("1")).otherwise(part), 2, "0")

    iso = F.concat_ws("-", year, two(month), two(day))
    return F.when(s.rlike(_DATE_SHAPE), iso.try_cast("date"))


def compose_label(*parts: Column | str) -> Column:
    """Join label parts with single spaces, skipping nulls; all null gives ''."""
    return F.concat_ws(" ", *[_col(p) for p in parts])


def words(c: Column | str) -> Column:
    """The words of a text, lower-cased, as an array in text order (duplicates kept)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)


def squeeze_spaces(c: Column | str) -> Column:
    """ASCII white space trimmed at both ends, and each run of it inside as one space."""
    return F.trim(F.regexp_replace(_col(c), "[ \\t\\n\\x0B\\f\\r]+", " "))


def code_points(c: Column | str) -> Column:
    """Length of a string in Unicode code points."""
    return F.char_length(_col(c))


def array_len(c: Column | str) -> Column:
    """Number of elements of an array, 0 for a null array (whatever the legacy size setting)."""
    a = _col(c)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))
