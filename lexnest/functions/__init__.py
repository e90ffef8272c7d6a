"""Column-level building blocks (Column -> Column), all JVM-side built-ins."""

from lexnest.functions.text import (
    array_len,
    code_points,
    compose_label,
    decode_flag,
    first_present,
    lenient_date,
    lenient_int,
    squeeze_spaces,
    strip_tags,
    words,
    WORD_PATTERN,
)

__all__ = [
    "array_len",
    "code_points",
    "compose_label",
    "decode_flag",
    "first_present",
    "lenient_date",
    "lenient_int",
    "squeeze_spaces",
    "strip_tags",
    "words",
    "WORD_PATTERN",
]
