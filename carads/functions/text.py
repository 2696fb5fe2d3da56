"""Text rules shared by the extraction jobs, as JVM-side column expressions.

Listing text mixes French, Arabic and Darija with no-break and thin spaces and
Arabic-Indic digits. Java's default ``\\s`` and ``\\d`` are ASCII-only, so every
pattern here spells out its character classes explicitly. The classes are built
from Python's Unicode rules (``str.isspace`` and category ``Nd``), which keeps the
Spark expressions and the plain-Python checks in the tests in agreement.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ranges(code_points: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for cp in code_points:
        if out and out[-1][1] == cp - 1:
            out[-1] = (out[-1][0], cp)
        else:
            out.append((cp, cp))
    return out


def _char_class_body(code_points: list[int]) -> str:
    parts = []
    for lo, hi in _ranges(code_points):
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "".join(parts)


_WHITESPACE_POINTS = [cp for cp in range(sys.maxunicode + 1) if chr(cp).isspace()]
_DIGIT_POINTS = [cp for cp in range(sys.maxunicode + 1) if unicodedata.category(chr(cp)) == "Nd"]

#: Body of a regex character class matching Unicode white space (no-break and thin spaces included).
WS = _char_class_body(_WHITESPACE_POINTS)
#: Body of a regex character class matching any Unicode decimal digit.
DIGIT = _char_class_body(_DIGIT_POINTS)

#: Every non-ASCII decimal digit, and (below) the ASCII digit of the same value, for ``translate``.
NON_ASCII_DIGITS = "".join(chr(cp) for cp in _DIGIT_POINTS if cp > 0x7F)
ASCII_EQUIVALENTS = "".join(str(unicodedata.digit(chr(cp))) for cp in _DIGIT_POINTS if cp > 0x7F)

#: Moroccan phone number: prefix (+212, 00212 or 0, tried in that order), optional white
#: space, one ASCII digit 5-7, then eight digits each optionally preceded by white space,
#: dots or hyphens. No word boundaries, so it also fires inside longer digit runs.
PHONE_PATTERN = f"(?:\\+212|00212|0)[{WS}]*[5-7](?:[{WS}.\\-]*[{DIGIT}]){{8}}"

#: Placeholder written in place of each phone number.
PHONE_PLACEHOLDER = "[PHONE]"

#: Distance text: the first whole run of digits, white space, dots and commas followed by
#: "km" in any case (the Kelvin sign folds to "k" as well). A run is tried once, from its start.
DISTANCE_PATTERN = f"(?<![{DIGIT}{WS}.,])([{DIGIT}{WS}.,]++)[kK\\x{{212A}}][mM]"


def ascii_digits(col: Column) -> Column:
    """Replace every Unicode decimal digit by the ASCII digit of the same value."""
    return F.translate(col, NON_ASCII_DIGITS, ASCII_EQUIVALENTS)


def digits_only(col: Column) -> Column:
    """Keep only the decimal digits of ``col`` (any script), as ASCII digits."""
    return ascii_digits(F.regexp_replace(col, f"[^{DIGIT}]", ""))


def digits_to_long(col: Column) -> Column:
    """Read all decimal digits of ``col``, in order, as a bigint; NULL when it has none."""
    d = digits_only(col)
    return F.when(d != "", d.try_cast("bigint"))


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space from both ends of ``col``."""
    return F.regexp_replace(col, f"\\A[{WS}]+|[{WS}]+\\z", "")


def is_blank(col: Column) -> Column:
    """True when ``col`` is empty or only white space."""
    return col.rlike(f"\\A[{WS}]*\\z")


def parse_distance(text: Column) -> Column:
    """Whole kilometres from free distance text, or NULL.

    The first match of the distance pattern is taken and only its digits are kept,
    so ``12.5 km`` reads as 125 and a range ``100 000 - 109 999 km`` as its upper end.
    """
    run = F.regexp_extract(text, DISTANCE_PATTERN, 1)
    digits = digits_only(run)
    return F.when(text.isNotNull() & (digits != ""), digits.try_cast("bigint"))


def redact_phones(text: Column) -> Column:
    """Replace every phone number by the placeholder; NULL or empty text gives NULL."""
    return F.when(text.isNotNull() & (text != ""), F.regexp_replace(text, PHONE_PATTERN, PHONE_PLACEHOLDER))


def count_phones(text: Column) -> Column:
    """Number of non-overlapping phone-number matches, scanning left to right."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(PHONE_PATTERN), 0)), F.lit(0))
