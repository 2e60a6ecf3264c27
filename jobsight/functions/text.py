"""Text expressions shared by the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (no-break spaces included), as a regex class.
WHITE_SPACE = r"\p{IsWhite_Space}"
_EDGE_SPACE = rf"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"
# A decimal number (optional sign, digits, optional fraction, optional exponent)
# with surrounding white space; the number is captured in group 1.
_PADDED_DECIMAL = rf"^[{WHITE_SPACE}]*([+-]?[0-9]+(?:[.][0-9]*)?(?:[eE][+-]?[0-9]+)?)[{WHITE_SPACE}]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_filled(c: Column | str) -> Column:
    """True when the field is neither NULL nor the empty string.

    White space and the text ``null`` count as filled.
    """
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def all_filled(names: list[str]) -> Column:
    """True when every named field is filled (one conjunction, pushed to the scan)."""
    return reduce(lambda a, b: a & b, [is_filled(n) for n in names])


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def has_edge_white_space(c: Column | str) -> Column:
    return _col(c).rlike(_EDGE_SPACE)


def is_blank(c: Column | str) -> Column:
    """Non-empty text made only of Unicode white space."""
    return _col(c).rlike(rf"^[{WHITE_SPACE}]+$")


def has_non_ascii(c: Column | str) -> Column:
    return _col(c).rlike(r"[^\x00-\x7F]")


def decimal_value(c: Column | str) -> Column:
    """The value as a double when, trimmed, it reads as a decimal number; else NULL.

    One anchored regular expression per value; text that does not start like
    a number fails on its first characters.
    """
    number = F.regexp_extract(_col(c), _PADDED_DECIMAL, 1)
    return F.when(number != F.lit(""), number.try_cast("double"))


def shorten(c: Column | str, width: int = 20) -> Column:
    """Cells longer than ``width`` characters become their first ``width - 3`` plus '...'."""
    c = _col(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(c)


def lower(c: Column | str) -> Column:
    """Lower case by the Unicode mapping, whatever locale the executors run in."""
    return F.collate(F.lower(F.collate(_col(c), "UNICODE")), "UTF8_BINARY")


def tidy(c: Column | str) -> Column:
    """Trim, and collapse inner white space runs to one space."""
    return F.regexp_replace(strip_white_space(c), rf"[{WHITE_SPACE}]+", " ")


def normalize_spacing_and_case(c: Column | str) -> Column:
    """Tidy and lower-case: texts that become equal are spellings of one value."""
    return lower(tidy(c))
