"""Required experience: from text such as ``3-5 Yrs of Exp`` to its lower bound."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text before the first of these characters is the lower bound.
YEARS_SEPARATORS = "[-+ ]"
# The export writes this word when no number was given; it means zero years.
NO_YEARS_WORD = "null"
# A whole number, optionally with a fraction that is cut off.
_NUMBER = r"^([0-9]+)([.][0-9]*)?\z"


def split_years(text: Column | str) -> Column:
    """The experience text split at every '-', '+' or space."""
    text = F.col(text) if isinstance(text, str) else text
    return F.split(text, YEARS_SEPARATORS, -1)


def years_head(text: Column | str) -> Column:
    """The text before the first '-', '+' or space (all of it when there is none)."""
    return F.get(split_years(text), 0)


def replace_no_years(head: Column) -> Column:
    """The word meaning 'no years given' becomes '0'; other text is unchanged."""
    return F.when(head == F.lit(NO_YEARS_WORD), F.lit("0")).otherwise(head)


def lenient_int(text: Column) -> Column:
    """Whole-number part of ASCII digits with an optional fraction, as int; anything else NULL.

    Overflow also gives NULL, and nothing raises under ANSI mode.
    """
    return F.regexp_extract(text, _NUMBER, 1).try_cast("int")


def parse_years(text: Column | str) -> Column:
    """Integer lower bound of an experience text, or NULL.

    ``'3-5 Yrs of Exp'`` gives 3, ``'10+ Yrs'`` 10, ``'null Yrs of Exp'`` 0,
    ``'007'`` 7 and ``'2.7'`` 2.  A leading sign or space, exponents, non-ASCII
    digits and values above the int range give NULL.  Only built-in
    expressions are used, so the parse runs inside generated code.
    """
    return lenient_int(replace_no_years(years_head(text)))
