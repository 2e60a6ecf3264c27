"""Skill lists: one comma-separated field per posting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobsight.functions import text
from jobsight.functions.text import strip_white_space

SKILL_SEPARATOR = ","


def skill_pieces(skills: Column | str, lower: bool = True) -> Column:
    """All pieces between commas, empty ones included, optionally lower-cased."""
    skills = F.col(skills) if isinstance(skills, str) else skills
    return F.split(text.lower(skills) if lower else skills, SKILL_SEPARATOR, -1)


def skill_tokens(skills: Column | str, trim: bool = False) -> Column:
    """Array of lower-cased skill tokens, empty pieces dropped.

    Untrimmed by default, so ``' sql'`` and ``'sql'`` differ and a lone space
    is a token; with ``trim=True`` surrounding Unicode white space is removed
    first and pieces left empty are dropped.
    """
    pieces = skill_pieces(skills)
    if trim:
        pieces = F.transform(pieces, strip_white_space)
    return F.filter(pieces, lambda t: F.length(t) > 0)
