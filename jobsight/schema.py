"""The postings record: eight nullable text fields, bound by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

# The eight fields of a postings export, in header order.
POSTING_FIELDS = [
    "Title",
    "Company",
    "Location",
    "Type",
    "Level",
    "YearsExp",
    "Country",
    "Skills",
]

POSTINGS_SCHEMA = StructType([StructField(name, StringType(), True) for name in POSTING_FIELDS])

# The value employers use to hide their name.
HIDDEN_COMPANY = "Confidential"


class MissingColumnsError(ValueError):
    """A required column is absent from a table or an export header."""

    def __init__(self, missing: list[str], where: str = "input"):
        self.missing = list(missing)
        super().__init__(f"{where} lacks required column(s): {', '.join(self.missing)}")


def require_columns(df: DataFrame, names: list[str] | None = None, where: str = "input") -> DataFrame:
    """Return ``df`` unchanged after checking that every name is a column of it.

    Names are matched exactly; a missing one raises :class:`MissingColumnsError`
    naming it.  Binding by name, never by position, keeps reordered exports right.
    """
    names = POSTING_FIELDS if names is None else names
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise MissingColumnsError(missing, where)
    return df


def postings_view(df: DataFrame) -> DataFrame:
    """Select the eight posting fields by name, in header order."""
    require_columns(df)
    return df.select(*POSTING_FIELDS)
