"""Column expressions checked row by row against plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from jobsight.functions.sampling import UNIT_SEPARATOR, split_bucket
from jobsight.functions.skills import skill_tokens
from jobsight.functions.text import (
    decimal_value,
    has_edge_white_space,
    is_blank,
    normalize_spacing_and_case,
    shorten,
    strip_white_space,
)
from jobsight.schema import POSTING_FIELDS


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text,value",
    [("5", 5.0), (" 3", 3.0), ("-2", -2.0), ("1e2", 100.0), ("1.", 1.0), ("+7.25", 7.25), ("\u00a012\u3000", 12.0),
     (".5", None), ("abc", None), ("3-5 Yrs", None), ("1,5", None), ("", None), (None, None)],
)
def test_decimal_value(spark, text, value):
    assert one(spark, text, decimal_value) == value


@pytest.mark.parametrize(
    "text,short",
    [("short", "short"), ("exactly twenty chars", "exactly twenty chars"), ("twenty-one characters", "twenty-one charac..."),
     ("ééééééééééééééééééééé", "ééééééééééééééééé..."), (None, None)],
)
def test_shorten_counts_characters(spark, text, short):
    assert one(spark, text, shorten) == short


def test_white_space_helpers(spark):
    assert one(spark, "\u00a0 sql\t", strip_white_space) == "sql"
    assert one(spark, " \u00a0", is_blank) is True
    assert one(spark, "", is_blank) is False
    assert one(spark, " sql", has_edge_white_space) is True
    assert one(spark, "s ql", has_edge_white_space) is False
    assert one(spark, "  Senior\u00a0 Data   ENGINEER ", normalize_spacing_and_case) == "senior data engineer"


def test_skill_tokens_keep_padding_and_drop_empties(spark):
    assert one(spark, "SQL,, sql ,;x,", skill_tokens) == ["sql", " sql ", ";x"]
    assert one(spark, "SQL,, sql ,;x,", lambda c: skill_tokens(c, trim=True)) == ["sql", "sql", ";x"]


def test_split_bucket_matches_md5_of_the_joined_row(spark):
    # made-up rows, including non-ASCII text
    rows = [
        ("Data Engineer", "Acme", "Cairo", "Full Time", "Experienced", "3-5 Yrs of Exp", "Egypt", "Python, SQL"),
        ("Analyst", "Ünïcode Co", " Giza", "Part Time", "Entry Level", "null Yrs of Exp", "Egypt", "Excel,,"),
    ]
    df = spark.createDataFrame(rows, ", ".join(f"{f} string" for f in POSTING_FIELDS))
    got = [r["b"] for r in df.select(split_bucket(POSTING_FIELDS, 42).alias("b")).collect()]
    want = [int(hashlib.md5(UNIT_SEPARATOR.join(("42",) + r).encode("utf-8")).hexdigest()[:8], 16) % 100 for r in rows]
    assert got == want
