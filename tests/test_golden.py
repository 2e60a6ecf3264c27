"""Exact results on a small made-up export with every edge case."""

import pytest

from jobsight.functions.years import parse_years
from jobsight.operators import cleaning, experience, ranking, skills
from jobsight.schema import MissingColumnsError
from jobsight.sources.tables import read_postings_csv

# A made-up export: duplicates, sentinel variants, padded and empty values, odd years.
EDGE_CSV = """Title,Company,Location,Type,Level,YearsExp,Country,Skills
Data Engineer,Acme,Cairo,Full Time,Experienced,3-5 Yrs of Exp,Egypt,"Python, SQL, Spark"
Data Engineer,Acme,Cairo,Full Time,Experienced,3-5 Yrs of Exp,Egypt,"Python, SQL, Spark"
Data Engineer,Acme,Cairo,Full Time,Experienced,3+ Yrs of Exp,Egypt,"Python, SQL, Spark"
Analyst,Confidential,Giza,Full Time,Entry Level,null Yrs of Exp,Egypt,"SQL, Excel"
Analyst,Confidential, Cairo,Part Time,Entry Level,0-1 Yrs of Exp,Egypt,"sql,,SQL,"
Accountant,Confidential,Giza,Full Time,Manager,10+ Yrs of Exp,Egypt,Excel
Designer,confidential,Dubai,Internship,Student,unspecified,UAE,"Figma, ,"
Designer,Globex," ",Full Time,Experienced,1.5-3 Yrs of Exp,UAE,Figma
,Globex,Dubai,Full Time,Manager,2-4 Yrs of Exp,UAE,Sales
Recruiter,"",Dubai,Full Time,Manager,2-4 Yrs of Exp,UAE,Sales
Recruiter,Globex,Dubai
"""


@pytest.fixture(scope="module")
def edge(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("edge") / "jobs.csv"
    path.write_text(EDGE_CSV)
    raw = read_postings_csv(spark, str(path), ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return raw, cleaning.clean_postings(raw)


def as_pairs(df, key):
    return [(r[key], r["count"]) for r in df.orderBy("position").collect()]


def test_row_counts(edge):
    raw, clean = edge
    assert raw.count() == 11
    assert cleaning.complete_rows(raw).count() == 8
    assert clean.count() == 7


def test_company_rankings(edge):
    _, clean = edge
    assert as_pairs(ranking.rank_by_count(clean, "Company"), "Company") == [
        ("Confidential", 3),
        ("Acme", 2),
        ("Globex", 1),
        ("confidential", 1),
    ]
    named = ranking.top_by_count(clean, "Company", 10, exclude="Confidential")
    assert as_pairs(named, "Company") == [("Acme", 2), ("Globex", 1), ("confidential", 1)]


def test_title_and_location_rankings(edge):
    _, clean = edge
    assert as_pairs(ranking.rank_by_count(clean, "Title"), "Title") == [
        ("Analyst", 2),
        ("Data Engineer", 2),
        ("Designer", 2),
        ("Accountant", 1),
    ]
    assert as_pairs(ranking.rank_by_count(clean, "Location"), "Location") == [
        ("Cairo", 2),
        ("Giza", 2),
        (" ", 1),
        (" Cairo", 1),
        ("Dubai", 1),
    ]


def test_skill_tokens(edge):
    _, clean = edge
    assert as_pairs(skills.skill_demand(clean), "Skills") == [
        ("sql", 3),
        (" spark", 2),
        (" sql", 2),
        ("figma", 2),
        ("python", 2),
        (" ", 1),
        (" excel", 1),
        ("excel", 1),
    ]
    assert as_pairs(skills.skill_demand(clean, trim=True), "Skills") == [
        ("sql", 5),
        ("excel", 2),
        ("figma", 2),
        ("python", 2),
        ("spark", 2),
    ]


def test_years_histogram_cohorts_and_k(edge):
    _, clean = edge
    parsed = experience.parse_experience(clean)
    hist = [(r["YearsExp"], r["count"]) for r in experience.jobs_by_experience(parsed).orderBy("position").collect()]
    assert hist == [(None, 1), (0, 2), (1, 1), (3, 2), (10, 1)]
    assert experience.kmeans_k(parsed).first()["k"] == 5
    assert experience.kmeans_k(parsed).first()["years"] == [0, 1, 3, 10]
    assert experience.experience_cohorts(parsed).count() == 6


def test_cleaning_is_idempotent(edge):
    _, clean = edge
    again = cleaning.clean_postings(clean)
    assert sorted(again.collect()) == sorted(clean.collect())


def test_quarantine_and_clean_cover_input(edge):
    raw, _ = edge
    q = cleaning.quarantine_incomplete(raw)
    assert q.count() + cleaning.complete_rows(raw).count() == raw.count()
    missing = sorted(tuple(r["missing_fields"]) for r in q.collect())
    assert missing == [("Company",), ("Title",), ("Type", "Level", "YearsExp", "Country", "Skills")]


@pytest.mark.parametrize(
    "text,years",
    [
        ("1-3 Yrs of Exp", 1),
        ("10+ Yrs of Exp", 10),
        ("null Yrs of Exp", 0),
        ("5", 5),
        ("007", 7),
        ("2.7", 2),
        ("3\n", None),
        ("2.7\r", None),
        ("1.5-3 Yrs", 1),
        ("1.", 1),
        ("NULL", None),
        (" 3", None),
        ("-2", None),
        ("abc", None),
        ("1e2", None),
        ("99999999999", None),
        ("2147483647", 2147483647),
        ("2147483648", None),
        ("١-٣ Yrs of Exp", None),
        ("unspecified", None),
        (None, None),
    ],
)
def test_parse_years(spark, text, years):
    df = spark.createDataFrame([(text,)], "YearsExp string")
    assert df.select(parse_years("YearsExp").alias("y")).first()["y"] == years


def test_missing_column_is_named(spark, tmp_path):
    path = tmp_path / "short.csv"
    path.write_text("Title,Company,Location,Type,Level,YearsExp,Country\na,b,c,d,e,f,g\n")
    with pytest.raises(MissingColumnsError, match="Skills"):
        read_postings_csv(spark, str(path))


def test_reordered_header_binds_by_name(spark, tmp_path):
    path = tmp_path / "reordered.csv"
    path.write_text("Company,Title,Location,Type,Level,YearsExp,Country,Skills,Posted\nAcme,Analyst,Giza,Full Time,Manager,2+,Egypt,SQL,2026\n")
    row = read_postings_csv(spark, str(path)).first()
    assert row["Title"] == "Analyst" and row["Company"] == "Acme" and row["Skills"] == "SQL"


def test_csv_round_trip_cleans_to_the_same_rows(spark, tmp_path):
    """Postings written as CSV and read back by header clean to the same rows."""
    import os

    from jobsight.sources.tables import read_postings

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    raw = read_postings(spark, tables)
    out = str(tmp_path / "export")
    raw.write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).csv(out)
    back = read_postings_csv(spark, out, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, multiLine=True)
    assert back.count() == raw.count()
    assert sorted(cleaning.clean_postings(back).collect()) == sorted(cleaning.clean_postings(raw).collect())
