"""Reference SQL (DuckDB dialect) for the building-block jobs."""

from jobsight.plans.models_sql import REGRESSION_FORMULA_SQL, _coded_rows
from jobsight.plans.postings_sql import (
    CLEAN_ROWS_SQL,
    LOWER_SKILLS,
    PARSED_ROWS_SQL,
    TRAIN_FLAG_EXPR,
)

COMPLETE = """Title IS NOT NULL AND Title <> '' AND Company IS NOT NULL AND Company <> ''
  AND Location IS NOT NULL AND Location <> '' AND Type IS NOT NULL AND Type <> ''
  AND Level IS NOT NULL AND Level <> '' AND YearsExp IS NOT NULL AND YearsExp <> ''
  AND Country IS NOT NULL AND Country <> '' AND Skills IS NOT NULL AND Skills <> ''"""

# First piece of the experience text, and the word 'null' replaced by '0'.
HEAD = "string_split_regex(YearsExp, '[-+ ]')[1]"
HEAD_ZERO = f"CASE WHEN {HEAD} = 'null' THEN '0' ELSE {HEAD} END"

PROJECT_COLUMNS_SQL = CLEAN_ROWS_SQL + "SELECT Title, Company, Location FROM clean"
REQUIRE_FIELDS_SQL = "SELECT * FROM postings WHERE " + COMPLETE
EXCLUDE_VALUE_SQL = CLEAN_ROWS_SQL + "SELECT * FROM clean WHERE Company <> 'Confidential'"
FILTER_EQUALS_SQL = PARSED_ROWS_SQL + "SELECT * FROM parsed WHERE YearsExp = 0"
DROP_NULL_ROWS_SQL = PARSED_ROWS_SQL + "SELECT * FROM parsed WHERE YearsExp IS NOT NULL"
DISTINCT_ROWS_SQL = CLEAN_ROWS_SQL + "SELECT * FROM clean"
GROUP_COUNT_SQL = CLEAN_ROWS_SQL + "SELECT Company, CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY Company"

TOKENS_SQL = (
    CLEAN_ROWS_SQL
    + "SELECT unnest(string_split(Skills, ',')) AS token FROM clean"
)
EXPLODE_TOKENS_SQL = TOKENS_SQL
DROP_EMPTY_TOKENS_SQL = "SELECT * FROM (" + TOKENS_SQL + ") WHERE length(token) > 0"
TOKEN_PAIRS_SQL = (
    "SELECT lower(replace(token, chr(304), 'i' || chr(775))) AS Skills, CAST(1 AS BIGINT) AS count FROM ("
    + DROP_EMPTY_TOKENS_SQL
    + ")"
)
GROUP_SUM_SQL = "SELECT Skills, CAST(sum(count) AS BIGINT) AS count FROM (" + TOKEN_PAIRS_SQL + ") GROUP BY Skills"
RENAME_COLUMNS_SQL = GROUP_SUM_SQL

DISTINCT_VALUES_SQL = (
    PARSED_ROWS_SQL
    + """SELECT YearsExp, CAST(row_number() OVER (ORDER BY YearsExp ASC NULLS FIRST) AS BIGINT) AS position
FROM (SELECT DISTINCT YearsExp FROM parsed)"""
)

TOP_K_SQL = (
    CLEAN_ROWS_SQL
    + """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Title) AS INTEGER) AS position, Title,
       CAST(count(*) AS BIGINT) AS count
FROM clean GROUP BY Title ORDER BY count(*) DESC, Title LIMIT 10"""
)

SPLIT_REGEX_SQL = CLEAN_ROWS_SQL + "SELECT YearsExp, string_split_regex(YearsExp, '[-+ ]') AS parts FROM clean"
SPLIT_DELIMITED_SQL = CLEAN_ROWS_SQL + "SELECT Skills, string_split(Skills, ',') AS pieces FROM clean"
ARRAY_ITEM_SQL = CLEAN_ROWS_SQL + f"SELECT YearsExp, {HEAD} AS head FROM clean"
REPLACE_SENTINEL_SQL = CLEAN_ROWS_SQL + f"SELECT YearsExp, {HEAD_ZERO} AS head FROM clean"
LENIENT_INT_CAST_SQL = (
    CLEAN_ROWS_SQL
    + f"SELECT YearsExp, TRY_CAST(NULLIF(regexp_extract({HEAD_ZERO}, '^([0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) AS years FROM clean"
)
LOWERCASE_SQL = CLEAN_ROWS_SQL + f"SELECT Skills, {LOWER_SKILLS} AS lower FROM clean"

LABEL_CAST_SQL = (
    PARSED_ROWS_SQL
    + """SELECT CAST(row_number() OVER (ORDER BY YearsExp ASC NULLS FIRST) AS BIGINT) AS position,
       CAST(YearsExp AS VARCHAR) AS label, CAST(count(*) AS BIGINT) AS count
FROM parsed GROUP BY YearsExp"""
)

ROW_ID_SQL = CLEAN_ROWS_SQL + "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_ids FROM clean"

TRAIN_TEST_SPLIT_SQL = (
    CLEAN_ROWS_SQL + "SELECT " + TRAIN_FLAG_EXPR + " AS is_train, CAST(count(*) AS BIGINT) AS rows FROM clean GROUP BY 1"
)

ROW_COUNT_SQL = (
    CLEAN_ROWS_SQL
    + """, flags AS (SELECT """
    + TRAIN_FLAG_EXPR
    + """ AS t FROM clean)
SELECT 'raw' AS stage, CAST((SELECT count(*) FROM postings) AS BIGINT) AS rows
UNION ALL SELECT 'clean', CAST((SELECT count(*) FROM clean) AS BIGINT)
UNION ALL SELECT 'train', CAST((SELECT count(*) FROM flags WHERE t) AS BIGINT)
UNION ALL SELECT 'test', CAST((SELECT count(*) FROM flags WHERE NOT t) AS BIGINT)"""
)

LINREG_FIT_SQL = _coded_rows("Title", "TitleID") + "SELECT slope, intercept, n_train FROM fit"

ROUND_HALF_CEILING_SQL = (
    "SELECT target, slope, slope_rounded, intercept, intercept_rounded FROM (" + REGRESSION_FORMULA_SQL + ")"
)

ASSEMBLE_FEATURES_SQL = (
    PARSED_ROWS_SQL
    + "SELECT Title, Company, Location, Type, Level, YearsExp, Country, Skills, CAST(YearsExp AS DOUBLE) AS feature FROM parsed WHERE YearsExp IS NOT NULL"
)
