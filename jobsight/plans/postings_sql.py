"""Reference SQL for the postings reports, in a dialect DuckDB runs.

Each constant states what one report returns over views named ``postings``
(and ``posting_feed`` where used); the tests compare the Spark jobs with them.
They are specifications, not the implementation.
"""

CLEAN_ROWS_SQL = """
WITH clean AS (
  SELECT DISTINCT Title, Company, Location, Type, Level, YearsExp, Country, Skills
  FROM postings
  WHERE Title IS NOT NULL AND Title <> '' AND Company IS NOT NULL AND Company <> ''
    AND Location IS NOT NULL AND Location <> '' AND Type IS NOT NULL AND Type <> ''
    AND Level IS NOT NULL AND Level <> '' AND YearsExp IS NOT NULL AND YearsExp <> ''
    AND Country IS NOT NULL AND Country <> '' AND Skills IS NOT NULL AND Skills <> ''
)
"""

# Lower bound of the experience text: the part before '-', '+' or space.
PARSED_YEARS_EXPR = """
CASE WHEN regexp_extract(YearsExp, '^[^-+ ]*', 0) = 'null' THEN 0
     ELSE TRY_CAST(NULLIF(regexp_extract(regexp_extract(YearsExp, '^[^-+ ]*', 0),
                                         '^([0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER) END
"""

PARSED_ROWS_SQL = (
    CLEAN_ROWS_SQL
    + """, parsed AS (
  SELECT Title, Company, Location, Type, Level, """
    + PARSED_YEARS_EXPR
    + """ AS YearsExp, Country, Skills FROM clean
)
"""
)

CLEAN_POSTINGS_SQL = CLEAN_ROWS_SQL + "SELECT * FROM clean"

PARSED_POSTINGS_SQL = PARSED_ROWS_SQL + "SELECT * FROM parsed"


def _ranking(key: str) -> str:
    return (
        CLEAN_ROWS_SQL
        + f"""SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, {key} ASC) AS BIGINT) AS position,
       {key}, CAST(count(*) AS BIGINT) AS count
FROM clean GROUP BY {key}"""
    )


COMPANY_RANKING_SQL = _ranking("Company")
TITLE_RANKING_SQL = _ranking("Title")
LOCATION_RANKING_SQL = _ranking("Location")
TYPE_RANKING_SQL = _ranking("Type")
LEVEL_RANKING_SQL = _ranking("Level")
COUNTRY_RANKING_SQL = _ranking("Country")

NAMED_COMPANY_TOP10_SQL = (
    CLEAN_ROWS_SQL
    + """, counts AS (SELECT Company, count(*) AS n FROM clean GROUP BY Company)
SELECT CAST(row_number() OVER (ORDER BY n DESC, Company ASC) AS INTEGER) AS position,
       Company, CAST(n AS BIGINT) AS count
FROM counts WHERE Company <> 'Confidential'
ORDER BY n DESC, Company ASC LIMIT 10"""
)

# Lower-casing with the full Unicode mapping: U+0130 becomes 'i' followed by U+0307.
LOWER_SKILLS = "lower(replace(Skills, chr(304), 'i' || chr(775)))"

SKILL_TOKENS_CTE = (
    """, tokens AS (
  SELECT t AS Skills FROM (SELECT unnest(string_split("""
    + LOWER_SKILLS
    + """, ',')) AS t FROM clean) WHERE length(t) > 0
)
"""
)

# Unicode White_Space characters as an RE2 class.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

TRIMMED_SKILL_RANKING_SQL = (
    CLEAN_ROWS_SQL
    + """, pieces AS (
  SELECT regexp_replace(t, '^""" + WHITE_SPACE_CLASS + """+|""" + WHITE_SPACE_CLASS + """+$', '', 'g') AS Skills
  FROM (SELECT unnest(string_split("""
    + LOWER_SKILLS
    + """, ',')) AS t FROM clean)
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Skills ASC) AS BIGINT) AS position,
       Skills, CAST(count(*) AS BIGINT) AS count
FROM pieces WHERE length(Skills) > 0 GROUP BY Skills"""
)

SKILL_RANKING_SQL = (
    CLEAN_ROWS_SQL
    + SKILL_TOKENS_CTE
    + """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Skills ASC) AS BIGINT) AS position,
       Skills, CAST(count(*) AS BIGINT) AS count
FROM tokens GROUP BY Skills"""
)

YEARS_HISTOGRAM_SQL = (
    PARSED_ROWS_SQL
    + """SELECT CAST(row_number() OVER (ORDER BY YearsExp ASC NULLS FIRST) AS BIGINT) AS position,
       YearsExp, CAST(count(*) AS BIGINT) AS count
FROM parsed GROUP BY YearsExp"""
)

EXPERIENCE_COHORTS_SQL = (
    PARSED_ROWS_SQL
    + """SELECT * FROM (
  SELECT CAST(row_number() OVER (PARTITION BY YearsExp ORDER BY Title, Company, Location, Type, Level, Country, Skills) AS INTEGER) AS rank,
         Title, Company, Location, Type, Level, YearsExp, Country, Skills
  FROM parsed WHERE YearsExp IS NOT NULL
) WHERE rank <= 20"""
)

UNPARSABLE_YEARS_SQL = (
    PARSED_ROWS_SQL.replace("SELECT Title, Company, Location, Type, Level, ", "SELECT Title, Company, Location, Type, Level, YearsExp AS raw_years, ")
    + """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, raw_years ASC) AS BIGINT) AS position,
       raw_years AS YearsExp, CAST(count(*) AS BIGINT) AS count
FROM parsed WHERE YearsExp IS NULL GROUP BY raw_years"""
)

QUARANTINE_SQL = """
SELECT Title, Company, Location, Type, Level, YearsExp, Country, Skills,
       list_filter([CASE WHEN Title IS NULL OR Title = '' THEN 'Title' END,
                    CASE WHEN Company IS NULL OR Company = '' THEN 'Company' END,
                    CASE WHEN Location IS NULL OR Location = '' THEN 'Location' END,
                    CASE WHEN Type IS NULL OR Type = '' THEN 'Type' END,
                    CASE WHEN Level IS NULL OR Level = '' THEN 'Level' END,
                    CASE WHEN YearsExp IS NULL OR YearsExp = '' THEN 'YearsExp' END,
                    CASE WHEN Country IS NULL OR Country = '' THEN 'Country' END,
                    CASE WHEN Skills IS NULL OR Skills = '' THEN 'Skills' END], lambda x: x IS NOT NULL) AS missing_fields
FROM postings
WHERE Title IS NULL OR Title = '' OR Company IS NULL OR Company = '' OR Location IS NULL OR Location = ''
   OR Type IS NULL OR Type = '' OR Level IS NULL OR Level = '' OR YearsExp IS NULL OR YearsExp = ''
   OR Country IS NULL OR Country = '' OR Skills IS NULL OR Skills = ''
"""

EXACT_DUPLICATES_SQL = """
SELECT Title, Company, Location, Type, Level, YearsExp, Country, Skills, CAST(count(*) AS BIGINT) AS copies
FROM postings
WHERE Title IS NOT NULL AND Title <> '' AND Company IS NOT NULL AND Company <> ''
  AND Location IS NOT NULL AND Location <> '' AND Type IS NOT NULL AND Type <> ''
  AND Level IS NOT NULL AND Level <> '' AND YearsExp IS NOT NULL AND YearsExp <> ''
  AND Country IS NOT NULL AND Country <> '' AND Skills IS NOT NULL AND Skills <> ''
GROUP BY ALL HAVING count(*) > 1
"""

# Training rows: md5 of '42' and the eight fields joined by U+001F, first 8 hex digits, mod 100 < 80.
TRAIN_FLAG_EXPR = """
(CAST(('0x' || substr(md5(concat_ws(chr(31), '42', Title, Company, Location, Type, Level, YearsExp, Country, Skills)), 1, 8)) AS BIGINT) % 100 < 80)
"""

SPLIT_SQL = CLEAN_ROWS_SQL + "SELECT *, " + TRAIN_FLAG_EXPR + " AS is_train FROM clean"

CLEANING_SUMMARY_SQL = (
    CLEAN_ROWS_SQL
    + """SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM postings) AS raw_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM postings WHERE NOT (
      Title IS NOT NULL AND Title <> '' AND Company IS NOT NULL AND Company <> ''
      AND Location IS NOT NULL AND Location <> '' AND Type IS NOT NULL AND Type <> ''
      AND Level IS NOT NULL AND Level <> '' AND YearsExp IS NOT NULL AND YearsExp <> ''
      AND Country IS NOT NULL AND Country <> '' AND Skills IS NOT NULL AND Skills <> '')) AS incomplete_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM postings WHERE
      Title IS NOT NULL AND Title <> '' AND Company IS NOT NULL AND Company <> ''
      AND Location IS NOT NULL AND Location <> '' AND Type IS NOT NULL AND Type <> ''
      AND Level IS NOT NULL AND Level <> '' AND YearsExp IS NOT NULL AND YearsExp <> ''
      AND Country IS NOT NULL AND Country <> '' AND Skills IS NOT NULL AND Skills <> '')
    - (SELECT count(*) FROM clean) AS duplicate_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM clean) AS clean_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM clean WHERE ("""
    + PARSED_YEARS_EXPR
    + """) IS NULL) AS null_years,
  (SELECT CAST(count(*) AS BIGINT) FROM clean WHERE """
    + TRAIN_FLAG_EXPR
    + """) AS train_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM clean WHERE NOT """
    + TRAIN_FLAG_EXPR
    + """) AS test_rows"""
)

KMEANS_K_SQL = (
    PARSED_ROWS_SQL
    + """SELECT CAST(count(*) AS BIGINT) AS k,
       list_sort(list(YearsExp) FILTER (WHERE YearsExp IS NOT NULL)) AS years
FROM (SELECT DISTINCT YearsExp FROM parsed)"""
)


def _experience_by(key: str) -> str:
    return (
        PARSED_ROWS_SQL
        + f"""SELECT {key}, CAST(count(*) AS BIGINT) AS postings, CAST(count(YearsExp) AS BIGINT) AS with_years,
       min(YearsExp) AS min_years, max(YearsExp) AS max_years, avg(YearsExp) AS avg_years
FROM parsed GROUP BY {key}"""
    )


EXPERIENCE_BY_TITLE_SQL = _experience_by("Title")
EXPERIENCE_BY_COMPANY_SQL = _experience_by("Company")
EXPERIENCE_BY_LEVEL_SQL = _experience_by("Level")

SKILLS_BY_EXPERIENCE_SQL = (
    PARSED_ROWS_SQL
    + """SELECT YearsExp, t AS Skills, CAST(count(*) AS BIGINT) AS count
FROM (SELECT YearsExp, unnest(string_split(""" + LOWER_SKILLS + """, ',')) AS t FROM parsed WHERE YearsExp IS NOT NULL)
WHERE length(t) > 0 GROUP BY ALL"""
)

SKILLS_PER_POSTING_SQL = (
    CLEAN_ROWS_SQL
    + """SELECT CAST(len(list_filter(string_split(""" + LOWER_SKILLS + """, ','), lambda x: length(x) > 0)) AS INTEGER) AS n,
       CAST(count(*) AS BIGINT) AS postings
FROM clean GROUP BY 1"""
)

SKILL_PAIRS_SQL = (
    CLEAN_ROWS_SQL
    + """, posting_tokens AS (
  SELECT DISTINCT id, t FROM (
    SELECT row_number() OVER () AS id, unnest(string_split(""" + LOWER_SKILLS + """, ',')) AS t FROM clean
  ) WHERE length(t) > 0
)
SELECT a.t AS skill_a, b.t AS skill_b, CAST(count(*) AS BIGINT) AS postings
FROM posting_tokens a JOIN posting_tokens b ON a.id = b.id AND a.t < b.t
GROUP BY 1, 2"""
)

CONFIDENTIAL_SHARE_SQL = (
    CLEAN_ROWS_SQL
    + """SELECT Location, CAST(count(*) AS BIGINT) AS postings,
       CAST(count(*) FILTER (WHERE Company = 'Confidential') AS BIGINT) AS confidential,
       count(*) FILTER (WHERE Company = 'Confidential') / count(*) AS share
FROM clean GROUP BY Location"""
)

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Title NULLS FIRST, Company NULLS FIRST, Location NULLS FIRST, Type NULLS FIRST,
                               Level NULLS FIRST, YearsExp NULLS FIRST, Country NULLS FIRST, Skills NULLS FIRST) AS INTEGER) AS position,
  CASE WHEN length(Title) > 20 THEN substr(Title, 1, 17) || '...' ELSE Title END AS Title,
  CASE WHEN length(Company) > 20 THEN substr(Company, 1, 17) || '...' ELSE Company END AS Company,
  CASE WHEN length(Location) > 20 THEN substr(Location, 1, 17) || '...' ELSE Location END AS Location,
  CASE WHEN length(Type) > 20 THEN substr(Type, 1, 17) || '...' ELSE Type END AS Type,
  CASE WHEN length(Level) > 20 THEN substr(Level, 1, 17) || '...' ELSE Level END AS Level,
  CASE WHEN length(YearsExp) > 20 THEN substr(YearsExp, 1, 17) || '...' ELSE YearsExp END AS YearsExp,
  CASE WHEN length(Country) > 20 THEN substr(Country, 1, 17) || '...' ELSE Country END AS Country,
  CASE WHEN length(Skills) > 20 THEN substr(Skills, 1, 17) || '...' ELSE Skills END AS Skills
FROM postings
ORDER BY Title NULLS FIRST, Company NULLS FIRST, Location NULLS FIRST, Type NULLS FIRST,
         Level NULLS FIRST, YearsExp NULLS FIRST, Country NULLS FIRST, Skills NULLS FIRST
LIMIT 20
"""


def _chart(key: str, series: str) -> str:
    return f"""SELECT '{series}' AS series, CAST(position AS INTEGER) AS position, CAST({key} AS VARCHAR) AS label,
       CAST(count AS BIGINT) AS value, count / sum(count) OVER () AS share
FROM ranked WHERE position <= 10"""


def _ranked_cte(key: str, where: str = "") -> str:
    return f""", ranked AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, {key} ASC) AS position, {key}, count(*) AS count
  FROM clean {where} GROUP BY {key}
)
"""


TITLE_CHART_SQL = CLEAN_ROWS_SQL + _ranked_cte("Title") + _chart("Title", "all")
LOCATION_CHART_SQL = CLEAN_ROWS_SQL + _ranked_cte("Location") + _chart("Location", "all")
SKILLS_CHART_SQL = (
    CLEAN_ROWS_SQL
    + SKILL_TOKENS_CTE.replace(", tokens AS", ", tokens AS")
    + """, ranked AS (
  SELECT row_number() OVER (ORDER BY count(*) DESC, Skills ASC) AS position, Skills, count(*) AS count
  FROM tokens GROUP BY Skills
)
"""
    + _chart("Skills", "all")
)
COMPANY_CHARTS_SQL = (
    CLEAN_ROWS_SQL
    + _ranked_cte("Company")
    + """, named AS (
  SELECT row_number() OVER (ORDER BY count DESC, Company ASC) AS position, Company, count
  FROM ranked WHERE Company <> 'Confidential'
)
SELECT 'all' AS series, CAST(position AS INTEGER) AS position, Company AS label, CAST(count AS BIGINT) AS value,
       count / sum(count) OVER () AS share FROM ranked WHERE position <= 10
UNION ALL
SELECT 'named', CAST(position AS INTEGER), Company, CAST(count AS BIGINT), count / sum(count) OVER ()
FROM named WHERE position <= 10"""
)

PIE_SHARES_SQL = COMPANY_CHARTS_SQL.replace("'all' AS series", "'company' AS series").replace(
    "SELECT 'named',", "SELECT 'named_company',"
)

EXPERIENCE_CHART_SQL = (
    PARSED_ROWS_SQL
    + """SELECT CAST(row_number() OVER (ORDER BY YearsExp ASC NULLS FIRST) AS INTEGER) AS position,
       YearsExp AS year, CAST(YearsExp AS VARCHAR) AS label, CAST(count(*) AS BIGINT) AS value
FROM parsed GROUP BY YearsExp ORDER BY YearsExp ASC NULLS FIRST LIMIT 10"""
)

BAR_SERIES_SQL = (
    PARSED_ROWS_SQL
    + SKILL_TOKENS_CTE
    + """, company AS (SELECT Company AS label, count(*) AS value FROM clean GROUP BY 1),
title AS (SELECT Title AS label, count(*) AS value FROM clean GROUP BY 1),
location AS (SELECT Location AS label, count(*) AS value FROM clean GROUP BY 1),
skills AS (SELECT Skills AS label, count(*) AS value FROM tokens GROUP BY 1),
years AS (SELECT YearsExp AS y, count(*) AS value FROM parsed GROUP BY 1),
series AS (
  SELECT 'company' AS series, row_number() OVER (ORDER BY value DESC, label) AS position, label, value FROM company
  UNION ALL
  SELECT 'named_company', row_number() OVER (ORDER BY value DESC, label), label, value FROM company WHERE label <> 'Confidential'
  UNION ALL
  SELECT 'title', row_number() OVER (ORDER BY value DESC, label), label, value FROM title
  UNION ALL
  SELECT 'location', row_number() OVER (ORDER BY value DESC, label), label, value FROM location
  UNION ALL
  SELECT 'skills', row_number() OVER (ORDER BY value DESC, label), label, value FROM skills
  UNION ALL
  SELECT 'experience', row_number() OVER (ORDER BY y ASC NULLS FIRST), CAST(y AS VARCHAR), value FROM years
)
SELECT series, CAST(position AS INTEGER) AS position, label, CAST(value AS BIGINT) AS value FROM series WHERE position <= 10"""
)

CATEGORY_CODES_SQL = (
    CLEAN_ROWS_SQL
    + """SELECT 'Title' AS field, Title AS value, CAST(row_number() OVER (ORDER BY Title) - 1 AS BIGINT) AS code,
       CAST(count(*) AS BIGINT) AS rows FROM clean GROUP BY Title
UNION ALL
SELECT 'Company', Company, CAST(row_number() OVER (ORDER BY Company) - 1 AS BIGINT), CAST(count(*) AS BIGINT)
FROM clean GROUP BY Company"""
)

TITLE_VARIANTS_SQL = (
    CLEAN_ROWS_SQL
    + """, per_title AS (
  SELECT Title, count(*) AS count,
         lower(regexp_replace(regexp_replace(Title, '^""" + WHITE_SPACE_CLASS + """+|""" + WHITE_SPACE_CLASS + """+$', '', 'g'), '""" + WHITE_SPACE_CLASS + """+', ' ', 'g')) AS normalized
  FROM clean GROUP BY Title
)
SELECT normalized, Title, CAST(count AS BIGINT) AS count FROM per_title
WHERE normalized IN (SELECT normalized FROM per_title GROUP BY normalized HAVING count(*) >= 2)"""
)


def _decimal(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({trimmed}, '^[+-]?[0-9]+([.][0-9]*)?([eE][+-]?[0-9]+)?$') "
        f"THEN TRY_CAST({trimmed} AS DOUBLE) END"
    )


def _column_statistics(source: str, with_types: bool) -> str:
    names = ["Title", "Company", "Location", "Type", "Level", "YearsExp", "Country", "Skills"]
    parts = []
    for i, c in enumerate(names):
        types = "'string' AS data_type, true AS nullable, " if with_types else ""
        parts.append(
            f"SELECT {i + 1} AS position, '{c}' AS column_name, {types}CAST(count(*) AS BIGINT) AS row_count, "
            f"CAST(count({c}) AS BIGINT) AS non_null, avg({_decimal(c)}) AS mean, stddev_samp({_decimal(c)}) AS stddev, "
            f"min({c}) AS min_value, max({c}) AS max_value FROM {source}"
        )
    return "\nUNION ALL\n".join(parts)


PROFILE_RAW_SQL = _column_statistics("postings", True)
PROFILE_CLEAN_SQL = CLEAN_ROWS_SQL + _column_statistics("clean", False)
CSV_OVERVIEW_SQL = (
    CLEAN_ROWS_SQL
    + "SELECT 'raw' AS stage, * FROM ("
    + _column_statistics("postings", False)
    + ") UNION ALL SELECT 'clean', * FROM ("
    + _column_statistics("clean", False)
    + ")"
)


SKILL_PAIR_LIFT_SQL = (
    CLEAN_ROWS_SQL
    + """, posting_tokens AS (
  SELECT DISTINCT id, t FROM (
    SELECT row_number() OVER () AS id, unnest(string_split(""" + LOWER_SKILLS + """, ',')) AS t FROM clean
  ) WHERE length(t) > 0
), per_token AS (SELECT t, count(*) AS n FROM posting_tokens GROUP BY t),
pairs AS (
  SELECT a.t AS skill_a, b.t AS skill_b, count(*) AS postings
  FROM posting_tokens a JOIN posting_tokens b ON a.id = b.id AND a.t < b.t GROUP BY 1, 2
), total AS (SELECT count(*) AS n FROM clean)
SELECT skill_a, skill_b, CAST(postings AS BIGINT) AS postings, postings / total.n AS support,
       postings / pa.n AS confidence_ab, postings / pb.n AS confidence_ba,
       postings * total.n / (pa.n * pb.n) AS lift
FROM pairs JOIN per_token pa ON pa.t = skill_a JOIN per_token pb ON pb.t = skill_b, total"""
)

COMPANY_TITLE_MATRIX_SQL = (
    CLEAN_ROWS_SQL
    + """, top AS (
  SELECT Company, row_number() OVER (ORDER BY count(*) DESC, Company) AS company_rank
  FROM clean GROUP BY Company ORDER BY count(*) DESC, Company LIMIT 10
)
SELECT CAST(top.company_rank AS INTEGER) AS company_rank, clean.Company, Title, CAST(count(*) AS BIGINT) AS count
FROM clean JOIN top ON clean.Company = top.Company GROUP BY ALL"""
)

POSTINGS_FOR_YEAR_3_SQL = PARSED_ROWS_SQL + "SELECT * FROM parsed WHERE YearsExp = 3"


def _issue(name: str, test: str) -> str:
    return (
        f"SELECT '{name}' AS issue, CAST(count(*) FILTER (WHERE {test}) AS BIGINT) AS pieces, "
        f"CAST(count(DISTINCT id) FILTER (WHERE {test}) AS BIGINT) AS postings FROM pieces"
    )


_BLANK = f"regexp_full_match(p, '{WHITE_SPACE_CLASS}+')"
SKILL_TOKEN_QUALITY_SQL = (
    CLEAN_ROWS_SQL
    + """, numbered AS (SELECT row_number() OVER () AS id, Skills FROM clean),
pieces AS (SELECT id, unnest(string_split(Skills, ',')) AS p FROM numbered)
"""
    + "\nUNION ALL\n".join(
        [
            _issue("empty", "length(p) = 0"),
            _issue("blank", f"length(p) > 0 AND {_BLANK}"),
            _issue(
                "padded",
                f"length(p) > 0 AND NOT {_BLANK} AND regexp_matches(p, '^{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}$')",
            ),
            _issue("non_ascii", "regexp_matches(p, '[^\\x00-\\x7F]')"),
        ]
    )
    + """
UNION ALL
SELECT 'no_comma_list', CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT) FROM clean
WHERE contains(Skills, ';') AND NOT contains(Skills, ',')"""
)

SKILLS_BY_LOCATION_SQL = (
    CLEAN_ROWS_SQL
    + """, top AS (
  SELECT Location, row_number() OVER (ORDER BY count(*) DESC, Location) AS location_rank
  FROM clean GROUP BY Location ORDER BY count(*) DESC, Location LIMIT 10
), tokens AS (
  SELECT top.location_rank, clean.Location, unnest(string_split(""" + LOWER_SKILLS + """, ',')) AS t
  FROM clean JOIN top ON clean.Location = top.Location
)
SELECT CAST(location_rank AS INTEGER) AS location_rank, Location, t AS Skills, CAST(count(*) AS BIGINT) AS count
FROM tokens WHERE length(t) > 0 GROUP BY ALL"""
)


def _tidy(col: str) -> str:
    edges = f"regexp_replace({col}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"
    return f"regexp_replace({edges}, '{WHITE_SPACE_CLASS}+', ' ', 'g')"


_NAMED = ["Title", "Company", "Location", "Type", "Level", "Country"]

STANDARD_POSTINGS_SQL = (
    PARSED_ROWS_SQL
    + "".join(
        f""", usual_{c} AS (
  SELECT lower(v) AS value, arg_min(v, (-n, v)) AS usual
  FROM (SELECT {_tidy(c)} AS v, count(*) AS n FROM clean GROUP BY 1) WHERE v <> '' GROUP BY 1
)"""
        for c in _NAMED
    )
    + f""", standard AS (
  SELECT {", ".join(f"usual_{c}.usual AS {c}" for c in _NAMED)}, YearsExp,
         list_sort(list_distinct(list_filter(
           list_transform(string_split({LOWER_SKILLS}, ','), lambda t: regexp_replace(t, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')),
           lambda t: t <> ''))) AS Skills
  FROM parsed p {" ".join(f"LEFT JOIN usual_{c} ON usual_{c}.value = lower({_tidy('p.' + c)})" for c in _NAMED)}
)
SELECT Title, Company, Location, Type, Level, YearsExp, Country, Skills, count(*) AS postings FROM standard GROUP BY ALL"""
)
