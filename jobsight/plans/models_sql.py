"""Reference SQL (DuckDB dialect) for the model jobs whose results SQL can state."""

from jobsight.plans.postings_sql import CLEAN_ROWS_SQL, PARSED_YEARS_EXPR, TRAIN_FLAG_EXPR


def _coded_rows(field: str, id_name: str) -> str:
    return (
        CLEAN_ROWS_SQL
        + f""", codes AS (
  SELECT v, row_number() OVER (ORDER BY v) - 1 AS code FROM (SELECT DISTINCT {field} AS v FROM clean)
), flagged AS (
  SELECT *, """
        + TRAIN_FLAG_EXPR
        + """ AS is_train FROM clean
), coded AS (
  SELECT Title, Company, Location, Type, Level, """
        + PARSED_YEARS_EXPR
        + f""" AS YearsExp, Country, Skills, is_train, CAST(codes.code AS BIGINT) AS {id_name}
  FROM flagged JOIN codes ON flagged.{field} = codes.v
), fit AS (
  SELECT coalesce(regr_slope({id_name}, YearsExp), 0) AS slope,
         coalesce(regr_intercept({id_name}, YearsExp), avg({id_name})) AS intercept,
         CAST(count(*) AS BIGINT) AS n_train
  FROM coded WHERE is_train AND YearsExp IS NOT NULL
), scored AS (
  SELECT Title, Company, Location, Type, Level, YearsExp, Country, Skills, {id_name},
         slope * YearsExp + intercept AS prediction
  FROM coded, fit WHERE NOT is_train AND YearsExp IS NOT NULL
)
"""
    )


REGRESS_TITLE_SQL = _coded_rows("Title", "TitleID") + "SELECT * FROM scored"
REGRESS_COMPANY_SQL = _coded_rows("Company", "CompanyID") + "SELECT * FROM scored"


def _formula(field: str, id_name: str) -> str:
    return (
        _coded_rows(field, id_name)
        + f"""SELECT '{field}' AS target, slope, intercept,
       CAST(floor(slope + 0.5) AS BIGINT) AS slope_rounded, CAST(floor(intercept + 0.5) AS BIGINT) AS intercept_rounded,
       'y = ' || CAST(floor(slope + 0.5) AS BIGINT) || ' * YearsExp + ' || CAST(floor(intercept + 0.5) AS BIGINT) AS formula,
       n_train
FROM fit"""
    )


REGRESSION_FORMULA_SQL = "(" + _formula("Title", "TitleID") + ") UNION ALL (" + _formula("Company", "CompanyID") + ")"


def _metrics(field: str, id_name: str) -> str:
    return (
        _coded_rows(field, id_name)
        + f"""SELECT '{field}' AS target, CAST(count(*) AS BIGINT) AS n_test,
       sqrt(avg((prediction - {id_name}) ^ 2)) AS rmse, avg(abs(prediction - {id_name})) AS mae,
       CASE WHEN var_pop({id_name}) > 0
            THEN 1 - sum((prediction - {id_name}) ^ 2) / (var_pop({id_name}) * count(*)) END AS r2
FROM scored"""
    )


EVALUATE_REGRESSIONS_SQL = "(" + _metrics("Title", "TitleID") + ") UNION ALL (" + _metrics("Company", "CompanyID") + ")"
