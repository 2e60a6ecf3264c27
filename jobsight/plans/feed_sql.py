"""Reference SQL (DuckDB dialect) for the crawl-feed jobs and the stored-table jobs."""

from jobsight.plans.models_sql import _coded_rows
from jobsight.plans.postings_sql import (
    CLEAN_ROWS_SQL,
    LOWER_SKILLS,
    PARSED_YEARS_EXPR,
)

EVENTS_CTE = """
WITH ev AS (SELECT DISTINCT * FROM posting_feed)
"""

# UTC day of a timestamp.
DAY_EXPR = "CAST(timezone('UTC', scraped_at) AS DATE)"

COMPLETE_FEED = """Title IS NOT NULL AND Title <> '' AND Company IS NOT NULL AND Company <> ''
    AND Location IS NOT NULL AND Location <> '' AND Type IS NOT NULL AND Type <> ''
    AND Level IS NOT NULL AND Level <> '' AND YearsExp IS NOT NULL AND YearsExp <> ''
    AND Country IS NOT NULL AND Country <> '' AND Skills IS NOT NULL AND Skills <> ''"""

FEED_DEDUP_SQL = "SELECT DISTINCT * FROM posting_feed"

LATE_ARRIVALS_SQL = (
    EVENTS_CTE
    + """, d AS (
  SELECT event_id, posting_ref, scraped_at, received_at,
         (epoch_us(received_at) - epoch_us(scraped_at)) / 1000000.0 AS delay_seconds
  FROM ev WHERE scraped_at IS NOT NULL
)
SELECT *, CASE WHEN delay_seconds > 3600 THEN 'late' ELSE 'early' END AS kind
FROM d WHERE delay_seconds > 3600 OR delay_seconds < 0"""
)

DAILY_NEW_POSTINGS_SQL = (
    EVENTS_CTE
    + f""", timed AS (SELECT *, {DAY_EXPR} AS day FROM ev WHERE scraped_at IS NOT NULL),
firsts AS (
  SELECT posting_ref, arg_min(day, (scraped_at, event_id)) AS day FROM timed GROUP BY posting_ref
),
new AS (SELECT day, count(*) AS n FROM firsts GROUP BY day)
SELECT t.day, CAST(coalesce(max(new.n), 0) AS BIGINT) AS new_postings,
       CAST(count(*) - coalesce(max(new.n), 0) AS BIGINT) AS recrawls,
       CAST(count(DISTINCT CASE WHEN Company IS NOT NULL AND Company <> '' THEN Company END) AS BIGINT) AS companies
FROM timed t LEFT JOIN new ON t.day = new.day
GROUP BY t.day"""
)

POSTING_REVISIONS_SQL = (
    EVENTS_CTE
    + """SELECT posting_ref, CAST(count(*) AS BIGINT) AS versions, min(scraped_at) AS first_scraped, max(scraped_at) AS last_scraped,
       list_filter([
         CASE WHEN count(DISTINCT Title) + (count(*) > count(Title))::INT > 1 THEN 'Title' END,
         CASE WHEN count(DISTINCT Company) + (count(*) > count(Company))::INT > 1 THEN 'Company' END,
         CASE WHEN count(DISTINCT Location) + (count(*) > count(Location))::INT > 1 THEN 'Location' END,
         CASE WHEN count(DISTINCT Type) + (count(*) > count(Type))::INT > 1 THEN 'Type' END,
         CASE WHEN count(DISTINCT Level) + (count(*) > count(Level))::INT > 1 THEN 'Level' END,
         CASE WHEN count(DISTINCT YearsExp) + (count(*) > count(YearsExp))::INT > 1 THEN 'YearsExp' END,
         CASE WHEN count(DISTINCT Country) + (count(*) > count(Country))::INT > 1 THEN 'Country' END,
         CASE WHEN count(DISTINCT Skills) + (count(*) > count(Skills))::INT > 1 THEN 'Skills' END
       ], lambda x: x IS NOT NULL) AS changed_fields
FROM ev GROUP BY posting_ref HAVING count(*) >= 2"""
)

FIRST_SEEN_COMPANIES_SQL = (
    EVENTS_CTE
    + """SELECT Company, min(scraped_at) AS first_seen,
       arg_min(event_id, (scraped_at, event_id)) AS first_event_id, CAST(count(*) AS BIGINT) AS events
FROM ev WHERE scraped_at IS NOT NULL AND Company IS NOT NULL AND Company <> ''
GROUP BY Company"""
)

DAILY_TOP_SKILLS_SQL = (
    EVENTS_CTE
    + f""", tokens AS (
  SELECT day, t AS Skills FROM (
    SELECT {DAY_EXPR} AS day, unnest(string_split({LOWER_SKILLS}, ',')) AS t
    FROM ev WHERE scraped_at IS NOT NULL AND {COMPLETE_FEED}
  ) WHERE length(t) > 0
), counts AS (SELECT day, Skills, count(*) AS n FROM tokens GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, Skills, CAST(n AS BIGINT) AS count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, Skills) AS rank FROM counts
) WHERE rank <= 10"""
)

DAILY_POSTINGS_WINDOWED_SQL = (
    EVENTS_CTE
    + f""", flagged AS (
  SELECT {DAY_EXPR} AS day, posting_ref,
         received_at < (CAST({DAY_EXPR} AS TIMESTAMP) + INTERVAL 72 HOURS) AT TIME ZONE 'UTC' AS ok
  FROM ev WHERE scraped_at IS NOT NULL
)
SELECT day, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS accepted, CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS late,
       CAST(count(DISTINCT posting_ref) FILTER (WHERE ok) AS BIGINT) AS postings
FROM flagged GROUP BY day"""
)

CURRENT_POSTINGS_SQL = (
    EVENTS_CTE
    + """SELECT posting_ref,
       arg_max_null(event_id, (scraped_at IS NOT NULL, scraped_at, event_id)) AS event_id,
       arg_max_null(scraped_at, (scraped_at IS NOT NULL, scraped_at, event_id)) AS scraped_at,
       CAST(count(*) AS BIGINT) AS versions,
       arg_max_null(Title, (scraped_at IS NOT NULL, scraped_at, event_id)) AS Title,
       arg_max_null(Company, (scraped_at IS NOT NULL, scraped_at, event_id)) AS Company,
       arg_max_null(Location, (scraped_at IS NOT NULL, scraped_at, event_id)) AS Location,
       arg_max_null(Type, (scraped_at IS NOT NULL, scraped_at, event_id)) AS Type,
       arg_max_null(Level, (scraped_at IS NOT NULL, scraped_at, event_id)) AS Level,
       arg_max_null(YearsExp, (scraped_at IS NOT NULL, scraped_at, event_id)) AS YearsExp,
       arg_max_null(Country, (scraped_at IS NOT NULL, scraped_at, event_id)) AS Country,
       arg_max_null(Skills, (scraped_at IS NOT NULL, scraped_at, event_id)) AS Skills
FROM ev GROUP BY posting_ref"""
)

SCORE_FEED_EXPERIENCE_SQL = (
    _coded_rows("Title", "TitleID")
    + """, ev AS (SELECT DISTINCT event_id, posting_ref, """
    + PARSED_YEARS_EXPR
    + """ AS YearsExp FROM posting_feed)
SELECT event_id, posting_ref, YearsExp, slope * YearsExp + intercept AS prediction
FROM ev, fit WHERE YearsExp IS NOT NULL"""
)

# The clean rows of the feed's eight posting fields.
FEED_CLEAN_ROWS_SQL = CLEAN_ROWS_SQL.replace("FROM postings", "FROM posting_feed")

STREAM_CLEAN_SQL = FEED_CLEAN_ROWS_SQL + "SELECT * FROM clean"

INCREMENTAL_CLEAN_SQL = (
    """SELECT DISTINCT Title, Company, Location, Type, Level, YearsExp, Country, Skills FROM (
  SELECT Title, Company, Location, Type, Level, YearsExp, Country, Skills FROM postings
  UNION ALL
  SELECT Title, Company, Location, Type, Level, YearsExp, Country, Skills FROM posting_feed
) WHERE """
    + COMPLETE_FEED
)

STREAM_COMPANY_COUNTS_SQL = (
    FEED_CLEAN_ROWS_SQL
    + """SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Company ASC) AS BIGINT) AS position,
       Company, CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY Company"""
)

STREAM_SKILL_COUNTS_SQL = (
    FEED_CLEAN_ROWS_SQL
    + f""", tokens AS (
  SELECT t AS Skills FROM (SELECT unnest(string_split({LOWER_SKILLS}, ',')) AS t FROM clean) WHERE length(t) > 0
)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, Skills ASC) AS BIGINT) AS position,
       Skills, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY Skills"""
)

STREAM_EXPERIENCE_HISTOGRAM_SQL = (
    FEED_CLEAN_ROWS_SQL
    + """, parsed AS (SELECT """
    + PARSED_YEARS_EXPR
    + """ AS YearsExp FROM clean)
SELECT CAST(row_number() OVER (ORDER BY YearsExp ASC NULLS FIRST) AS BIGINT) AS position,
       YearsExp, CAST(count(*) AS BIGINT) AS count FROM parsed GROUP BY YearsExp"""
)

COHORT_EXPORT_SQL = (
    CLEAN_ROWS_SQL
    + """SELECT Title, Company, Location, Type, Level, """
    + PARSED_YEARS_EXPR
    + """ AS YearsExp, Country, Skills FROM clean WHERE ("""
    + PARSED_YEARS_EXPR
    + ") IS NOT NULL"
)

SKILL_TREND_BY_MONTH_SQL = (
    EVENTS_CTE
    + f"""SELECT CAST(date_trunc('month', {DAY_EXPR}) AS DATE) AS month, t AS Skills, CAST(count(*) AS BIGINT) AS count
FROM (
  SELECT scraped_at, unnest(string_split({LOWER_SKILLS}, ',')) AS t
  FROM ev WHERE scraped_at IS NOT NULL AND {COMPLETE_FEED}
) WHERE length(t) > 0 GROUP BY ALL"""
)

#: Every pair of neighbouring months with every token of either.
SKILL_TREND_CHANGE_SQL = (
    "WITH counts AS ("
    + SKILL_TREND_BY_MONTH_SQL
    + """), totals AS (SELECT month, sum(count) AS total FROM counts GROUP BY month),
pairs AS (
  SELECT b.month, a.month AS previous, b.total, a.total AS previous_total
  FROM totals a JOIN totals b ON b.month = CAST(a.month + INTERVAL 1 MONTH AS DATE)
), tokens AS (
  SELECT DISTINCT p.*, c.Skills FROM pairs p JOIN counts c ON c.month IN (p.month, p.previous)
)
SELECT t.month, t.Skills, coalesce(n.count, 0)::BIGINT AS mentions, coalesce(o.count, 0)::BIGINT AS previous_mentions,
       coalesce(n.count, 0) / t.total AS share, coalesce(o.count, 0) / t.previous_total AS previous_share,
       coalesce(n.count, 0) / t.total - coalesce(o.count, 0) / t.previous_total AS change
FROM tokens t
LEFT JOIN counts n ON n.month = t.month AND n.Skills = t.Skills
LEFT JOIN counts o ON o.month = t.previous AND o.Skills = t.Skills
"""
)
