"""Reference SQL (DuckDB dialect) for the export-file header check."""

# The eight required header names, in order.
REQUIRED = "['Title', 'Company', 'Location', 'Type', 'Level', 'YearsExp', 'Country', 'Skills']"

HEADER_CHECK_SQL = f"""
WITH h AS (
  SELECT file_name, max(CASE WHEN line_no = 1 THEN line END) AS header,
         CAST(count(*) FILTER (WHERE line_no > 1) AS BIGINT) AS data_lines
  FROM posting_lines GROUP BY file_name
), c AS (
  SELECT *, string_split(regexp_replace(regexp_replace(header, '^' || chr(65279), ''), '\\r$', ''), ',') AS columns
  FROM h
), l AS (
  SELECT *, list_transform(columns, lambda x: lower(x)) AS lowered FROM c
), m AS (
  SELECT *, list_filter({REQUIRED}, lambda n: NOT list_contains(lowered, lower(n))) AS missing,
         list_transform({REQUIRED}, lambda n: list_position(lowered, lower(n))) AS positions
  FROM l
)
SELECT file_name, starts_with(header, chr(65279)) AS has_bom, columns, missing,
       list_filter(columns, lambda x: NOT list_contains(list_transform({REQUIRED}, lambda n: lower(n)), lower(x))) AS extra,
       (len(missing) = 0 AND positions <> list_sort(positions)) AS reordered,
       len(list_filter({REQUIRED}, lambda n: list_contains(columns, n))) = 8 AS exact_case,
       data_lines
FROM m
"""
