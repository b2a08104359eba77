"""DuckDB reference SQL for the raw file queries."""

from stargauge.plans.shared_sql import JSON_LINES, RECORDS

TYPED_RECORDS = f"SELECT * EXCLUDE (file_name, line_no) FROM {RECORDS}"

FILE_CHECKS = f"""
SELECT file_name, count(*) AS n_lines, count(record) AS n_records,
       count(*) FILTER (blank) AS n_blank,
       count(*) FILTER (record IS NULL AND NOT blank) AS n_malformed,
       min(line_no) FILTER (record IS NULL) AS first_bad_line,
       count(record) = count(*) AS loadable,
       count(record) FILTER (body IS NULL OR language IS NULL OR stars IS NULL) AS n_incomplete,
       count(*) FILTER (stars NOT IN ('1', '2', '3', '4', '5')) AS n_bad_stars
FROM (SELECT *, regexp_full_match(line, '[ \\t\\r\\n]*') AS blank, record ->> 'review_body' AS body,
             record ->> 'language' AS language, record ->> 'stars' AS stars
      FROM {JSON_LINES})
GROUP BY file_name
"""

KEY_TYPES = f"""
WITH records AS (
    SELECT *, count(*) OVER (PARTITION BY folder) AS n_in_folder
    FROM {JSON_LINES} WHERE record IS NOT NULL),
members AS (SELECT *, unnest(list_distinct(json_keys(record))) AS field FROM records),
counts AS (
    SELECT folder, field, n_in_folder, count(*) AS n_records,
           CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
                     WHEN 'UBIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float'
                     ELSE lower(kind) END AS json_type
    FROM (SELECT *, json_type(record, '/' || field) AS kind FROM members)
    GROUP BY ALL)
SELECT folder, field, json_type, n_records,
       (n_in_folder - sum(n_records) OVER (PARTITION BY folder, field))::BIGINT AS n_missing
FROM counts
"""

FIRST_RECORDS = f"""
SELECT line_id, file_name,
       (row_number() OVER (PARTITION BY file_name ORDER BY line_no))::INT AS record_no,
       review_id, stars, language, review_body
FROM {RECORDS}
QUALIFY record_no <= 1000
"""
