"""Reference SQL of the page parsing and load jobs, in DuckDB's dialect.

The landed pages are parsed with DuckDB's JSON functions; the statements
share ``PAGE_CTES`` on top of the panel CTEs of ``models_sql``. The run
clock is the newest landing time, as in the jobs.
"""

from __future__ import annotations

from carbonfold.plans.models_sql import TOKENS_SQL, with_ctes
from carbonfold.schemas import EMISSIONS_CHECKED_FIELDS, INDICATORS, NUMBER_PATTERN

_COLUMN_OF = " ".join(f"WHEN '{code}' THEN '{col}'" for code, col in INDICATORS)
_IND = ("renewable_energy_pct", "renewable_electricity_pct", "energy_use_per_capita_kgoe",
        "electricity_access_pct", "urban_population_pct")

PAGE_CTES = f"""
pages AS (
  SELECT *, CASE WHEN http_status = 200 AND body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS doc
  FROM indicator_pages
),
recs AS (
  SELECT page_id, fetch_id, indicator, fetched_at, unnest(json_extract(doc, '$[1][*]')) AS r
  FROM pages WHERE doc IS NOT NULL AND json_type(doc, '$[1]') = 'ARRAY'
),
all_records AS (
  SELECT page_id, fetch_id, indicator, CASE indicator {_COLUMN_OF} END AS indicator_column, fetched_at,
    json_extract_string(r, '$.countryiso3code') AS country_code,
    json_extract_string(r, '$.country.value') AS country_name,
    CAST(json_extract_string(r, '$.date') AS BIGINT) AS year,
    CAST(json_extract_string(r, '$.value') AS DOUBLE) AS value
  FROM recs
),
page_records AS (
  SELECT * FROM all_records WHERE value IS NOT NULL AND country_code IS NOT NULL AND country_code <> ''
),
wm AS (
  SELECT CAST(coalesce(min(m), 1989) AS BIGINT) AS watermark,
    CAST((SELECT year(run_ts) FROM clock) AS BIGINT) AS current_year
  FROM (SELECT max(year) AS m FROM indicators_landed GROUP BY country_code)
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, year, indicator_column
      ORDER BY fetched_at DESC, value DESC, country_name DESC NULLS LAST) AS rn
    FROM page_records
    WHERE length(country_code) = 3
      AND year BETWEEN (SELECT watermark + 1 FROM wm) AND (SELECT current_year FROM wm)
      AND NOT (SELECT watermark >= current_year - 1 FROM wm)
  ) WHERE rn = 1
),
batch AS (
  SELECT country_code,
    max(CASE WHEN indicator_column = 'renewable_energy_pct' THEN country_name END) AS country_name,
    year,
    {", ".join(f"max(CASE WHEN indicator_column = '{c}' THEN value END) AS {c}" for c in _IND)},
    (SELECT run_ts FROM clock) AS _ingested_at
  FROM winners GROUP BY country_code, year
),
existing_latest AS (
  SELECT country_code, country_name, year, {", ".join(_IND)}, _ingested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, year ORDER BY _ingested_at DESC) AS rn
    FROM indicators_landed
  ) WHERE rn = 1
),
upserted AS (
  SELECT * FROM batch
  UNION ALL
  SELECT e.* FROM existing_latest e
  WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.country_code = e.country_code AND b.year = e.year)
),
appended AS (
  SELECT country_code, country_name, year, {", ".join(_IND)}, _ingested_at
  FROM indicators_landed WHERE (SELECT watermark FROM wm) <> 1989 OR NOT EXISTS (SELECT 1 FROM batch)
  UNION ALL
  SELECT * FROM batch
),
facts AS (
  SELECT p.page_id, p.fetch_id, p.indicator, p.date_range, p.page, p.http_status,
    p.doc IS NOT NULL AS usable,
    p.http_status = 200 AND p.doc IS NULL AS invalid,
    CASE WHEN p.doc IS NOT NULL AND json_type(p.doc, '$[0].pages') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
         THEN CAST(json_extract(p.doc, '$[0].pages') AS BIGINT) END AS declared,
    CASE WHEN p.doc IS NOT NULL THEN coalesce(CASE WHEN json_type(p.doc, '$[1]') = 'ARRAY'
         THEN json_array_length(p.doc, '$[1]') END, 0) END AS body_records,
    CASE WHEN p.doc IS NOT NULL THEN coalesce(k.kept, 0) END AS kept
  FROM pages p LEFT JOIN (SELECT page_id, count(*) AS kept FROM page_records GROUP BY page_id) k USING (page_id)
),
per_page AS (
  SELECT fetch_id, page, max(indicator) AS indicator, max(date_range) AS date_range,
    max(CAST(usable AS INTEGER)) AS any_usable, max(declared) AS declared,
    max(CASE WHEN usable THEN kept END) AS kept,
    max(CAST(usable AND body_records = 0 AS INTEGER)) AS any_empty,
    count(*) FILTER (WHERE http_status <> 200) AS failed,
    count(*) FILTER (WHERE invalid) AS invalid
  FROM facts GROUP BY fetch_id, page
),
declared_by_fetch AS (SELECT fetch_id, max(declared) AS pages_declared FROM per_page GROUP BY fetch_id)
"""


def over_pages(select: str) -> str:
    return with_ctes(PAGE_CTES, select)


INDICATOR_PAGE_RECORDS_SQL = over_pages("SELECT * FROM page_records")

INDICATOR_WATERMARK_SQL = over_pages(
    """
SELECT watermark, watermark = 1989 AS is_first_load, watermark >= current_year - 1 AS up_to_date,
  watermark + 1 AS from_year, current_year AS to_year,
  CAST(watermark + 1 AS VARCHAR) || ':' || CAST(current_year AS VARCHAR) AS date_range
FROM wm
"""
)

INDICATOR_BATCH_SQL = over_pages("SELECT * FROM batch")
LOAD_INDICATORS_SQL = over_pages(
    f"""
SELECT * FROM upserted WHERE EXISTS (SELECT 1 FROM batch)
UNION ALL
SELECT country_code, country_name, year, {", ".join(_IND)}, _ingested_at
FROM indicators_landed WHERE NOT EXISTS (SELECT 1 FROM batch)
"""
)
APPEND_INDICATORS_SQL = over_pages("SELECT * FROM appended")

PAGE_COVERAGE_SQL = over_pages(
    """
SELECT p.fetch_id, max(p.indicator) AS indicator, max(p.date_range) AS date_range,
  max(d.pages_declared) AS pages_declared,
  CAST(count(*) FILTER (WHERE any_usable = 1) AS BIGINT) AS pages_landed,
  CAST(CASE WHEN max(d.pages_declared) IS NULL THEN 0 ELSE max(d.pages_declared)
    - count(*) FILTER (WHERE any_usable = 1 AND p.page BETWEEN 1 AND d.pages_declared) END AS BIGINT) AS missing_pages,
  CAST(min(p.page) FILTER (WHERE any_empty = 1) AS BIGINT) AS first_empty_page,
  CAST(coalesce(sum(kept), 0) AS BIGINT) AS records_kept,
  CAST(sum(failed) AS BIGINT) AS failed_attempts,
  CAST(sum(invalid) AS BIGINT) AS invalid_bodies
FROM per_page p JOIN declared_by_fetch d USING (fetch_id)
GROUP BY p.fetch_id
"""
)

PAGE_QUARANTINE_SQL = over_pages(
    """
SELECT * FROM (
  SELECT page_id, fetch_id, indicator, page, http_status, fetched_at,
    CASE WHEN http_status <> 200 THEN 'failed_status'
         WHEN doc IS NULL THEN 'invalid_json'
         WHEN json_type(doc, '$[0].message') IS NOT NULL THEN 'error_message'
         WHEN json_type(doc, '$[1]') IS DISTINCT FROM 'ARRAY' OR json_array_length(doc, '$[1]') = 0
           THEN 'no_records' END AS reason
  FROM pages
) WHERE reason IS NOT NULL
"""
)

INDICATOR_REVISIONS_SQL = over_pages(
    f"""
SELECT w.country_code, w.year, w.indicator_column, c.old_value, w.value AS new_value,
  w.value - c.old_value AS change
FROM winners w
JOIN (UNPIVOT (SELECT country_code, reference_year, {", ".join(_IND)} FROM stg_indicators)
      ON {", ".join(_IND)} INTO NAME indicator_column VALUE old_value) c
  ON c.country_code = w.country_code AND c.reference_year = w.year AND c.indicator_column = w.indicator_column
WHERE c.old_value <> w.value
UNION ALL
SELECT w.country_code, w.year, w.indicator_column, NULL, w.value, NULL
FROM winners w JOIN stg_indicators s ON s.country_code = w.country_code AND s.reference_year = w.year
WHERE CASE w.indicator_column {" ".join(f"WHEN '{c}' THEN s.{c}" for c in _IND)} END IS NULL
"""
)

EMISSIONS_FIELD_REJECTS_SQL = with_ctes(
    "",
    "SELECT source_file, line_no, field, value FROM ("
    + "\nUNION ALL ".join(
        f"SELECT source_file, line_no, '{c}' AS field, {c} AS value FROM co2_landing" for c in EMISSIONS_CHECKED_FIELDS
    )
    + f") WHERE value IS NOT NULL AND value NOT IN ({TOKENS_SQL}) AND NOT regexp_full_match(value, '{NUMBER_PATTERN}')",
)

LOAD_REPORT_SQL = over_pages(
    """
SELECT 'emissions' AS load, CAST((SELECT count(*) FROM co2_landing) AS BIGINT) AS rows_read,
  CAST((SELECT count(*) FROM raw_emissions) AS BIGINT) AS rows_kept,
  CAST((SELECT count(*) FROM raw_emissions) AS BIGINT) AS rows_after
UNION ALL
SELECT 'indicators', CAST((SELECT count(*) FROM page_records) AS BIGINT),
  CAST((SELECT count(*) FROM batch) AS BIGINT),
  CASE WHEN EXISTS (SELECT 1 FROM pages WHERE http_status = 200 AND doc IS NULL) THEN NULL
       WHEN (SELECT count(*) FROM batch) = 0 THEN CAST((SELECT count(*) FROM indicators_landed) AS BIGINT)
       ELSE CAST((SELECT count(*) FROM upserted) AS BIGINT) END
"""
)
