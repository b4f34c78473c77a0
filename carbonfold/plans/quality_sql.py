"""Reference SQL of the data checks and data-quality reports, in DuckDB's dialect.

Built on the panel CTEs of ``models_sql``; the check bounds are the ones the
layer suites declare.
"""

from __future__ import annotations

from carbonfold.plans.models_sql import with_ctes
from carbonfold.plans.quality import INTERMEDIATE_CHECKS, MART_CHECKS, RANGE_CHECKS, STAGING_CHECKS
from carbonfold.schemas import LANDING_META, LANDING_SCHEMA


def check_failures_sql(check) -> str:
    t, c = check.model, check.column
    if check.kind == "not_null":
        return f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)"
    if check.kind == "accepted_range":
        return f"(SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND ({c} < {check.low} OR {c} > {check.high}))"
    return f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1))"


def _suite(checks) -> str:
    parts = [
        f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, '{c.kind}' AS check_name, "
        f"CAST({check_failures_sql(c)} AS BIGINT) AS failures"
        for c in checks
    ]
    body = "\nUNION ALL ".join(parts)
    return with_ctes(
        "",
        f"SELECT model, column_name, check_name, failures, "
        f"CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status FROM ({body})",
    )


CHECK_STAGING_SQL = _suite(STAGING_CHECKS)
CHECK_INTERMEDIATE_SQL = _suite(INTERMEDIATE_CHECKS)
CHECK_MARTS_SQL = _suite(MART_CHECKS)

CHECK_FAILING_ROWS_SQL = with_ctes(
    "",
    "\nUNION ALL ".join(
        f"SELECT '{c.model}' AS model, '{c.column}' AS column_name, country_code, reference_year, "
        f"CAST({c.column} AS DOUBLE) AS value FROM {c.model} "
        f"WHERE {c.column} IS NOT NULL AND ({c.column} < {c.low} OR {c.column} > {c.high})"
        for c in RANGE_CHECKS
    ),
)

CHECK_FRESHNESS_SQL = with_ctes(
    """
latest AS (
  SELECT 'emissions' AS source, (SELECT max(_ingested_at) FROM raw_emissions) AS max_loaded_at, 24 AS w, 48 AS e
  UNION ALL
  SELECT 'indicators', (SELECT max(_ingested_at) FROM indicators_landed), 365, 730
)""",
    """
SELECT source, max_loaded_at,
  (epoch_us((SELECT run_ts FROM clock)) - epoch_us(max_loaded_at)) / 3600000000.0 AS age_hours,
  CAST(w AS BIGINT) AS warn_after_hours, CAST(e AS BIGINT) AS error_after_hours,
  CASE WHEN max_loaded_at IS NULL THEN 'error'
       WHEN (epoch_us((SELECT run_ts FROM clock)) - epoch_us(max_loaded_at)) / 3600000000.0 <= w THEN 'pass'
       WHEN (epoch_us((SELECT run_ts FROM clock)) - epoch_us(max_loaded_at)) / 3600000000.0 <= e THEN 'warn'
       ELSE 'error' END AS status
FROM latest
""",
)

INDICATOR_KEY_DUPLICATES_SQL = with_ctes(
    "",
    """
SELECT country_code, year, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT _ingested_at) AS BIGINT) AS n_loads,
  CAST(count(DISTINCT {'n': country_name, 'a': renewable_energy_pct, 'b': renewable_electricity_pct,
    'c': energy_use_per_capita_kgoe, 'd': electricity_access_pct, 'e': urban_population_pct}) AS BIGINT) AS n_versions,
  min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM indicators_landed WHERE country_code IS NOT NULL
GROUP BY country_code, year HAVING count(*) > 1
""",
)

EMISSIONS_KEY_DUPLICATES_SQL = with_ctes(
    "",
    """
SELECT country_code, reference_year, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT s) AS BIGINT) AS n_distinct
FROM (SELECT country_code, reference_year, stg_emissions AS s FROM stg_emissions)
GROUP BY country_code, reference_year HAVING count(*) > 1
""",
)

YEAR_GAP_ROWS_SQL = with_ctes(
    """
keys AS (SELECT DISTINCT country_code, reference_year FROM fct_emissions),
prev AS (
  SELECT *, lag(reference_year) OVER (PARTITION BY country_code ORDER BY reference_year) AS previous_year
  FROM keys
)""",
    """
SELECT country_code, reference_year, previous_year, reference_year - previous_year AS gap_years
FROM prev WHERE previous_year < reference_year - 1
""",
)

INDICATOR_COVERAGE_SQL = with_ctes(
    "",
    """
SELECT reference_year, CAST(count(*) AS BIGINT) AS codes,
  CAST(count(renewable_energy_pct) AS BIGINT) AS renewable_energy,
  CAST(count(renewable_electricity_pct) AS BIGINT) AS renewable_electricity,
  CAST(count(energy_use_per_capita_kgoe) AS BIGINT) AS energy_use,
  CAST(count(electricity_access_pct) AS BIGINT) AS electricity_access,
  CAST(count(urban_population_pct) AS BIGINT) AS urban_population
FROM stg_indicators GROUP BY reference_year
""",
)

EMISSIONS_COVERAGE_SQL = with_ctes(
    "",
    """
SELECT reference_year, CAST(count(*) AS BIGINT) AS staged_rows, CAST(count(co2_mt) AS BIGINT) AS with_co2,
  CAST(count(population) AS BIGINT) AS with_population, CAST(count(gdp_usd) AS BIGINT) AS with_gdp,
  CAST(count(consumption_co2_mt) AS BIGINT) AS with_consumption,
  CAST(count(*) FILTER (WHERE coal_co2_mt IS NOT NULL AND oil_co2_mt IS NOT NULL AND gas_co2_mt IS NOT NULL) AS BIGINT)
    AS with_fuel_split
FROM stg_emissions GROUP BY reference_year
""",
)

JOIN_COVERAGE_SQL = with_ctes(
    """
e AS (SELECT country_code, reference_year, count(*) AS n FROM stg_emissions WHERE population > 0
      GROUP BY country_code, reference_year),
i AS (SELECT DISTINCT country_code, reference_year FROM stg_indicators),
k AS (
  SELECT coalesce(e.reference_year, i.reference_year) AS reference_year, e.n, i.country_code IS NOT NULL AS has_i
  FROM e FULL OUTER JOIN i ON e.country_code = i.country_code AND e.reference_year = i.reference_year
)""",
    """
SELECT reference_year, CAST(coalesce(sum(n), 0) AS BIGINT) AS profile_rows,
  CAST(coalesce(sum(CASE WHEN has_i THEN n END), 0) AS BIGINT) AS matched_rows,
  CAST(count(*) FILTER (WHERE n IS NULL) AS BIGINT) AS indicator_only_keys
FROM k GROUP BY reference_year
""",
)

WATERMARK_LAGGARDS_SQL = with_ctes(
    """
per AS (
  SELECT country_code, max(country_name) AS country_name, max(year) AS latest_year, count(*) AS n
  FROM indicators_landed GROUP BY country_code
)""",
    """
SELECT country_code, country_name, latest_year, (SELECT min(latest_year) FROM per) AS watermark,
  CAST(n AS BIGINT) AS rows
FROM per WHERE latest_year = (SELECT min(latest_year) FROM per)
""",
)

UNIT_SPIKES_SQL = with_ctes(
    """
pts AS (
  SELECT country_code, reference_year, max(co2_mt) AS co2_mt FROM stg_emissions WHERE co2_mt > 0 GROUP BY ALL
),
near AS (
  SELECT p.*, b.co2_mt AS previous_co2_mt, a.co2_mt AS next_co2_mt
  FROM pts p
  LEFT JOIN pts b ON b.country_code = p.country_code AND b.reference_year = p.reference_year - 1
  LEFT JOIN pts a ON a.country_code = p.country_code AND a.reference_year = p.reference_year + 1
)""",
    """
SELECT *, co2_mt / greatest(previous_co2_mt, next_co2_mt) AS spike_ratio
FROM near WHERE co2_mt / greatest(previous_co2_mt, next_co2_mt) >= 300
""",
)

_FIELDS = ", ".join(c for c in LANDING_SCHEMA.fieldNames() if c not in LANDING_META)

LANDING_OVERLAP_SQL = with_ctes(
    f"""
per_file AS (
  SELECT source_file, row({_FIELDS}) AS content, count(*) AS n, max(landed_at) AS landed_at
  FROM co2_landing GROUP BY source_file, row({_FIELDS})
),
spread AS (SELECT content, count(*) AS files FROM per_file GROUP BY content)""",
    """
SELECT p.source_file, max(p.landed_at) AS landed_at, CAST(sum(p.n) AS BIGINT) AS lines,
  CAST(coalesce(sum(CASE WHEN s.files > 1 THEN p.n END), 0) AS BIGINT) AS lines_in_other_files,
  CAST(count(*) AS BIGINT) AS distinct_lines
FROM per_file p JOIN spread s ON p.content IS NOT DISTINCT FROM s.content
GROUP BY p.source_file
""",
)
