"""Reference SQL of the model chain, in DuckDB's dialect, over the landed tables.

Each constant states in plain SQL what one model returns, reading the tables
``co2_landing`` and ``indicators_landed`` as views. The tests run the Spark
jobs and these statements on the same files and compare the results. The
statements share one chain of CTEs, ``PANEL_CTES``; the run stamp is the
newest landing time of the landed emissions lines and indicator pages, as in
the jobs' default clock.
"""

from __future__ import annotations

from carbonfold.schemas import (
    EMISSIONS_LOOSE_TEXT,
    EMISSIONS_MEASURES,
    EMISSIONS_TEXT,
    FIRST_STAGED_YEAR,
    MISSING_TOKENS,
    PSEUDO_CODE_PATTERN,
)

# The missing-value tokens as a SQL list.
TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _typed(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR {col} IN ({TOKENS_SQL}) THEN NULL ELSE CAST({col} AS DOUBLE) END AS {col}"


def _loose(col: str) -> str:
    return f"CASE WHEN {col} IN ({TOKENS_SQL}) THEN NULL ELSE {col} END AS {col}"


_MEASURES = ",\n    ".join(_typed(c) for c in EMISSIONS_MEASURES)
_TEXT = ", ".join(_loose(c) for c in EMISSIONS_TEXT)
_LOOSE = ",\n    ".join(_loose(c) for c in EMISSIONS_LOOSE_TEXT)

# All fields of a landed line as the load types them.
TYPED_FIELDS_SQL = f"""{_TEXT},
    CASE WHEN year IS NULL OR year IN ({TOKENS_SQL}) THEN NULL ELSE CAST(CAST(year AS DOUBLE) AS BIGINT) END AS year,
    {_MEASURES},
    {_LOOSE}"""

PANEL_CTES = f"""
clock AS (
  SELECT greatest((SELECT max(landed_at) FROM co2_landing), (SELECT max(landed_at) FROM indicator_pages)) AS run_ts
),
raw_emissions AS (
  SELECT {TYPED_FIELDS_SQL},
    (SELECT run_ts FROM clock) AS _ingested_at
  FROM co2_landing
  WHERE iso_code IS NOT NULL AND iso_code NOT IN ({TOKENS_SQL})
),
stg_emissions AS (
  SELECT iso_code AS country_code, country AS country_name, year AS reference_year,
    population, gdp AS gdp_usd, co2 AS co2_mt, co2_per_capita AS co2_per_capita_t, co2_per_gdp,
    coal_co2 AS coal_co2_mt, oil_co2 AS oil_co2_mt, gas_co2 AS gas_co2_mt,
    land_use_change_co2 AS land_use_change_co2_mt, other_industry_co2 AS other_industry_co2_mt,
    consumption_co2 AS consumption_co2_mt, consumption_co2_per_capita AS consumption_co2_per_capita_t,
    trade_co2 AS trade_co2_mt, share_global_co2 AS share_global_co2_pct, co2_per_unit_energy, _ingested_at
  FROM raw_emissions
  WHERE iso_code NOT LIKE '{PSEUDO_CODE_PATTERN}' AND year >= {FIRST_STAGED_YEAR}
),
stg_indicators AS (
  SELECT country_code, country_name, year AS reference_year, renewable_energy_pct,
    renewable_electricity_pct, energy_use_per_capita_kgoe, electricity_access_pct,
    urban_population_pct, _ingested_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code, year ORDER BY _ingested_at DESC) AS rn
    FROM indicators_landed WHERE country_code IS NOT NULL
  ) WHERE rn = 1
),
country_profile AS (
  SELECT e.country_code, e.country_name, e.reference_year, e.population, e.gdp_usd,
    e.gdp_usd / e.population AS gdp_per_capita_usd, e.co2_per_unit_energy,
    i.renewable_energy_pct, i.renewable_electricity_pct, i.energy_use_per_capita_kgoe,
    i.electricity_access_pct, i.urban_population_pct,
    CASE WHEN coalesce(i.renewable_energy_pct, 0) >= 50 THEN 'high_renewable'
         WHEN coalesce(i.renewable_energy_pct, 0) >= 20 THEN 'transitioning'
         ELSE 'fossil_dependent' END AS energy_profile
  FROM stg_emissions e
  LEFT JOIN stg_indicators i
    ON e.country_code = i.country_code AND e.reference_year = i.reference_year
  WHERE e.population > 0
),
emissions_by_source AS (
  SELECT country_code, country_name, reference_year, co2_mt, coal_co2_mt, oil_co2_mt, gas_co2_mt,
    land_use_change_co2_mt, other_industry_co2_mt,
    coal_co2_mt / nullif(co2_mt, 0) AS coal_share,
    oil_co2_mt / nullif(co2_mt, 0) AS oil_share,
    gas_co2_mt / nullif(co2_mt, 0) AS gas_share,
    land_use_change_co2_mt / nullif(co2_mt, 0) AS land_use_share,
    coalesce(coal_co2_mt, 0) + coalesce(oil_co2_mt, 0) + coalesce(gas_co2_mt, 0) AS fossil_co2_mt,
    (coalesce(coal_co2_mt, 0) + coalesce(oil_co2_mt, 0) + coalesce(gas_co2_mt, 0)) / nullif(co2_mt, 0) AS fossil_share,
    coalesce(consumption_co2_mt, 0) - co2_mt AS emissions_trade_gap_mt
  FROM stg_emissions WHERE co2_mt IS NOT NULL
),
fct_emissions AS (
  SELECT md5(p.country_code || '-' || CAST(p.reference_year AS VARCHAR)) AS emission_id,
    p.country_code, p.country_name, p.reference_year, p.population, p.gdp_usd,
    p.gdp_per_capita_usd, p.energy_profile, s.co2_mt, s.fossil_co2_mt, s.fossil_share,
    s.coal_co2_mt, s.oil_co2_mt, s.gas_co2_mt, s.land_use_change_co2_mt, s.coal_share,
    s.oil_share, s.gas_share, s.emissions_trade_gap_mt, (SELECT run_ts FROM clock) AS updated_at
  FROM country_profile p
  JOIN emissions_by_source s
    ON p.country_code = s.country_code AND p.reference_year = s.reference_year
),
trend_base AS (
  SELECT *,
    lag(co2_mt) OVER w AS prev_co2,
    lag(fossil_share) OVER w AS prev_share,
    lag(reference_year) OVER w AS prev_year
  FROM fct_emissions
  WINDOW w AS (PARTITION BY country_code ORDER BY reference_year,
    co2_mt ASC NULLS FIRST, fossil_share ASC NULLS FIRST, emission_id ASC NULLS FIRST,
    country_name ASC NULLS FIRST, gdp_per_capita_usd ASC NULLS FIRST, energy_profile ASC NULLS FIRST,
    updated_at ASC NULLS FIRST)
),
fct_trend AS (
  SELECT emission_id, country_code, country_name, reference_year, co2_mt,
    co2_mt - prev_co2 AS co2_yoy_change_mt,
    (co2_mt - prev_co2) / nullif(prev_co2, 0) AS co2_yoy_change_pct,
    fossil_share, fossil_share - prev_share AS fossil_share_yoy_change,
    gdp_per_capita_usd, energy_profile, updated_at
  FROM trend_base
),
fct_ranking AS (
  SELECT country_code, country_name, reference_year, co2_mt, gdp_per_capita_usd, fossil_share,
    energy_profile,
    CAST(rank() OVER (PARTITION BY reference_year ORDER BY co2_mt DESC NULLS LAST) AS BIGINT) AS co2_rank,
    CAST(rank() OVER (PARTITION BY reference_year ORDER BY co2_mt / nullif(population, 0) DESC NULLS LAST) AS BIGINT) AS co2_per_capita_rank,
    CAST(rank() OVER (PARTITION BY reference_year ORDER BY fossil_share DESC NULLS LAST) AS BIGINT) AS fossil_rank,
    population, (SELECT run_ts FROM clock) AS updated_at
  FROM fct_emissions WHERE co2_mt IS NOT NULL
),
dim_country AS (
  SELECT country_code AS country_key, country_name, reference_year AS profile_year, population,
    gdp_usd, gdp_per_capita_usd, energy_profile, co2_per_unit_energy,
    (SELECT run_ts FROM clock) AS updated_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY reference_year DESC,
      country_name DESC NULLS LAST, population DESC NULLS LAST, gdp_usd DESC NULLS LAST,
      gdp_per_capita_usd DESC NULLS LAST, energy_profile DESC NULLS LAST,
      co2_per_unit_energy DESC NULLS LAST) AS rn
    FROM country_profile
  ) WHERE rn = 1
)
"""


def over_panel(select: str) -> str:
    """A statement that selects from the panel CTEs."""
    return f"WITH {PANEL_CTES}\n{select}"


def with_ctes(extra_ctes: str, select: str) -> str:
    """A statement over the panel CTEs followed by ``extra_ctes`` (may be empty)."""
    ctes = PANEL_CTES.rstrip()
    if extra_ctes.strip():
        ctes = ctes + ",\n" + extra_ctes.strip()
    return f"WITH {ctes}\n{select}"


RAW_EMISSIONS_SQL = over_panel("SELECT * FROM raw_emissions")
STG_EMISSIONS_SQL = over_panel("SELECT * FROM stg_emissions")
STG_INDICATORS_SQL = over_panel("SELECT * FROM stg_indicators")
COUNTRY_PROFILE_SQL = over_panel("SELECT * FROM country_profile")
EMISSIONS_BY_SOURCE_SQL = over_panel("SELECT * FROM emissions_by_source")
FCT_EMISSIONS_SQL = over_panel("SELECT * FROM fct_emissions")
FCT_TREND_SQL = over_panel("SELECT * FROM fct_trend")
FCT_RANKING_SQL = over_panel("SELECT * FROM fct_ranking")
DIM_COUNTRY_SQL = over_panel("SELECT * FROM dim_country")
