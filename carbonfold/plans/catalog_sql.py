"""Reference SQL of the single-operator jobs, in DuckDB's dialect, over the landed tables."""

from __future__ import annotations

from carbonfold.plans.loads_sql import over_pages
from carbonfold.plans.models_sql import TOKENS_SQL, with_ctes
from carbonfold.plans.quality import INTERMEDIATE_CHECKS, MART_CHECKS, STAGING_CHECKS
from carbonfold.plans.quality_sql import check_failures_sql
from carbonfold.schemas import PSEUDO_CODE_PATTERN

TABLE_SCAN_SQL = "SELECT source_file, line_no, iso_code, year, co2 FROM co2_landing"
DROP_MISSING_CODE_SQL = f"SELECT * FROM co2_landing WHERE iso_code IS NOT NULL AND iso_code NOT IN ({TOKENS_SQL})"
OVERWRITE_SINK_SQL = with_ctes("", "SELECT * FROM raw_emissions")
DROP_PSEUDO_CODES_SQL = with_ctes("", f"SELECT * FROM raw_emissions WHERE iso_code NOT LIKE '{PSEUDO_CODE_PATTERN}'")
YEAR_FLOOR_SQL = with_ctes("", "SELECT * FROM raw_emissions WHERE year >= 1990")
POSITIVE_POPULATION_SQL = with_ctes("", "SELECT * FROM stg_emissions WHERE population > 0")
REPORTED_EMISSIONS_SQL = with_ctes("", "SELECT * FROM stg_emissions WHERE co2_mt IS NOT NULL")
KEEP_OBSERVED_RECORDS_SQL = over_pages(
    "SELECT * FROM all_records WHERE value IS NOT NULL AND country_code IS NOT NULL AND country_code <> ''"
)
KEEP_ISO3_CODES_SQL = over_pages("SELECT * FROM page_records WHERE length(country_code) = 3")
INCREMENTAL_WINDOW_SQL = over_pages(
    "SELECT * FROM page_records WHERE year BETWEEN (SELECT watermark + 1 FROM wm) AND (SELECT current_year FROM wm)"
    " AND (SELECT watermark < current_year - 1 FROM wm)"
)
ENRICH_LEFT_JOIN_SQL = with_ctes(
    "",
    """
SELECT e.country_code, e.reference_year, e.population, e.co2_mt, i.renewable_energy_pct,
  i.renewable_electricity_pct, i.energy_use_per_capita_kgoe, i.electricity_access_pct, i.urban_population_pct
FROM stg_emissions e LEFT JOIN stg_indicators i
  ON e.country_code = i.country_code AND e.reference_year = i.reference_year
""",
)
FACT_INNER_JOIN_SQL = with_ctes(
    "",
    """
SELECT p.country_code, p.reference_year, p.population, p.energy_profile, s.co2_mt, s.fossil_share
FROM country_profile p JOIN emissions_by_source s
  ON p.country_code = s.country_code AND p.reference_year = s.reference_year
""",
)
YOY_CHANGE_SQL = with_ctes("", "SELECT emission_id, country_code, reference_year, co2_yoy_change_mt FROM fct_trend")
YOY_CHANGE_RATIO_SQL = with_ctes("", "SELECT emission_id, country_code, reference_year, co2_yoy_change_pct FROM fct_trend")
SHARE_YOY_CHANGE_SQL = with_ctes(
    "", "SELECT emission_id, country_code, reference_year, fossil_share_yoy_change FROM fct_trend"
)
RANK_BY_TOTAL_SQL = with_ctes("", "SELECT country_code, reference_year, co2_rank FROM fct_ranking")
RANK_PER_CAPITA_SQL = with_ctes("", "SELECT country_code, reference_year, co2_per_capita_rank FROM fct_ranking")
RANK_BY_FOSSIL_SHARE_SQL = with_ctes("", "SELECT country_code, reference_year, fossil_rank FROM fct_ranking")
SOURCE_SHARES_SQL = with_ctes(
    "", "SELECT country_code, reference_year, coal_share, oil_share, gas_share, land_use_share FROM emissions_by_source"
)
FOSSIL_TOTAL_SQL = with_ctes(
    "",
    "SELECT country_code, reference_year, coalesce(coal_co2_mt, 0) + coalesce(oil_co2_mt, 0) "
    "+ coalesce(gas_co2_mt, 0) AS fossil_co2_mt FROM stg_emissions",
)
FOSSIL_SHARE_SQL = with_ctes("", "SELECT country_code, reference_year, fossil_share FROM emissions_by_source")
TRADE_GAP_SQL = with_ctes("", "SELECT country_code, reference_year, emissions_trade_gap_mt FROM emissions_by_source")
GDP_PER_CAPITA_SQL = with_ctes(
    "", "SELECT country_code, reference_year, gdp_usd, population, gdp_per_capita_usd FROM country_profile"
)
ENERGY_PROFILE_SQL = with_ctes(
    "",
    """
SELECT country_code, reference_year, renewable_energy_pct,
  CASE WHEN coalesce(renewable_energy_pct, 0) >= 50 THEN 'high_renewable'
       WHEN coalesce(renewable_energy_pct, 0) >= 20 THEN 'transitioning'
       ELSE 'fossil_dependent' END AS energy_profile
FROM stg_indicators
""",
)
SURROGATE_KEY_SQL = with_ctes(
    "",
    "SELECT country_code, reference_year, md5(country_code || '-' || CAST(reference_year AS VARCHAR)) AS emission_id "
    "FROM stg_emissions",
)
AUDIT_TIMESTAMP_SQL = with_ctes("", "SELECT iso_code, year, _ingested_at FROM raw_emissions")


def _kind_sql(checks, with_layer: dict | None = None) -> str:
    parts = []
    for c in checks:
        layer = f"'{with_layer[c]}' AS layer, " if with_layer else ""
        parts.append(
            f"SELECT {layer}'{c.model}' AS model, '{c.column}' AS column_name, '{c.kind}' AS check_name, "
            f"CAST({check_failures_sql(c)} AS BIGINT) AS failures"
        )
    cols = "layer, " if with_layer else ""
    return with_ctes(
        "",
        f"SELECT {cols}model, column_name, check_name, failures, "
        f"CASE WHEN failures > 0 THEN 'fail' ELSE 'pass' END AS status FROM (" + "\nUNION ALL ".join(parts) + ")",
    )


_ALL = STAGING_CHECKS + INTERMEDIATE_CHECKS + MART_CHECKS
_LAYER = {
    **{c: "staging" for c in STAGING_CHECKS},
    **{c: "intermediate" for c in INTERMEDIATE_CHECKS},
    **{c: "marts" for c in MART_CHECKS},
}
CHECK_NOT_NULL_SQL = _kind_sql([c for c in _ALL if c.kind == "not_null"])
CHECK_UNIQUE_SQL = _kind_sql([c for c in _ALL if c.kind == "unique"])
CHECK_RANGE_SQL = _kind_sql([c for c in _ALL if c.kind == "accepted_range"])
CHECK_SUITE_SQL = _kind_sql(_ALL, _LAYER)
