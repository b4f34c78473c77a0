"""Reference SQL of the business questions, in DuckDB's dialect, over the landed tables.

Built on the panel CTEs of ``models_sql``. The approximate reports have no
statement here: their results are only fixed up to an error bound, which the
tests check against exact ranks and quantiles instead.
"""

from __future__ import annotations

from carbonfold.plans.models_sql import with_ctes as _compose

K = 10

TOP_EMITTERS_SQL = _compose(
    """
firsts AS (
  SELECT country_code, min(reference_year) AS first_year,
    arg_min(co2_mt, reference_year) AS first_co2_mt
  FROM fct_ranking GROUP BY country_code
)""",
    f"""
SELECT r.reference_year, r.co2_rank, r.country_code, r.country_name, r.co2_mt,
  f.first_year, f.first_co2_mt,
  r.co2_mt - f.first_co2_mt AS change_since_first_mt,
  (r.co2_mt - f.first_co2_mt) / nullif(f.first_co2_mt, 0) AS change_since_first_ratio
FROM fct_ranking r JOIN firsts f USING (country_code)
WHERE r.co2_rank <= {K}
""",
)

TREND_SUMMARY_SQL = _compose(
    """
flagged AS (
  SELECT *, CASE WHEN prev_year IS NULL OR prev_year < reference_year THEN 1 ELSE 0 END AS compared,
    co2_mt - prev_co2 AS chg, (co2_mt - prev_co2) / nullif(prev_co2, 0) AS chg_pct
  FROM trend_base
)""",
    """
SELECT country_code,
  arg_max(country_name, (reference_year, compared)) AS country_name,
  CAST(count(*) FILTER (WHERE chg > 0) AS BIGINT) AS rising_years,
  CAST(count(*) FILTER (WHERE chg < 0) AS BIGINT) AS falling_years,
  CAST(count(*) FILTER (WHERE chg = 0) AS BIGINT) AS flat_years,
  max(reference_year) AS latest_year,
  arg_max_null(chg, (reference_year, compared)) AS latest_change_mt,
  arg_max_null(chg_pct, (reference_year, compared)) AS latest_change_pct
FROM flagged GROUP BY country_code
""",
)

FOSSIL_DEPENDENCY_SQL = _compose(
    "",
    """
SELECT country_code, country_name, reference_year AS latest_year, fossil_share, fossil_rank,
  energy_profile, co2_mt
FROM (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY reference_year DESC,
        fossil_share DESC NULLS LAST, co2_mt DESC NULLS LAST, country_name DESC NULLS LAST) AS rn
      FROM fct_ranking) WHERE rn = 1
""",
)

TOP_PER_CAPITA_SQL = _compose(
    "",
    f"""
SELECT reference_year, co2_per_capita_rank, country_code, country_name, co2_mt, population,
  co2_mt * 1e6 / population AS co2_per_capita_t
FROM fct_ranking WHERE co2_per_capita_rank <= {K}
""",
)

TRADE_BALANCE_SQL = _compose(
    "",
    """
SELECT country_code, country_name, reference_year, co2_mt, consumption_co2_mt,
  consumption_co2_mt - coalesce(co2_mt, 0) AS trade_gap_mt,
  CASE WHEN consumption_co2_mt - coalesce(co2_mt, 0) > 0 THEN 'net_importer'
       WHEN consumption_co2_mt - coalesce(co2_mt, 0) < 0 THEN 'net_exporter'
       ELSE 'balanced' END AS trade_position
FROM stg_emissions WHERE consumption_co2_mt IS NOT NULL
""",
)

TOP_RENEWABLES_SQL = _compose(
    """
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY reference_year ORDER BY renewable_energy_pct DESC) AS BIGINT) AS renewable_rank
  FROM country_profile WHERE renewable_energy_pct IS NOT NULL
)""",
    f"""
SELECT reference_year, renewable_rank, country_code, country_name, renewable_energy_pct, energy_profile
FROM ranked WHERE renewable_rank <= {K}
""",
)

_CORR = """CASE WHEN count(*) >= 2 AND stddev_pop({x}) > 0 AND stddev_pop({y}) > 0
    THEN covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y})) END"""

ACCESS_VS_EMISSIONS_SQL = _compose(
    """
pairs AS (
  SELECT p.reference_year, p.electricity_access_pct AS x, s.co2_mt AS y
  FROM country_profile p JOIN emissions_by_source s
    ON p.country_code = s.country_code AND p.reference_year = s.reference_year
  WHERE p.electricity_access_pct IS NOT NULL AND s.co2_mt IS NOT NULL
)""",
    f"""
SELECT reference_year, CAST(count(*) AS BIGINT) AS pair_count, {_CORR.format(x="x", y="y")} AS correlation
FROM pairs GROUP BY reference_year
""",
)

URBANIZATION_VS_ENERGY_SQL = _compose(
    """
pairs AS (
  SELECT reference_year, urban_population_pct AS x, energy_use_per_capita_kgoe AS y
  FROM country_profile
  WHERE urban_population_pct IS NOT NULL AND energy_use_per_capita_kgoe IS NOT NULL
)""",
    f"""
SELECT reference_year, CAST(count(*) AS BIGINT) AS pair_count,
  {_CORR.format(x="x", y="y")} AS correlation,
  CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope,
  CASE WHEN var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS intercept
FROM pairs GROUP BY reference_year
""",
)

CHANGE_SINCE_1990_SQL = _compose(
    "",
    """
SELECT country_code, min(reference_year) AS first_year, arg_min(co2_mt, reference_year) AS first_co2_mt,
  max(reference_year) AS latest_year, arg_max(co2_mt, reference_year) AS latest_co2_mt,
  arg_max(co2_mt, reference_year) - arg_min(co2_mt, reference_year) AS change_mt,
  (arg_max(co2_mt, reference_year) - arg_min(co2_mt, reference_year))
    / nullif(arg_min(co2_mt, reference_year), 0) AS change_ratio
FROM fct_emissions GROUP BY country_code
""",
)

TOP_FOSSIL_DEPENDENT_SQL = _compose(
    "",
    f"""
SELECT reference_year, fossil_rank, country_code, country_name, fossil_share, energy_profile
FROM fct_ranking WHERE fossil_rank <= {K} AND fossil_share IS NOT NULL
""",
)

BIGGEST_YOY_INCREASES_SQL = _compose(
    """
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY reference_year ORDER BY co2_yoy_change_mt DESC) AS BIGINT) AS increase_rank
  FROM fct_trend WHERE co2_yoy_change_mt IS NOT NULL
)""",
    f"""
SELECT reference_year, increase_rank, country_code, country_name, co2_mt, co2_yoy_change_mt, co2_yoy_change_pct
FROM ranked WHERE increase_rank <= {K}
""",
)

RANK_MOVERS_SQL = _compose(
    """
keys AS (SELECT DISTINCT country_code, reference_year, co2_rank FROM fct_ranking),
prev AS (
  SELECT *, lag(reference_year) OVER w AS previous_year, lag(co2_rank) OVER w AS previous_rank
  FROM keys WINDOW w AS (PARTITION BY country_code ORDER BY reference_year, co2_rank)
)""",
    """
SELECT country_code, reference_year, co2_rank, previous_year, previous_rank,
  previous_rank - co2_rank AS rank_change
FROM prev WHERE previous_year IS NOT NULL
""",
)

PROFILE_TRANSITIONS_SQL = _compose(
    """
keys AS (SELECT DISTINCT country_code, reference_year, energy_profile FROM country_profile),
prev AS (
  SELECT *, lag(reference_year) OVER w AS previous_year, lag(energy_profile) OVER w AS from_profile
  FROM keys WINDOW w AS (PARTITION BY country_code ORDER BY reference_year, energy_profile)
)""",
    """
SELECT country_code, reference_year, previous_year, from_profile, energy_profile AS to_profile
FROM prev WHERE previous_year IS NOT NULL AND from_profile <> energy_profile
""",
)

PROFILE_COUNTS_BY_YEAR_SQL = _compose(
    "",
    """
SELECT reference_year, energy_profile, CAST(count(DISTINCT country_code) AS BIGINT) AS areas
FROM country_profile GROUP BY reference_year, energy_profile
""",
)

PEAK_EMISSIONS_SQL = _compose(
    """
per AS (
  SELECT country_code, max(co2_mt) AS peak_co2_mt,
    arg_max(reference_year, (co2_mt, -reference_year)) AS peak_year,
    max(reference_year) AS latest_year, arg_max(co2_mt, reference_year) AS latest_co2_mt
  FROM fct_emissions GROUP BY country_code
)""",
    """
SELECT country_code, peak_year, peak_co2_mt, latest_year, latest_co2_mt,
  (peak_co2_mt - latest_co2_mt) / nullif(peak_co2_mt, 0) AS below_peak_ratio
FROM per
""",
)

DECLINE_STREAKS_SQL = _compose(
    """
pts AS (SELECT DISTINCT country_code, reference_year, co2_mt FROM fct_emissions),
flag AS (
  SELECT *, coalesce(co2_mt < lag(co2_mt) OVER (PARTITION BY country_code ORDER BY reference_year, co2_mt), false) AS falls
  FROM pts
),
grp AS (
  SELECT *, sum(CASE WHEN falls THEN 0 ELSE 1 END) OVER (PARTITION BY country_code ORDER BY reference_year, co2_mt
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM flag
),
runs AS (
  SELECT country_code, run_id, count(*) AS len, max(reference_year) AS end_year
  FROM grp WHERE falls GROUP BY country_code, run_id
),
best AS (
  SELECT country_code, max(len) AS longest, arg_max(end_year, (len, end_year)) AS end_year
  FROM runs GROUP BY country_code
),
years AS (SELECT country_code, count(DISTINCT reference_year) AS fact_years FROM pts GROUP BY country_code)""",
    """
SELECT y.country_code, CAST(y.fact_years AS BIGINT) AS fact_years,
  CAST(coalesce(b.longest, 0) AS BIGINT) AS longest_decline, b.end_year AS decline_end_year
FROM years y LEFT JOIN best b USING (country_code)
""",
)

DECOUPLING_SQL = _compose(
    """
pts AS (SELECT DISTINCT country_code, reference_year, co2_mt, gdp_per_capita_usd FROM fct_emissions),
prev AS (
  SELECT *, lag(co2_mt) OVER w AS pc, lag(gdp_per_capita_usd) OVER w AS pg, lag(reference_year) OVER w AS py
  FROM pts WINDOW w AS (PARTITION BY country_code ORDER BY reference_year, co2_mt, gdp_per_capita_usd)
)""",
    """
SELECT country_code,
  CAST(count(*) FILTER (WHERE py IS NOT NULL AND gdp_per_capita_usd IS NOT NULL AND pg IS NOT NULL) AS BIGINT) AS comparable_years,
  CAST(count(*) FILTER (WHERE py IS NOT NULL AND gdp_per_capita_usd > pg AND co2_mt < pc) AS BIGINT) AS decoupled_years,
  count(*) FILTER (WHERE py IS NOT NULL AND gdp_per_capita_usd > pg AND co2_mt < pc)
    / nullif(count(*) FILTER (WHERE py IS NOT NULL AND gdp_per_capita_usd IS NOT NULL AND pg IS NOT NULL), 0)
    AS decoupled_share
FROM prev GROUP BY country_code
""",
)

TRADE_GAP_LEADERS_SQL = _compose(
    """
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY reference_year ORDER BY emissions_trade_gap_mt DESC) AS BIGINT) AS gap_rank
  FROM fct_emissions
)""",
    f"""
SELECT reference_year, gap_rank, country_code, country_name, co2_mt, emissions_trade_gap_mt
FROM ranked WHERE gap_rank <= {K}
""",
)

COUNTRY_REPORT_SQL = _compose(
    """
latest AS (
  SELECT country_code, reference_year AS latest_co2_year, co2_mt, co2_rank
  FROM (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY reference_year DESC,
          co2_mt DESC NULLS LAST, co2_rank DESC NULLS LAST) AS rn FROM fct_ranking)
  WHERE rn = 1
),
compared AS (
  SELECT country_code, reference_year, co2_mt - prev_co2 AS co2_yoy_change_mt
  FROM trend_base WHERE prev_year IS NULL OR prev_year < reference_year
)""",
    """
SELECT d.country_key, d.country_name, d.profile_year, d.energy_profile, l.latest_co2_year, l.co2_mt,
  l.co2_rank, c.co2_yoy_change_mt
FROM dim_country d
LEFT JOIN latest l ON d.country_key = l.country_code
LEFT JOIN compared c ON c.country_code = l.country_code AND c.reference_year = l.latest_co2_year
""",
)

RENEWABLES_PROGRESS_SQL = _compose(
    "",
    """
SELECT country_code, min(reference_year) AS first_year, arg_min(renewable_energy_pct, reference_year) AS first_pct,
  max(reference_year) AS latest_year, arg_max(renewable_energy_pct, reference_year) AS latest_pct,
  arg_max(renewable_energy_pct, reference_year) - arg_min(renewable_energy_pct, reference_year) AS change_points
FROM stg_indicators WHERE renewable_energy_pct IS NOT NULL GROUP BY country_code
""",
)

EMISSIONS_TREND_FIT_SQL = _compose(
    """
pts AS (SELECT DISTINCT country_code, CAST(reference_year AS DOUBLE) AS x, co2_mt AS y FROM fct_emissions)""",
    """
SELECT country_code, CAST(count(*) AS BIGINT) AS points,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS slope_mt_per_year,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN avg(y) + covar_pop(x, y) / var_pop(x) * (2000 - avg(x)) END
    AS intercept_mt_at_2000
FROM pts GROUP BY country_code
""",
)

SUBNATIONAL_ROLLUP_SQL = _compose(
    """
sub AS (
  SELECT split_part(country_code, '.', 1) AS nation_code, reference_year,
    count(*) AS areas, count(co2_mt) AS reporting_areas, sum(co2_mt) AS subnational_co2_mt
  FROM (
    SELECT country_code, reference_year, max(co2_mt) AS co2_mt
    FROM stg_emissions WHERE contains(country_code, '.') GROUP BY ALL
  ) GROUP BY 1, 2
),
nat AS (
  SELECT country_code AS nation_code, reference_year, max(co2_mt) AS national_co2_mt
  FROM stg_emissions WHERE NOT contains(country_code, '.') GROUP BY 1, 2
)""",
    """
SELECT s.nation_code, s.reference_year, CAST(s.areas AS BIGINT) AS areas,
  CAST(s.reporting_areas AS BIGINT) AS reporting_areas, s.subnational_co2_mt, n.national_co2_mt,
  s.subnational_co2_mt / nullif(n.national_co2_mt, 0) AS coverage_ratio
FROM sub s LEFT JOIN nat n ON s.nation_code = n.nation_code AND s.reference_year = n.reference_year
""",
)

CUMULATIVE_EMISSIONS_SQL = _compose(
    """
nations AS (
  SELECT country_code, reference_year, max(co2_mt) AS co2_mt FROM stg_emissions
  WHERE co2_mt IS NOT NULL AND length(country_code) = 3 GROUP BY ALL
)""",
    """
SELECT *, cumulative_co2_mt / nullif(world_cumulative_co2_mt, 0) AS cumulative_share
FROM (
  SELECT n.country_code, n.reference_year, n.co2_mt,
    (SELECT sum(o.co2_mt) FROM nations o
     WHERE o.country_code = n.country_code AND o.reference_year <= n.reference_year) AS cumulative_co2_mt,
    (SELECT sum(o.co2_mt) FROM nations o WHERE o.reference_year <= n.reference_year) AS world_cumulative_co2_mt
  FROM nations n
)
""",
)

# The Gini coefficient by its definition, over all pairs of nations.
EMISSIONS_GINI_SQL = _compose(
    """
people AS (
  SELECT DISTINCT country_code, reference_year, population AS n, co2_mt FROM fct_emissions WHERE length(country_code) = 3
),
years AS (SELECT reference_year, count(*) AS areas, sum(n) AS n, sum(co2_mt) AS co2_mt FROM people GROUP BY ALL)""",
    """
SELECT y.reference_year, y.areas,
  sum(a.n / y.n * b.n / y.n * abs(a.co2_mt / a.n - b.co2_mt / b.n)) / (2 * nullif(any_value(y.co2_mt / y.n), 0)) AS gini
FROM years y
JOIN people a ON a.reference_year = y.reference_year
JOIN people b ON b.reference_year = y.reference_year
GROUP BY y.reference_year, y.areas
""",
)

EMISSION_DRIVERS_SQL = _compose(
    """
versions AS (
  SELECT DISTINCT country_code, reference_year, population AS p, gdp_usd AS g, co2_mt AS c FROM fct_emissions
  WHERE co2_mt > 0 AND gdp_usd > 0
),
plain AS (SELECT * FROM versions v WHERE 1 = (
  SELECT count(*) FROM versions o WHERE o.country_code = v.country_code AND o.reference_year = v.reference_year)),
steps AS (
  SELECT n.country_code, n.reference_year, b.reference_year AS previous_year, n.p AS p1, n.g AS g1, n.c AS c1,
    b.p AS p0, b.g AS g0, b.c AS c0, CASE WHEN n.c = b.c THEN b.c ELSE (n.c - b.c) / ln(n.c / b.c) END AS mean
  FROM plain n JOIN plain b ON b.country_code = n.country_code AND b.reference_year = (
    SELECT max(o.reference_year) FROM plain o
    WHERE o.country_code = n.country_code AND o.reference_year < n.reference_year)
)""",
    """
SELECT country_code, reference_year, previous_year, c1 - c0 AS change_mt, mean * ln(p1 / p0) AS population_effect_mt,
  mean * ln((g1 / p1) / (g0 / p0)) AS affluence_effect_mt, mean * ln((c1 / g1) / (c0 / g0)) AS intensity_effect_mt
FROM steps
""",
)

CARRIED_ENERGY_PROFILE_SQL = _compose(
    """
sources AS (
  SELECT p.country_code, p.reference_year, any_value(p.energy_profile) AS published_profile,
    max(i.reference_year) AS source_year
  FROM country_profile p LEFT JOIN stg_indicators i ON i.country_code = p.country_code
    AND i.reference_year <= p.reference_year AND i.renewable_energy_pct IS NOT NULL
  GROUP BY p.country_code, p.reference_year
)""",
    """
SELECT s.country_code, s.reference_year, i.renewable_energy_pct, s.source_year,
  CASE WHEN i.renewable_energy_pct >= 50 THEN 'high_renewable' WHEN i.renewable_energy_pct >= 20 THEN 'transitioning'
       WHEN i.renewable_energy_pct IS NOT NULL THEN 'fossil_dependent' END AS energy_profile,
  s.published_profile
FROM sources s LEFT JOIN stg_indicators i ON i.country_code = s.country_code AND i.reference_year = s.source_year
""",
)
