"""Reference SQL of the reconciled and completed series, in DuckDB's dialect, over the landed tables."""

from __future__ import annotations

from carbonfold.plans.models_sql import TOKENS_SQL, TYPED_FIELDS_SQL, with_ctes
from carbonfold.schemas import EMISSIONS_LOOSE_TEXT, EMISSIONS_MEASURES, INDICATOR_COLUMNS

_FIELDS = ("country", "subdivision", *EMISSIONS_MEASURES, *EMISSIONS_LOOSE_TEXT)


def _newest(c: str) -> str:
    return f"arg_max({c}, (landed_at, source_file, line_no)) FILTER (WHERE {c} IS NOT NULL) AS {c}"


MERGE_EMISSIONS_FILES_SQL = with_ctes(
    f"""
lines AS (
  SELECT source_file, line_no, landed_at, {TYPED_FIELDS_SQL}
  FROM co2_landing WHERE iso_code IS NOT NULL AND iso_code NOT IN ({TOKENS_SQL})
)""",
    f"""
SELECT iso_code, {_newest('country')}, {_newest('subdivision')}, year,
  {', '.join(_newest(c) for c in _FIELDS[2:])},
  (SELECT run_ts FROM clock) AS _ingested_at,
  count(*) AS line_count,
  {' + '.join(f'CAST(coalesce(min({c}) <> max({c}), false) AS BIGINT)' for c in _FIELDS)} AS conflicts
FROM lines WHERE year IS NOT NULL GROUP BY iso_code, year
""",
)

GAP_FREE_EMISSIONS_SQL = with_ctes(
    """
known AS (
  SELECT country_code, reference_year AS y, max(co2_mt) AS co2 FROM stg_emissions WHERE co2_mt IS NOT NULL GROUP BY ALL
),
steps AS (
  SELECT *, lag(y) OVER w AS y0, lag(co2) OVER w AS co2_0 FROM known WINDOW w AS (PARTITION BY country_code ORDER BY y)
)""",
    """
SELECT country_code, t.reference_year,
  CASE WHEN t.reference_year = y THEN co2 ELSE co2_0 + (co2 - co2_0) / (y - y0) * (t.reference_year - y0) END AS co2_mt,
  t.reference_year < y AS filled, (co2 - co2_0) / (y - y0) AS change_mt
FROM steps, unnest(generate_series(coalesce(y0 + 1, y), y)) AS t(reference_year)
""",
)

_VALUES = ", ".join(("country_name", *INDICATOR_COLUMNS))

INDICATOR_HISTORY_SQL = f"""
WITH loads AS (SELECT DISTINCT country_code, year, _ingested_at, {_VALUES} FROM indicators_landed),
marked AS (
  SELECT *, coalesce(row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER w, true) AS begins
  FROM loads WINDOW w AS (PARTITION BY country_code, year ORDER BY _ingested_at)
),
numbered AS (
  SELECT *, sum(begins::int) OVER (PARTITION BY country_code, year ORDER BY _ingested_at) AS version FROM marked
),
versions AS (
  SELECT country_code, year, {_VALUES}, version, min(_ingested_at) AS valid_from, count(*) AS load_count
  FROM numbered GROUP BY ALL
)
SELECT country_code, country_name, year, {', '.join(INDICATOR_COLUMNS)}, valid_from,
  lead(valid_from) OVER (PARTITION BY country_code, year ORDER BY valid_from) AS valid_to, load_count
FROM versions
"""
