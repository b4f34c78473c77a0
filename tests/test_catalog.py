"""Single-operator jobs equal their reference SQL."""

from __future__ import annotations

import pytest

from carbonfold.plans import catalog
from carbonfold.plans import catalog_sql as sql
from tests.helpers import assert_matches_sql

CASES = [
    ("table_scan", catalog.table_scan, sql.TABLE_SCAN_SQL),
    ("overwrite_sink", catalog.overwrite_sink, sql.OVERWRITE_SINK_SQL),
    ("drop_missing_code", catalog.drop_missing_code, sql.DROP_MISSING_CODE_SQL),
    ("keep_observed_records", catalog.keep_observed_records, sql.KEEP_OBSERVED_RECORDS_SQL),
    ("keep_iso3_codes", catalog.keep_iso3_codes, sql.KEEP_ISO3_CODES_SQL),
    ("drop_pseudo_codes", catalog.drop_pseudo_codes, sql.DROP_PSEUDO_CODES_SQL),
    ("year_floor", catalog.year_floor, sql.YEAR_FLOOR_SQL),
    ("positive_population", catalog.positive_population, sql.POSITIVE_POPULATION_SQL),
    ("reported_emissions", catalog.reported_emissions, sql.REPORTED_EMISSIONS_SQL),
    ("incremental_window", catalog.incremental_window, sql.INCREMENTAL_WINDOW_SQL),
    ("enrich_left_join", catalog.enrich_left_join_rows, sql.ENRICH_LEFT_JOIN_SQL),
    ("fact_inner_join", catalog.fact_inner_join_rows, sql.FACT_INNER_JOIN_SQL),
    ("yoy_change", catalog.yoy_change, sql.YOY_CHANGE_SQL),
    ("yoy_change_ratio", catalog.yoy_change_ratio, sql.YOY_CHANGE_RATIO_SQL),
    ("share_yoy_change", catalog.share_yoy_change, sql.SHARE_YOY_CHANGE_SQL),
    ("rank_by_total", catalog.rank_by_total, sql.RANK_BY_TOTAL_SQL),
    ("rank_per_capita", catalog.rank_per_capita, sql.RANK_PER_CAPITA_SQL),
    ("rank_by_fossil_share", catalog.rank_by_fossil_share, sql.RANK_BY_FOSSIL_SHARE_SQL),
    ("source_shares", catalog.source_shares, sql.SOURCE_SHARES_SQL),
    ("fossil_total", catalog.fossil_total_rows, sql.FOSSIL_TOTAL_SQL),
    ("fossil_share", catalog.fossil_share_rows, sql.FOSSIL_SHARE_SQL),
    ("trade_gap", catalog.trade_gap_rows, sql.TRADE_GAP_SQL),
    ("gdp_per_capita", catalog.gdp_per_capita, sql.GDP_PER_CAPITA_SQL),
    ("energy_profile", catalog.energy_profile_rows, sql.ENERGY_PROFILE_SQL),
    ("surrogate_key", catalog.surrogate_key_rows, sql.SURROGATE_KEY_SQL),
    ("audit_timestamp", catalog.audit_timestamp, sql.AUDIT_TIMESTAMP_SQL),
    ("check_not_null", catalog.check_not_null, sql.CHECK_NOT_NULL_SQL),
    ("check_unique", catalog.check_unique, sql.CHECK_UNIQUE_SQL),
    ("check_range", catalog.check_range, sql.CHECK_RANGE_SQL),
    ("check_suite", catalog.check_suite, sql.CHECK_SUITE_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_operator_job_matches_sql(spark, sf001, name, job, statement):
    assert_matches_sql(job(spark, sf001), statement, sf001)


def test_view_sink_reads_the_published_view(spark, sf001):
    df = catalog.view_sink(spark, sf001)
    assert spark.table("staging__stg_emissions").count() == df.count() > 0
