"""Data-quality reports, page parsing and loads equal their reference SQL."""

from __future__ import annotations

import pytest

from carbonfold.plans import loads, quality
from carbonfold.plans import loads_sql as lsql
from carbonfold.plans import quality_sql as qsql
from tests.helpers import assert_matches_sql

CASES = [
    ("check_staging", quality.check_staging_table, qsql.CHECK_STAGING_SQL),
    ("check_intermediate", quality.check_intermediate_table, qsql.CHECK_INTERMEDIATE_SQL),
    ("check_marts", quality.check_marts_table, qsql.CHECK_MARTS_SQL),
    ("check_failing_rows", quality.check_failing_rows_table, qsql.CHECK_FAILING_ROWS_SQL),
    ("check_freshness", quality.check_freshness_table, qsql.CHECK_FRESHNESS_SQL),
    ("indicator_key_duplicates", quality.indicator_key_duplicates_table, qsql.INDICATOR_KEY_DUPLICATES_SQL),
    ("emissions_key_duplicates", quality.emissions_key_duplicates_table, qsql.EMISSIONS_KEY_DUPLICATES_SQL),
    ("year_gap_rows", quality.year_gap_rows_table, qsql.YEAR_GAP_ROWS_SQL),
    ("indicator_coverage", quality.indicator_coverage_table, qsql.INDICATOR_COVERAGE_SQL),
    ("emissions_coverage", quality.emissions_coverage_table, qsql.EMISSIONS_COVERAGE_SQL),
    ("join_coverage", quality.join_coverage_table, qsql.JOIN_COVERAGE_SQL),
    ("watermark_laggards", quality.watermark_laggards_table, qsql.WATERMARK_LAGGARDS_SQL),
    ("indicator_revisions", quality.indicator_revisions_table, lsql.INDICATOR_REVISIONS_SQL),
    ("indicator_page_records", loads.indicator_page_records_table, lsql.INDICATOR_PAGE_RECORDS_SQL),
    ("indicator_watermark", loads.indicator_watermark_table, lsql.INDICATOR_WATERMARK_SQL),
    ("indicator_batch", loads.indicator_batch_table, lsql.INDICATOR_BATCH_SQL),
    ("page_coverage", loads.page_coverage_table, lsql.PAGE_COVERAGE_SQL),
    ("page_quarantine", loads.page_quarantine_table, lsql.PAGE_QUARANTINE_SQL),
    ("emissions_field_rejects", loads.emissions_field_rejects_table, lsql.EMISSIONS_FIELD_REJECTS_SQL),
    ("load_indicators", loads.load_indicators_table, lsql.LOAD_INDICATORS_SQL),
    ("append_indicators", loads.append_indicators_table, lsql.APPEND_INDICATORS_SQL),
    ("load_report", loads.load_report_table, lsql.LOAD_REPORT_SQL),
]

REFUSED_ON_ODD = {"load_indicators", "append_indicators"}


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, name, job, statement):
    base = request.getfixturevalue(which)
    if which == "odd" and name in REFUSED_ON_ODD:
        with pytest.raises(loads.LoadRefused):
            job(spark, base)
        return
    assert_matches_sql(job(spark, base), statement, base)


ADDED = [
    ("unit_spikes", quality.unit_spikes_table, qsql.UNIT_SPIKES_SQL),
    ("landing_overlap", quality.landing_overlap_table, qsql.LANDING_OVERLAP_SQL),
]


@pytest.mark.parametrize("name,job,statement", ADDED, ids=[c[0] for c in ADDED])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_added_report_matches_sql(spark, request, which, name, job, statement):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), statement, base)
