"""Landed CSV and JSON edge cases, incremental load scenarios and freshness bands."""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from carbonfold.operators.checks import freshness
from carbonfold.plans import loads
from carbonfold.plans.models import emissions_rows
from carbonfold.sinks.writers import publish_version, read_current
from carbonfold.schemas import INDICATORS, PAGES_SCHEMA, RAW_INDICATORS_SCHEMA
from carbonfold.sources.csv import read_emissions_csv
from carbonfold.sources.pages import page_coverage, page_quarantine, page_records

RUN = datetime(2027, 1, 9, 6, 0, tzinfo=timezone.utc)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="carbonfold-test-")


# CSV ---------------------------------------------------------------------------


def write_csv(text: str) -> str:
    folder = scratch()
    with open(os.path.join(folder, "download.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_csv_binds_by_header_and_unescapes_quotes(spark):
    # Invented download: columns reordered, one extra column, quoted commas and doubled quotes.
    text = (
        'extra,year,country,iso_code,co2,population\n'
        'z,1990,"A, x",AAA,1.5,100\n'
        'z,1991,"D ""q""",DDD,NA,\n'
        'z,1992,Plain,PPP,NaN,2e3\n'
    )
    df = read_emissions_csv(spark, write_csv(text))
    rows = {r["iso_code"]: r for r in emissions_rows(df, RUN).collect()}
    assert rows["AAA"]["country"] == "A, x"
    assert rows["DDD"]["country"] == 'D "q"'
    assert rows["AAA"]["co2"] == 1.5 and rows["AAA"]["year"] == 1990
    assert rows["DDD"]["co2"] is None and rows["DDD"]["population"] is None
    assert rows["PPP"]["co2"] is None and rows["PPP"]["population"] == 2000.0
    assert rows["AAA"]["gdp"] is None  # absent column comes back NULL


def test_csv_malformed_measure_fails_the_load(spark):
    text = "iso_code,country,year,co2\nAAA,A,1990,x\n"
    df = read_emissions_csv(spark, write_csv(text))
    with pytest.raises(Exception, match="malformed number in field co2"):
        emissions_rows(df, RUN).collect()


def test_field_rejects_list_only_bad_fields(spark):
    # Invented landing lines: tokens that pass, and text that does not.
    cols = ["source_file", "line_no", "iso_code", "year", "population", "methane", "nitrous_oxide"]
    rows = [("f", 2, "AAA", "1990", " 12", "<0.01", "n.a."), ("f", 3, None, "19x0", "NA", "NaN", "")]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in cols))
    for c in loads.EMISSIONS_CHECKED_FIELDS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    got = {(r["line_no"], r["field"], r["value"]) for r in loads.emissions_field_rejects(df).collect()}
    assert got == {(2, "population", " 12"), (2, "methane", "<0.01"), (2, "nitrous_oxide", "n.a."), (3, "year", "19x0")}


# JSON pages ----------------------------------------------------------------------


def record(code, name, year, value):
    return {"countryiso3code": code, "country": {"id": "XX", "value": name}, "date": str(year), "value": value}


def page_row(page_id, fetch_id, indicator, body, page=1, status=200, fetched=RUN):
    return (page_id, fetch_id, indicator, "1990:1995", page, 500, status, fetched, fetched, body)


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, PAGES_SCHEMA)


def body(records, pages=1, page=1):
    return json.dumps([{"page": page, "pages": pages, "per_page": 500, "total": len(records)}, records])


def test_record_rules(spark):
    recs = [
        record("AAA", "A", 1990, 0),
        record("BBB", "B", 1990, None),
        record("", "Empty", 1990, 5.0),
        record("CC", "Two", 1990, 5.0),
        record("DDD", "D", 1991, 12.5),
    ]
    df = pages_frame(spark, [page_row(1, 10, "EG.FEC.RNEW.ZS", body(recs))])
    got = {(r["country_code"], r["year"], r["value"]) for r in page_records(df).collect()}
    assert got == {("AAA", 1990, 0.0), ("CC", 1990, 5.0), ("DDD", 1991, 12.5)}
    window = loads.LoadWindow(1989, 1995)
    kept = {r["country_code"] for r in loads.batch_records(df, window).collect()}
    assert kept == {"AAA", "DDD"}


@pytest.mark.parametrize(
    "text",
    ['[{"message": []}]', '[{"pages": 0}, null]', '[{"pages": 1}, []]', '{"a": 1}'],
)
def test_bodies_without_records(spark, text):
    df = pages_frame(spark, [page_row(1, 10, "EG.FEC.RNEW.ZS", text)])
    assert page_records(df).count() == 0
    assert page_quarantine(df).count() == 1


def test_invalid_body_refuses_the_load(spark):
    df = pages_frame(spark, [page_row(1, 10, "EG.FEC.RNEW.ZS", "<html>"), page_row(2, 11, "EG.FEC.RNEW.ZS", None)])
    reasons = {r["page_id"]: r["reason"] for r in page_quarantine(df).collect()}
    assert reasons == {1: "invalid_json", 2: "invalid_json"}
    with pytest.raises(loads.LoadRefused):
        loads.refuse_invalid_pages(df)
    cov = page_coverage(df).collect()
    assert sum(r["invalid_bodies"] for r in cov) == 2


def test_widening_keeps_every_indicator_column(spark):
    # Key only in indicator 4; indicator 3 has no rows at all; newest fetch wins.
    later = RUN + timedelta(hours=1)
    rows = [
        page_row(1, 1, "EG.FEC.RNEW.ZS", body([record("AAA", "Alpha", 1990, 10.0)])),
        page_row(2, 2, "EG.FEC.RNEW.ZS", body([record("AAA", "Alpha v2", 1990, 11.0)]), fetched=later),
        page_row(3, 3, "EG.ELC.ACCS.ZS", body([record("ZZZ", "Zed", 1990, 90.0), record("AAA", "A", 1990, 99.0)])),
    ]
    df = pages_frame(spark, rows)
    batch = loads.indicator_batch(df, loads.LoadWindow(1989, 1995), RUN)
    assert batch.columns == RAW_INDICATORS_SCHEMA.fieldNames()
    got = {r["country_code"]: r for r in batch.collect()}
    assert got["AAA"]["renewable_energy_pct"] == 11.0 and got["AAA"]["country_name"] == "Alpha v2"
    assert got["ZZZ"]["country_name"] is None and got["ZZZ"]["electricity_access_pct"] == 90.0
    assert all(r["energy_use_per_capita_kgoe"] is None for r in got.values())


# Load scenarios ---------------------------------------------------------------------

# The feed: invented (code, year, renewable_energy_pct, electricity_access_pct).
FEED = [
    ("AAA", 1990, 50.0, 100.0),
    ("AAA", 1991, 20.0, None),
    ("AAA", 1993, 19.9, None),
    ("BBB", 1990, None, 80.0),
    ("BBB", 1993, 75.0, None),
    ("WLD", 1990, 18.0, None),
]


def feed_pages(spark):
    by_ind = {"EG.FEC.RNEW.ZS": 2, "EG.ELC.ACCS.ZS": 3}
    rows = []
    for i, (ind, pos) in enumerate(by_ind.items()):
        recs = [record(r[0], f"Area {r[0]}", r[1], r[pos]) for r in FEED]
        rows.append(page_row(i + 1, i + 1, ind, body(recs)))
    return pages_frame(spark, rows)


def feed_table(spark, keep=lambda r: True, at=RUN - timedelta(days=30)):
    rows = [(c, f"Area {c}" if r is not None else None, y, r, None, None, a, None, at) for c, y, r, a in FEED if keep((c, y))]
    return spark.createDataFrame(rows, RAW_INDICATORS_SCHEMA)


def run_load(spark, existing, current_year, mode="upsert"):
    root = os.path.join(scratch(), f"raw-{uuid.uuid4().hex[:6]}")
    if mode == "append":
        publish_version(spark, existing, root)
        existing = read_current(spark, root)
    return loads.load_indicators(spark, existing, feed_pages(spark), root, current_year, RUN, mode)


def test_first_load_takes_all_years(spark):
    empty = spark.createDataFrame([], RAW_INDICATORS_SCHEMA)
    assert loads.load_window(empty, 1995).watermark == 1989
    assert run_load(spark, empty, 1995).rows_after == 6
    assert run_load(spark, empty, 1995, mode="append").rows_after == 6


def test_upsert_is_idempotent(spark):
    existing = feed_table(spark)
    window = loads.load_window(existing, 1995)
    assert (window.watermark, window.from_year, window.to_year) == (1990, 1991, 1995)
    res = run_load(spark, existing, 1995)
    assert res.rows_after == 6
    again = run_load(spark, res.table, 1995)
    assert again.rows_after == 6
    assert again.table.drop("_ingested_at").exceptAll(res.table.drop("_ingested_at")).count() == 0


def test_append_repeats_reloaded_years(spark):
    res = run_load(spark, feed_table(spark), 1995, mode="append")
    assert res.rows_after == 9
    assert res.table.where("year = 1990").count() == 3
    dup = res.table.groupBy("country_code", "year").count().where("count > 1").count()
    assert dup == 3


def test_up_to_date_and_empty_batches_leave_the_table(spark):
    without_wld = feed_table(spark, keep=lambda k: k[0] != "WLD")
    assert loads.load_window(without_wld, 1994).up_to_date
    res = run_load(spark, without_wld, 1994)
    assert res.rows_after == 5 and res.rows_kept == 0
    res = run_load(spark, without_wld, 1995)
    assert loads.load_window(without_wld, 1995).date_range == "1994:1995"
    assert res.rows_after == 5 and res.rows_kept == 0


# Freshness ------------------------------------------------------------------------


@pytest.mark.parametrize(
    "source,hours,status",
    [
        ("emissions", 23, "pass"),
        ("emissions", 25, "warn"),
        ("emissions", 49, "error"),
        ("indicators", 364, "pass"),
        ("indicators", 366, "warn"),
        ("indicators", 731, "error"),
    ],
)
def test_freshness_bands(spark, source, hours, status):
    loaded = RUN - timedelta(hours=hours)
    df = spark.createDataFrame([(loaded,)], "_ingested_at timestamp")
    out = freshness(spark, {source: df}, {"emissions": (24, 48), "indicators": (365, 730)}, RUN).collect()[0]
    assert out["status"] == status
    assert abs(out["age_hours"] - hours) < 1e-6


def test_empty_source_is_an_error(spark):
    df = spark.createDataFrame([], "_ingested_at timestamp")
    out = freshness(spark, {"emissions": df}, {"emissions": (24, 48)}, RUN).collect()[0]
    assert out["status"] == "error" and out["max_loaded_at"] is None


def test_indicator_codes_cover_the_feed():
    assert [c for c, _ in INDICATORS][0] == "EG.FEC.RNEW.ZS"


def test_replay_days_see_earlier_appends(spark):
    existing = feed_table(spark)  # watermark 1990, held back by WLD
    day1, day2, day3 = RUN, RUN + timedelta(days=1), RUN + timedelta(days=2)
    rows = [
        page_row(11, 1, "EG.FEC.RNEW.ZS", body([record("AAA", "A", 1994, 30.0), record("WLD", "W", 1994, 19.0)]), fetched=day1),
        page_row(12, 2, "EG.FEC.RNEW.ZS", body([record("AAA", "A", 1992, 21.0), record("BBB", "B", 1995, 70.0)]), fetched=day2),
        page_row(13, 3, "EG.FEC.RNEW.ZS", "<html>", fetched=day3),  # invented failed body: refuses that day
        page_row(14, 3, "EG.FEC.RNEW.ZS", body([record("CCC", "C", 1995, 5.0)]), fetched=day3),
    ]
    out = loads.replay_indicator_loads(spark, existing, pages_frame(spark, rows), 1995)
    added = {(r["country_code"], r["year"]): r["_ingested_at"] for r in out.collect() if r["_ingested_at"] >= day1.replace(tzinfo=None)}
    # day 1 takes 1991-1995; day 2 sees watermark 1993 (BBB) and takes 1994-1995 only; day 3 is refused.
    assert set(added) == {("AAA", 1994), ("WLD", 1994), ("BBB", 1995)}
    assert out.count() == len(FEED) + 3
