"""Streaming loads: restarts after a stop in the middle of a write, and refused pages."""

from __future__ import annotations

from pathlib import Path

import pytest

from carbonfold.plans import models
from carbonfold.plans.loads import LoadWindow
from carbonfold.streaming.jobs import (
    StreamPaths,
    stream_emissions_landing,
    stream_indicator_pages,
    streamed_raw_emissions,
)
from tests.test_golden import RUN, landing_frame
from tests.test_ingest import page_row, pages_frame


def paths_below(folder: Path) -> StreamPaths:
    return StreamPaths(*(str(folder / name) for name in ("landing", "checkpoint", "tables")))


def line(code: str, year: int, gdp: str = "500") -> tuple:
    return (code, str(year), "10", gdp, "2.5", "1", "1", "0.5", "0", "2.5")


def forget_commit(folder: Path, batch: int) -> None:
    """Leave a micro-batch as a stop between its write and its commit does."""
    for log in (folder / "tables/raw_emissions/_spark_metadata", folder / "checkpoint/raw_emissions/commits"):
        (log / str(batch)).unlink()
        (log / f".{batch}.crc").unlink()


def test_a_stop_between_write_and_commit_neither_loses_nor_repeats(spark, tmp_path):
    paths = paths_below(tmp_path)
    lines = [line("AAA", 2000), line("AAA", 2000), line("BBB", 2001), line("CCC", 2002)]
    for part, own in (("first", lines[:2]), ("second", lines[2:3])):
        landing_frame(spark, own).write.parquet(f"{paths.landing}/{part}")
        stream_emissions_landing(spark, paths, RUN)
    forget_commit(tmp_path, 1)
    assert streamed_raw_emissions(spark, paths).count() == 2
    landing_frame(spark, lines[3:]).write.parquet(f"{paths.landing}/third")
    stream_emissions_landing(spark, paths, RUN)
    got, whole = streamed_raw_emissions(spark, paths), models.emissions_rows(landing_frame(spark, lines), RUN)
    assert got.exceptAll(whole).count() == whole.exceptAll(got).count() == 0


def test_a_malformed_line_keeps_its_whole_batch_out(spark, tmp_path):
    paths = paths_below(tmp_path)
    landing_frame(spark, [line("AAA", 2000)]).write.parquet(f"{paths.landing}/good")
    stream_emissions_landing(spark, paths, RUN)
    landing_frame(spark, [line("BBB", 2000), line("CCC", 2000, gdp="12x")]).write.parquet(f"{paths.landing}/bad")
    for _ in range(2):
        with pytest.raises(Exception, match="12x"):
            stream_emissions_landing(spark, paths, RUN)
    assert [r.iso_code for r in streamed_raw_emissions(spark, paths).collect()] == ["AAA"]


def test_an_invalid_page_is_set_aside_before_its_batch_is_refused(spark, tmp_path):
    paths = paths_below(tmp_path)
    good = page_row(1, 1, "EG.FEC.RNEW.ZS", '[{"page": 1}, []]')
    pages_frame(spark, [good, page_row(2, 1, "EG.FEC.RNEW.ZS", "{broken")]).write.parquet(f"{paths.landing}/pages")
    with pytest.raises(Exception, match="page 2 has status 200"):
        stream_indicator_pages(spark, paths, LoadWindow(1989, 2027))
    assert [r.page_id for r in spark.read.parquet(f"{paths.output}/quarantine").collect()] == [2]
