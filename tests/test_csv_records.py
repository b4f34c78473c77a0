"""CSV files whose fields hold line breaks, read in small blocks by many tasks."""

from __future__ import annotations

import csv
import random

import pytest

from carbonfold.sources.csv import read_wide_csv
from carbonfold.sources.csv_records import spanning_records

COLUMNS = ("code", "note", "year")


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of 300 bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "300")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def rows_of(df):
    return sorted(tuple(row[c] for c in COLUMNS) for row in df.collect())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_across_blocks_equal_a_plain_reader(spark, tmp_path, small_blocks, line_end):
    pick = random.Random(7)
    parts = ["plain", "a, b", 'the "word"', "two\nlines", "\n\n", "tail\n", "Ç é", '"', "x" * 400, "y\n" * 300]
    rows = [(f"C{i}", "".join(pick.choices(parts, k=pick.randint(1, 3))), str(1990 + i)) for i in range(120)]
    with open(tmp_path / "one file.csv", "w", encoding="utf-8", newline="") as out:
        writer = csv.writer(out, lineterminator=line_end)
        writer.writerows([COLUMNS, *rows])
    assert spanning_records(spark, [str(tmp_path)]).select("block").distinct().count() > 20
    assert rows_of(read_wide_csv(spark, str(tmp_path), COLUMNS)) == sorted(rows)


def test_headers_missing_columns_and_empty_fields(spark, tmp_path, small_blocks):
    (tmp_path / "a.csv").write_text('year,"more\nwords",code\n1990,"1\n2",AAA\n\n1991,,BBB')
    (tmp_path / "b.csv").write_text('code,note,year\nCCC,"",1992\nDDD,,"19\n93"\n')
    (tmp_path / "only a header.csv").write_text('code,"no\nte",year\n')
    rows = read_wide_csv(spark, str(tmp_path), COLUMNS).collect()
    found = {row["code"]: (row["note"], row["year"], row["source_file"]) for row in rows}
    assert found == {
        "AAA": (None, "1990", "a.csv"),
        "BBB": (None, "1991", "a.csv"),
        "CCC": (None, "1992", "b.csv"),
        "DDD": (None, "19\n93", "b.csv"),
    }


def test_a_stray_quote_swallows_no_rows(spark, tmp_path, small_blocks):
    (tmp_path / "pipes.csv").write_text('code,note,year\nAAA,5" pipe,1990\nBBB,"two\nlines",1991\nCCC,6" pipe,1992\n')
    expected = [("AAA", '5" pipe', "1990"), ("BBB", "two\nlines", "1991"), ("CCC", '6" pipe', "1992")]
    assert rows_of(read_wide_csv(spark, str(tmp_path), COLUMNS)) == expected


def test_a_row_with_too_few_fields_fails_the_read(spark, tmp_path):
    (tmp_path / "short.csv").write_text('code,note,year\nAAA,"two\nlines",1990\nBBB\n')
    with pytest.raises(Exception, match="MALFORMED"):
        read_wide_csv(spark, str(tmp_path), COLUMNS).collect()
