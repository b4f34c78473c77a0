"""Typed copies of landed tables, written once per application and then read by column.

A landing holds its fields as text. Typing all of them is what tells a good landing
from a malformed one, so it is done in full, but only once for the same files:
the typed rows are written as a table bucketed by code and year. Later jobs read
the columns they need from it, with their filters pushed into the scan, and join
such tables on code and year without a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonfold.session import new_workspace, wide_rows_compiled
from carbonfold.sinks.writers import bucketed_table, save_in_buckets

# A task that joins two tables holds a bucket's few joined columns; one that writes sorts whole rows.
ROWS_PER_BUCKET = 250_000
ROWS_PER_TASK = 100_000

# Catalog name of the table written for each state of a landed table.
_written: dict[tuple, str] = {}


@dataclass(frozen=True)
class FileState:
    """Rows of a landed table, and a checksum that differs once its files do."""

    rows: int
    checksum: int

    @staticmethod
    def of(table: DataFrame) -> FileState:
        """Read from the files' metadata; no column is scanned."""
        own = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        part = table.select(F.pmod(own, F.lit(1 << 20)).alias("part"))
        return FileState(*part.agg(F.count("*"), F.coalesce(F.sum("part"), F.lit(0))).first())

    @property
    def buckets(self) -> int:
        """Buckets of about ``ROWS_PER_BUCKET`` rows: a larger table gets more of them, not larger ones."""
        return max(1, -(-self.rows // ROWS_PER_BUCKET))


def is_written(spark: SparkSession, state: FileState, name: str, buckets: int) -> bool:
    """Whether ``written_once`` has this table already."""
    return (spark.sparkContext.applicationId, name, state, buckets) in _written


def written_once(
    source: DataFrame,
    state: FileState,
    name: str,
    keys: Sequence[str],
    buckets: int,
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """``build(source)`` as a table bucketed by ``keys``, written only if ``source`` has new files."""
    spark = source.sparkSession
    known = (spark.sparkContext.applicationId, name, state, buckets)
    if known not in _written:
        _written[known] = _write(build(source), name, keys, buckets, state.rows)
    return spark.table(_written[known])


def _write(df: DataFrame, name: str, keys: Sequence[str], buckets: int, rows: int) -> str:
    table = f"{name}_{uuid.uuid4().hex[:12]}"
    parts = max(1, -(-rows // (buckets * ROWS_PER_TASK)))
    with wide_rows_compiled(df.sparkSession):
        bucketed_table(df, f"{new_workspace(df.sparkSession, name)}/{name}", table, keys, buckets, parts)
    return table


def bucketed_in_place(df: DataFrame, path: str, keys: Sequence[str], rows: int) -> DataFrame:
    """Save ``df`` at ``path`` in the buckets of a landed table of ``rows`` rows.

    For rows that come from tables with these buckets and still lie in them: none is shuffled.
    """
    table = f"bucketed_{uuid.uuid4().hex[:12]}"
    save_in_buckets(df, path, table, keys, FileState(rows, 0).buckets)
    return df.sparkSession.table(table)


def bucketed(df: DataFrame, name: str, keys: Sequence[str], rows: int) -> DataFrame:
    """``df`` saved as a table with the buckets of a landed table of ``rows`` rows."""
    return df.sparkSession.table(_write(df, name, keys, FileState(rows, 0).buckets, rows))
