"""Shared handling of text columns in Arrow batches.

A batch is bounded in bytes, so a run of very long texts cannot fill a worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonfold.session import materialize

BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def bound_batches(spark: SparkSession) -> None:
    """Bound the rows and bytes of each batch that Python workers receive."""
    for key, value in BATCH_CONF.items():
        spark.conf.set(key, value)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of ``folder``, with batches bounded for text."""
    bound_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def parts(texts: Iterable[str | None], limit: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive lists of whole texts (NULL as empty) of about ``limit`` characters.

    A text longer than ``limit`` forms a list of its own.
    """
    part: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of ``texts`` in one array, and where each text starts (plus the end)."""
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), bounds


def share(key: str, modulus: int):
    """CRC-32 of an id's decimal text, modulo ``modulus``: a stable split of rows."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by a hash of ``key``; all of them if there are fewer.

    The expected size is ``rows`` whatever the size of ``df``.
    """
    total = df.count()
    if total <= rows:
        return df
    limit = int(rows / total * 2**32)
    return df.filter(F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(key)), 32) < limit)


def bounded_samples(df: DataFrame, key: str, group: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``group``, chosen by a hash of ``key``; all rows of smaller groups.

    Rows whose ``group`` is NULL are left out.
    """
    large = df.groupBy(group).count().filter((F.col("count") > rows) & F.col(group).isNotNull()).collect()
    df = df.filter(F.col(group).isNotNull())
    if not large:
        return df
    limits = F.create_map(*(F.lit(x) for value, total in large for x in (value, int(rows / total * 2**32))))
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), F.col(key)), 32)
    return df.filter(place < F.coalesce(F.try_element_at(limits, F.col(group)), F.lit(2**32)))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder, with its lineage cut."""
    return materialize(df)
