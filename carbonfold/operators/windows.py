"""Per-key windows: latest row, previous row and row-to-row changes.

Per-key "latest row" questions are answered with ``max`` aggregates over
structs rather than ``row_number`` windows: an aggregate combines partially on the map side,
so a key with very many rows never has to be gathered into one task. Windows
are kept for row-to-row comparisons, partitioned by area code, whose groups
are bounded by the number of calendar years times the copies of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """The row with the greatest ``order`` of each key.

    Written as a ``max`` aggregate over a struct that leads with ``order``, so
    it combines on the map side. Among rows with equal order the one with the
    greatest remaining values (in column order, NULL lowest) wins, which makes
    the choice between differing copies reproducible.
    """
    keys = _keys(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(F.col(order), *rest)).alias("_row"))
    return picked.where(F.col("_row").isNotNull()).select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns]
    )


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order: str) -> DataFrame:
    """The row with the least ``order`` of each key; ties go to the least remaining values."""
    keys = _keys(key)
    rest = [c for c in df.columns if c not in keys and c != order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(F.col(order), *rest)).alias("_row"))
    return picked.where(F.col("_row").isNotNull()).select(
        *[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in df.columns]
    )


def key_window(partition: str | Sequence[str], order: Sequence[str | Column]) -> Window:
    return Window.partitionBy(*_keys(partition)).orderBy(*order)


def with_previous(
    df: DataFrame,
    partition: str | Sequence[str],
    order: Sequence[str | Column],
    columns: dict[str, str],
) -> DataFrame:
    """Add the previous row's value of each column: ``{new_name: source_column}``.

    The first row of a partition gets NULL. All lags share one window, so they
    plan as one exchange and one sort.
    """
    w = key_window(partition, order)
    for new, src in columns.items():
        df = df.withColumn(new, F.lag(src).over(w))
    return df


def change_from_previous(current: str, previous: str) -> Column:
    """Difference to the previous row; NULL when either side is NULL."""
    return F.col(current) - F.col(previous)


def ratio_change_from_previous(current: str, previous: str) -> Column:
    """Change over the previous value, as a fraction; NULL when the previous is NULL or 0."""
    return F.try_divide(F.col(current) - F.col(previous), F.col(previous))


def longest_run(
    df: DataFrame,
    partition: str,
    order: Sequence[str],
    flag: str,
    length_name: str = "longest_run",
    end_name: str = "run_end",
) -> DataFrame:
    """Per partition key: the longest run of consecutive rows with ``flag`` true, and the
    first ``order`` column's value at the end of the latest such run (NULL, and length
    0, without any).

    Gaps-and-islands: a running count of rows where the flag is false numbers
    the runs, and one aggregate measures them.
    """
    order = list(order)
    w = Window.partitionBy(partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    runs = df.withColumn(
        "_run", F.sum(F.when(F.col(flag), F.lit(0)).otherwise(F.lit(1))).over(w)
    ).where(F.col(flag))
    per_run = runs.groupBy(partition, "_run").agg(
        F.count(F.lit(1)).alias("_len"), F.max(order[0]).alias("_end")
    )
    best = per_run.groupBy(partition).agg(
        F.max("_len").alias(length_name),
        F.max_by("_end", F.struct("_len", "_end")).alias(end_name),
    )
    keys = df.select(partition).distinct()
    return keys.join(best, partition, "left").select(
        partition,
        F.coalesce(F.col(length_name), F.lit(0)).cast("long").alias(length_name),
        F.col(end_name),
    )
