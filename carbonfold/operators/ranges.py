"""Order-dependent steps over groups of any size, without a window over a whole group.

Rows are put into ranges of their order, one per task. A step then works within
each range, and a small table with one row per range carries what the range
before it hands on: its last row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonfold.session import materialize

RANGE = "_range"


def in_ranges(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` with the number of each row's range of ``group`` and ``order``, from first to last.

    Saved, because range limits are drawn from a sample and would differ the next time.
    """
    return materialize(df.repartitionByRange(*group, *order).withColumn(RANGE, F.spark_partition_id()))


def previous_over_ranges(df: DataFrame, group: str, order: Sequence[str], columns: dict[str, str]) -> DataFrame:
    """Add values of the group's previous row: ``{new_name: source_column}``, NULL for the first row.

    Rows are ordered by the ``order`` columns, each ascending with NULL first.
    """
    sequence = [F.col(c).asc_nulls_first() for c in (group, *order)]
    ranged = in_ranges(df, [], sequence)
    row = F.struct(group, *order, *[c for c in dict.fromkeys(columns.values()) if c not in order])
    # One row per range: the row before a range's first one is the last of the range before.
    lasts = ranged.groupBy(RANGE).agg(F.max(row).alias("_last"))
    handed = lasts.select(RANGE, F.lag("_last").over(Window.orderBy(RANGE)).alias("_handed"))
    own = ranged.withColumn("_own", F.lag(row).over(Window.partitionBy(RANGE).orderBy(*sequence)))
    previous = F.coalesce("_own", "_handed")
    same = previous[group].eqNullSafe(F.col(group))
    return own.join(F.broadcast(handed), RANGE).select(
        *df.columns, *[F.when(same, previous[source]).alias(new) for new, source in columns.items()]
    )
