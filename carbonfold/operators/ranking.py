"""Rankings within groups, highest value first.

``rank`` semantics throughout: a row's rank is 1 plus the number of rows of
its group with a strictly greater value, so ties share a rank and leave a gap,
and NULL values all take 1 plus the number of non-NULL values.

One exact method for groups of every size: quantiles of each group cut its values
into bins, a small table of bin sizes tells how many rows lie in the bins above,
and a window over a single bin adds the rest. Values that fill a bin of their own
are ties, so their rows can be spread over many tasks.

Top-k questions need no full ranking: a ``rank()`` window followed by
``rank <= k`` is planned with a group limit before the shuffle, which keeps at
most about k rows per group and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carbonfold.session import materialize

# Quantiles that cut a group's values into bins, and the tasks that share the rows of a value filling one.
QUANTILES = [i / 32 for i in range(1, 32)]
TIE_SHARES = 32


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_desc(df: DataFrame, group: str, orderings: Sequence[tuple[str | Column, str]]) -> DataFrame:
    """Add one long rank column per ``(value, name)`` ordering, highest value first.

    ``df`` is read for the quantiles, for the sizes of the bins and for the result,
    so save it first if it is costly to build. Its rows are shuffled once per ordering.
    """
    values = {name: _as_col(value).cast("double") for value, name in orderings}
    # Saved, because quantiles are estimates and would differ the next time. One row per group.
    cuts = materialize(
        df.groupBy(F.col(group).alias("_group")).agg(
            *[F.array_distinct(F.percentile_approx(v, QUANTILES, 200)).alias(f"_cuts_{n}") for n, v in values.items()]
        )
    )

    def bin_of(name: str) -> Column:
        """Number of the value's bin from the top: even between two cuts, odd on a cut, NULL values last."""
        value, own = values[name], F.col(f"_cuts_{name}")
        above = F.size(F.filter(own, lambda cut: cut > value))
        return F.when(value.isNull(), 2 * len(QUANTILES) + 1).otherwise(2 * above + F.array_contains(own, value).cast("int"))

    def with_cuts(rows: DataFrame, *names: str) -> DataFrame:
        own = F.broadcast(cuts.select("_group", *[f"_cuts_{n}" for n in names]))
        return rows.join(own, F.col(group).eqNullSafe(F.col("_group")))

    each = F.explode(F.array(*[F.struct(F.lit(n).alias("of"), bin_of(n).alias("bin")) for n in values]))
    sizes = with_cuts(df, *values).select("_group", each.alias("_b")).groupBy("_group", "_b").count()
    higher = Window.partitionBy("_group", "_b.of").orderBy("_b.bin")
    above = materialize(sizes.select("_group", "_b.*", (F.sum("count").over(higher) - F.col("count")).alias("_above")))

    # Ties are shared out by where they were read, which also stays the same if a task is repeated.
    out = df.withColumn("_share", F.pmod(F.spark_partition_id(), F.lit(TIE_SHARES)))
    for name, value in values.items():
        binned = with_cuts(out, name).select(*out.columns, bin_of(name).alias("_bin"))
        inside = Window.partitionBy(group, "_bin", F.when(F.col("_bin") % 2 == 1, F.col("_share")))
        ranked = binned.withColumn(name, F.rank().over(inside.orderBy(value.desc_nulls_last())))
        before = F.broadcast(above.where(F.col("of") == name).select("_group", "bin", "_above"))
        same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bin") == F.col("bin"))
        out = ranked.join(before, same).select(*out.columns, (F.col(name) + F.col("_above")).alias(name))
    return out.select(*df.columns, *values)


def approx_rank_desc(
    df: DataFrame,
    group: str,
    value: str | Column,
    name: str,
    buckets: int = 100,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimated rank, highest value first, from per-group quantile sketches.

    Each group's sketch yields ``buckets`` quantiles; a value's count of rows at
    or below it is read off the number of quantiles it reaches, which is exact
    to within one bucket. Taking the middle of that bucket bounds the rank
    error by ``n / (2 * buckets) + n / accuracy + 1`` rows for a group of n
    rows: half a percent plus one with the defaults. The sketches merge on the
    map side, so a large group is never gathered into one task.
    """
    v = f"_{name}_v"
    # Materialized once: the sketches and the join back read the same rows.
    base = materialize(df.withColumn(v, _as_col(value).cast("double")))
    probs = [i / buckets for i in range(1, buckets + 1)]
    sketch = base.groupBy(group).agg(
        F.count(v).alias("_an"), F.percentile_approx(v, probs, accuracy).alias("_aq")
    )
    joined = base.join(sketch, group, "left")
    reached = F.size(F.filter("_aq", lambda q: q <= F.col(v)))
    at_or_below = F.when(reached >= F.lit(buckets), F.col("_an").cast("double")).otherwise(
        (reached + F.lit(0.5)) * F.col("_an") / F.lit(float(buckets))
    )
    estimate = F.lit(1) + F.round(F.col("_an") - at_or_below).cast("long")
    bounded = F.least(F.greatest(estimate, F.lit(1)), F.col("_an"))
    return joined.withColumn(name, F.when(F.col(v).isNotNull(), bounded).cast("long")).select(
        *df.columns, name
    )


def top_k_per_group(df: DataFrame, group: str, value: str | Column, k: int, name: str) -> DataFrame:
    """Rows whose rank within the group is at most k, ties at the cut all kept.

    NULL values are not ranked; filter them out first where they must not count.
    """
    w = Window.partitionBy(group).orderBy(_as_col(value).desc_nulls_last())
    ranked = df.withColumn(name, F.rank().over(w))
    return ranked.where(F.col(name) <= F.lit(k)).withColumn(name, F.col(name).cast("long"))
