"""Declarative data checks and their report.

A check is ``(model, column, kind, bounds)``. All ``not_null`` and
``accepted_range`` checks of one relation are computed in a single aggregate
over it; each ``unique`` check is one grouped count. The report has one row
per check: model, column_name, check_name, failures and a pass/fail status.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    kind: str  # not_null, unique or accepted_range
    low: float | None = None
    high: float | None = None


def not_null(model: str, column: str) -> Check:
    return Check(model, column, "not_null")


def unique(model: str, column: str) -> Check:
    return Check(model, column, "unique")


def accepted_range(model: str, column: str, low: float, high: float) -> Check:
    return Check(model, column, "accepted_range", float(low), float(high))


def null_failures(column: str):
    """Rows where the column is NULL."""
    return F.count(F.when(F.col(column).isNull(), F.lit(1)))


def range_failures(column: str, low: float, high: float):
    """Non-NULL values outside the inclusive bounds; NULL passes."""
    c = F.col(column)
    return F.count(F.when(c.isNotNull() & ~c.between(F.lit(low), F.lit(high)), F.lit(1)))


def unique_failures(df: DataFrame, column: str) -> DataFrame:
    """One-row frame: how many distinct non-NULL values occur more than once."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .where(F.col("count") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def _status(failures):
    return F.when(failures > 0, F.lit("fail")).otherwise(F.lit("pass"))


def run_checks(relations: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """The report of ``checks`` over the named relations, one row per check, in check order."""
    parts: list[DataFrame] = []
    for model in dict.fromkeys(c.model for c in checks):
        rel = relations[model]
        mine = [(i, c) for i, c in enumerate(checks) if c.model == model]
        scalar = [(i, c) for i, c in mine if c.kind in ("not_null", "accepted_range")]
        if scalar:
            aggs = []
            for i, c in scalar:
                expr = (
                    null_failures(c.column)
                    if c.kind == "not_null"
                    else range_failures(c.column, c.low, c.high)
                )
                aggs.append(expr.alias(f"c{i}"))
            wide = rel.agg(*aggs)
            stack = ", ".join(
                f"{i}, '{c.model}', '{c.column}', '{c.kind}', c{i}" for i, c in scalar
            )
            parts.append(
                wide.selectExpr(
                    f"stack({len(scalar)}, {stack}) as (_order, model, column_name, check_name, failures)"
                )
            )
        for i, c in mine:
            if c.kind == "unique":
                parts.append(
                    unique_failures(rel, c.column).select(
                        F.lit(i).alias("_order"),
                        F.lit(c.model).alias("model"),
                        F.lit(c.column).alias("column_name"),
                        F.lit("unique").alias("check_name"),
                        F.col("failures"),
                    )
                )
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "_order",
        "model",
        "column_name",
        "check_name",
        F.col("failures").cast("long").alias("failures"),
        _status(F.col("failures")).alias("status"),
    )


def finalize_report(report: DataFrame) -> DataFrame:
    """Drop the ordering helper column of a check report."""
    return report.orderBy("_order").drop("_order")


def failing_rows(
    relations: dict[str, DataFrame],
    checks: list[Check],
    carry: list[str],
) -> DataFrame:
    """Every row that breaks a range check, once per broken check, with its value."""
    parts = []
    for c in checks:
        if c.kind != "accepted_range":
            continue
        col = F.col(c.column)
        parts.append(
            relations[c.model]
            .where(col.isNotNull() & ~col.between(F.lit(c.low), F.lit(c.high)))
            .select(
                F.lit(c.model).alias("model"),
                F.lit(c.column).alias("column_name"),
                *carry,
                col.cast("double").alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def freshness(
    spark: SparkSession,
    sources: dict[str, DataFrame],
    thresholds: dict[str, tuple[int, int]],
    as_of: datetime,
    loaded_at: str = "_ingested_at",
) -> DataFrame:
    """Grade the age of each source's newest load time as pass, warn or error.

    An empty source has no load time and is an error.
    """
    parts = []
    as_of_lit = F.lit(as_of).cast("timestamp")
    for source, df in sources.items():
        warn, error = thresholds[source]
        latest = df.agg(F.max(loaded_at).alias("max_loaded_at"))
        age = (F.unix_micros(as_of_lit) - F.unix_micros("max_loaded_at")) / F.lit(3_600_000_000.0)
        parts.append(
            latest.select(
                F.lit(source).alias("source"),
                "max_loaded_at",
                age.alias("age_hours"),
                F.lit(warn).cast("long").alias("warn_after_hours"),
                F.lit(error).cast("long").alias("error_after_hours"),
            ).withColumn(
                "status",
                F.when(F.col("age_hours").isNull(), F.lit("error"))
                .when(F.col("age_hours") <= F.col("warn_after_hours"), F.lit("pass"))
                .when(F.col("age_hours") <= F.col("error_after_hours"), F.lit("warn"))
                .otherwise(F.lit("error")),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def any_failed(report: DataFrame) -> bool:
    """True when some check of a report failed (the report has one row per check)."""
    return bool(report.where(F.col("status") == "fail").limit(1).count())
