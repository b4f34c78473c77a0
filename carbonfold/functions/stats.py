"""Guarded statistical aggregates over complete (x, y) pairs.

Spark's ``corr`` raises under ANSI mode when a standard deviation is zero; these
versions return NULL instead, built from the same mergeable moments, so they
still aggregate partially on the map side. Rows where x or y is NULL are left
out of every moment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _paired(x: str, y: str) -> tuple[Column, Column]:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return F.when(both, F.col(x)), F.when(both, F.col(y))


def pair_count(x: str, y: str) -> Column:
    return F.count(F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.lit(1)))


def _varies(values: Column) -> Column:
    """Whether the values differ; a computed deviation of equal values is not always exactly 0."""
    return F.min(values) < F.max(values)


def pearson_correlation(x: str, y: str, min_pairs: int = 2) -> Column:
    """Population covariance over the product of population deviations; NULL if either is 0."""
    px, py = _paired(x, y)
    corr = F.try_divide(F.covar_pop(px, py), F.stddev_pop(px) * F.stddev_pop(py))
    return F.when((pair_count(x, y) >= F.lit(min_pairs)) & _varies(px) & _varies(py), corr)


def regression_slope(x: str, y: str) -> Column:
    """Least-squares slope of y on x; NULL when x does not vary."""
    px, py = _paired(x, y)
    return F.when(_varies(px), F.try_divide(F.covar_pop(px, py), F.var_pop(px)))


def regression_intercept(x: str, y: str, at: float | None = None) -> Column:
    """Intercept of the least-squares line, at x = 0 or at x = ``at``."""
    px, py = _paired(x, y)
    slope = regression_slope(x, y)
    if at is None:
        return F.avg(py) - slope * F.avg(px)
    return F.avg(py) + slope * (F.lit(float(at)) - F.avg(px))
