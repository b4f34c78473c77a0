"""Column expressions: native Spark expressions that stay inside whole-stage codegen."""

from carbonfold.functions.columns import (
    are_numbers_or_missing,
    energy_profile,
    fossil_total,
    is_missing_token,
    is_number_text,
    null_as_zero,
    safe_divide,
    strict_double,
    strict_whole_number,
    surrogate_key,
    trade_gap,
)
from carbonfold.functions.stats import (
    pair_count,
    pearson_correlation,
    regression_intercept,
    regression_slope,
)

__all__ = [
    "are_numbers_or_missing",
    "energy_profile",
    "fossil_total",
    "is_missing_token",
    "is_number_text",
    "null_as_zero",
    "pair_count",
    "pearson_correlation",
    "regression_intercept",
    "regression_slope",
    "safe_divide",
    "strict_double",
    "strict_whole_number",
    "surrogate_key",
    "trade_gap",
]
