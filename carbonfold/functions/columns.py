"""Scalar column functions of the panel.

Each returns a ``Column`` built from built-in functions only, so Catalyst can
fold, reorder and code-generate it; none needs a Python UDF.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from carbonfold.schemas import (
    ENERGY_BAND_DEFAULT,
    ENERGY_BANDS,
    MISSING_TOKENS,
    NUMBER_PATTERN,
    SURROGATE_NULL,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_token(c: Column | str) -> Column:
    """True when the text is NULL or one of the exact missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def is_number_text(c: Column | str) -> Column:
    """True when the text is a plain decimal, optionally signed and with an exponent."""
    # In Java, $ also matches before a final line break.
    return _col(c).rlike(NUMBER_PATTERN.removesuffix("$") + r"\z")


def are_numbers_or_missing(*fields: str) -> Column:
    """True when every field is number text or a missing token, told by one match over them all.

    Each field adds one separator, so a field that holds one itself makes too many and does not pass.
    """
    number = NUMBER_PATTERN.removeprefix("^").removesuffix("$")
    token = "|".join(re.escape(t) for t in MISSING_TOKENS if t)
    joined = F.concat_ws("\x1f", *[F.coalesce(F.col(c), F.lit("")) for c in fields], F.lit(""))
    return joined.rlike(rf"^(?:(?:{number}|{token})?\x1f){{{len(fields)}}}\z")


def strict_double(c: Column | str, field: str) -> Column:
    """Parse number text to a double; missing tokens give NULL, anything else fails the job.

    The failure is raised inside the task, so an action over malformed input
    stops before any output is committed. Most fields hold numbers, and no missing
    token reads as one, so that is tried first.
    """
    c = _col(c)
    return F.when(is_number_text(c), c.cast("double")).when(
        ~is_missing_token(c), F.raise_error(F.concat(F.lit(f"malformed number in field {field}: "), c)).cast("double")
    )


def strict_whole_number(c: Column | str, field: str) -> Column:
    """Parse number text that must denote a whole number ('1990' or '1990.0') to a long."""
    d = strict_double(c, field)
    return (
        F.when(d.isNull(), F.lit(None).cast("long"))
        .when(d == F.floor(d), d.cast("long"))
        .otherwise(
            F.raise_error(F.concat(F.lit(f"not a whole number in field {field}: "), _col(c))).cast(
                "long"
            )
        )
    )


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that gives NULL for a NULL operand or a zero divisor."""
    return F.try_divide(_col(num), _col(den))


def null_as_zero(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0.0))


def fossil_total(coal: Column | str, oil: Column | str, gas: Column | str) -> Column:
    """Coal + oil + gas with NULL parts counted as 0; all three missing gives 0."""
    return null_as_zero(coal) + null_as_zero(oil) + null_as_zero(gas)


def trade_gap(consumption: Column | str, production: Column | str) -> Column:
    """Consumption minus production, NULL counted as 0: positive means net importer."""
    return null_as_zero(consumption) - null_as_zero(production)


def energy_profile(renewable_pct: Column | str) -> Column:
    """Band of the renewable share; a NULL share counts as 0."""
    r = null_as_zero(renewable_pct)
    expr = None
    for label, lower in ENERGY_BANDS:
        expr = (F.when if expr is None else expr.when)(r >= F.lit(lower), F.lit(label))
    return expr.otherwise(F.lit(ENERGY_BAND_DEFAULT))


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text joined by '-', NULL parts replaced by a sentinel.

    Whole numbers must be integral types: a double would print as '1990.0'.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit(SURROGATE_NULL)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))
