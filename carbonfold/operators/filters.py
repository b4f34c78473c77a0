"""Row filters of the panel. Each is a plain predicate, so Catalyst can push it
into the Parquet scan or past joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbonfold.functions import is_missing_token
from carbonfold.schemas import FIRST_STAGED_YEAR, PSEUDO_CODE_PATTERN


def drop_missing_code(df: DataFrame, code: str = "iso_code") -> DataFrame:
    """Drop rows without an area code: regional aggregates carry none."""
    return df.where(~is_missing_token(code))


def keep_observed_records(df: DataFrame, value: str = "value", code: str = "country_code") -> DataFrame:
    """Keep records with a value (0 counts) and a code that is neither NULL nor empty."""
    return df.where(F.col(value).isNotNull() & F.col(code).isNotNull() & (F.col(code) != ""))


def keep_iso3_codes(df: DataFrame, code: str = "country_code") -> DataFrame:
    """Keep codes of exactly three characters; three-letter aggregates pass."""
    return df.where(F.length(code) == 3)


def drop_pseudo_codes(df: DataFrame, code: str = "iso_code") -> DataFrame:
    """Drop pseudo-entity codes matching 'OWID_%', where '_' matches any one character."""
    return df.where(~F.col(code).like(PSEUDO_CODE_PATTERN))


def year_floor(df: DataFrame, year: str = "year", first: int = FIRST_STAGED_YEAR) -> DataFrame:
    return df.where(F.col(year) >= F.lit(first))


def positive_population(df: DataFrame, population: str = "population") -> DataFrame:
    """Drop rows whose population is NULL, zero or negative."""
    return df.where(F.col(population) > 0)


def reported_emissions(df: DataFrame, co2: str = "co2_mt") -> DataFrame:
    """Drop rows with no CO2 total; a total of 0 is kept."""
    return df.where(F.col(co2).isNotNull())


def incremental_window(df: DataFrame, watermark: int, current_year: int, year: str = "year") -> DataFrame:
    """Keep the years an incremental load takes: after the watermark up to the current year.

    Once the watermark has reached last year the table is up to date, and nothing is taken.
    """
    if watermark >= current_year - 1:
        return df.limit(0)
    return df.where(F.col(year).between(F.lit(watermark + 1), F.lit(current_year)))
