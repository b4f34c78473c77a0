"""Equi-joins of the panel on area code and year.

No join is forced to broadcast: both sides grow with the data, so the choice
is left to adaptive execution, which measures the sides at run time and also
splits skewed key partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PANEL_KEY = ["country_code", "reference_year"]


def enrich_left_join(emissions: DataFrame, indicators: DataFrame, key: list[str] = PANEL_KEY) -> DataFrame:
    """Add indicator columns to emissions rows; unmatched rows get NULLs, indicator-only keys drop."""
    return emissions.join(indicators, key, "left")


def fact_inner_join(profile: DataFrame, by_source: DataFrame, key: list[str] = PANEL_KEY) -> DataFrame:
    """Pair every profile row with every source row of the same key."""
    return profile.join(by_source, key, "inner")
