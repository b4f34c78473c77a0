"""Column layouts, renames and fixed vocabularies of the CO2 and energy panel.

Everything that names a column or a fixed token lives here, so the transforms
elsewhere stay generic and the layouts can be read in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text values that mean "no value" in the landed emissions download, matched
# exactly (case and surrounding spaces count).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
)

# Decimal number text: optional sign, digits with an optional point, optional
# exponent. Anything else in a typed field is malformed.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Landing metadata columns added when a file lands; never part of a loaded row.
LANDING_META = ("source_file", "line_no", "landed_at")

# Identifier columns of the emissions download, kept as text.
EMISSIONS_TEXT = ("iso_code", "country", "subdivision")

# Measures of the emissions download that load as doubles, in file order.
EMISSIONS_MEASURES = (
    "population",
    "gdp",
    "co2",
    "co2_per_capita",
    "co2_per_gdp",
    "coal_co2",
    "oil_co2",
    "gas_co2",
    "cement_co2",
    "flaring_co2",
    "land_use_change_co2",
    "other_industry_co2",
    "consumption_co2",
    "consumption_co2_per_capita",
    "trade_co2",
    "share_global_co2",
    "co2_per_unit_energy",
    "primary_energy_consumption",
    "energy_per_capita",
)

# Other-gas columns that stay text, because they carry tokens such as '<0.01'.
EMISSIONS_LOOSE_TEXT = ("methane", "nitrous_oxide")

# Fields validated as numbers when the download is checked: year and the 21
# measures from population to nitrous_oxide.
EMISSIONS_CHECKED_FIELDS = ("year",) + EMISSIONS_MEASURES + EMISSIONS_LOOSE_TEXT

RAW_EMISSIONS_COLUMNS = (
    EMISSIONS_TEXT + ("year",) + EMISSIONS_MEASURES + EMISSIONS_LOOSE_TEXT + ("_ingested_at",)
)

RAW_EMISSIONS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in EMISSIONS_TEXT]
    + [T.StructField("year", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in EMISSIONS_MEASURES]
    + [T.StructField(c, T.StringType()) for c in EMISSIONS_LOOSE_TEXT]
    + [T.StructField("_ingested_at", T.TimestampType())]
)

# Schema of landed emissions lines: landing metadata plus every field as text.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.StringType()) for c in EMISSIONS_TEXT + ("year",) + EMISSIONS_MEASURES]
    + [T.StructField(c, T.StringType()) for c in EMISSIONS_LOOSE_TEXT]
)

# Raw emissions column -> staged column, in staged order.
STAGED_EMISSIONS = (
    ("iso_code", "country_code"),
    ("country", "country_name"),
    ("year", "reference_year"),
    ("population", "population"),
    ("gdp", "gdp_usd"),
    ("co2", "co2_mt"),
    ("co2_per_capita", "co2_per_capita_t"),
    ("co2_per_gdp", "co2_per_gdp"),
    ("coal_co2", "coal_co2_mt"),
    ("oil_co2", "oil_co2_mt"),
    ("gas_co2", "gas_co2_mt"),
    ("land_use_change_co2", "land_use_change_co2_mt"),
    ("other_industry_co2", "other_industry_co2_mt"),
    ("consumption_co2", "consumption_co2_mt"),
    ("consumption_co2_per_capita", "consumption_co2_per_capita_t"),
    ("trade_co2", "trade_co2_mt"),
    ("share_global_co2", "share_global_co2_pct"),
    ("co2_per_unit_energy", "co2_per_unit_energy"),
    ("_ingested_at", "_ingested_at"),
)

# Indicator codes of the feed and the column each fills, in feed order. The
# order matters: the country name of a merged row comes from the first one.
INDICATORS = (
    ("EG.FEC.RNEW.ZS", "renewable_energy_pct"),
    ("EG.ELC.RNEW.ZS", "renewable_electricity_pct"),
    ("EG.USE.PCAP.KG.OE", "energy_use_per_capita_kgoe"),
    ("EG.ELC.ACCS.ZS", "electricity_access_pct"),
    ("SP.URB.TOTL.IN.ZS", "urban_population_pct"),
)
INDICATOR_COLUMNS = tuple(c for _, c in INDICATORS)
NAME_INDICATOR = INDICATOR_COLUMNS[0]

RAW_INDICATOR_COLUMNS = (
    ("country_code", "country_name", "year") + INDICATOR_COLUMNS + ("_ingested_at",)
)

RAW_INDICATORS_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in INDICATOR_COLUMNS]
    + [T.StructField("_ingested_at", T.TimestampType())]
)

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("date_range", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("per_page", T.IntegerType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

# Year a watermark takes when the raw indicator table has no rows: the load
# then starts at 1990.
EMPTY_WATERMARK = 1989

# First year the staged emissions keep.
FIRST_STAGED_YEAR = 1990

# Pattern of pseudo-entity codes; '_' is a one-character wildcard.
PSEUDO_CODE_PATTERN = "OWID_%"

# Renewable-share bands of the energy profile, highest first: (label, lower bound).
ENERGY_BANDS = (("high_renewable", 50.0), ("transitioning", 20.0))
ENERGY_BAND_DEFAULT = "fossil_dependent"

# Text that stands for NULL inside a surrogate key.
SURROGATE_NULL = "_dbt_utils_surrogate_key_null_"

# Freshness thresholds in hours: (warn above, error above).
FRESHNESS_HOURS = {"emissions": (24, 48), "indicators": (365, 730)}
