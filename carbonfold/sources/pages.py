"""Landed response pages of the indicator feed.

A usable response is ``[meta, records]``: a JSON array whose first element is
the paging metadata and whose second is the list of observations. The body is
parsed once per page into a VARIANT with ``try_parse_json``; every later
question (is it an array, does it carry an error message, how many records does
it hold) is a path lookup on that value, so invalid text never raises and no
Python touches the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbonfold.schemas import INDICATORS

_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def indicator_column(indicator: Column | str) -> Column:
    """Map an indicator code of the feed to the raw-table column it fills."""
    ind = F.col(indicator) if isinstance(indicator, str) else indicator
    expr = None
    for code, column in INDICATORS:
        expr = (F.when if expr is None else expr.when)(ind == F.lit(code), F.lit(column))
    return expr


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add the parsed body and its parts to each landed page.

    Columns added: ``_ok`` (status 200), ``_doc`` (VARIANT, NULL unless the
    status is 200 and the body is valid JSON), ``_invalid`` (status 200 with a
    NULL or unparsable body) and ``_records`` (the second element when it is
    an array, else NULL).
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # valid JSON may repeat a key
    ok = F.col("http_status") == F.lit(200)
    # The parser stops after the first value of a text. With the body's own hash behind it in an array,
    # any text after the body's value, a closing bracket too, leaves something other than the two.
    mark = F.xxhash64("body")
    both = F.when(ok, F.try_parse_json(F.concat(F.lit("["), "body", F.lit(","), mark.cast("string"), F.lit("]"))))
    marked = (F.size(F.try_variant_get("_both", "$", "array<variant>")) == 2) & (
        F.try_variant_get("_both", "$[1]", "bigint") == mark
    )
    value = F.when(marked, F.try_variant_get("_both", "$[0]", "variant"))
    parsed = pages.withColumn("_ok", ok).withColumn("_both", both).withColumn("_doc", value).drop("_both")
    return parsed.withColumn("_invalid", F.col("_ok") & F.col("_doc").isNull()).withColumn(
        "_records", F.try_variant_get("_doc", "$[1]", "array<variant>")
    )


def _kept(rec: Column) -> Column:
    code = F.try_variant_get(rec, "$.countryiso3code", "string")
    value = F.try_variant_get(rec, "$.value", "double")
    return value.isNotNull() & code.isNotNull() & (code != F.lit(""))


def all_page_records(pages: DataFrame) -> DataFrame:
    """One row per record of every status-200 page whose body holds a record list.

    Records with NULL values or codes are included; ``page_records`` keeps
    the observed ones.
    """
    parsed = parse_pages(pages).where(F.col("_records").isNotNull())
    exploded = parsed.select(
        "page_id",
        "fetch_id",
        "indicator",
        "fetched_at",
        F.explode("_records").alias("_rec"),
    )
    rec = F.col("_rec")
    return exploded.select(
        "page_id",
        "fetch_id",
        "indicator",
        indicator_column("indicator").alias("indicator_column"),
        "fetched_at",
        F.try_variant_get(rec, "$.countryiso3code", "string").alias("country_code"),
        F.try_variant_get(rec, "$.country.value", "string").alias("country_name"),
        F.try_variant_get(rec, "$.date", "bigint").alias("year"),
        F.try_variant_get(rec, "$.value", "double").alias("value"),
    )


def page_records(pages: DataFrame) -> DataFrame:
    """One row per published observation of a status-200 page.

    A record is kept when its value is not NULL and its ISO3 code is neither
    NULL nor empty; a value of 0 is kept. A page landed twice gives its records
    twice; later steps choose between versions.
    """
    out = all_page_records(pages)
    return out.where(
        F.col("value").isNotNull() & F.col("country_code").isNotNull() & (F.col("country_code") != "")
    )


def invalid_bodies(pages: DataFrame) -> DataFrame:
    """Status-200 pages whose body is NULL or not valid JSON; a load must refuse them."""
    return parse_pages(pages).where("_invalid").drop("_ok", "_doc", "_invalid", "_records")


def page_facts(pages: DataFrame) -> DataFrame:
    """One row per landed page with what paging and coverage need to know about it."""
    p = parse_pages(pages)
    pages_field = F.try_variant_get("_doc", "$[0].pages", "variant")
    declared = F.when(
        F.schema_of_variant(pages_field).rlike(_NUMERIC_VARIANT),
        F.try_variant_get("_doc", "$[0].pages", "bigint"),
    )
    n_records = F.coalesce(F.size("_records"), F.lit(0))
    n_kept = F.coalesce(F.size(F.filter("_records", _kept)), F.lit(0))
    usable = F.col("_ok") & F.col("_doc").isNotNull()
    return p.select(
        "page_id",
        "fetch_id",
        "indicator",
        "date_range",
        "page",
        "http_status",
        "fetched_at",
        "landed_at",
        usable.alias("usable"),
        F.col("_invalid").alias("invalid"),
        F.when(usable, declared).alias("declared_pages"),
        F.when(usable, n_records).alias("body_records"),
        F.when(usable, n_kept).alias("kept_records"),
        F.try_variant_get("_doc", "$[0].message", "variant").isNotNull().alias("has_message"),
    )


def coverage_from_facts(facts: DataFrame) -> DataFrame:
    """Per-fetch paging report from page facts; copies of a page number count once."""
    per_page = facts.groupBy("fetch_id", "page").agg(
        F.max("indicator").alias("indicator"),
        F.max("date_range").alias("date_range"),
        F.max(F.col("usable").cast("int")).alias("any_usable"),
        F.max("declared_pages").alias("declared_pages"),
        F.max(F.when(F.col("usable"), F.col("kept_records"))).alias("kept_records"),
        F.max((F.col("usable") & (F.col("body_records") == 0)).cast("int")).alias("any_empty"),
        F.count(F.when(F.col("http_status") != 200, F.lit(1))).alias("failed"),
        F.count(F.when(F.col("invalid"), F.lit(1))).alias("invalid"),
    )
    declared_by_fetch = per_page.groupBy("fetch_id").agg(
        F.max("declared_pages").alias("pages_declared")
    )
    in_range = (F.col("any_usable") == 1) & F.col("page").between(F.lit(1), F.col("pages_declared"))
    per_fetch = (
        per_page.join(declared_by_fetch, "fetch_id")
        .groupBy("fetch_id")
        .agg(
            F.max("indicator").alias("indicator"),
            F.max("date_range").alias("date_range"),
            F.max("pages_declared").alias("pages_declared"),
            F.count(F.when(F.col("any_usable") == 1, F.lit(1))).alias("pages_landed"),
            F.count(F.when(in_range, F.lit(1))).alias("_covered"),
            F.min(F.when(F.col("any_empty") == 1, F.col("page"))).alias("first_empty_page"),
            F.coalesce(F.sum("kept_records"), F.lit(0)).alias("records_kept"),
            F.sum("failed").alias("failed_attempts"),
            F.sum("invalid").alias("invalid_bodies"),
        )
    )
    declared = F.col("pages_declared")
    return per_fetch.select(
        "fetch_id",
        "indicator",
        "date_range",
        declared.cast("long").alias("pages_declared"),
        F.col("pages_landed").cast("long"),
        F.when(declared.isNull(), F.lit(0))
        .otherwise(declared - F.col("_covered"))
        .cast("long")
        .alias("missing_pages"),
        F.col("first_empty_page").cast("long"),
        F.col("records_kept").cast("long"),
        F.col("failed_attempts").cast("long"),
        F.col("invalid_bodies").cast("long"),
    )


def page_coverage(pages: DataFrame) -> DataFrame:
    """Per fetch: pages declared and landed, missing pages, where paging ran dry, records kept."""
    return coverage_from_facts(page_facts(pages))


def page_quarantine(pages: DataFrame) -> DataFrame:
    """Landed responses that cannot feed a load, each with the first reason that applies."""
    p = parse_pages(pages)
    has_message = F.try_variant_get("_doc", "$[0].message", "variant").isNotNull()
    second = F.try_variant_get("_doc", "$[1]", "variant")
    reason = (
        F.when(~F.col("_ok"), F.lit("failed_status"))
        .when(F.col("_doc").isNull(), F.lit("invalid_json"))
        .when(has_message, F.lit("error_message"))
        .when(second.isNull() | F.is_variant_null(second) | (F.size("_records") == 0), F.lit("no_records"))
    )
    return p.select(
        "page_id", "fetch_id", "indicator", "page", "http_status", "fetched_at", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
