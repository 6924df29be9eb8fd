"""Data quality checks on raw listings and lookup tables, to catch issues that would silently corrupt job output."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.functions.dates import truncate_to_month
from rentroll.functions.listing_text import extract_locale_number, wording_pattern
from rentroll.operators.staging import is_accepted, parse_raw_rows
from rentroll.session import limit_split_size
from rentroll.sources.scratch import materialize

_TEXT_COLUMNS = ("id", "price", "title", "freguesia")
_LIST_COLUMNS = ("detail", "tags")


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts per raw column and month in a single scan.

    Each task holds the distinct values of its whole input, so the profile is materialized here using small splits.
    """
    stack_args = [f"'{name}', {name}, NULL" for name in _TEXT_COLUMNS]
    stack_args += [f"'{name}', NULL, {name}" for name in _LIST_COLUMNS]
    profile = (
        raw.withColumn("month", truncate_to_month("scraped_at"))
        .selectExpr(
            "month",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, text, list)",
        )
        .groupBy("month", "column_name", "text", "list")
        .agg(F.count("*").alias("copies"))
        .selectExpr(
            "*",
            "text IS NULL AND list IS NULL AS is_null",
            "text = '' OR array_size(list) = 0 AS is_empty",
        )
        .groupBy("month", "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.expr("if(is_null, copies, 0)")).alias("null_rows"),
            F.sum(F.expr("if(is_empty, copies, 0)")).alias("empty_rows"),
            F.count_if(~F.col("is_null")).alias("distinct_values"),
        )
    )
    with limit_split_size(raw.sparkSession):
        return materialize(profile)


def find_misparsed_numbers(raw: DataFrame) -> DataFrame:
    """Find prices and floor areas that staging accepts but whose staged value differs from a locale-aware parse."""
    locale_values = {
        "price": extract_locale_number(F.col("price_text")),
        "sqm": extract_locale_number(F.col("detail_text"), " m²"),
    }
    comparisons = [
        F.struct(
            F.lit(field).alias("field"),
            F.col(field).alias("staged_value"),
            value.alias("local_value"),
        )
        for field, value in locale_values.items()
    ]
    return (
        parse_raw_rows(raw)
        .filter(is_accepted())
        .select("listing_id", "scraped_at", F.inline(F.array(*comparisons)))
        .filter(F.col("staged_value") != F.col("local_value"))
    )


def summarize_detail_patterns(raw: DataFrame) -> DataFrame:
    """Count occurrences and rejected rows per detail snippet pattern, ignoring differences in digits."""
    snippets = (
        parse_raw_rows(raw)
        .withColumn(
            "rejected_patterns",
            F.when(~is_accepted(), F.transform("detail", wording_pattern)),
        )
        .select(
            "listing_id",
            "scraped_at",
            "rejected_patterns",
            F.posexplode("detail").alias("offset", "snippet"),
        )
        .filter(F.isnotnull("snippet"))
        .withColumn("pattern", wording_pattern(F.col("snippet")))
    )
    is_first_in_rejected_row = (
        F.array_position("rejected_patterns", F.col("pattern")) == F.col("offset") + 1
    )
    return snippets.groupBy("pattern").agg(
        F.count("*").alias("snippets"),
        F.count_distinct(F.nullif("listing_id", F.lit(""))).alias("listings"),
        F.count_if(is_first_in_rejected_row).alias("rejected_rows"),
        F.min("scraped_at").alias("first_seen"),
        F.max("scraped_at").alias("last_seen"),
    )


def audit_area_names(
    raw: DataFrame, area_names: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Find unmatched or duplicate slugs and display names that drop or fan out rows in the mart or map joins."""
    raw_slugs = _count_values(raw, "freguesia")
    mapped_slugs = _count_values(area_names, "slug")
    mapped_names = _count_values(area_names, "geojson")
    boundary_names = _count_values(boundaries, "area_name")
    is_duplicate = F.col("occurrences") > 1
    findings = {
        "unmapped_slug": raw_slugs.join(mapped_slugs, "value", "left_anti"),
        "repeated_slug": mapped_slugs.filter(is_duplicate),
        "shared_name": _count_values(area_names.distinct(), "geojson").filter(
            is_duplicate
        ),
        "no_boundary": mapped_names.join(boundary_names, "value", "left_anti"),
        "repeated_boundary": boundary_names.filter(is_duplicate),
        "unused_boundary": boundary_names.join(mapped_names, "value", "left_anti"),
    }
    labelled = [
        df.withColumn("finding", F.lit(finding)) for finding, df in findings.items()
    ]
    return reduce(DataFrame.unionByName, labelled).selectExpr(
        "if(value IS NULL, 'null_slug', finding) AS finding",
        "coalesce(value, '') AS value",
        "occurrences",
    )


def _count_values(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("occurrences")
    )
