"""Staging: parse listing card text into typed columns and validate each raw row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.functions import listing_text as text
from rentroll.layout import DEFAULT_VOCABULARY, CardVocabulary
from rentroll.sources.catalog import FLAG_COLUMNS

STAGED_COLUMNS = (
    "listing_id",
    "price",
    "rooms",
    "sqm",
    *FLAG_COLUMNS,
    "freguesia",
    "listing_year",
    "listing_month",
)
ACCEPTED, REJECTED = "accepted", "rejected"

_NUMERIC_COLUMNS = ("price", "rooms", "sqm")


def parse_raw_rows(
    raw_df: DataFrame, vocabulary: CardVocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Parse raw rows into typed columns, adding a ``verdict`` and any rejection ``reasons``.

    A row is rejected when non-null text contains no parseable number, or the number overflows an integer.
    Null text just produces null fields. ``id`` is renamed to ``listing_id`` and the raw ``price`` to
    ``price_text``; the other raw columns are preserved.
    """
    detail_text = F.col("detail_text")
    digits_df = (
        raw_df.withColumnsRenamed({"id": "listing_id", "price": "price_text"})
        .withColumn("detail_text", text.detail_text("detail"))
        .withColumns(
            {
                "price_digits": text.price_digits("price_text", vocabulary),
                "rooms_digits": text.rooms_digits(detail_text, vocabulary),
                "sqm_digits": text.sqm_digits(detail_text, vocabulary),
            }
        )
    )
    # The generator blocks predicate pushdown, so the regexes run once per row instead of once per predicate.
    numeric_cols = F.inline(
        F.array(
            F.struct(
                *[
                    text.parse_integer(f"{name}_digits").alias(name)
                    for name in _NUMERIC_COLUMNS
                ]
            )
        )
    )
    parsed_df = digits_df.select(
        "*", numeric_cols, *text.amenity_flags(detail_text, vocabulary)
    )
    is_unparseable = F.expr(
        "(price_text IS NOT NULL AND price IS NULL) OR (detail IS NOT NULL AND (rooms IS NULL OR sqm IS NULL))"
    )
    return parsed_df.withColumns(
        {
            "listing_year": F.year("scraped_at").cast("long"),
            "listing_month": F.month("scraped_at").cast("long"),
            "verdict": F.when(is_unparseable, REJECTED).otherwise(ACCEPTED),
            "reasons": F.when(
                is_unparseable,
                F.split(
                    F.concat_ws(" ", *map(_rejection_reason, _NUMERIC_COLUMNS)), " "
                ),
            ),
        }
    ).drop(*[f"{name}_digits" for name in _NUMERIC_COLUMNS])


def is_accepted() -> Column:
    """Return a predicate matching parsed rows that passed validation."""
    return F.col("verdict") == ACCEPTED


def get_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the staging table: one typed row per accepted raw row, without deduplication."""
    return parsed_df.filter(is_accepted()).select(*STAGED_COLUMNS)


def rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the quarantined rows with their original raw values and all rejection reasons."""
    return parsed_df.filter(~is_accepted()).selectExpr(
        "listing_id AS id",
        "price_text AS price",
        "detail",
        "freguesia",
        "scraped_at",
        "reasons",
    )


def clear_accepted_raw_text(parsed_df: DataFrame) -> DataFrame:
    """Null out the raw text of accepted rows before writing. Rejected rows keep it so they can be repaired."""
    return parsed_df.withColumns(
        {name: F.when(~is_accepted(), F.col(name)) for name in ("price_text", "detail")}
    )


def join_area_names(staged_df: DataFrame, area_names_df: DataFrame) -> DataFrame:
    """Build the mart by replacing each staged row's area slug with its display name.

    The inner join drops rows with an unknown slug, and a duplicate slug in the lookup duplicates its rows.
    """
    lookup_df = area_names_df.selectExpr("slug AS freguesia", "geojson AS geojson_name")
    return staged_df.join(lookup_df, "freguesia").drop("freguesia")


def compute_mart_rows(
    raw_df: DataFrame,
    area_names_df: DataFrame,
    vocabulary: CardVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Compute the mart directly from raw rows, for callers that do not need it persisted."""
    return join_area_names(
        get_accepted_rows(parse_raw_rows(raw_df, vocabulary)), area_names_df
    )


def _rejection_reason(number: str) -> Column:
    digits = F.col(f"{number}_digits")
    return F.when(digits == "", f"no_{number}").when(
        digits.isNotNull() & F.isnull(number), f"{number}_overflow"
    )
