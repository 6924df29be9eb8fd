"""Deduplicate listing observations to one row per listing, or per listing and month.

Deduplication uses aggregates, so a listing with very many observations is partially aggregated before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentroll.functions.dates import truncate_to_month
from rentroll.functions.grouping import aggregate_by
from rentroll.layout import DEFAULT_VOCABULARY, CardVocabulary
from rentroll.operators.staging import parse_raw_rows
from rentroll.sources.catalog import FLAG_COLUMNS

# Observations are ordered by time; the other fields are tie-breakers that make the order deterministic.
OBSERVATION_ORDER = (
    "scraped_at",
    "price",
    "sqm",
    "rooms",
    "freguesia",
    *FLAG_COLUMNS,
    "title",
)

PLAUSIBLE_RENT_RANGE = (100, 20_000)
PLAUSIBLE_SQM_RANGE = (10, 1000)


def get_usable_observations(
    raw: DataFrame,
    through: str = "title",
    vocabulary: CardVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Parse raw rows and keep those with an id, an area, a room count and a positive rent and floor area.

    The result has ``listing_id`` and the :data:`OBSERVATION_ORDER` fields up to and including ``through``.
    Later fields only break ties and cannot change the first or last values of earlier ones, so callers
    that do not need them can avoid reading and shuffling them.
    """
    fields = OBSERVATION_ORDER[: OBSERVATION_ORDER.index(through) + 1]
    is_usable = "listing_id != '' AND freguesia IS NOT NULL AND price > 0 AND sqm > 0 AND rooms IS NOT NULL"
    return (
        parse_raw_rows(raw, vocabulary).filter(is_usable).select("listing_id", *fields)
    )


def observation_sort_key(observations: DataFrame) -> Column:
    """Return a struct of the available :data:`OBSERVATION_ORDER` fields, for use as a sort key."""
    available_cols = observations.columns
    return F.struct(*[field for field in OBSERVATION_ORDER if field in available_cols])


def monthly_listings(observations: DataFrame) -> DataFrame:
    """Return the latest observation per listing and ``month``, with that month's ``observations`` count."""
    return aggregate_by(
        observations.withColumn("month", truncate_to_month("scraped_at")),
        ["listing_id", "month"],
        F.max(observation_sort_key(observations)).alias("last"),
        F.count("*").alias("observations"),
    ).select("listing_id", "month", "last.*", "observations")


def current_listings(observations: DataFrame) -> DataFrame:
    """Return the latest observation per listing, with its ``first_seen`` and ``last_seen`` timestamps."""
    latest = F.max(observation_sort_key(observations)).alias("last")
    return (
        aggregate_by(
            observations,
            ["listing_id"],
            latest,
            F.min("scraped_at").alias("first_seen"),
        )
        .select("listing_id", "last.*", "first_seen")
        .withColumnRenamed("scraped_at", "last_seen")
    )


def get_listing_upserts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the merged state of the listings that ``incoming`` observations insert into or update in ``existing``.

    ``existing`` is the output of :func:`current_listings`. The latest observation is kept, whichever input has it.
    The inputs are unioned and merged in a single aggregation, so each is shuffled once.
    """

    def to_state(df: DataFrame, first_seen_col: str, prefix: str) -> DataFrame:
        sort_key = observation_sort_key(df)
        return df.select(
            "listing_id",
            sort_key.alias(f"{prefix}_last"),
            F.col(first_seen_col).alias(f"{prefix}_first"),
        )

    existing_state = to_state(
        existing.withColumnRenamed("last_seen", "scraped_at"), "first_seen", "old"
    )
    combined = to_state(incoming, "scraped_at", "new").unionByName(
        existing_state, allowMissingColumns=True
    )
    latest_aggs = [F.max(name).alias(name) for name in ("old_last", "new_last")]
    first_seen_aggs = [F.min(name).alias(name) for name in ("old_first", "new_first")]
    return (
        aggregate_by(combined, ["listing_id"], *latest_aggs, *first_seen_aggs)
        .filter("old_last IS NULL OR new_last > old_last OR new_first < old_first")
        .selectExpr(
            "listing_id",
            "greatest(old_last, new_last) AS last",
            "least(old_first, new_first) AS first_seen",
        )
        .select("listing_id", "last.*", "first_seen")
        .withColumnRenamed("scraped_at", "last_seen")
    )


def get_first_observations(observations: DataFrame) -> DataFrame:
    """Return the earliest observation per listing. Also supports streaming DataFrames."""
    return (
        aggregate_by(
            observations,
            ["listing_id"],
            F.min(observation_sort_key(observations)).alias("first"),
        )
        .select("listing_id", "first.*")
        .withColumnRenamed("scraped_at", "first_seen")
    )


def filter_plausible_listings(listings: DataFrame) -> DataFrame:
    """Keep listings with a plausible rent and floor area, excluding placeholder values and sale prices."""
    return listings.filter(
        F.col("price").between(*PLAUSIBLE_RENT_RANGE)
        & F.col("sqm").between(*PLAUSIBLE_SQM_RANGE)
    )
