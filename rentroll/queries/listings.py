"""Deduplicated listing views (per listing, or per listing and month) and listing lifecycle queries."""

from pyspark.sql import DataFrame, SparkSession

from rentroll.operators import lifecycle, observations, summaries
from rentroll.plans import listings
from rentroll.queries.marts import TYPED_ROWS_SQL
from rentroll.sources.inputs import read_table
from rentroll.sources.warehouse import Warehouse


def read_usable_observations(
    spark: SparkSession, data_dir: str, through: str = "freguesia"
) -> DataFrame:
    """Read the usable observations, with the observation sort columns up to and including ``through``."""
    return observations.get_usable_observations(
        read_table(spark, data_dir, "raw_listings"), through
    )


def read_monthly_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's rent, size and area per month, computed on the fly."""
    return observations.monthly_listings(read_usable_observations(spark, data_dir))


def read_current_listings(
    spark: SparkSession, data_dir: str, through: str = "freguesia"
) -> DataFrame:
    """Return each listing's latest state, computed on the fly."""
    return observations.current_listings(
        read_usable_observations(spark, data_dir, through)
    )


OBSERVATIONS_SQL = rf"""
SELECT listing_id, freguesia, title, price, rooms, sqm, has_garage, is_cave, has_lift, scraped_at,
       date_trunc('month', scraped_at)::DATE AS month,
       trim(regexp_replace(lower(title), '[ \t\r\n]+', ' ', 'g'), ' ') AS plain_title,
       row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at, price, sqm, rooms, freguesia,
                                                           has_garage, is_cave, has_lift, title NULLS FIRST) AS turn
FROM ({TYPED_ROWS_SQL}) WHERE accepted AND listing_id != '' AND freguesia IS NOT NULL AND price > 0 AND sqm > 0
"""
LATEST_STATES_SQL = f"""
SELECT * EXCLUDE (scraped_at, month, turn), min(scraped_at) OVER listing AS first_seen, scraped_at AS last_seen
FROM ({OBSERVATIONS_SQL}) WINDOW listing AS (PARTITION BY listing_id) QUALIFY turn = max(turn) OVER listing
"""


def monthly_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base table for trend analysis: the history deduplicated to one typed row per listing and month."""
    return listings.build_monthly_listings(
        Warehouse.temporary(spark, data_dir, "raw_listings")
    )


MONTHLY_LISTINGS_SQL = f"""
SELECT listing_id, month, freguesia, price, rooms, sqm, has_garage, is_cave, has_lift, scraped_at,
       count(*) OVER seen AS observations
FROM ({OBSERVATIONS_SQL}) WINDOW seen AS (PARTITION BY listing_id, month) QUALIFY turn = max(turn) OVER seen
"""
_ADJACENT_MONTH_JOIN_SQL = "earlier.listing_id = later.listing_id AND earlier.month + INTERVAL 1 MONTH = later.month"


def price_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and average relative size of rent cuts and increases per area and month."""
    return lifecycle.count_price_changes(read_monthly_listings(spark, data_dir))


PRICE_CHANGES_SQL = f"""
WITH monthly AS ({MONTHLY_LISTINGS_SQL})
SELECT later.freguesia, later.month, count(*) AS carried,
       count(*) FILTER (later.price < earlier.price) AS cuts, count(*) FILTER (later.price > earlier.price) AS rises,
       avg((earlier.price - later.price) / earlier.price) FILTER (later.price < earlier.price) AS avg_cut,
       avg((later.price - earlier.price) / earlier.price) FILTER (later.price > earlier.price) AS avg_rise
FROM monthly later JOIN monthly earlier ON {_ADJACENT_MONTH_JOIN_SQL} GROUP BY ALL
"""


def listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, returning and delisted listings per area and month."""
    return lifecycle.compute_turnover(read_monthly_listings(spark, data_dir))


TURNOVER_SQL = f"""
WITH present AS (
    SELECT listing_id, freguesia, month, month = min(month) OVER (PARTITION BY listing_id) AS is_first
    FROM ({MONTHLY_LISTINGS_SQL})
), expected AS (SELECT listing_id, freguesia, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_there FROM present)
SELECT freguesia, month, count(is_first) AS active, count(is_first) FILTER (was_there) AS stayed,
       count(*) FILTER (is_first) AS fresh, count(*) FILTER (NOT is_first AND was_there IS NULL) AS returned,
       count(*) FILTER (is_first IS NULL) AS gone
FROM present FULL JOIN expected USING (listing_id, freguesia, month)
WHERE month <= (SELECT max(month) FROM present) GROUP BY ALL
"""


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's spells of consecutive months on the market, with their first and last asking rents."""
    return lifecycle.compute_listing_spells(read_monthly_listings(spark, data_dir))


SPELLS_SQL = f"""
WITH monthly AS ({MONTHLY_LISTINGS_SQL}),
starts AS (SELECT later.* FROM monthly later ANTI JOIN monthly earlier ON {_ADJACENT_MONTH_JOIN_SQL}),
ends AS (SELECT earlier.* FROM monthly earlier ANTI JOIN monthly later ON {_ADJACENT_MONTH_JOIN_SQL})
SELECT starts.listing_id, starts.month AS first_month, ends.month AS last_month,
       (date_diff('month', starts.month, ends.month) + 1)::INT AS months, starts.freguesia, starts.rooms,
       starts.price AS first_price, ends.price AS last_price,
       ends.month = (SELECT max(month) FROM monthly) AS still_listed
FROM starts ASOF JOIN ends ON starts.listing_id = ends.listing_id AND starts.month <= ends.month
"""


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of listings still advertised after N months (Kaplan-Meier), by area and room count."""
    return lifecycle.survival(time_on_market(spark, data_dir))


SURVIVAL_SQL = f"""
WITH lengths AS (
    SELECT freguesia, least(rooms, 4) AS room_group, months,
           count(*) FILTER (NOT still_listed) AS ended, count(*) FILTER (still_listed) AS censored
    FROM ({SPELLS_SQL}) GROUP BY ALL
), risks AS (
    SELECT freguesia, room_group, own.months, sum(longer.ended + longer.censored)::BIGINT AS at_risk,
           own.ended, own.censored
    FROM lengths own JOIN lengths longer USING (freguesia, room_group) WHERE longer.months >= own.months GROUP BY ALL)
SELECT *, product((at_risk - ended) / at_risk) OVER (PARTITION BY freguesia, room_group ORDER BY months) AS survival
FROM risks
"""


def matched_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained monthly rent index per area, using matched listings to control for changes in listing mix."""
    return lifecycle.compute_matched_index(read_monthly_listings(spark, data_dir))


MATCHED_INDEX_SQL = f"""
WITH monthly AS ({MONTHLY_LISTINGS_SQL}), links AS (
    SELECT later.freguesia, later.month, count(earlier.price) AS matches,
           coalesce(geomean(later.price / earlier.price), 1) AS link
    FROM monthly later LEFT JOIN monthly earlier
      ON {_ADJACENT_MONTH_JOIN_SQL} AND earlier.freguesia = later.freguesia AND later.price / earlier.price BETWEEN 0.5 AND 2
    GROUP BY ALL)
SELECT *, 100 * product(link) OVER (PARTITION BY freguesia ORDER BY month) AS rent_index FROM links
"""


def approx_distinct_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, three-month and cumulative distinct listing counts per area from stored sketches."""
    sketches = listings.build_listing_sketches(
        Warehouse.temporary(spark, data_dir, "raw_listings")
    )
    return summaries.estimate_distinct_listings(sketches)
