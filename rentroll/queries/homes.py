"""Listing-level queries for peer comparison and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from rentroll.operators import fuzzy_matching, homes, valuation
from rentroll.queries.listings import (
    LATEST_STATES_SQL,
    MONTHLY_LISTINGS_SQL,
    OBSERVATIONS_SQL,
    read_current_listings,
    read_monthly_listings,
    read_usable_observations,
)
from rentroll.queries.market import QUARTILES_SQL


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose rent is outside the 1.5 * IQR fences for their area and room count."""
    return valuation.find_rent_outliers(read_current_listings(spark, data_dir))


OUTLIERS_SQL = f"""
SELECT listing_id, freguesia, rooms, price, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
       CASE WHEN price < low_fence THEN 'low' ELSE 'high' END AS side
FROM ({LATEST_STATES_SQL}) JOIN ({QUARTILES_SQL}) USING (freguesia, rooms)
WHERE listings >= 8 AND price NOT BETWEEN low_fence AND high_fence
"""


def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five listings with the lowest rent per square metre for each area, room count and month."""
    return valuation.find_best_value_listings(read_monthly_listings(spark, data_dir))


BEST_VALUE_SQL = f"""
SELECT freguesia, month, rooms,
       (row_number() OVER (PARTITION BY freguesia, month, rooms ORDER BY price / sqm, price, listing_id))::INT AS place,
       listing_id, price, sqm, price / sqm AS price_per_sqm
FROM ({MONTHLY_LISTINGS_SQL}) WHERE price >= 100 AND sqm <= 1000 QUALIFY place <= 5
"""


def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's five nearest comparables and a suggested rent derived from them."""
    return valuation.find_comparables(
        read_current_listings(spark, data_dir, through="has_lift")
    )


COMPARABLES_SQL = f"""
WITH latest AS ({LATEST_STATES_SQL}), nearest AS (
    SELECT own.listing_id, peer.listing_id AS peer_id, peer.price AS peer_price, peer.sqm AS peer_sqm,
           row_number() OVER (PARTITION BY own.listing_id ORDER BY abs(own.sqm - peer.sqm), peer.listing_id) AS place
    FROM latest own JOIN latest peer USING (freguesia, rooms, has_garage, is_cave, has_lift)
    WHERE own.listing_id != peer.listing_id QUALIFY place <= 5)
SELECT listing_id, price, coalesce(list(peer_id ORDER BY place) FILTER (place IS NOT NULL), []) AS comparable_ids,
       sqm * sum(peer_price) / sum(peer_sqm) AS suggested_price
FROM latest LEFT JOIN nearest USING (listing_id) GROUP BY listing_id, price, sqm
"""


def relisted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find homes relisted under a new listing ID, with their previous and new rents."""
    return homes.relistings(read_current_listings(spark, data_dir, through="title"))


RELISTINGS_SQL = f"""
WITH latest AS (SELECT * FROM ({LATEST_STATES_SQL}) WHERE plain_title != '')
SELECT later.listing_id, earlier.listing_id AS previous_id, freguesia,
       ((epoch_us(later.first_seen) - epoch_us(earlier.last_seen)) // 86400000000)::INT AS gap_days,
       later.price, earlier.price AS previous_price
FROM latest later JOIN latest earlier USING (freguesia, plain_title, rooms, sqm)
WHERE earlier.last_seen < later.first_seen AND later.first_seen <= earlier.last_seen + INTERVAL 150 DAY
QUALIFY row_number() OVER (PARTITION BY later.listing_id ORDER BY earlier.last_seen DESC, earlier.listing_id) = 1
"""


def same_home_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listing IDs that refer to the same home, so that distinct homes can be counted."""
    return homes.home_clusters(
        read_usable_observations(spark, data_dir, through="title")
    )


HOME_CLUSTERS_SQL = f"""
WITH RECURSIVE shown AS (
    SELECT DISTINCT listing_id, freguesia, rooms, sqm, price, plain_title FROM ({OBSERVATIONS_SQL})
), links AS MATERIALIZED (
    SELECT DISTINCT a.listing_id AS one, b.listing_id AS other
    FROM shown a JOIN shown b USING (freguesia, rooms, sqm, price, plain_title) WHERE plain_title != ''
), reach(listing_id, reached) AS (
    SELECT listing_id, listing_id FROM shown UNION SELECT listing_id, other FROM reach JOIN links ON one = reached)
SELECT listing_id, min(reached) AS home_id, count(*) AS home_size FROM reach GROUP BY ALL
"""


def fuzzy_home_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's most likely duplicate by fuzzy matching on title, floor area and rent."""
    return fuzzy_matching.best_matches(
        read_current_listings(spark, data_dir, through="title")
    )
