"""Rent statistics by area, month, size, amenity, tag and street."""

from pyspark.sql import DataFrame, SparkSession

from rentroll.operators import market, tags
from rentroll.queries.listings import (
    LATEST_STATES_SQL,
    MONTHLY_LISTINGS_SQL,
    read_current_listings,
    read_monthly_listings,
    read_usable_observations,
)
from rentroll.sources.inputs import read_table

_RENT_AGGREGATES_SQL = "avg(price) AS avg_price, sum(price) / sum(sqm) AS price_per_sqm"


def area_report_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area report from deduplicated listings, so that long-running listings are not overweighted."""
    return market.summarize_distinct_listings_by_area(
        read_current_listings(spark, data_dir),
        read_table(spark, data_dir, "freguesia_map"),
    )


DISTINCT_AREA_REPORT_SQL = f"""
SELECT geojson AS freguesia, count(*) AS number_of_listings, avg(price) AS avg_price, avg(sqm) AS avg_sqm,
       median(price) AS median_price
FROM ({LATEST_STATES_SQL}) latest JOIN (SELECT DISTINCT * FROM freguesia_map) ON slug = latest.freguesia
GROUP BY geojson
"""


def area_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rents per area, with month-over-month and year-over-year ratios and a 3-month rolling average."""
    return market.compute_monthly_trend(read_monthly_listings(spark, data_dir))


MONTHLY_TREND_SQL = f"""
WITH monthly AS ({MONTHLY_LISTINGS_SQL}),
levels AS (SELECT freguesia, month, count(*) AS listings, {_RENT_AGGREGATES_SQL} FROM monthly GROUP BY ALL),
paired AS (
    SELECT levels.*, price, date_diff('month', monthly.month, levels.month) AS back
    FROM levels JOIN monthly USING (freguesia))
SELECT freguesia, month, listings, avg_price, price_per_sqm, avg_price / avg(price) FILTER (back = 1) AS month_ratio,
       avg_price / avg(price) FILTER (back = 12) AS year_ratio, avg(price) FILTER (back BETWEEN 0 AND 2) AS avg_price_3m
FROM paired GROUP BY 1, 2, 3, 4, 5
"""


def rent_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact rent quartiles per area and room count."""
    return market.compute_rent_quartiles(read_current_listings(spark, data_dir))


QUARTILES_SQL = f"""
SELECT freguesia, rooms, count(*) AS listings, min(price) AS min_price, quantile_cont(price, 0.25) AS q1,
       quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS q3, max(price) AS max_price
FROM ({LATEST_STATES_SQL}) GROUP BY ALL
"""


def area_price_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank areas by median rent per square metre each month, and include the previous month's rank."""
    return market.rank_areas_by_price(read_monthly_listings(spark, data_dir))


MONTHLY_MEDIANS_SQL = f"""
SELECT month, freguesia, count(*) AS listings, median(price / sqm) AS median_per_sqm
FROM ({MONTHLY_LISTINGS_SQL}) GROUP BY ALL
"""
PRICE_RANKING_SQL = f"""
WITH ranked AS (
    SELECT *, (rank() OVER (PARTITION BY month ORDER BY round(median_per_sqm, 6) DESC))::INT AS price_rank
    FROM ({MONTHLY_MEDIANS_SQL}) WHERE listings >= 5)
SELECT later.*, earlier.price_rank AS previous_rank FROM ranked later
LEFT JOIN ranked earlier ON earlier.freguesia = later.freguesia AND earlier.month + INTERVAL 1 MONTH = later.month
"""


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up quarterly totals at three levels: area, municipality and the whole market."""
    return market.compute_quarterly_rollup(
        read_monthly_listings(spark, data_dir), read_table(spark, data_dir, "areas")
    )


_ROLLUP_AGGREGATES_SQL = f"count(*) AS listing_months, count(DISTINCT listing_id) AS listings, {_RENT_AGGREGATES_SQL}"
QUARTERLY_ROLLUP_SQL = f"""
WITH placed AS (
    SELECT *, date_trunc('quarter', month)::DATE AS quarter,
           coalesce((SELECT min(municipality) FROM areas WHERE slug = freguesia), '(unknown)') AS municipality
    FROM ({MONTHLY_LISTINGS_SQL}))
SELECT quarter, 'area' AS level, municipality, freguesia, {_ROLLUP_AGGREGATES_SQL} FROM placed GROUP BY ALL
UNION ALL SELECT quarter, 'municipality', municipality, '', {_ROLLUP_AGGREGATES_SQL} FROM placed GROUP BY ALL
UNION ALL SELECT quarter, 'all', '', '', {_ROLLUP_AGGREGATES_SQL} FROM placed GROUP BY ALL
"""


def amenity_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's garage, lift and basement premium on rent per square metre, controlling for room count."""
    return market.compute_amenity_premium(
        read_current_listings(spark, data_dir, through="has_lift")
    )


AMENITY_PREMIUM_SQL = f"""
WITH sides AS (
    SELECT *, unnest(['garage', 'lift', 'cave']) AS amenity, unnest([has_garage, has_lift, is_cave]) AS has
    FROM ({LATEST_STATES_SQL})
), gaps AS (
    SELECT freguesia, amenity, rooms, count(*) FILTER (has) AS haves, count(*) FILTER (NOT has) AS have_nots,
           avg(ln(price / sqm)) FILTER (has) - avg(ln(price / sqm)) FILTER (NOT has) AS gap
    FROM sides GROUP BY ALL)
SELECT freguesia, amenity, sum(haves)::BIGINT AS with_count, sum(have_nots)::BIGINT AS without_count,
       exp(sum(gap * haves) / sum(haves)) AS premium_ratio
FROM gaps WHERE haves > 0 AND have_nots > 0 GROUP BY ALL
"""


def rent_bands_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings per area and rent band, pivoted by room count, with the cumulative share up to each band."""
    return market.compute_rent_bands(read_current_listings(spark, data_dir))


RENT_BANDS_SQL = f"""
WITH banded AS (
    SELECT *, least(price // 250 * 250, 5000) AS band_start,
           cume_dist() OVER (PARTITION BY freguesia ORDER BY price) AS share
    FROM ({LATEST_STATES_SQL}))
SELECT freguesia, band_start, count(*) FILTER (rooms = 0) AS t0, count(*) FILTER (rooms = 1) AS t1,
       count(*) FILTER (rooms = 2) AS t2, count(*) FILTER (rooms = 3) AS t3, count(*) FILTER (rooms > 3) AS t4_plus,
       count(*) AS listings, max(share) AS cumulative_share
FROM banded GROUP BY ALL
"""


def street_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median rent per square metre by street, parsing street names from listing titles."""
    return market.compute_street_rents(
        read_current_listings(spark, data_dir, through="title")
    )


STREET_RENTS_SQL = f"""
SELECT freguesia, trim(split_part(regexp_extract(plain_title, '(?s) (na|no) (.*)', 2), ',', 1), ' ') AS street,
       count(*) AS listings, median(price) AS median_price, median(price / sqm) AS median_per_sqm
FROM ({LATEST_STATES_SQL}) WHERE street != '' GROUP BY ALL HAVING listings >= 3
"""


def tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and average rent of each listing tag per area."""
    return tags.summarize_tags(
        read_current_listings(spark, data_dir), _read_listing_tags(spark, data_dir)
    )


LISTING_TAGS_SQL = """
SELECT DISTINCT id AS listing_id, lower(shown) AS tag
FROM (SELECT id, unnest(tags) AS shown FROM raw_listings) WHERE shown != ''
"""
TAG_SUMMARY_SQL = f"""
WITH latest AS (SELECT *, count(*) OVER (PARTITION BY freguesia) AS in_area FROM ({LATEST_STATES_SQL}))
SELECT freguesia, tag, count(*) AS listings, count(*) / max(in_area) AS share, {_RENT_AGGREGATES_SQL}
FROM latest JOIN ({LISTING_TAGS_SQL}) USING (listing_id) GROUP BY ALL
"""


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of listing tags, with a minimum support of 1 in 500 listings."""
    return tags.find_frequent_tag_sets(
        read_usable_observations(spark, data_dir), _read_listing_tags(spark, data_dir)
    )


FREQUENT_TAG_SETS_SQL = f"""
WITH RECURSIVE latest AS ({LATEST_STATES_SQL}),
tagged AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY tag) / (SELECT count(*) FROM latest) AS alone
    FROM ({LISTING_TAGS_SQL}) SEMI JOIN latest USING (listing_id)
), subsets(listing_id, tag_set, by_chance) AS (
    SELECT listing_id, [tag], alone FROM tagged
    UNION ALL SELECT listing_id, list_append(tag_set, tag), by_chance * alone
    FROM subsets JOIN tagged USING (listing_id) WHERE tag > tag_set[-1])
SELECT tag_set, count(*) AS listings, count(*) / (SELECT count(*) FROM latest) AS support,
       count(*) / (SELECT count(*) FROM latest) / max(by_chance) AS lift_ratio
FROM subsets GROUP BY tag_set HAVING count(*) * 500 >= (SELECT count(*) FROM latest)
"""


def _read_listing_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return tags.listing_tags(read_table(spark, data_dir, "raw_listings", spread=False))
