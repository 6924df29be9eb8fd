"""Test that each query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from rentroll.operators import running
from rentroll.queries import (
    crawl,
    history,
    homes,
    ingest,
    listings,
    maps,
    market,
    marts,
    quality,
    reports,
)
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    ingest.completed_urls: ingest.COMPLETED_URLS_SQL,
    ingest.pending_urls: ingest.PENDING_URLS_SQL,
    history.purge_repeated_writes: history.PURGED_WRITES_SQL,
    marts.stage_listings: marts.STAGED_LISTINGS_SQL,
    marts.staging_rejects: marts.STAGING_REJECTS_SQL,
    marts.build_marts: marts.MART_SQL,
    marts.mart_extract: marts.MART_TOTALS_SQL,
    marts.export_raw_listings: marts.RAW_EXPORT_SQL,
    reports.area_report: reports.AREA_REPORT_SQL,
    reports.area_report_filtered: reports.FILTERED_AREA_REPORT_SQL,
    reports.area_report_all_filters: reports.AREA_REPORT_BY_SETTING_SQL,
    maps.load_boundaries: maps.BOUNDARIES_SQL,
    maps.boundary_rejects: maps.BOUNDARY_REJECTS_SQL,
    maps.area_map: maps.AREA_MAP_SQL,
    maps.neighbour_rent_gap: maps.NEIGHBOUR_RENT_GAP_SQL,
    maps.listing_density: maps.LISTING_DENSITY_SQL,
    maps.rent_zones: maps.RENT_ZONES_SQL,
    crawl.crawl_coverage: crawl.CRAWL_COVERAGE_SQL,
    crawl.url_failure_streaks: crawl.FAILURE_STREAKS_SQL,
    crawl.crawl_runs: crawl.CRAWL_RUNS_SQL,
    crawl.unledgered_writes: crawl.UNCONFIRMED_WRITES_SQL,
    crawl.ledger_compaction: crawl.COMPACTED_LEDGER_SQL,
    quality.raw_quality_profile: quality.COLUMN_PROFILE_SQL,
    quality.misread_numbers: quality.MISREAD_NUMBERS_SQL,
    quality.detail_vocabulary: quality.DETAIL_VOCABULARY_SQL,
    quality.area_name_audit: quality.NAME_AUDIT_SQL,
    listings.monthly_listings: listings.MONTHLY_LISTINGS_SQL,
    listings.price_change_summary: listings.PRICE_CHANGES_SQL,
    listings.listing_turnover: listings.TURNOVER_SQL,
    listings.time_on_market: listings.SPELLS_SQL,
    listings.listing_survival: listings.SURVIVAL_SQL,
    listings.matched_rent_index: listings.MATCHED_INDEX_SQL,
    market.area_report_distinct: market.DISTINCT_AREA_REPORT_SQL,
    market.area_monthly_trend: market.MONTHLY_TREND_SQL,
    market.rent_quartiles: market.QUARTILES_SQL,
    market.area_price_ranking: market.PRICE_RANKING_SQL,
    market.market_rollup: market.QUARTERLY_ROLLUP_SQL,
    market.amenity_premium: market.AMENITY_PREMIUM_SQL,
    market.rent_bands_by_rooms: market.RENT_BANDS_SQL,
    market.street_rents: market.STREET_RENTS_SQL,
    market.tag_summary: market.TAG_SUMMARY_SQL,
    market.frequent_tag_sets: market.FREQUENT_TAG_SETS_SQL,
    homes.rent_outliers: homes.OUTLIERS_SQL,
    homes.best_value_listings: homes.BEST_VALUE_SQL,
    homes.comparable_listings: homes.COMPARABLES_SQL,
    homes.relisted_homes: homes.RELISTINGS_SQL,
    homes.same_home_clusters: homes.HOME_CLUSTERS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize(
    "query",
    [
        crawl.url_failure_streaks,
        crawl.unledgered_writes,
        homes.relisted_homes,
        market.area_price_ranking,
    ],
    ids=lambda query: query.__name__,
)
def test_results_are_unchanged_when_all_keys_are_treated_as_skewed(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(running, "_CROWDED_MIN_ROWS", 0)
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)
