"""Test sigma clipping and gap filling against pure-Python reference implementations."""

from fractions import Fraction
from itertools import count
from statistics import fmean

from rentroll.operators import clipping, staging
from rentroll.queries import maps, reports
from rentroll.queries.marts import MART_SQL
from tests.support.build import create_df, listing
from tests.support.compare import assert_same_rows, fetch_sql_rows


def clip(prices):
    inliers = prices
    for iteration in count():
        mean = Fraction(sum(inliers), len(inliers))
        variance = (
            Fraction(sum(price * price for price in inliers), len(inliers))
            - mean * mean
        )
        outliers = {
            price for price in set(inliers) if (price - mean) ** 2 > 16 * variance
        }
        if not outliers:
            return float(mean), len(inliers), len(prices) - len(inliers), iteration
        inliers = [price for price in inliers if price not in outliers]


def test_clipped_area_report(spark, data_dir):
    sql = f"SELECT geojson_name, list(price) FROM ({MART_SQL}) WHERE price IS NOT NULL AND sqm IS NOT NULL GROUP BY 1"
    expected = [(area, *clip(prices)) for area, prices in fetch_sql_rows(sql, data_dir)]
    assert max(row[-1] for row in expected) > 1
    assert_same_rows(reports.clipped_area_report(spark, data_dir), expected)


def test_price_exactly_at_threshold_is_not_clipped(spark):
    area_prices = {
        "on the limit": [1001] * 16 + [2_147_483_647],
        "just below": [2_147_483_647] * 16 + [2_147_483_646],
        "beyond": [1001] * 17 + [1002],
        "all equal": [777] * 3,
    }
    raw_df = create_df(
        spark,
        "raw_listings",
        [
            listing(price=price, area=area)
            for area in area_prices
            for price in area_prices[area]
        ],
    )
    mart_df = staging.compute_mart_rows(
        raw_df,
        create_df(spark, "freguesia_map", [(area, area) for area in area_prices]),
    )
    expected = [(area, *clip(prices)) for area, prices in area_prices.items()]
    assert [row[3] for row in expected] == [0, 0, 1, 0]
    assert_same_rows(clipping.summarise_clipped_rents(mart_df), expected)


def test_fill_map_gaps(spark, data_dir):
    polygon_areas = {
        row[1]
        for row in fetch_sql_rows(maps.BOUNDARIES_SQL, data_dir)
        if row[2] in ("Polygon", "MultiPolygon")
    }
    neighbour_pairs = fetch_sql_rows(maps.NEIGHBOURS_SQL, data_dir)
    report_rows = fetch_sql_rows(reports.FILTERED_AREA_REPORT_SQL, data_dir)
    filled = {
        area: (price, 0)
        for price, _, _, area in report_rows
        if area in polygon_areas and price is not None
    }
    for step in count(1):
        neighbour_prices = [
            (area, filled[neighbour][0])
            for area, neighbour in neighbour_pairs
            if area not in filled and neighbour in filled
        ]
        if not neighbour_prices:
            break
        filled |= {
            area: (
                fmean(value for target, value in neighbour_prices if target == area),
                step,
            )
            for area, _ in neighbour_prices
        }
    assert step > 2
    expected = [(area, *filled.get(area, (None, None))) for area in polygon_areas]
    assert_same_rows(maps.fill_map_gaps(spark, data_dir), expected)
