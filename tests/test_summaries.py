"""Test that sketches, approximate percentiles and stratified samples stay within their error bounds."""

from collections import Counter, defaultdict

import numpy as np

from rentroll.operators import staging, summaries
from rentroll.queries import listings, reports
from rentroll.queries.marts import MART_SQL
from tests.support.build import create_df, listing
from tests.support.compare import collect_sorted_rows, fetch_sql_rows


def test_distinct_listing_estimates(spark, data_dir):
    ids_by_area_month = defaultdict(dict)
    sql = """SELECT freguesia, year(scraped_at) * 12 + month(scraped_at), list(id) FROM raw_listings
             WHERE id != '' AND freguesia IS NOT NULL GROUP BY ALL"""
    for area, month, ids in fetch_sql_rows(sql, data_dir):
        ids_by_area_month[area][month] = ids
    rows = collect_sorted_rows(listings.approx_distinct_listings(spark, data_dir))
    assert len(rows) == sum(map(len, ids_by_area_month.values()))
    for area, month, *estimates in rows:
        end_month = month.year * 12 + month.month
        for window_size, estimate in zip((1, 3, end_month), estimates, strict=True):
            exact = len(
                {
                    id
                    for m, ids in ids_by_area_month[area].items()
                    if end_month - window_size < m <= end_month
                    for id in ids
                }
            )
            assert abs(estimate - exact) <= max(2, 0.03 * exact)


def test_high_cardinality_sketch_stays_small_and_accurate(spark):
    columns = (
        "string(id) AS id",
        "'a' AS freguesia",
        "TIMESTAMP_NTZ '2024-01-01' AS scraped_at",
    )
    sketches_df = summaries.listing_sketches(spark.range(500_000).selectExpr(*columns))
    assert len(sketches_df.first().sketch) < 33_000
    assert (
        abs(
            summaries.estimate_distinct_listings(sketches_df).first().listings_to_date
            / 500_000
            - 1
        )
        < 0.03
    )


def test_rent_percentiles(spark, data_dir):
    sql = f"""SELECT geojson_name, period, list(price) FROM ({MART_SQL}),
              unnest(['all', printf('%04d-%02d', listing_year, listing_month)]) AS periods(period)
              WHERE price IS NOT NULL GROUP BY ALL"""
    groups = {
        (area, period): np.array(prices)
        for area, period, prices in fetch_sql_rows(sql, data_dir)
    }
    rows = collect_sorted_rows(reports.approx_rent_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, len(prices)) for group, prices in groups.items()
    )
    for area, period, n, *estimates in rows:
        prices = groups[area, period]
        assert (
            prices.min() <= estimates[0] <= estimates[1] <= estimates[2] <= prices.max()
        )
        for p, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert (prices < estimate).sum() <= (p + 0.01) * n + 1
            assert (prices <= estimate).sum() >= (p - 0.01) * n - 1


def test_sample_preserves_weighted_size_and_distribution_per_stratum(spark, data_dir):
    population = defaultdict(list)
    sample = defaultdict(list)
    for row in fetch_sql_rows(
        f"FROM ({MART_SQL}) WHERE has_lift IS NOT NULL", data_dir
    ):
        population[*row[4:7], row[9]].append(row)
    for row in collect_sorted_rows(reports.dashboard_sample(spark, data_dir)):
        sample[*row[4:7], row[9]].append(row)
    assert sample.keys() == population.keys()
    assert max(map(len, population.values())) > 200
    for stratum, rows in population.items():
        sample_size = min(len(rows), 200)
        assert [row[-1] for row in sample[stratum]] == [
            len(rows) / sample_size
        ] * sample_size
        assert Counter(row[:-1] for row in sample[stratum]) <= Counter(rows)
        for get_value in (lambda row: row[1] or 0, lambda row: row[7] * 12 + row[8]):
            all_values, sample_values = (
                np.sort([get_value(row) for row in dataset])
                for dataset in (rows, sample[stratum])
            )
            cdfs = [
                np.searchsorted(values, all_values, "right") / len(values)
                for values in (all_values, sample_values)
            ]
            assert np.abs(cdfs[0] - cdfs[1]).max() <= 0.2


def test_sample_is_unbiased_for_duplicates_and_deterministic_per_seed(spark):
    raw_df = create_df(
        spark,
        "raw_listings",
        [listing("copy")] * 1000 + [listing(n) for n in range(2000)],
    )
    mart_df = staging.compute_mart_rows(
        raw_df, create_df(spark, "freguesia_map", [("centro", "Centro")])
    )
    sample = collect_sorted_rows(
        summaries.stratified_sample(mart_df, 600, seed=1), "listing_id"
    )
    assert 160 < sample.count(("copy",)) < 240
    assert (
        collect_sorted_rows(
            summaries.stratified_sample(mart_df.repartition(3), 600, seed=1),
            "listing_id",
        )
        == sample
    )
    assert (
        collect_sorted_rows(
            summaries.stratified_sample(mart_df, 600, seed=2), "listing_id"
        )
        != sample
    )
