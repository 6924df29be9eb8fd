"""Test the query plan properties that determine whether jobs scale on a large cluster."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rentroll.operators import ledger, pages, quantiles, summaries
from rentroll.operators.prefilter import build_bitmap_filter
from rentroll.operators.running import with_running
from rentroll.queries import crawl, homes, ingest, maps, market, reports
from rentroll.sources.catalog import FLAG_COLUMNS
from rentroll.sources.inputs import read_table, table_path
from rentroll.sources.scratch import materialize, create_scratch_folder
from tests.support.build import create_df, ledger_row, listing
from tests.support.compare import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's physical plan, with inputs split into many partitions."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_report_prunes_columns_and_shuffles_only_partial_aggregates(
    spark, small_dir, plan_of
):
    plan = plan_of(reports.area_report_filtered(spark, small_dir))
    assert (
        "ReadSchema: struct<price:string,detail:array<string>,freguesia:string>" in plan
    )
    assert plan.count("- Exchange ") == 1
    assert "partial_avg" in plan
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan
    assert (plan.count("regexp_replace("), plan.count("regexp_extract(")) == (1, 2)


def test_pages_are_parsed_once_before_any_shuffle(spark, small_dir, plan_of):
    after_parsing, before_parsing = plan_of(
        ingest.first_valid_attempt(spark, small_dir)
    ).split("MapInArrow")
    assert "Exchange" not in before_parsing
    assert "html" not in after_parsing
    assert "partial_min" in after_parsing


def test_top_listings_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert "row_number(), 5, Partial" in plan_of(
        homes.best_value_listings(spark, small_dir)
    )


def test_ledger_read_prunes_partitions_to_run_month(spark, warehouse, plan_of):
    warehouse["scrape_jobs"].append(
        create_df(spark, "scrape_jobs", [ledger_row(), ledger_row(seen="2023-12-01")]),
        "history",
    )
    plan = plan_of(
        ledger.get_completed_urls(warehouse.read("scrape_jobs"), date(2024, 1, 15))
    )
    assert "= 2024-01-01)], PushedFilters" in plan
    assert "EqualTo(status,success)" in plan


def test_highly_compressible_intermediate_result_is_not_broadcast(
    spark, settings, capsys
):
    settings({"spark.sql.sources.fileCompressionFactor": "1"})
    compressible_df = materialize(
        spark.range(200_000).selectExpr("0L AS id", "repeat('x', 100) AS padding")
    )
    spark.range(10**9).join(compressible_df, "id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_small_snapshot_file_is_read_into_multiple_partitions(spark, sample_dir):
    num_partitions = (
        read_table(spark, sample_dir, "page_snapshots")
        .select(F.spark_partition_id())
        .distinct()
        .count()
    )
    assert num_partitions >= min(8, spark.sparkContext.defaultParallelism)


def test_running_total_distributes_skewed_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 2 = 0, -1, id) AS key", "id AS at"
    )
    running_df = with_running(
        skewed_df,
        ["key"],
        "at",
        F.floor(F.col("at") / 100),
        before={"earlier": ("sum", F.lit(1))},
    )
    partition_stats_df = running_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("size"),
        F.expr("every(earlier = if(key = -1, at / 2, 0)) AS exact"),
    )
    assert all(
        stats.exact and stats.size < 12_000 for stats in partition_stats_df.collect()
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (reports.area_report, reports.AREA_REPORT_SQL),
        (ingest.pending_urls, ingest.PENDING_URLS_SQL),
        (crawl.crawl_coverage, crawl.CRAWL_COVERAGE_SQL),
        (homes.comparable_listings, homes.COMPARABLES_SQL),
        (maps.listing_density, maps.LISTING_DENSITY_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_joins_do_not_require_broadcast(
    spark, awkward_dir, settings, capsys, query, sql
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = query(spark, awkward_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert "Cartesian" not in plan
    assert_matches_sql(result_df, sql, awkward_dir)


def test_merge_filters_stored_rows_before_selecting_latest_versions(
    spark, warehouse, plan_of
):
    table = warehouse["price_points"]
    table.upsert(create_df(spark, table.spec.schema, [("a", None, 1)]))
    keys_df = create_df(spark, "listing_id string", [("a",)])
    plan = plan_of(table.read(lambda df: df.join(keys_df, "listing_id", "left_semi")))
    assert plan.count("LeftSemi") == 2
    assert plan.index("Window") < plan.rindex("LeftSemi")


def test_read_after_upsert_does_not_shuffle_base_table(spark, warehouse, plan_of):
    table = warehouse["streamed_listings"]
    select_exprs = (
        "*",
        "id AS url",
        "1 AS position",
        "trunc(scraped_at, 'MM') AS month",
    )
    table.replace(
        create_df(
            spark, "raw_listings", [listing("a"), listing("b", seen="2023-12-01")]
        ).selectExpr(*select_exprs)
    )
    table.upsert(
        create_df(spark, "raw_listings", [listing("a", "new")]).selectExpr(
            *select_exprs
        )
    )
    base_plan, upsert_plan = plan_of(table.read()).split("Window ")
    assert "- Exchange " not in base_plan
    assert (
        base_plan.count("FileScan"),
        base_plan.count("LeftAnti"),
        upsert_plan.count("FileScan"),
    ) == (3, 1, 1)
    assert collect_sorted_rows(table.read(), "id", "price") == [
        ("a", "new"),
        ("b", "1.000€/mês"),
    ]


def test_ingest_run_does_not_shuffle_pages(
    spark, small_dir, plan_of, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "2000",
        }
    )
    original_parse, plans = pages.parse_pages, []
    monkeypatch.setattr(
        pages,
        "parse_pages",
        lambda df, layout: plans.append(plan_of(df)) or original_parse(df, layout),
    )
    ingest.ingest_run(spark, small_dir)
    (plan,) = plans
    assert re.findall(
        r"^[ +-]*(?:\*\(\d+\) )?(\w*(?:Exchange|Sort|Join|FileScan))",
        plan,
        re.MULTILINE,
    ) == ["FileScan"]


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    filtered_df = df.filter(build_bitmap_filter(df.filter("id % 100 = 7"), ["id"]))
    assert (
        filtered_df.filter("id % 100 = 7").count() == 2000 < filtered_df.count() < 6000
    )
    assert df.filter(build_bitmap_filter(df.filter("id < 0"), ["id"])).isEmpty()


def test_stratified_sample_prefilters_large_groups(spark, monkeypatch):
    mart_df = spark.range(100_000).selectExpr(
        "id", "'Centro' AS geojson_name", *(f"true AS {flag}" for flag in FLAG_COLUMNS)
    )
    original_draw, row_counts = summaries._draw, []
    monkeypatch.setattr(
        summaries,
        "_draw",
        lambda df, *args: row_counts.append(df.count()) or original_draw(df, *args),
    )
    assert summaries.stratified_sample(mart_df, per_group=50).count() == 50
    assert max(row_counts) < 4000


def test_street_medians_exclude_listings_without_street(spark, small_dir, monkeypatch):
    def checked_with_running(df, *args, **kwargs):
        assert df.filter("street = ''").isEmpty()
        return with_running(df, *args, **kwargs)

    monkeypatch.setattr(quantiles, "with_running", checked_with_running)
    market.street_rents(spark, small_dir)


@pytest.mark.parametrize(
    "query",
    [
        homes.fuzzy_home_matching,
        homes.relisted_homes,
        homes.same_home_clusters,
        reports.dashboard_sample,
    ],
)
def test_leftover_scratch_data_is_smaller_than_query_input(spark, sample_dir, query):
    scratch_root = Path(
        create_scratch_folder(spark, "probe").removeprefix("file:")
    ).parent
    existing_dirs = set(scratch_root.iterdir())
    query(spark, sample_dir)
    leftover_bytes = sum(
        file.stat().st_size
        for folder in set(scratch_root.iterdir()) - existing_dirs
        for file in folder.rglob("*.parquet")
    )
    assert leftover_bytes < Path(table_path(sample_dir, "raw_listings")).stat().st_size
