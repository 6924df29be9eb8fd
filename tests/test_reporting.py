"""Test report filters, map labels and exports."""

import pytest

from rentroll.operators import report
from rentroll.plans import loading, reporting, transform, views
from rentroll.sources.catalog import RAW_COLUMNS
from tests.support.build import feature, create_df, listing, square
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def built(spark, warehouse):
    null_amenities_row = (*listing("3")[:3], None, *listing("3")[4:])
    raw_rows = [
        listing("1", 1234, extras=["Garagem"]),
        listing("2", 1235),
        null_amenities_row,
    ]
    warehouse["raw_listings"].replace(create_df(spark, "raw_listings", raw_rows))
    warehouse["freguesia_map"].replace(
        create_df(spark, "freguesia_map", [("centro", "Belém")])
    )
    transform.build_marts(warehouse)
    return warehouse


def test_any_filter_matches_yes_and_no_but_excludes_null_amenities(built):
    assert collect_sorted_rows(reporting.area_report(built)) == [
        (1234.5, 50.0, 2, "Belém")
    ]
    assert collect_sorted_rows(reporting.area_report(built, garage="Yes")) == [
        (1234.0, 50.0, 1, "Belém")
    ]
    assert collect_sorted_rows(
        reporting.area_report(built, garage="no", lift="No")
    ) == [(1235.0, 50.0, 1, "Belém")]
    assert collect_sorted_rows(reporting.area_report(built, cave="yes")) == []


@pytest.mark.parametrize("setting", ["maybe", "", None, True])
def test_rejects_invalid_filter_values(setting):
    with pytest.raises(ValueError, match="lift"):
        report.amenity_filter(lift=setting)


def test_map_label_shows_average_price_rounded_half_up(spark, built):
    loading.load_boundaries(
        built,
        create_df(spark, "area_boundaries", [(7, feature("Belém", square(0, 0)))]),
    )
    assert collect_sorted_rows(
        reporting.build_area_map(built), "metric", "label", "feature_id"
    ) == [("avg_price", "1,235", 7)]
    with pytest.raises(ValueError, match="median"):
        reporting.build_area_map(built, "median")


def test_export_overwrites_previous_export_and_preserves_unrelated_files(
    spark, built, tmp_path
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    assert collect_sorted_rows(
        reporting.export_mart(built, str(tmp_path))
    ) == collect_sorted_rows(built.read("mart_listings"))
    built["mart_listings"].replace(
        built.read("mart_listings").filter("listing_id = '1'")
    )
    reporting.export_mart(built, str(tmp_path))
    exported_df = spark.read.parquet(str(tmp_path / "mart_extract"))
    assert (exported_df.count(), exported_df.dtypes) == (
        1,
        built.read("mart_listings").dtypes,
    )
    assert unrelated_file.read_text() == "keep me"


def test_raw_export_round_trips(spark, warehouse, tmp_path):
    null_tags_row = (*listing("3")[:4], None, *listing("3")[5:])
    raw_rows = [listing("1", tags=["Luxo", "[novo]"]), listing("2"), null_tags_row]
    warehouse["raw_listings"].replace(create_df(spark, "raw_listings", raw_rows))
    reporting.export_raw_listings(warehouse, str(tmp_path))
    loading.load_raw_export(warehouse, str(tmp_path / "raw_extract"), "copy")
    assert (
        collect_sorted_rows(
            warehouse["raw_listings"].read_batches(["copy"]), *RAW_COLUMNS
        )
        == raw_rows
    )


def test_tables_are_registered_as_sql_views(spark, built):
    assert {"raw_listings", "staging_rejects", "mart_listings"} < set(
        views.register_views(built)
    )
    count_df = spark.sql(
        "SELECT count(*) FROM stg_cleaned_listings JOIN freguesia_map ON slug = freguesia"
    )
    assert collect_sorted_rows(count_df) == [(3,)]
