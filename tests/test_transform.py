"""Test staging rules, strict builds and incremental refreshes."""

from datetime import date

import pytest

from rentroll.errors import UnparseableRowsError
from rentroll.layout import CardVocabulary
from rentroll.operators.staging import parse_raw_rows
from rentroll.plans import transform
from rentroll.sources import warehouse as warehouse_module
from rentroll.sources.catalog import FLAG_COLUMNS
from tests.support.build import at, create_df, listing
from tests.support.compare import collect_sorted_rows
from tests.support.faults import crash_while_writing

NO, YES = False, True
PARSING_CASES = [
    (
        "1.200€/mês",
        ["T2", "75 m² área bruta", "3º andar com elevador"],
        (1200, 2, 75, NO, NO, YES, None),
    ),
    (
        "950 €/mês",
        ["T0", "30 m²", "Cave sem elevador", "Garagem opcional"],
        (950, 0, 30, YES, YES, NO, None),
    ),
    ("1.200,50 €", ["T2+1", "72,5 m²", "Sub-cave"], (120050, 2, 5, NO, NO, NO, None)),
    (
        "15.000€",
        ["T10", "1.200 m²", "com", None, "elevador"],
        (15000, 10, 200, NO, NO, YES, None),
    ),
    (
        "Sob consulta",
        ["Estúdio", "75m²"],
        (None, None, None, NO, NO, NO, ["no_price", "no_rooms", "no_sqm"]),
    ),
    (
        "2147483648",
        ["T1", "75\xa0m²"],
        (None, 1, None, NO, NO, NO, ["price_overflow", "no_sqm"]),
    ),
    ("0" * 30 + "8", [], (8, None, None, NO, NO, NO, ["no_rooms", "no_sqm"])),
    (None, None, (None, None, None, None, None, None, None)),
]
NOVEMBER = date(2023, 11, 1)
DECEMBER = date(2023, 12, 1)
JANUARY = date(2024, 1, 1)


@pytest.fixture
def built(spark, warehouse):
    """Return a warehouse whose mart contains one November listing and one December listing."""
    warehouse["freguesia_map"].replace(
        create_df(spark, "freguesia_map", [("centro", "Centro")])
    )
    append_raw_batch(
        warehouse,
        "first",
        listing("nov", seen="2023-11-30"),
        listing("dec", seen="2023-12-01"),
    )
    transform.build_marts(warehouse, strict=True)
    return warehouse


def append_raw_batch(warehouse, batch_name, *rows):
    warehouse["raw_listings"].append(
        create_df(warehouse.spark, "raw_listings", rows), batch_name
    )


def ids(df):
    return [id for id, *_ in collect_sorted_rows(df)]


def test_parses_display_text_literally(spark):
    raw_rows = [
        (str(n), price, None, detail, None, None, at("2024-01-01"))
        for n, (price, detail, _) in enumerate(PARSING_CASES)
    ]
    parsed_df = parse_raw_rows(create_df(spark, "raw_listings", raw_rows))
    parsed_rows = collect_sorted_rows(
        parsed_df, "listing_id", "price", "rooms", "sqm", *FLAG_COLUMNS, "reasons"
    )
    assert [row[1:] for row in parsed_rows] == [
        expected for *_, expected in PARSING_CASES
    ]


def test_parses_with_custom_vocabulary(spark):
    vocabulary = CardVocabulary(
        rooms="([0-9]+) bed", sqm="([0-9]+) sqm", garage="parking"
    )
    raw_df = create_df(
        spark,
        "raw_listings",
        [
            (
                "1",
                "£900",
                None,
                ["3 bed", "70 sqm", "parking"],
                [],
                "a",
                at("2024-01-01"),
            )
        ],
    )
    assert collect_sorted_rows(
        parse_raw_rows(raw_df, vocabulary), "price", "rooms", "sqm", "has_garage"
    ) == [(900, 3, 70, True)]


def test_strict_build_fails_on_unparseable_row_and_leaves_tables_unchanged(built):
    append_raw_batch(
        built,
        "second",
        listing("good"),
        listing("bad", price="Sob consulta", area="unknown"),
    )
    with pytest.raises(UnparseableRowsError) as exc_info:
        transform.build_marts(built, strict=True)
    assert exc_info.value.count == 1
    assert (
        ids(transform.read_staging(built))
        == ids(built.read("mart_listings"))
        == ["dec", "nov"]
    )

    assert ids(transform.build_marts(built)) == ["dec", "good", "nov"]
    assert ids(transform.read_rejects(built)) == ["bad"]


def test_crashed_build_leaves_staging_and_mart_unchanged(built):
    append_raw_batch(built, "second", listing("jan"))
    with crash_while_writing("mart_listings"):
        transform.build_marts(built)
    assert (
        ids(transform.read_staging(built))
        == ids(built.read("mart_listings"))
        == ["dec", "nov"]
    )


def test_refresh_rewrites_only_months_with_new_rows(built):
    november_files = {
        file
        for file in built.read("mart_listings").inputFiles()
        if "listing_month=11" in file
    }
    append_raw_batch(
        built,
        "second",
        listing("late", seen="2023-12-20"),
        listing("bad", price="", seen="2024-01-02"),
    )

    assert transform.refresh_marts(built) == [DECEMBER, JANUARY]
    assert transform.refresh_marts(built) == []
    assert ids(built.read("mart_listings")) == ["dec", "late", "nov"]
    assert ids(transform.read_rejects(built)) == ["bad"]
    assert november_files and november_files <= set(
        built.read("mart_listings").inputFiles()
    )


def test_interrupted_refresh_is_retried_on_next_run(built):
    append_raw_batch(built, "second", listing("late", seen="2023-12-20"))
    with crash_while_writing("staged_rows"):
        transform.refresh_marts(built)
    assert transform.refresh_marts(built) == [DECEMBER]
    assert ids(built.read("mart_listings")) == ["dec", "late", "nov"]


def test_replacing_lookup_table_refreshes_all_months(spark, built):
    built["freguesia_map"].replace(
        create_df(spark, "freguesia_map", [("centro", "Renamed")])
    )
    assert transform.refresh_marts(built) == [NOVEMBER, DECEMBER]
    assert (
        collect_sorted_rows(built.read("mart_listings"), "geojson_name")
        == [("Renamed",)] * 2
    )


def test_compacting_upserts_does_not_refresh_unaffected_months(
    spark, built, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "_MOST_BATCHES_UNFOLDED", 2)
    streamed_table = built["streamed_listings"].create()
    transform.refresh_marts(built)
    initial_generation = streamed_table.generation()
    initial_files = set(built.read("mart_listings").inputFiles())

    def upsert_listing(id, month):
        df = create_df(spark, "raw_listings", [listing(id, seen=str(month))])
        streamed_table.upsert(
            df.selectExpr("*", "id AS url", "1 AS position", f"DATE '{month}' AS month")
        )

    for id in "abc":
        upsert_listing(id, JANUARY)
        assert transform.refresh_marts(built) == [JANUARY]
    upsert_listing("d", date(2024, 2, 1))
    upsert_listing("e", JANUARY)
    assert streamed_table.generation() == initial_generation + 2
    assert transform.refresh_marts(built) == [JANUARY, date(2024, 2, 1)]
    assert initial_files <= set(built.read("mart_listings").inputFiles())
    assert ids(built.read("mart_listings")) == ["a", "b", "c", "d", "dec", "e", "nov"]
