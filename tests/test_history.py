"""Tests for loading a raw export and purging duplicate writes. The malformed tag strings are synthetic."""

from datetime import date

from rentroll.plans import loading, repair, transform
from rentroll.queries import history
from tests.support import plain_pages as plain
from tests.support.build import at, create_df, listing, write_table
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.faults import crash_while_writing
from tests.support.writes import recorded_writes

VALID_TAG_CASES = {
    None: None,
    "[]": [],
    "[, ]": ["", ""],
    "[a,b,,  c , d'e, NULL, null, Null]": ["a,b,", " c ", "d'e", None, None, "Null"],
    "['x, ]\\'\\\\\\\n', 'NULL', '', [y]]": ["x, ]'\\\n", "NULL", "", "[y]"],
    "['"
    + "a\\," * 20_000
    + "', "
    + "b," * 20_000
    + "]": ["a," * 20_000, "b," * 20_000],
}
MALFORMED_TAG_CASES = {
    "no_brackets": ["", "[", "a, b", "[a]\n"],
    "broken_quoting": ["['a]", "['a'b, c]", "[a, 'b\\']", "['a','b']"],
}


def reference_parse_tags(text):
    """Parse a serialised tag list character by character. Raise ValueError if it is malformed."""
    if text is None or text == "[]":
        return text and []
    if text[:1] != "[" or text[-1:] != "]":
        raise ValueError(text)
    remaining, tags = text[1:-1] + ", ", []
    while remaining:
        if remaining[0] == "'":
            tag, pos = "", 1
            while pos < len(remaining) - 1 and remaining[pos] != "'":
                pos += remaining[pos] == "\\"
                tag, pos = tag + remaining[pos], pos + 1
            if remaining[pos : pos + 3] != "', ":
                raise ValueError(text)
            remaining = remaining[pos + 3 :]
        else:
            tag, remaining = remaining.split(", ", 1)
            tag = None if tag in ("NULL", "null") else tag
        tags.append(tag)
    return tags


def test_load_raw_export_matches_reference_parser(spark, sample_dir):
    expected, rejected_count = [], 0
    for row in plain.table(sample_dir, "raw_export"):
        try:
            expected.append((*row[:4], reference_parse_tags(row[4]), *row[5:]))
        except ValueError:
            rejected_count += 1
    assert rejected_count
    assert_same_rows(history.load_raw_export(spark, sample_dir), expected)


def test_each_export_row_is_accepted_or_rejected_exactly_once(warehouse, tmp_path):
    expected_rejects = [
        (text, reason)
        for reason, texts in MALFORMED_TAG_CASES.items()
        for text in texts
    ]
    rows = [
        ("", None, None, None, text, None, at("2022-01-01"))
        for text in [*VALID_TAG_CASES, *dict(expected_rejects)]
    ]
    path = write_table(tmp_path / "export.parquet", "raw_export", rows)
    with crash_while_writing("raw_listings"):
        loading.load_raw_export(warehouse, path, "old")
    for _ in range(2):
        loading.load_raw_export(warehouse, path, "old")
    assert_same_rows(
        warehouse.read("raw_listings").select("tags"),
        [(tags,) for tags in VALID_TAG_CASES.values()],
    )
    assert_same_rows(
        warehouse.read("export_rejects").select("tags", "reason"), expected_rejects
    )


def test_purge_is_crash_safe_and_propagates_to_downstream_jobs(spark, warehouse):
    ids_by_day = {
        "01-01": "aab",
        "01-02": "ab",
        "01-03": "abc",
        "01-04": "de",
        "01-05": "d",
        "01-06": "e",
    }
    ids_by_day["02-01"] = "abcde"
    rows = [
        listing(id, seen=f"2024-{day}")
        for day, ids in ids_by_day.items()
        for id in [*ids, ""]
    ]
    raw_df = create_df(
        spark, "raw_listings", [*rows, listing("", seen="2024-01-01 12:00")]
    )
    warehouse["freguesia_map"].replace(
        create_df(spark, "freguesia_map", [("centro", "Centro")])
    )
    warehouse["raw_listings"].append(raw_df, "first")
    transform.build_marts(warehouse)
    with crash_while_writing("raw_listings"):
        repair.purge_repeated_writes(warehouse)
    assert warehouse.read("raw_listings").count() == raw_df.count()

    repair.purge_repeated_writes(warehouse)
    warehouse["raw_listings"].append(raw_df, "first")
    purged_rows = collect_sorted_rows(
        warehouse.read("purged_listings"), "id", "superseded_at"
    )
    assert purged_rows == [(id, at("2024-01-03")) for id in ["", "", *"aaabb"]]
    assert transform.refresh_marts(warehouse) == [date(2024, 1, 1)]
    assert warehouse.read("mart_listings").count() == raw_df.count() - 7


def test_purge_compares_only_recurring_ids(spark, warehouse):
    ids_by_day = {
        "01": ["a", "b"],
        "02": ["a", "b", "once"],
        "03": ["a", "b", "c", *range(2000)],
        "04": ["c"],
    }
    rows = [
        listing(id, seen=f"2024-01-{day}")
        for day, ids in ids_by_day.items()
        for id in ids
    ]
    warehouse["raw_listings"].append(create_df(spark, "raw_listings", rows), "first")
    with recorded_writes() as writes:
        repair.purge_repeated_writes(warehouse)
    assert collect_sorted_rows(
        warehouse.read("purged_listings"), "id", "superseded_at"
    ) == [(id, at("2024-01-03")) for id in "ab"]
    assert max(write.rows for write in writes if "rentroll-step" in write.path) < 200
