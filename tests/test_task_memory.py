"""Test that per-task memory use and intermediate output do not grow with table size."""

import pytest

from rentroll.operators import homes, observations
from rentroll.queries import marts, quality
from tests.support.build import create_df, listing
from tests.support.compare import assert_matches_sql, collect_sorted_rows
from tests.support.writes import recorded_writes

SMALL_SPLIT_BYTES = str(16 << 20)


def test_control_totals_avoid_per_listing_aggregation_state(spark, awkward_dir):
    with recorded_writes() as writes:
        assert_matches_sql(
            marts.mart_extract(spark, awkward_dir), marts.MART_TOTALS_SQL, awkward_dir
        )
    assert writes[-1].split_bytes == SMALL_SPLIT_BYTES
    assert "Aggregate" in writes[-1].plan and "Expand" not in writes[-1].plan


@pytest.mark.parametrize(
    ("usual", "used"), [("1g", SMALL_SPLIT_BYTES), ("1m", str(1 << 20))]
)
def test_column_profile_reads_small_splits(spark, awkward_dir, settings, usual, used):
    settings({"spark.sql.files.maxPartitionBytes": usual})
    with recorded_writes() as writes:
        assert_matches_sql(
            quality.raw_quality_profile(spark, awkward_dir),
            quality.COLUMN_PROFILE_SQL,
            awkward_dir,
        )
    assert [write.split_bytes for write in writes] == [used]
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual


def test_relistings_skip_timelines_for_homes_listed_once(spark):
    rows = [listing(id, title=f"Flat {id}") for id in range(1000)]
    raw_df = create_df(
        spark,
        "raw_listings",
        [*rows, listing("again", title="FLAT 7", seen="2024-02-10")],
    )
    with recorded_writes() as writes:
        relisted_df = homes.relistings(
            observations.current_listings(observations.get_usable_observations(raw_df))
        )
    assert collect_sorted_rows(
        relisted_df, "listing_id", "previous_id", "gap_days"
    ) == [("again", "7", 31)]
    assert max(write.rows for write in writes[1:]) < 100
