"""Jobs that repair the stored raw history."""

import uuid

from rentroll.functions.dates import truncate_to_month
from rentroll.operators.prefilter import build_bitmap_filter
from rentroll.operators.repeated_writes import WRITE_KEY, find_superseded_writes
from rentroll.plans.ingest import finalize_run
from rentroll.session import limit_split_size
from rentroll.sources.scratch import materialize, scratch_scope
from rentroll.sources.warehouse import Warehouse


@scratch_scope()
def purge_repeated_writes(warehouse: Warehouse) -> None:
    """Move the rows of superseded writes from ``raw_listings`` to ``purged_listings``.

    Rows are archived before the history is rewritten, so an interruption loses no data, and the next purge
    completes without archiving them twice. A subsequent mart refresh rebuilds only the affected months.
    """
    finalize_run(warehouse)
    raw_table = warehouse["raw_listings"]
    purged_table = warehouse["purged_listings"].create()
    raw_df = raw_table.read()
    with limit_split_size(warehouse.spark):
        superseded_df = materialize(find_superseded_writes(raw_df))
    if months := [
        month
        for (month,) in superseded_df.select(truncate_to_month("scraped_at"))
        .distinct()
        .collect()
    ]:
        unarchived_df = materialize(
            superseded_df.join(
                purged_table.read().select(WRITE_KEY).distinct(), WRITE_KEY, "left_anti"
            )
        )
        # Prefilter so that most unaffected rows bypass the joins and go straight from the scan to the new table.
        is_candidate = build_bitmap_filter(superseded_df, WRITE_KEY)
        candidates_df = materialize(raw_df.filter(is_candidate), compress=True)
        purged_table.append(
            candidates_df.join(unarchived_df, WRITE_KEY), f"purge-{uuid.uuid4().hex}"
        )
        raw_table.rewrite(
            raw_df.filter(~is_candidate).unionByName(
                candidates_df.join(superseded_df, WRITE_KEY, "left_anti")
            ),
            months,
        )
