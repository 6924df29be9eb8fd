"""The transform job: build the staging table, its quarantine and the mart from the raw history.

Raw rows are read and parsed once. Accepted and rejected rows go to separate partitions in a single write,
so together they always reconcile with the raw table. There is no shuffle as long as the area lookup is
small enough to broadcast.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentroll.errors import ConflictError, UnparseableRowsError
from rentroll.layout import DEFAULT_VOCABULARY, CardVocabulary
from rentroll.operators import staging
from rentroll.operators.ledger import filter_by_months
from rentroll.plans.history import LISTING_TABLES, raw_history
from rentroll.sources.warehouse import WHOLE_TABLE, Warehouse


def read_staging(warehouse: Warehouse) -> DataFrame:
    """Read the accepted rows from the staging table."""
    return staging.get_accepted_rows(warehouse.read("staged_rows"))


def read_rejects(warehouse: Warehouse) -> DataFrame:
    """Read the raw rows that were quarantined during staging."""
    return staging.rejected_rows(warehouse.read("staged_rows"))


def build_staging(
    warehouse: Warehouse,
    strict: bool = False,
    wording: CardVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Rebuild the staging table and its quarantine from the full raw history, and return the accepted rows.

    With ``strict``, any rejected row raises :class:`rentroll.errors.UnparseableRowsError` and nothing
    is overwritten.
    """
    parsed_df = _parse_raw_history(warehouse, wording)
    return staging.get_accepted_rows(
        warehouse["staged_rows"].replace(
            parsed_df, audit=_raise_if_rejected_rows if strict else None
        )
    )


def build_marts(
    warehouse: Warehouse,
    strict: bool = False,
    wording: CardVocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Rebuild staging and the mart, and return the mart. Both are written before either is published."""
    parsed_df = _parse_raw_history(warehouse, wording)
    mart_table = warehouse["mart_listings"]
    input_versions = _get_input_versions(warehouse)
    area_names_df = warehouse.read("freguesia_map")

    def build_mart(staged_df: DataFrame) -> None:
        if strict:
            _raise_if_rejected_rows(staged_df)
        mart_table.replace(
            staging.join_area_names(staging.get_accepted_rows(staged_df), area_names_df)
        )

    warehouse["staged_rows"].replace(parsed_df, audit=build_mart)
    for version in input_versions:
        mart_table.add_note(version)
    return mart_table.read()


def refresh_marts(
    warehouse: Warehouse, wording: CardVocabulary = DEFAULT_VOCABULARY
) -> list[date]:
    """Incrementally rebuild the months that received raw rows since the last build or refresh, and return them.

    The mart records its input versions as metadata, so changed months are detected without scanning data.
    If an input was overwritten or the area lookup changed, every month is rebuilt.
    """
    _raise_if_streamed_mart(warehouse)
    mart_table = warehouse["mart_listings"]
    staging_table = warehouse["staged_rows"]
    processed_versions = mart_table.notes() if mart_table.exists() else set()
    new_versions = {
        version: partition
        for version, partition in _get_input_versions(warehouse).items()
        if version not in processed_versions
    }
    if WHOLE_TABLE in new_versions.values():
        build_marts(warehouse, wording=wording)
        return sorted(
            row.month
            for row in raw_history(warehouse).select("month").distinct().collect()
        )

    months = sorted(map(date.fromisoformat, set(new_versions.values())))
    if months:
        partitions = [
            {"listing_year": month.year, "listing_month": month.month}
            for month in months
        ]
        parsed_df = staging.parse_raw_rows(
            filter_by_months(raw_history(warehouse), "scraped_at", months), wording
        )
        staging_table.replace_partitions(
            staging.clear_accepted_raw_text(parsed_df), partitions
        )
        refreshed_df = read_staging(warehouse).filter(
            F.make_date("listing_year", "listing_month", F.lit(1)).isin(months)
        )
        mart_table.replace_partitions(
            staging.join_area_names(refreshed_df, warehouse.read("freguesia_map")),
            partitions,
        )
    for version in new_versions:
        mart_table.add_note(version)
    return months


def _parse_raw_history(warehouse: Warehouse, wording: CardVocabulary) -> DataFrame:
    _raise_if_streamed_mart(warehouse)
    return staging.clear_accepted_raw_text(
        staging.parse_raw_rows(raw_history(warehouse), wording)
    )


def _get_input_versions(warehouse: Warehouse) -> dict[str, str]:
    """Map the current version id of each input table and month partition to ``WHOLE_TABLE`` or that month."""
    lookup_table = warehouse["freguesia_map"]
    versions = {
        f"{lookup_table.name}-{lookup_table.generation()}-{len(lookup_table.batches())}": WHOLE_TABLE
    }
    for table in (warehouse[name] for name in LISTING_TABLES):
        if table.exists():
            versions |= {
                f"{table.name}-{partition}-{marker}": partition
                for partition, marker in table.change_marks().items()
            }
    return versions


def _raise_if_streamed_mart(warehouse: Warehouse) -> None:
    if warehouse["mart_listings"].stream_id():
        raise ConflictError(
            "a stream keeps this mart, and a build would drop its rows, which the raw history lacks"
        )


def _raise_if_rejected_rows(typed: DataFrame) -> None:
    if rejected_count := staging.rejected_rows(typed).count():
        raise UnparseableRowsError(rejected_count)
