"""Command-line interface with one subcommand per job."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rentroll.errors import BadInputError, ConflictError, MissingTableError
from rentroll.operators.report import AMENITY_FLAGS, METRICS, FILTER_SETTINGS
from rentroll.plans import (
    ingest,
    listings,
    loading,
    monthly_job,
    repair,
    reporting,
    transform,
    views,
)
from rentroll.session import start_session
from rentroll.sources.catalog import INPUT_SCHEMAS, TABLES
from rentroll.sources.inputs import read_input
from rentroll.sources.lookups import read_area_seed, read_feature_collection
from rentroll.sources.scratch import materialize
from rentroll.sources.warehouse import Warehouse
from rentroll.streaming import crawl as crawl_streams
from rentroll.streaming import listings as listing_streams
from rentroll.streaming.ingest import ingest_pages
from rentroll.streaming.runner import FileStreamRunner

logger = logging.getLogger("rentroll")

Options = argparse.Namespace

_STREAMS = {
    "mart": listing_streams.append_to_mart,
    "area-report": listing_streams.keep_area_report,
    "new-listings": listing_streams.keep_new_listings,
    "price-drops": listing_streams.keep_price_drops,
    "crawl-progress": crawl_streams.keep_progress,
    "failure-alerts": crawl_streams.keep_failure_alerts,
}
_ARGUMENTS = {
    "warehouse": {"help": "the warehouse location"},
    "path": {"help": "the file or folder to read"},
    "folder": {"help": "the folder to export into"},
    "landing": {"help": "the folder where Parquet files land"},
    "data_dir": {"help": "a folder of <table>.parquet inputs"},
    "statement": {"help": "a query in which the tables go by their names"},
    "input": {"choices": sorted(TABLES.keys() & INPUT_SCHEMAS.keys())},
    "extract": {"choices": ("mart", "sample", "raw")},
    "stream": {"choices": list(_STREAMS)},
    "query": {"help": "a function of rentroll.queries, such as market.rent_quartiles"},
    "--areas": {"required": True, "help": "the searches to run, as Parquet"},
    "--seed": {"required": True, "help": "the slug-to-name lookup, as CSV"},
    "--manifest": {"required": True, "help": "the archive's manifest, as JSON lines"},
    "--name": {
        "required": True,
        "help": "a name under which these files are loaded only once",
    },
    "--snapshots": {
        "help": "captured pages, as Parquet (default: the warehouse's snapshot table)"
    },
    "--run-at": {
        "type": datetime.fromisoformat,
        "help": "the time that names and stamps the run (default: now, UTC)",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of quarantining it",
    },
    "--metric": {"choices": METRICS, "default": METRICS[0]},
    "--every": {
        "help": "keep running and look for files at this interval, such as '1 minute'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files at a time",
    },
    "--state-partitions": {
        "type": int,
        "help": "split the state this many ways; fixed at the first start",
    },
    "--output": {
        "help": "write the result to this new Parquet folder; needed for one that is too long to show"
    },
    **{
        f"--{amenity}": {
            "type": str.lower,
            "choices": list(FILTER_SETTINGS),
            "default": "any",
        }
        for amenity in AMENITY_FLAGS
    },
}
_FILTERS = tuple(f"--{amenity}" for amenity in AMENITY_FLAGS)
_MAX_DISPLAY_ROWS = 10_000
_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or start_session()
    try:
        result_df = options.run(
            Warehouse(spark, options.warehouse) if "warehouse" in options else spark,
            options,
        )
    except (BadInputError, ConflictError, MissingTableError) as error:
        logger.error("nothing was published: %s", error)
        return 1
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        return _print_result(materialize(result_df, compress=True))
    return 0


def _print_result(result_df: DataFrame) -> int:
    """Print the result untruncated and return 0, or log an error and return 1 if it exceeds the row limit."""
    if (row_count := result_df.count()) > _MAX_DISPLAY_ROWS:
        logger.error(
            "the result has %d rows, too many to show: name a folder for it with --output",
            row_count,
        )
        return 1
    result_df.show(row_count, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rentroll", description="Rental listing jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def _register_command(name: str, *arg_names: str) -> Callable:
    def decorator(handler: Callable) -> Callable:
        _COMMANDS[name] = (handler, arg_names)
        return handler

    return decorator


def _read_areas(warehouse: Warehouse, options: Options) -> DataFrame:
    return read_input(warehouse.spark, options.areas, "areas")


def _read_snapshots(warehouse: Warehouse, options: Options) -> DataFrame:
    if options.snapshots:
        return read_input(warehouse.spark, options.snapshots, "page_snapshots")
    return warehouse.read("page_snapshots")


def _resolve_run_at(options: Options) -> datetime:
    return options.run_at or datetime.now(UTC)


def _get_amenity_filters(options: Options) -> dict[str, str]:
    return {amenity: getattr(options, amenity) for amenity in AMENITY_FLAGS}


@_register_command("attach", "warehouse", "input", "path")
def _attach_table(warehouse: Warehouse, options: Options) -> None:
    """Create a table from existing Parquet files without copying them."""
    warehouse[options.input].attach(options.path)


@_register_command("load-seed", "warehouse", "path")
def _load_seed(warehouse: Warehouse, options: Options) -> None:
    """Replace the slug-to-name lookup from a CSV file."""
    loading.load_area_seed(warehouse, options.path)


@_register_command("derive-seed", "warehouse", "path", "folder", "--areas", "--output")
def _derive_seed(warehouse: Warehouse, options: Options) -> DataFrame:
    """Derive a candidate slug-to-name seed from a GeoJSON file and diff it against the current lookup."""
    return loading.propose_area_seed(
        warehouse, _read_areas(warehouse, options), options.path, options.folder
    )


@_register_command("load-boundaries", "warehouse", "path")
def _load_boundaries(warehouse: Warehouse, options: Options) -> None:
    """Replace the area boundaries from a GeoJSON file."""
    loading.load_boundaries(
        warehouse, read_feature_collection(warehouse.spark, options.path)
    )


@_register_command("load-pages", "warehouse", "path", "--manifest", "--name")
def _load_pages(warehouse: Warehouse, options: Options) -> None:
    """Append a directory of HTML files to the snapshot table."""
    loading.load_page_files(warehouse, options.manifest, options.path, options.name)


@_register_command("load-raw", "warehouse", "path", "--name")
def _load_raw(warehouse: Warehouse, options: Options) -> None:
    """Append raw listings from a database export with tags serialized as strings."""
    loading.load_raw_export(warehouse, options.path, options.name)


@_register_command("pending", "warehouse", "--areas", "--run-at", "--output")
def _list_pending_urls(warehouse: Warehouse, options: Options) -> DataFrame:
    """List the URLs still to be fetched this month."""
    return ingest.IngestJob(warehouse, _read_areas(warehouse, options)).pending(
        _resolve_run_at(options)
    )


@_register_command(
    "ingest", "warehouse", "--areas", "--snapshots", "--run-at", "--strict"
)
def _ingest(warehouse: Warehouse, options: Options) -> None:
    """Ingest this month's captured pages into raw listings and ledger rows."""
    job = ingest.IngestJob(
        warehouse, _read_areas(warehouse, options), strict=options.strict
    )
    logger.info(
        "finished %s",
        job.run(_read_snapshots(warehouse, options), _resolve_run_at(options)).run_id,
    )


@_register_command("backfill", "warehouse", "--areas", "--snapshots", "--strict")
def _backfill(warehouse: Warehouse, options: Options) -> None:
    """Ingest every month of a capture archive."""
    job = ingest.IngestJob(
        warehouse, _read_areas(warehouse, options), strict=options.strict
    )
    logger.info("finished %s", job.backfill(_read_snapshots(warehouse, options)).run_id)


@_register_command("compact-ledger", "warehouse")
def _compact_ledger(warehouse: Warehouse, _: Options) -> None:
    """Compact the ledger to one row per URL and month."""
    ingest.compact_ledger(warehouse)


@_register_command("purge", "warehouse")
def _purge_duplicate_pages(warehouse: Warehouse, _: Options) -> None:
    """Quarantine duplicate pages written within a month by crashed or overlapping runs."""
    repair.purge_repeated_writes(warehouse)


@_register_command("build", "warehouse", "--strict")
def _rebuild_mart(warehouse: Warehouse, options: Options) -> None:
    """Rebuild staging and the mart from the full raw history."""
    transform.build_marts(warehouse, options.strict)


@_register_command("refresh", "warehouse")
def _refresh_mart(warehouse: Warehouse, _: Options) -> None:
    """Rebuild only the months of the mart that received new raw rows."""
    logger.info(
        "rebuilt %s",
        ", ".join(f"{month:%Y-%m}" for month in transform.refresh_marts(warehouse))
        or "nothing",
    )


@_register_command("summarise", "warehouse")
def _rebuild_summaries(warehouse: Warehouse, _: Options) -> None:
    """Rebuild the monthly listings, their sketches and the report for all filter settings."""
    listings.build_monthly_listings(warehouse)
    listings.build_listing_sketches(warehouse)
    reporting.precompute_reports(warehouse, warehouse.read("mart_listings"))


@_register_command("merge-listings", "warehouse", "path")
def _merge_listings(warehouse: Warehouse, options: Options) -> None:
    """Merge a batch of raw listings into the current listings and the price history."""
    raw_df = read_input(warehouse.spark, options.path, "raw_listings")
    listings.merge_current_listings(warehouse, raw_df)
    listings.merge_price_history(warehouse, raw_df)


@_register_command("report", "warehouse", *_FILTERS, "--output")
def _report_areas(warehouse: Warehouse, options: Options) -> DataFrame:
    """Report average rent, floor area and listing count per area."""
    return reporting.area_report(warehouse, **_get_amenity_filters(options))


@_register_command("map", "warehouse", "--metric", *_FILTERS, "--output")
def _report_area_map(warehouse: Warehouse, options: Options) -> DataFrame:
    """Report one metric per area with its label and boundary."""
    return reporting.build_area_map(
        warehouse, options.metric, **_get_amenity_filters(options)
    )


@_register_command(
    "month", "warehouse", "--areas", "--seed", "--snapshots", "--run-at", "--output"
)
def _run_monthly_pipeline(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run the monthly pipeline: ingest, build, export and report."""
    inputs = (
        _read_areas(warehouse, options),
        read_area_seed(warehouse.spark, options.seed),
        _read_snapshots(warehouse, options),
    )
    return monthly_job.run_monthly_job(warehouse, *inputs, _resolve_run_at(options))


@_register_command("export", "warehouse", "extract", "folder")
def _export(warehouse: Warehouse, options: Options) -> None:
    """Export the mart, a sample of it or the raw history as Parquet."""
    if options.extract == "mart":
        reporting.export_mart(warehouse, options.folder)
    elif options.extract == "sample":
        reporting.export_sample(warehouse.read("mart_listings"), options.folder)
    else:
        reporting.export_raw_listings(warehouse, options.folder)


@_register_command(
    "stream-pages", "warehouse", "landing", "--areas", "--every", "--files-per-batch"
)
def _stream_pages(warehouse: Warehouse, options: Options) -> None:
    """Ingest captured pages as they arrive in the landing directory."""
    runner = FileStreamRunner(
        warehouse, options.landing, options.files_per_batch, options.every
    )
    ingest_pages(runner, _read_areas(warehouse, options)).awaitTermination()


@_register_command(
    "stream",
    "warehouse",
    "stream",
    "landing",
    "--every",
    "--files-per-batch",
    "--state-partitions",
)
def _stream(warehouse: Warehouse, options: Options) -> None:
    """Incrementally update a table as raw listings or ledger rows arrive."""
    runner = FileStreamRunner(
        warehouse,
        options.landing,
        options.files_per_batch,
        options.every,
        options.state_partitions,
    )
    _STREAMS[options.stream](runner).awaitTermination()


@_register_command("sql", "warehouse", "statement", "--output")
def _run_sql(warehouse: Warehouse, options: Options) -> DataFrame:
    """Run Spark SQL over the warehouse's tables."""
    views.register_views(warehouse)
    return warehouse.spark.sql(options.statement)


@_register_command("query", "query", "data_dir", "--output")
def _run_query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query on a dataset directory."""
    module_name, _, function_name = options.query.partition(".")
    return getattr(
        importlib.import_module(f"rentroll.queries.{module_name}"), function_name
    )(spark, options.data_dir)
