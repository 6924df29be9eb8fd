"""Validate page snapshots, extract their listing cards and select one fetch attempt per URL and month.

Each page is parsed once in Python into a few extracted fields. All later steps are column
expressions that never touch the HTML.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rentroll.errors import MalformedCardError
from rentroll.functions import markup
from rentroll.functions.dates import truncate_to_month
from rentroll.functions.grouping import aggregate_by
from rentroll.functions.urls import extract_slug
from rentroll.layout import DEFAULT_LAYOUT, SiteLayout
from rentroll.operators.ledger import FAILURE, SUCCESS
from rentroll.session import temporary_settings
from rentroll.sources.catalog import CARD_SCHEMA

FETCH_KEY = ("url", "attempt", "fetched_at")
VALID = "valid"
BROKEN_CARD = "broken_card"

_PARSED_PAGE_SCHEMA = (
    "struct<totals array<string>, has_card boolean, has_detail boolean, has_container boolean,"
    f" cards array<struct<{CARD_SCHEMA}>>>"
)
_PAGES_PER_BATCH = 256


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps Arrow batches at the parser's batch size instead of the default 10,000 rows."""
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(_PAGES_PER_BATCH)}
    )


def parse_pages(
    snapshots: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT, with_lists: bool = True
) -> DataFrame:
    """Parse each snapshot into a row with its ``outcome``, its counts and the ``cards`` of its first container.

    The outcome is the first of ``timeout``, ``no_count``, ``no_card`` and ``no_detail`` that applies,
    otherwise ``valid``. A page also shows totals for enclosing regions, so the smallest total is the
    one for its own search. ``defect`` describes the first malformed card of a valid page. Pass
    ``with_lists=False`` to skip parsing details and tags.
    """
    parsed = _read_pages(
        snapshots, partial(markup.page_reader, layout, with_lists), _PARSED_PAGE_SCHEMA
    )
    totals = F.transform("facts.totals", _parse_listing_count)
    with_count = parsed.withColumn(
        "listing_count", F.when(F.forall(totals, F.isnotnull), F.array_min(totals))
    )
    outcome = (
        F.when(F.isnull("facts"), "timeout")
        .when(F.isnull("listing_count"), "no_count")
        .when(~F.col("facts.has_card"), "no_card")
        .when(~F.col("facts.has_detail"), "no_detail")
        .otherwise(VALID)
    )
    pages = with_count.select(
        *FETCH_KEY,
        outcome.alias("outcome"),
        "listing_count",
        F.ceil(F.col("listing_count") / layout.page_size)
        .cast("int")
        .alias("page_count"),
        F.coalesce("facts.has_container", F.lit(False)).alias("has_container"),
        F.coalesce("facts.cards", F.array()).alias("cards"),
    )
    return pages.withColumns(
        {
            "listings": F.size("cards"),
            "defect": F.when(_is_valid(), _first_defect("cards")),
        }
    )


def extract_css_classes(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot with non-null HTML, with the distinct CSS ``classes`` of its elements."""
    pages = snapshots.where(F.isnotnull("html"))
    make_reader = partial(markup.class_reader, DEFAULT_LAYOUT)
    return _read_pages(pages, make_reader, "array<string>").withColumnRenamed(
        "facts", "classes"
    )


def filter_well_formed_pages(pages: DataFrame) -> DataFrame:
    """Keep valid pages that have no malformed cards."""
    return pages.where(_is_valid() & F.isnull("defect"))


def broken_pages(pages: DataFrame) -> DataFrame:
    """Return the pages to quarantine: valid pages with a card that is missing a required field."""
    return pages.where(F.isnotnull("defect")).select(
        *FETCH_KEY,
        F.lit(BROKEN_CARD).alias("reason"),
        "defect",
        truncate_to_month("fetched_at").alias("month"),
    )


def refuse_broken_pages(pages: DataFrame) -> None:
    """Raise ``MalformedCardError`` if any page has a malformed card. Strict jobs call this before writing."""
    if count := broken_pages(pages).count():
        raise MalformedCardError(count)


def explode_cards(
    pages: DataFrame,
    *passthrough_cols: str | Column,
    layout: SiteLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return one row per card with ``passthrough_cols``, its 1-based ``position``, its fields and its page's area."""
    projected = pages.select(
        *passthrough_cols, "cards", extract_slug("url", layout).alias("freguesia")
    )
    passthrough_names = projected.columns[: len(passthrough_cols)]
    cards = projected.select("*", F.posexplode("cards").alias("offset", "card"))
    return cards.select(
        *passthrough_names,
        (F.col("offset") + 1).alias("position"),
        "card.*",
        "freguesia",
    )


def select_first_valid_attempts(
    pages: DataFrame, *passthrough_cols: str, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the fetch result per URL and month, taken from the first valid attempt within ``layout.max_attempts``.

    If that page has no container or has a malformed card, the URL fails regardless of later attempts.
    Its counts and ``passthrough_cols`` are still returned, and are null if no attempt was valid.
    Selection uses an aggregate, so repeated fetches of a URL are partially aggregated before the shuffle.
    """
    attempt_struct = F.struct(
        "attempt",
        "fetched_at",
        "page_count",
        "has_container",
        "defect",
        "listings",
        *passthrough_cols,
    )
    is_eligible = _is_valid() & (F.col("attempt") <= layout.max_attempts)
    failure_reason = (
        F.when(F.isnull("attempt"), "no_valid_attempt")
        .when(~F.col("has_container"), "no_container")
        .when(F.isnotnull("defect"), BROKEN_CARD)
    )
    succeeded = F.isnull("reason")
    aggs = (
        F.min(F.when(is_eligible, attempt_struct)).alias("chosen"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (
        aggregate_by(
            pages.withColumn("month", truncate_to_month("fetched_at")),
            ["url", "month"],
            *aggs,
        )
        .select("url", "month", "chosen.*", "last_fetched_at")
        .withColumn("reason", failure_reason)
        .withColumns(
            {
                "status": F.when(succeeded, SUCCESS).otherwise(FAILURE),
                "listings": F.when(succeeded, F.col("listings")).otherwise(0),
            }
        )
    )


def _read_pages(
    snapshots: DataFrame,
    make_reader: Callable[[], Callable[[str], object]],
    returns: str,
) -> DataFrame:
    """Parse each snapshot's HTML into a ``facts`` column of DDL type ``returns``, which is null for a timeout."""
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parse = make_reader()
        for batch in batches:
            for offset in range(0, batch.num_rows, _PAGES_PER_BATCH):
                chunk = batch.slice(offset, _PAGES_PER_BATCH)
                bodies = chunk["html"].to_pylist()
                parsed = [
                    None if body is None else parse(body.decode(errors="replace"))
                    for body in bodies
                ]
                yield chunk.drop_columns("html").append_column(
                    "facts", pa.array(parsed, arrow_type)
                )

    # Send the HTML to Python as bytes so that a page with an invalid encoding cannot fail the job.
    return snapshots.select(*FETCH_KEY, F.col("html").cast("binary")).mapInArrow(
        parse_batches,
        f"url string, attempt int, fetched_at timestamp_ntz, facts {returns}",
    )


def _is_valid() -> Column:
    return F.col("outcome") == VALID


def _parse_listing_count(text: Column) -> Column:
    return F.regexp_extract(
        F.translate(text, ".", ""), r"(?U)\A\s*+([0-9]{1,9})\s*+\z", 1
    ).try_cast("int")


def _first_defect(cards: str) -> Column:
    def describe_defect(card: Column, offset: Column) -> Column:
        missing_field = F.when(F.isnull(card["price"]), "price").when(
            F.isnull(card["title"]), "titled link"
        )
        return F.concat(
            F.lit("card "),
            (offset + 1).cast("string"),
            F.lit(" has no "),
            missing_field,
        )

    return F.get(F.array_compact(F.transform(cards, describe_defect)), 0)
