"""Builders for small test rows and HTML pages. All sites, listings and addresses are synthetic."""

import json
from collections.abc import Iterable
from datetime import datetime
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rentroll.sources.catalog import INPUT_SCHEMAS

BASE_URL = "https://homes.example/rent"
AREA = (BASE_URL, "town", "centro")
PARENT_URL = f"{BASE_URL}/town/centro/"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is an input table name or a Spark DDL string."""
    fields = [field.split() for field in INPUT_SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), INPUT_SCHEMAS.get(schema, schema)
    )


def write_table(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def at(timestamp: str | datetime) -> datetime:
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def listing(
    id="1",
    price=1000,
    sqm=50,
    rooms=2,
    area="centro",
    seen="2024-01-10",
    title=None,
    extras=(),
    tags=(),
):
    """Build a ``raw_listings`` row that is parseable by default."""
    price_text = (
        f"{price:,}€/mês".replace(",", ".") if isinstance(price, int) else price
    )
    return (
        str(id),
        price_text,
        title,
        [f"T{rooms}", f"{sqm} m² área bruta", *extras],
        list(tags),
        area,
        at(seen),
    )


def ledger_row(
    page=1, status="success", page_count=None, seen="2024-01-10", parent=PARENT_URL
):
    """Build a row of the ``scrape_jobs`` ledger."""
    return (parent, url(page, parent), status, page_count, at(seen))


def url(page=1, parent=PARENT_URL):
    return parent if page == 1 else f"{parent}pagina-{page}"


def snapshot(html, page=1, attempt=1, seen="2024-01-20", parent=PARENT_URL):
    return (url(page, parent), attempt, html, at(seen))


def card(id="1", price="1.000€/mês", title="Flat", detail=("T2", "50 m²"), tags=()):
    """Render a listing card as HTML. Pass ``None`` as the price or title to get a malformed card."""
    parts = [
        (
            ""
            if title is None
            else f'<a class="item-link" title="{escape(title)}">See</a>'
        ),
        (
            ""
            if price is None
            else f'<span class="item-price h2-simulated">{escape(price)}</span>'
        ),
        _render_container("item-detail-char", "item-detail", detail),
        _render_container("listing-tags-container", "listing-tags", tags),
    ]
    return f'<article data-element-id="{escape(str(id))}">{"".join(parts)}</article>'


def page(*cards, total="1", container="items-container"):
    """Render a search results page that reports ``total`` listings."""
    totals = "".join(
        f'<i class="breadcrumb-navigation-element-info">{text}</i>'
        for text in ("999.999", total)
    )
    return f'<html><body>{totals}<section class="{container}">{"".join(cards)}</section></body></html>'


def square(x, y, size=1):
    return [[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]


def feature(name, *rings, kind="Polygon"):
    geometry = {"type": kind, "coordinates": list(rings)} if rings else None
    document = {"type": "Feature", "properties": {"NOME": name}, "geometry": geometry}
    return json.dumps(document, separators=(",", ":"))


def _render_container(container_class, item_class, texts):
    items = "".join(
        f'<span class="{item_class}">{escape(text)}</span>' for text in texts
    )
    return f'<div class="{container_class}">{items}</div>' if texts else ""
