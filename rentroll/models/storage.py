"""Store fitted model parameters and evaluation metrics as warehouse tables."""

import logging
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from rentroll.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def overwrite_table(warehouse: Warehouse, name: str, rows: Iterable[tuple]) -> None:
    """Overwrite a table with a small number of rows, given as tuples in schema column order."""
    table = warehouse[name]
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(table.schema))
    table.replace(warehouse.spark.createDataFrame(arrow_table).coalesce(1))


def record_metrics(
    warehouse: Warehouse, name: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's holdout metrics and store them in the table ``name``."""
    logger.info("%s: %s", name, dict(metrics))
    overwrite_table(warehouse, name, metrics.items())


def read_metrics(warehouse: Warehouse, name: str) -> dict[str, float | None]:
    """Return the metrics that :func:`record_metrics` last stored in the table ``name``."""
    return dict(warehouse.read(name).collect())
