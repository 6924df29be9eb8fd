"""Run every predefined query on a synthetic dataset whose documents are null or blank apart from their IDs."""

import pytest

from rentroll.llm import queries
from rentroll.llm.tables import SCHEMAS
from tests.support.build import write_table
from tests.support.compare import collect_sorted_rows

QUERIES = [
    value
    for value in vars(queries).values()
    if getattr(value, "__module__", "") == queries.__name__
]


@pytest.fixture(scope="module")
def blank_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    tables = {
        "documents": [
            (i, (None, "", " \n")[i % 3], None, None, None) for i in range(9)
        ],
        "labels": [(i, (None, 0, 1)[i % 3], (None, 0, 1)[i // 3]) for i in range(9)],
        "benchmark": [(None, None)],
    }
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", SCHEMAS[name], rows)
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_returns_one_row_per_document(spark, blank_dir, query):
    assert [row[0] for row in collect_sorted_rows(query(spark, blank_dir))] == list(
        range(9)
    )
