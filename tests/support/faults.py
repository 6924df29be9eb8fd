"""Fault injection helpers that crash a job at a specific table write."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

import pytest

from rentroll.sources.warehouse import Table


def crash_while_writing(table_name: str) -> AbstractContextManager[None]:
    """Inject and expect a failure after the job writes the table's files but before it commits them."""
    return _crash_after("_write", table_name)


def crash_after_committing(table_name: str) -> AbstractContextManager[None]:
    """Inject and expect a failure right after the job commits a batch to the table."""
    return _crash_after("_commit", table_name)


@contextmanager
def _crash_after(step: str, table_name: str) -> Iterator[None]:
    original_method = getattr(Table, step)

    def call_then_crash(table: Table, *args, **kwargs) -> None:
        original_method(table, *args, **kwargs)
        if table.name == table_name:
            raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(Table, step, call_then_crash)
        yield
