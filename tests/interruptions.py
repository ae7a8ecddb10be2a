"""Fault injection that simulates a process being killed in the middle of a write."""

from collections.abc import Callable
from unittest.mock import patch

import pytest

from airlens.sources.table import Table


def run_with_partial_write_failure(
    table: Table, job: Callable[[], object], rows_written: int = 1
) -> None:
    """Run ``job``, making its first write to ``table`` fail after ``rows_written`` rows."""
    original_write = Table._write

    def failing_write(self, df, folder, *args, **options):
        if folder.uri != table.location.uri:
            return original_write(self, df, folder, *args, **options)
        original_write(self, df.limit(rows_written), folder, *args, **options)
        raise InterruptedError("stopped on purpose")

    with patch.object(Table, "_write", failing_write), pytest.raises(
        Exception, match="on purpose"
    ):
        job()
