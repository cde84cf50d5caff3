"""Fault injection helpers that simulate a job crashing between writes."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from docketry.storage.table import Table


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_after(max_writes, store):
    """Allow `max_writes` writes to the store, then raise `Stopped` on every subsequent write."""
    write_counter = count()
    original_write = DataFrameWriter.parquet
    original_clear = Table.clear_partitions

    def check_write_limit(path):
        if path.startswith(store.root) and next(write_counter) >= max_writes:
            raise Stopped

    def write_or_stop(writer, path):
        check_write_limit(path)
        original_write(writer, path)

    def clear_or_stop(table, values):
        for value in values:
            check_write_limit(table.path)
            original_clear(table, [value])

    with (
        patch.object(DataFrameWriter, "parquet", write_or_stop),
        patch.object(Table, "clear_partitions", clear_or_stop),
    ):
        yield
