"""Fault injection for simulating a job that fails partway through its writes."""

from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sitewarden.sources.store import Store


class InjectedFailure(Exception):
    """Raised to simulate a failed write."""


class FaultInjector:
    """Track the tables written under each output directory and inject write failures into selected directories."""

    def __init__(self):
        self.tables = defaultdict(set)
        self._broken = {}

    @contextmanager
    def breaking(self, output_dir, after=0):
        """Allow the first ``after`` writes under ``output_dir``. Later writes store about half their rows and fail."""
        self._broken[output_dir] = iter(range(after))
        try:
            with pytest.raises(Exception, match="stopped half way"):
                yield
        finally:
            del self._broken[output_dir]

    def install(self, monkeypatch):
        original_write = Store._write

        def faulty_write(store, table, df, path, partitioned):
            self.tables[store.root].add(table)
            allowed_writes = next(
                (
                    remaining
                    for output_dir, remaining in list(self._broken.items())
                    if path.startswith(f"{output_dir}/")
                ),
                None,
            )
            if allowed_writes is None or next(allowed_writes, None) is not None:
                return original_write(store, table, df, path, partitioned)
            original_write(
                store, table, df.where(F.xxhash64(*table.key) > 0), path, partitioned
            )
            Path(path, "_SUCCESS").unlink()
            raise InjectedFailure("stopped half way")

        monkeypatch.setattr(Store, "_write", faulty_write)
