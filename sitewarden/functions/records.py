"""Arrow-based Python transforms for compute-heavy rows, such as a block of samples or a tree ensemble.

A *record* is one such row as a dict. Arrays of scalars become NumPy arrays, and arrays of structs become lists of records.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Buffered output is flushed once it reaches BATCH_BYTES. Each record counts as at least RECORD_BYTES.
BATCH_BYTES = 8 << 20
RECORD_BYTES = 1024


def map_records(
    data: DataFrame | GroupedData,
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Stream the records of each partition or group through ``func``. Fields not in ``schema`` are dropped."""
    schema, arrow_schema = _resolve_schemas(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return records_to_batches(func(batches_to_records(batches)), arrow_schema)

    return (
        data.mapInArrow(map_batches, schema)
        if isinstance(data, DataFrame)
        else data.applyInArrow(map_batches, schema)
    )


def map_cogroups(
    cogroups: PandasCogroupedOps,
    func: Callable[[pa.Table, pa.Table], Iterable[dict]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to each cogrouped pair of Arrow tables and return the resulting records as a DataFrame."""
    schema, arrow_schema = _resolve_schemas(schema)

    def map_tables(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            records_to_batches(func(left, right), arrow_schema), arrow_schema
        )

    return cogroups.applyInArrow(map_tables, schema)


def batches_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each row of the Arrow batches as a record."""
    for batch in batches:
        names = batch.column_names
        for values in zip(*map(_column_to_list, batch.columns), strict=True):
            yield dict(zip(names, values, strict=True))


def records_to_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group records into Arrow batches of bounded size."""
    buffer, n_bytes = [], 0
    for record in records:
        buffer.append(record)
        n_bytes += RECORD_BYTES + sum(map(_size_in_bytes, record.values()))
        if n_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _resolve_schemas(schema: str | StructType) -> tuple[StructType, pa.Schema]:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return schema, to_arrow_schema(schema)


def _column_to_list(column: pa.Array) -> list:
    if not pa.types.is_list(column.type):
        return column.to_pylist()
    if pa.types.is_struct(column.type.value_type):
        flat = list(
            batches_to_records([pa.RecordBatch.from_struct_array(column.flatten())])
        )
    else:
        flat = column.flatten().to_numpy(zero_copy_only=False)
    sizes = column.value_lengths()
    ends = np.cumsum(sizes.fill_null(0)).tolist()
    return [
        None if size is None else flat[end - size : end]
        for size, end in zip(sizes.to_pylist(), ends, strict=True)
    ]


def _size_in_bytes(value: object) -> int:
    return len(value) if isinstance(value, bytes) else getattr(value, "nbytes", 0)
