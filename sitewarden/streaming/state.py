"""Per-key high-water marks in Spark's state store, which writes only the keys present in a micro-batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def get_previous_max_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each previously seen key in a micro-batch, return the maximum of each value column over earlier batches.

    ``df`` must be a stream with numeric, non-null value columns. Each task pre-aggregates by key before the shuffle,
    so hot keys put no extra load on the state store. State never expires.
    """
    schema = df.schema.toNullable()
    state_schema = df.drop(*keys).schema
    value_cols = state_schema.names

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maxima = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "max") for name in value_cols])
            )
            yield from maxima.rename_columns(
                {f"{name}_max": name for name in value_cols}
            ).select(schema.names).to_batches()

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        prev_state = [state.get] if state.exists else []
        candidates = [
            *prev_state,
            *(
                [pdf[name].to_numpy().max().item() for name in value_cols]
                for pdf in pdfs
            ),
        ]
        state.update(tuple(map(max, zip(*candidates, strict=True))))
        for prev_maxima in prev_state:
            yield pd.DataFrame([(*key, *prev_maxima)], columns=[*keys, *value_cols])

    grouped = df.mapInArrow(pre_aggregate, schema).groupBy(*keys)
    return grouped.applyInPandasWithState(
        update_state, schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
