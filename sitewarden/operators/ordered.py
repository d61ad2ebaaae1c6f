"""Skew-resistant running aggregates and as-of lookups that spread each key across tasks.

A window partitioned by site would sort the largest site in a single task. Instead, each key's rows
are split into ordered blocks. Each block is aggregated to one row, a window over those few rows
computes every block's starting offset, and the blocks are then processed independently.

Blocks are normally time buckets. If any bucket is skewed, for example by a stalled clock, the rows
are range-partitioned on the full sort order instead, at the cost of an extra shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitewarden.functions.clock import time_bucket
from sitewarden.functions.columns import NODE_KEYS
from sitewarden.operators.skew import group_size_metrics, is_crowded
from sitewarden.session import materialize

TIME_BLOCK_SIZE = timedelta(minutes=5)

# An aggregate function that can merge its own partial results (F.sum, F.min or F.max), and its input column.
RunningAggregate = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class Ordering:
    """Partition ``keys`` and an ascending sort ``order``. ``block`` must be non-decreasing in that order."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    block: Column


def order_by_time(
    keys: Sequence[str], time: str, *tiebreakers: Column | str
) -> Ordering:
    """Order each key's rows by a timestamp column, then by ``tiebreakers``."""
    return Ordering(keys, (time, *tiebreakers), time_bucket(time, TIME_BLOCK_SIZE))


def order_by_arrival(*keys: str) -> Ordering:
    """Order log rows by arrival, partitioned by node and any additional ``keys``."""
    return order_by_time((*NODE_KEYS, *keys), "arrival_ts", "seq")


def preceding(
    rows: DataFrame, ordering: Ordering, **totals: RunningAggregate
) -> DataFrame:
    """Add each named aggregate over the preceding rows of the same key, or null if there are none.

    Block aggregates are computed eagerly and ``rows`` is read again later, so materialise expensive inputs first.
    """
    return _with_running_aggregates(rows, ordering, totals, F.asc)


def following(
    rows: DataFrame, ordering: Ordering, **totals: RunningAggregate
) -> DataFrame:
    """Like ``preceding``, but aggregate over the following rows."""
    return _with_running_aggregates(rows, ordering, totals, F.desc)


def numbered(rows: DataFrame, ordering: Ordering, name: str) -> DataFrame:
    """Add a zero-based row number within each key."""
    with_counts = preceding(rows, ordering, **{name: (F.sum, F.lit(1))})
    return with_counts.withColumn(name, F.coalesce(name, F.lit(0)))


def asof_join(
    events: DataFrame,
    log: DataFrame,
    at: str,
    event_id: str,
    name: str,
    same_log: bool = False,
) -> DataFrame:
    """Join each event to the latest ``log`` row that its node had received as of the timestamp ``at``.

    The matched row is added as the struct column ``name``, which is null if there is no match. A row that
    arrives exactly at ``at`` is included, unless ``same_log`` is set and its ``seq`` is after the event's id.
    """
    value_columns = [
        column
        for column in log.columns
        if column not in (*NODE_KEYS, "arrival_ts", "seq")
    ]
    versions = log.select(
        *NODE_KEYS,
        F.col("arrival_ts").alias(at),
        F.col("seq").alias(event_id),
        F.struct("arrival_ts", "seq", *value_columns).alias("_version"),
    )
    is_event = F.isnull("_version")
    ordering = (
        order_by_time(NODE_KEYS, at, event_id)
        if same_log
        else order_by_time(NODE_KEYS, at, is_event, event_id)
    )
    unioned = events.unionByName(versions, allowMissingColumns=True)
    return (
        preceding(unioned, ordering, **{name: (F.max, F.col("_version"))})
        .where(is_event)
        .drop("_version")
    )


def get_latest_arrivals(log: DataFrame, keys: Sequence[str] = NODE_KEYS) -> DataFrame:
    """Return the most recently received log row for each key."""
    return first_n_per_key(log, keys, F.desc("arrival_ts"), F.desc("seq"))


def first_n_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str, n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark also applies the limit before the shuffle, so hot keys stay small."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_position", row_number)
        .where(F.col("_position") <= n)
        .drop("_position")
    )


def _with_running_aggregates(
    rows: DataFrame,
    ordering: Ordering,
    totals: dict[str, RunningAggregate],
    direction: Callable[..., Column],
) -> DataFrame:
    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding_window)
            for name, (agg_fn, _) in totals.items()
        }

    def compute_block_offsets(blocks: DataFrame) -> DataFrame:
        return (
            blocks.groupBy("_block", *ordering.keys)
            .agg(
                F.count("*").alias("_size"),
                *[agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()],
            )
            .withColumns(
                aggregate_preceding(
                    Window.partitionBy(*ordering.keys).orderBy(direction("_block"))
                )
            )
        )

    with_values = rows.withColumns({name: value for name, (_, value) in totals.items()})
    blocks = with_values.withColumn("_block", ordering.block)
    size_metrics = group_size_metrics("_size")
    block_offsets = materialize(size_metrics.of(compute_block_offsets(blocks)))
    if is_crowded(rows.sparkSession, size_metrics):
        # Range boundaries are sampled, so materialise the rows to keep the partitioning stable.
        range_partitioned = with_values.repartitionByRange(
            *ordering.keys, *ordering.order
        )
        blocks = materialize(
            range_partitioned.withColumn("_block", F.spark_partition_id())
        )
        block_offsets = compute_block_offsets(blocks)

    is_data_row = F.isnull("_size")
    # Put _block first: Spark sorts fastest on the first column, and blocks are more selective than site ids.
    block_window = Window.partitionBy("_block", *ordering.keys).orderBy(
        is_data_row, *map(direction, ordering.order)
    )
    blocks_with_offsets = blocks.unionByName(block_offsets, allowMissingColumns=True)
    return (
        blocks_with_offsets.withColumns(aggregate_preceding(block_window))
        .where(is_data_row)
        .drop("_block", "_size")
    )
