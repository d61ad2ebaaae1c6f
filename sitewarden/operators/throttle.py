"""Leading-edge throttling: select *leaders*, rows that occur at least a given interval after the previous leader.

Aggregation rounds and save batches are both timed from the row that ended the previous wait, so neither
tumbling nor session windows apply. They require a sequential scan, which here skips from leader to leader
through sorted Arrow batches.

A key with more than ROWS_PER_SPLIT rows is divided into splits (the ``_piece`` column) that are scanned in parallel.
Each split is initialised from *seeds*: rows that carry the state it needs from earlier leaders. Computing the seeds
takes the same number of passes for any number of splits.

A *candidate* is an eligible row that the scan reaches after the wait has elapsed. A candidate that is newer than all
earlier rows of its origin always becomes a leader. Only for a *replay* does the outcome depend on the earlier leaders.
A split's first candidate lies within one wait interval of its start, so the split can enumerate every possible scan
path, branching only at replays. Each non-branching segment is compressed into one *stride*, and a key's strides are
then scanned instead of its rows. A split has a few strides per row in its first wait interval and per reachable
replay, regardless of how many other rows it has.

A *replay storm* is a single message whose duplicates make up much of a split, e.g. when a sender keeps resending it.
Whether or not the first duplicate to be a candidate becomes a leader, no later one can. Each path therefore branches
once per storm and skips the remaining duplicates.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import inf
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from sitewarden.functions.columns import holds
from sitewarden.functions.records import records_to_batches, map_records
from sitewarden.operators.ordered import order_by_time, numbered, preceding
from sitewarden.operators.skew import join_aggregate
from sitewarden.session import ObservedMetrics, materialize

# Up to this many rows, scanning a key in a single task is cheaper than splitting it.
ROWS_PER_SPLIT = 5_000_000
# A message is a replay storm if its replays exceed this fraction of a split, so a split has at most four storms.
REPLAY_STORM_RATIO = 0.2

# A stride holds the time of its first leader and, if that leader is a replay, its origin and version. It updates the
# versions of ``origins``. A split's header row has ``position`` -1 and lists the ``origins`` whose versions it needs.
_STRIDE_SCHEMA = """position bigint, us bigint, origin string, version double, n_leaders bigint, last_us bigint,
    last_id bigint, origins array<string>, versions array<double>"""


@dataclass(frozen=True)
class Throttle:
    """Rules for selecting leaders. Each key's rows are ordered by ``time``, then by their unique ``row_id``.

    A row is a leader if it is ``eligible`` and occurs at least ``wait_us`` after the previous leader. The wait
    must be positive and constant per key. If ``origin`` and ``version`` are set, the row's version must also
    exceed that of every earlier leader from the same origin.
    """

    keys: Sequence[str]
    time: str
    row_id: str
    wait_us: Column
    eligible: Column
    origin: Column | None = None
    version: Column | None = None


class _ScanInput(NamedTuple):
    """Input columns of the scan. The corresponding DataFrame columns have a leading underscore."""

    is_first: np.ndarray
    seeded_leaders: (
        np.ndarray
    )  # for a seed row, the number of leaders before its split; otherwise 0
    us: np.ndarray
    id: np.ndarray
    wait_us: np.ndarray
    eligible: np.ndarray
    origin: np.ndarray
    version: np.ndarray


class _LeaderState(NamedTuple):
    """Output columns that the scan appends to each row."""

    n_leaders: int = 0
    leader_id: int | None = None
    leader_us: int | None = None


def with_leaders(
    rows: DataFrame, throttle: Throttle, piece_rows: int = ROWS_PER_SPLIT
) -> DataFrame:
    """Add the inclusive running count ``n_leaders``, and the latest leader's ``leader_id`` and time ``leader_us``."""
    keys = list(throttle.keys)
    us = F.unix_micros(throttle.time)
    scan_columns = {
        "_piece": F.lit(0).cast("bigint"),
        "_seeded_leaders": F.lit(0).cast("bigint"),
        "_us": us,
        "_id": F.col(throttle.row_id),
        "_wait_us": throttle.wait_us,
        "_eligible": throttle.eligible,
        "_origin": (
            F.lit("") if throttle.origin is None else throttle.origin.cast("string")
        ),
        "_version": us if throttle.version is None else throttle.version.cast("double"),
    }
    metrics = ObservedMetrics(n_rows=F.count("*"))
    staged = materialize(metrics.of(rows)).withColumns(scan_columns)
    hot_keys = staged.groupBy(*keys).count().where(F.col("count") > piece_rows)
    if (metrics["n_rows"] or 0) <= piece_rows or hot_keys.isEmpty():
        return _scan(staged, keys, rows.columns)

    hot_keys = materialize(hot_keys)
    numbered_rows = numbered(
        staged.join(hot_keys, keys, "left_semi"),
        order_by_time(keys, throttle.time, "_id"),
        "_piece",
    )
    pieces = materialize(
        numbered_rows.withColumn("_piece", F.floor(F.col("_piece") / piece_rows))
    )
    seeds = _compute_split_seeds(
        _mark_replays(pieces.select(*keys, *scan_columns), throttle), keys
    )
    all_rows = staged.join(hot_keys, keys, "left_anti").unionByName(pieces)
    return _scan(
        all_rows.unionByName(seeds, allowMissingColumns=True), keys, rows.columns
    )


def _mark_replays(pieces: DataFrame, throttle: Throttle) -> DataFrame:
    """Flag replays (``_is_replay``) and rows that could block a later replay by becoming a leader (``_may_bar``)."""
    if throttle.version is None:
        return pieces.withColumns(
            {"_is_replay": F.lit(False), "_may_bar": F.lit(False)}
        )
    origin_keys = [*throttle.keys, "_origin"]
    eligible_version = F.when(F.col("_eligible"), F.col("_version"))
    with_time = pieces.withColumn("_time", F.timestamp_micros("_us"))
    flagged = preceding(
        with_time,
        order_by_time(origin_keys, "_time", "_id"),
        _newest=(F.max, eligible_version),
    )
    flagged = materialize(
        flagged.select(
            *pieces.columns,
            holds(eligible_version <= F.col("_newest")).alias("_is_replay"),
        )
    )
    replays_by_origin = flagged.where("_is_replay").groupBy(*origin_keys)
    replay_bounds = replays_by_origin.agg(
        F.min("_version").alias("_oldest"), F.max("_us").alias("_last_us")
    )
    may_block_replay = holds(
        (F.col("_version") >= F.col("_oldest")) & (F.col("_us") <= F.col("_last_us"))
    )
    return join_aggregate(flagged, replay_bounds, origin_keys, "left").select(
        *flagged.columns, may_block_replay.alias("_may_bar")
    )


def _strides(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compress each split into a header row and its strides."""
    split_columns = [*keys, "_piece", "_wait_us"]
    schema = StructType(
        [*pieces.select(*split_columns).schema, *StructType.fromDDL(_STRIDE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compress_split(table: pa.Table) -> pa.Table:
        (split_values,) = table.select(split_columns).slice(0, 1).to_pylist()
        eligible = table.filter(table["_eligible"]).sort_by(
            [("_us", "ascending"), ("_id", "ascending")]
        )
        strides = (
            {**split_values, **stride}
            for stride in _compress_to_strides(eligible, split_values["_wait_us"])
        )
        return pa.Table.from_batches(
            records_to_batches(strides, arrow_schema), arrow_schema
        )

    return pieces.groupBy(*keys, "_piece").applyInArrow(compress_split, schema)


def _compress_to_strides(rows: pa.Table, wait_us: int) -> Iterator[dict]:
    us, ids, versions, is_replay, may_block_replay = (
        rows[name].to_numpy()
        for name in ("_us", "_id", "_version", "_is_replay", "_may_bar")
    )
    origins = rows["_origin"].combine_chunks()
    is_stride_start, successors = _build_transition_graph(
        us, np.searchsorted(us, us + wait_us), is_replay, _ReplayStorms(rows)
    )
    required_origins = origins.filter(is_stride_start[:-1] & is_replay).unique()
    yield {"position": -1, "origins": required_origins.to_pylist()}
    for start in np.flatnonzero(is_stride_start[:-1]):
        leaders = [start]
        while not is_stride_start[successors[leaders[-1]]]:
            leaders.append(successors[leaders[-1]])
        version_updates = {
            origins[pos].as_py(): versions[pos]
            for pos in leaders
            if may_block_replay[pos]
        }
        replay_check = (
            {"origin": origins[start].as_py(), "version": versions[start]}
            if is_replay[start]
            else {}
        )
        end_state = {
            "n_leaders": len(leaders),
            "last_us": us[leaders[-1]],
            "last_id": ids[leaders[-1]],
        }
        yield {
            "position": start,
            "us": us[start],
            **replay_check,
            **end_state,
            "origins": [*version_updates],
            "versions": [*version_updates.values()],
        }


class _ReplayStorms:
    """The replay storms in a split, each identified by one bit of a bitmask."""

    def __init__(self, rows: pa.Table) -> None:
        message_keys = ["_origin", "_version"]
        replay_counts = (
            rows.filter(rows["_is_replay"])
            .group_by(message_keys, use_threads=False)
            .aggregate([([], "count_all")])
        )
        storms = replay_counts.filter(
            replay_counts["count_all"].to_numpy() > REPLAY_STORM_RATIO * len(rows)
        )
        self.bits = np.zeros(len(rows), np.uint8)
        for i in range(len(storms)):
            in_storm = pc.and_(
                *[
                    pc.is_in(rows[name], storms[name].slice(i, 1))
                    for name in message_keys
                ]
            )
            self.bits[in_storm.to_numpy()] = 1 << i
        bit_values = [0, *(1 << i for i in range(len(storms)))] if len(storms) else []
        self._positions = {
            bit: np.append(np.flatnonzero(self.bits == bit), len(rows))
            for bit in bit_values
        }

    def step_over(self, start: int, seen_mask: int) -> int:
        """Return the first position from ``start`` that is not in a ``seen_mask`` storm, or the end of the split."""
        if not seen_mask:
            return start
        return min(
            positions[positions.searchsorted(start)]
            for bit, positions in self._positions.items()
            if not bit & seen_mask
        )


def _build_transition_graph(
    us: np.ndarray, wait_ends: np.ndarray, is_replay: np.ndarray, storms: _ReplayStorms
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of stride boundaries and the position of the next candidate after each possible leader.

    A boundary is a position where scan paths enter the split, branch, merge or exit.
    """
    end = len(us)
    is_stride_start, is_reached = np.zeros((2, end + 1), bool)
    successors = np.full(end, -1)
    visited = defaultdict(lambda: np.zeros(end, bool))
    entry_points = (
        np.unique(us[: wait_ends[0] + 1], return_index=True)[1].tolist() if end else []
    )
    stack = [(pos, 0) for pos in [end, *entry_points]]
    while stack:
        pos, seen_mask = stack.pop()
        is_stride_start[pos] = True
        while pos < end and not visited[seen_mask][pos]:
            visited[seen_mask][pos] = True
            seen_mask |= storms.bits.item(pos)
            if is_replay[pos]:
                is_stride_start[pos] = True
                stack.append((storms.step_over(pos + 1, seen_mask), seen_mask))
            next_pos = storms.step_over(wait_ends[pos], seen_mask)
            if successors[pos] < 0:
                is_stride_start[next_pos] |= is_reached[next_pos]
                successors[pos], is_reached[next_pos] = next_pos, True
            elif successors[pos] != next_pos:
                # Paths that have seen different storms diverge here.
                is_stride_start[successors[pos]] = is_stride_start[next_pos] = True
            pos = next_pos
    return is_stride_start, successors


def _compute_split_seeds(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each split's seed rows: the last leader before it, repeated for each origin version the split needs."""

    def generate_seeds(strides: Iterator[dict]) -> Iterator[dict]:
        for _, key_strides in groupby(strides, itemgetter(*keys)):
            yield from _traverse_strides(key_strides)

    sorted_strides = (
        _strides(pieces, keys)
        .repartition(*keys)
        .sortWithinPartitions(*keys, "_piece", "position")
    )
    seed_schema = pieces.drop("_eligible", "_is_replay", "_may_bar").schema.toNullable()
    return map_records(sorted_strides, generate_seeds, seed_schema).withColumn(
        "_eligible", F.lit(True)
    )


def _traverse_strides(strides: Iterator[dict]) -> Iterator[dict]:
    state, versions = _LeaderState(), {}
    for stride in strides:
        if stride["position"] < 0:
            seed = {
                **stride,
                "_seeded_leaders": state.n_leaders,
                "_id": state.leader_id,
                "_us": state.leader_us,
            }
            origin_versions = [
                (origin, versions[origin])
                for origin in stride["origins"]
                if origin in versions
            ]
            for origin, version in (
                (origin_versions or [(None, 0)]) if state.n_leaders else []
            ):
                yield {**seed, "_origin": origin, "_version": version}
        elif (
            not state.n_leaders or stride["us"] >= state.leader_us + stride["_wait_us"]
        ):
            if stride["version"] is None or stride["version"] > versions.get(
                stride["origin"], -inf
            ):
                state = _LeaderState(
                    state.n_leaders + stride["n_leaders"],
                    stride["last_id"],
                    stride["last_us"],
                )
                versions.update(zip(stride["origins"], stride["versions"], strict=True))


def _scan(staged: DataFrame, keys: Sequence[str], keep: list[str]) -> DataFrame:
    """Scan each split in time order. Seed rows sort before the split's own rows and are dropped from the output."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _LeaderScanner()
        for batch in batches:
            rows = _ScanInput(
                *[
                    batch.column(f"_{name}").to_numpy(zero_copy_only=False)
                    for name in _ScanInput._fields
                ]
            )
            state_changes = dict(scanner.changes(rows))
            state_indices = np.repeat(
                np.arange(len(state_changes)), np.diff([*state_changes, batch.num_rows])
            )
            result = batch.select(keep)
            for name, values in zip(
                _LeaderState._fields,
                zip(*state_changes.values(), strict=True),
                strict=True,
            ):
                result = result.append_column(
                    name, pa.array(values, pa.int64()).take(state_indices)
                )
            yield result.filter(rows.seeded_leaders == 0)

    split_window = Window.partitionBy(*keys, "_piece").orderBy("_us", "_id")
    schema = StructType(
        [
            *staged.select(*keep).schema,
            *[StructField(name, LongType()) for name in _LeaderState._fields],
        ]
    )
    return (
        staged.withColumn("_is_first", F.row_number().over(split_window) == 1)
        .sortWithinPartitions(*keys, "_piece", "_us", "_id")
        .mapInArrow(scan_partition, schema)
    )


class _LeaderScanner:
    """Holds the scan state across Arrow batches, since a split may span more than one batch."""

    def __init__(self) -> None:
        self._start_piece()

    def changes(self, rows: _ScanInput) -> Iterator[tuple[int, _LeaderState]]:
        """Yield ``(position, state)`` for the batch's first row and wherever the leader state changes."""
        for start, end in pairwise(
            np.union1d([0, len(rows.us)], np.flatnonzero(rows.is_first)).tolist()
        ):
            if rows.is_first[start]:
                self._start_piece()
            yield start, self._lead
            pos = start
            while (pos := self._next_leader(rows, pos, end)) < end:
                self._lead = _LeaderState(
                    rows.seeded_leaders[pos] or self._lead.n_leaders + 1,
                    rows.id[pos],
                    rows.us[pos],
                )
                self._versions[rows.origin[pos]] = rows.version[pos]
                yield pos, self._lead
                pos += 1

    def _start_piece(self) -> None:
        self._lead = _LeaderState()
        self._versions: dict[object, float] = {}

    def _next_leader(self, rows: _ScanInput, start: int, end: int) -> int:
        """Return the first leader position from ``start``, or ``end`` if there is none. Seeds are always leaders."""
        if start == end or rows.seeded_leaders[start]:
            return start
        if self._lead.n_leaders:
            start = bisect_left(
                rows.us, self._lead.leader_us + rows.wait_us[start], start, end
            )
        for pos in range(start, end):
            if rows.eligible[pos] and rows.version[pos] > self._versions.get(
                rows.origin[pos], -inf
            ):
                return pos
        return end
