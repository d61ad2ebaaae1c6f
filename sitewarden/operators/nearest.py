"""Nearest-timestamp joins between the sources (cameras) of a group (site or recording).

Both joins select the same match: the nearest row within the tolerance (inclusive), preferring the
earlier row on a tie. Among rows with the same timestamp, the last is chosen if that timestamp is at
or before the anchor's, and the first otherwise.

To avoid a pairwise join, anchors and candidates are sorted together in short time blocks, and each
anchor is compared with the previous and next candidate. Candidates near a block boundary are
replicated into the adjacent block, so a high-volume site is spread over about one task per minute of
data. Block sizes are counted first, so the input is read twice and should be materialised.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sitewarden.functions.clock import timedelta_to_micros, add_duration, time_bucket
from sitewarden.functions.columns import named
from sitewarden.operators.ordered import first_n_per_key
from sitewarden.operators.skew import has_skewed_group, join_aggregate
from sitewarden.rules import DEFAULT_TOLERANCE


@dataclass(frozen=True)
class AlignmentSpec:
    """Settings for aligning rows by ``ts``. The ``identity`` columns identify and order rows within a source."""

    group: str = "site_id"
    source: str = "device_id"
    identity: Sequence[str] = ("seq",)
    tolerance: timedelta = DEFAULT_TOLERANCE
    # Upper bound on the row count, if known.
    n_rows: int | None = None

    @property
    def block_width(self) -> timedelta:
        """Block duration, wide enough that only about one row in sixty is near a boundary."""
        return max(120 * self.tolerance, timedelta(seconds=1))

    def block(self) -> Column:
        """Return the time block that contains the row."""
        return time_bucket("ts", self.block_width)

    def blocks_in_reach(self) -> Column:
        """Return the one or two blocks that may contain anchors within the tolerance of the row."""
        bounds = [
            time_bucket(add_duration("ts", sign * self.tolerance), self.block_width)
            for sign in (-1, 1)
        ]
        return F.sequence(*bounds)


def join_nearest_peers(
    rows: DataFrame,
    alignment: AlignmentSpec,
    anchor: str,
    peers: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the rows of source ``anchor`` with a ``matches`` struct that has one field per peer.

    Each field holds the matched row's ``ts``, identity and ``carry`` columns, or null if there is no match.
    """
    source = F.col(alignment.source)
    is_anchor = source == anchor
    window = Window.partitionBy("_block", alignment.group).orderBy(
        "ts", is_anchor, *alignment.identity
    )
    candidates = {
        f"_candidate{i}": F.when(source == peer, _partner_struct(alignment, carry))
        for i, peer in enumerate(peers)
    }
    matches = F.struct(
        *[F.col(name).alias(peer) for name, peer in zip(candidates, peers, strict=True)]
    )

    def find_matches(df: DataFrame) -> DataFrame:
        blocks = df.withColumn(
            "_block", F.explode(alignment.blocks_in_reach())
        ).withColumns(candidates)
        return (
            _with_nearest(blocks, list(candidates), window, alignment.tolerance)
            .where(is_anchor & (F.col("_block") == alignment.block()))
            .select(*map(named, df.columns), matches.alias("matches"))
        )

    return _match_with_skew_handling(
        rows.where(source.isin(anchor, *peers)), alignment, find_matches
    )


def join_nearest_sources(
    rows: DataFrame,
    alignment: AlignmentSpec,
    carry: Sequence[str] = (),
    is_anchor: Column | None = None,
    min_matches: Column | int = 1,
) -> DataFrame:
    """Return the rows of anchor sources (all by default) with a ``matches`` map from source to matched row.

    The sources need not be known in advance. The map has an entry for every source with a match,
    and each anchor matches itself. Anchors with fewer than ``min_matches`` entries are dropped. Rows
    are shuffled once and then replicated per source, only in blocks with enough sources.
    """
    source = F.col(alignment.source)
    match_struct = _partner_struct(alignment, carry)
    partition_keys = ("_block", alignment.group)
    is_block_anchor = F.col("_block") == alignment.block()
    if is_anchor is not None:
        is_block_anchor &= is_anchor
    is_same_source = F.col("_peer") == source
    window = Window.partitionBy(*partition_keys, "_peer").orderBy(
        "ts", ~is_same_source, *alignment.identity
    )
    match_entry = F.when(
        ~is_same_source & F.col("_candidate").isNotNull(),
        F.struct("_peer", "_candidate"),
    )

    def find_matches(df: DataFrame) -> DataFrame:
        exploded_by_peer = (
            df.withColumn("_block", F.explode(alignment.blocks_in_reach()))
            .withColumn(
                "_sources",
                F.collect_set(source).over(Window.partitionBy(*partition_keys)),
            )
            .where(F.size("_sources") >= min_matches)
            .withColumn(
                "_peer",
                F.explode(
                    F.when(is_block_anchor, F.col("_sources")).otherwise(
                        F.array(source)
                    )
                ),
            )
            .withColumn("_candidate", F.when(is_same_source, match_struct))
        )
        return (
            _with_nearest(exploded_by_peer, ["_candidate"], window, alignment.tolerance)
            .where(is_block_anchor)
            .groupBy("_block", *map(named, df.columns))
            .agg(F.map_from_entries(F.collect_list(match_entry)).alias("matches"))
            .drop("_block")
        )

    matches_with_self = F.map_concat(F.create_map(source, match_struct), "matches")
    return (
        _match_with_skew_handling(rows, alignment, find_matches)
        .where(F.size("matches") + 1 >= min_matches)
        .withColumn("matches", matches_with_self)
    )


def gap_us(matched_row: Column) -> Column:
    """Return the matched row's timestamp minus the anchor's, in microseconds."""
    return F.unix_micros(matched_row["ts"]) - F.unix_micros("ts")


def _partner_struct(alignment: AlignmentSpec, carry: Sequence[str]) -> Column:
    return F.struct("ts", *alignment.identity, *map(named, carry))


def _match_with_skew_handling(
    rows: DataFrame,
    alignment: AlignmentSpec,
    match_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``match_fn``, using an equivalent fallback if a stalled clock has skewed a block.

    Rows with the same source and timestamp share the same matches, and only the first and last can be
    selected as a match. The fallback therefore matches only those two and joins the result back to all rows.
    """
    if not has_skewed_group(
        rows, alignment.group, alignment.block(), n_rows=alignment.n_rows
    ):
        return match_fn(rows)
    join_keys = [alignment.group, alignment.source, "ts"]
    first, last = (
        first_n_per_key(rows, join_keys, *map(direction, alignment.identity))
        for direction in (F.asc, F.desc)
    )
    matches_per_timestamp = (
        match_fn(first.union(last).distinct())
        .groupBy(*join_keys)
        .agg(F.first("matches").alias("matches"))
    )
    return join_aggregate(rows, matches_per_timestamp, join_keys)


def _with_nearest(
    rows: DataFrame, candidates: list[str], window: WindowSpec, tolerance: timedelta
) -> DataFrame:
    """Replace each candidate column with its nearest non-null value in ``window``, within ``tolerance``."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    neighbours, nearest = {}, {}
    for name in candidates:
        neighbours[f"{name}_before"] = F.last(name, ignorenulls=True).over(
            running_window
        )
        neighbours[f"{name}_after"] = F.expr(f"lead({name}) IGNORE NULLS").over(window)
        before = F.col(f"{name}_before")
        after = F.col(f"{name}_after")
        max_gap_us = F.least(gap_us(after), F.lit(timedelta_to_micros(tolerance)))
        nearest[name] = F.when(-gap_us(before) <= max_gap_us, before).when(
            gap_us(after) <= max_gap_us, after
        )
    return rows.withColumns(neighbours).withColumns(nearest).drop(*neighbours)
