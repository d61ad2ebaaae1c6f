"""Estimate each camera's clock offset by comparing its detections with those of the site's anchor camera.

A *tick* is one frame timestamp of a camera, and its *pattern* is the set of labels active in it. A grid search scores
each candidate shift by the number of anchor ticks whose nearest camera tick has the same pattern.

Ticks are collected into arrays per camera and time bucket, with non-anchor buckets padded to cover the maximum shift.
A task evaluates all shifts on one pair of arrays and returns counts per shift, so individual ticks are never
replicated per shift or joined to each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.clock import timedelta_to_micros, add_duration, time_bucket
from sitewarden.functions.columns import NODE_KEYS, named
from sitewarden.functions.records import map_records
from sitewarden.rules import DEFAULT_ANCHOR, DEFAULT_TOLERANCE, LocalRule
from sitewarden.session import materialize

MAX_SHIFT = timedelta(seconds=10)
SHIFT_STEP = timedelta(milliseconds=100)
# Number of (anchor tick, shift) combinations that a task evaluates per batch.
MAX_TRIALS_PER_BATCH = 1_000_000

_MILLISECOND = timedelta(milliseconds=1)
_SHIFT_COUNTS_SCHEMA = (
    "site_id string, device_id string, n_matched array<bigint>, n_agree array<bigint>"
)


@dataclass(frozen=True)
class ShiftSearchConfig:
    """Grid search settings. Candidate shifts are the multiples of ``step`` up to ``max_shift`` in either direction."""

    anchor: str = DEFAULT_ANCHOR
    max_shift: timedelta = MAX_SHIFT
    step: timedelta = SHIFT_STEP
    tolerance: timedelta = DEFAULT_TOLERANCE

    def __post_init__(self) -> None:
        if (
            self.step < _MILLISECOND
            or self.step % _MILLISECOND
            or min(self.max_shift, self.tolerance) < timedelta(0)
        ):
            raise ValueError(
                "the step must be whole milliseconds, and the range and tolerance must not be negative"
            )

    @property
    def shifts_ms(self) -> np.ndarray:
        """Candidate shifts in milliseconds, in ascending order."""
        n_steps = self.max_shift // self.step
        return np.arange(-n_steps, n_steps + 1) * (self.step // _MILLISECOND)


def compute_tick_patterns(labelled: DataFrame, rules: Sequence[LocalRule]) -> DataFrame:
    """Return one row per camera and timestamp, with a ``pattern`` hash of the labels active in any of its rows."""
    pattern = F.xxhash64(*[F.max(named(rule.column)) for rule in rules])
    return labelled.groupBy(*NODE_KEYS, "ts").agg(pattern.alias("pattern"))


def estimate_clock_shifts(
    ticks: DataFrame, search: ShiftSearchConfig = ShiftSearchConfig()
) -> DataFrame:
    """Estimate the ``shift_ms`` to add to each non-anchor camera's timestamps, for sites that have an anchor.

    The best shift maximizes ``n_agree``, the number of the ``n_matched`` ticks whose patterns agree; ``n_agree_before``
    is the same count at zero shift. Ties go to the smallest absolute shift, then to the negative one. If two ticks are
    equally near, the earlier one is matched.
    """
    ticks = materialize(ticks)
    is_anchor = F.col("device_id") == search.anchor
    margin = search.max_shift + search.tolerance
    bucket_width = max(20 * margin, timedelta(seconds=1))

    def collect_by_bucket(df: DataFrame, bucket: Column) -> DataFrame:
        sorted_ticks = F.sort_array(
            F.collect_list(F.struct(F.unix_micros("ts").alias("us"), "pattern"))
        )
        bucketed = (
            df.withColumn("stretch", bucket)
            .groupBy(*NODE_KEYS, "stretch")
            .agg(sorted_ticks.alias("ticks"))
        )
        return bucketed.select(*NODE_KEYS, "stretch", "ticks.us", "ticks.pattern")

    anchor_buckets = collect_by_bucket(
        ticks.where(is_anchor), time_bucket("ts", bucket_width)
    ).drop("device_id")
    anchor_buckets = anchor_buckets.withColumnsRenamed(
        {"us": "anchor_us", "pattern": "anchor_pattern"}
    )
    nearby_buckets = F.explode(
        F.sequence(
            *[
                time_bucket(add_duration("ts", sign * margin), bucket_width)
                for sign in (-1, 1)
            ]
        )
    )
    pairs = collect_by_bucket(ticks.where(~is_anchor), nearby_buckets).join(
        anchor_buckets, ["site_id", "stretch"]
    )
    shift = F.col("shift_ms")
    best_shifts = (
        map_records(pairs, partial(_evaluate_shifts, search), _SHIFT_COUNTS_SCHEMA)
        .withColumn("shift_ms", F.lit(search.shifts_ms))
        .select(*NODE_KEYS, F.inline(F.arrays_zip("shift_ms", "n_matched", "n_agree")))
        .groupBy(*NODE_KEYS, "shift_ms")
        .agg(F.sum("n_matched").alias("n_matched"), F.sum("n_agree").alias("n_agree"))
        .groupBy(*NODE_KEYS)
        .agg(
            F.min(
                F.struct(-F.col("n_agree"), F.abs(shift), shift, "n_matched", "n_agree")
            ).alias("best"),
            F.max(F.when(shift == 0, F.col("n_agree"))).alias("n_agree_before"),
        )
    )
    tick_counts = ticks.groupBy(*NODE_KEYS).agg(F.count("*").alias("n_anchor_ticks"))
    return (
        tick_counts.where(~is_anchor)
        .select(*NODE_KEYS)
        .join(tick_counts.where(is_anchor).drop("device_id"), "site_id")
        .join(best_shifts, list(NODE_KEYS), "left")
        .select(
            *NODE_KEYS,
            "best.shift_ms",
            "n_anchor_ticks",
            "best.n_matched",
            "best.n_agree",
            "n_agree_before",
        )
        .fillna(0)
    )


def apply_clock_shifts(detections: DataFrame, shifts: DataFrame) -> DataFrame:
    """Deduplicate detections and add each camera's clock shift, if any, to ``ts``."""
    joined = detections.dropDuplicates(["seq"]).join(
        shifts.select(*NODE_KEYS, "shift_ms"), list(NODE_KEYS), "left"
    )
    shift_us = F.coalesce(
        F.col("shift_ms").cast("bigint") * timedelta_to_micros(_MILLISECOND), F.lit(0)
    )
    return joined.withColumn(
        "ts", F.timestamp_micros(F.unix_micros("ts") + shift_us)
    ).select(*detections.columns)


def _evaluate_shifts(
    search: ShiftSearchConfig, pairs: Iterator[dict]
) -> Iterator[dict]:
    shifts_us = search.shifts_ms[:, None] * timedelta_to_micros(_MILLISECOND)
    batch_size = max(MAX_TRIALS_PER_BATCH // len(shifts_us), 1)
    for pair in pairs:
        camera_us, (n_matched, n_agree) = pair["us"], np.zeros(
            (2, len(shifts_us)), np.int64
        )
        midpoints = (camera_us[:-1] + camera_us[1:]) // 2
        for start in range(0, len(pair["anchor_us"]), batch_size):
            batch = slice(start, start + batch_size)
            target_us = pair["anchor_us"][batch] - shifts_us
            nearest_idx = np.searchsorted(midpoints, target_us)
            is_matched = np.abs(
                camera_us[nearest_idx] - target_us
            ) <= timedelta_to_micros(search.tolerance)
            n_matched += is_matched.sum(axis=1)
            n_agree += (
                is_matched
                & (pair["pattern"][nearest_idx] == pair["anchor_pattern"][batch])
            ).sum(axis=1)
        yield {**pair, "n_matched": n_matched, "n_agree": n_agree}
