"""Reports over detections and statuses, for safety officers and for calibrating the rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.clock import (
    MICROS_PER_SECOND,
    to_epoch_seconds,
    add_duration,
    utc_day,
)
from sitewarden.functions.columns import (
    NODE_KEYS,
    all_of,
    holds,
    is_finite,
    named,
    record,
)
from sitewarden.functions.conditions import PERSON_LABEL, has_type, keypoint_distance
from sitewarden.functions.topics import message_kind
from sitewarden.operators.fusion import fuse_cameras, winning_rule_attribute
from sitewarden.operators.labels import DETECTION_KEY, flatten_boxes, satisfies_rule
from sitewarden.operators.nearest import AlignmentSpec, join_nearest_peers
from sitewarden.operators.ordered import order_by_time, preceding
from sitewarden.rules import LocalRule, SiteRules
from sitewarden.session import materialize

EPISODE_GAP = timedelta(seconds=5)
SWEEP_PERCENTS = (50, 75, 100, 125, 150)

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 2_000
# A HyperLogLog sketch with 2^14 buckets has a relative error of about 0.8%.
SKETCH_BITS = 14


def build_status_episodes(
    statuses: DataFrame, max_gap: timedelta = EPISODE_GAP
) -> DataFrame:
    """Sessionise each site's statuses into episodes, splitting on a status change or a gap longer than ``max_gap``."""
    ordering = order_by_time(["site_id"], "ts", "seq")
    status_rows = materialize(statuses.select("site_id", "ts", "seq", "global_status"))
    is_unchanged = F.col("previous.global_status") == F.col("global_status")
    is_same_episode = is_unchanged & (
        F.col("ts") <= add_duration("previous.ts", max_gap)
    )
    with_start_flag = preceding(
        status_rows, ordering, previous=(F.max, F.struct("ts", "seq", "global_status"))
    ).select(
        *status_rows.columns, (~holds(is_same_episode)).cast("int").alias("starts")
    )
    return (
        preceding(
            materialize(with_start_flag), ordering, n_started=(F.sum, F.col("starts"))
        )
        .groupBy(
            "site_id",
            (F.coalesce("n_started", F.lit(0)) + F.col("starts")).alias("episode_no"),
            "global_status",
        )
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            (F.unix_micros(F.max("ts")) - F.unix_micros(F.min("ts"))).alias(
                "duration_us"
            ),
            F.count("*").alias("n_rows"),
        )
    )


def count_daily_labels(labelled: DataFrame, rules: SiteRules) -> DataFrame:
    """Count per site, UTC day and label how often a camera flagged it, all cameras confirmed it and it set the status."""
    labelled = materialize(labelled)
    day = utc_day("ts").alias("day")
    per_device = labelled.groupBy(*NODE_KEYS, day).agg(
        _aggregate_per_label(
            rules.local_rules, n_flagged=lambda rule: F.sum(named(rule.column))
        )
    )
    fused = fuse_cameras(labelled, rules).withColumn(
        "winning_label", winning_rule_attribute(rules, "label")
    )

    def is_confirmed(rule: LocalRule) -> Column:
        return all_of(named(f"{rule.column}_{device}") == 1 for device in rules.devices)

    per_site = fused.groupBy("site_id", day).agg(
        _aggregate_per_label(
            rules.local_rules,
            n_confirmed=lambda rule: F.count_if(is_confirmed(rule)),
            n_status=lambda rule: F.count_if(
                is_confirmed(rule) & (F.col("winning_label") == rule.label)
            ),
        )
    )
    flagged, confirmed = (
        counts.select("site_id", "day", F.inline("labels"))
        for counts in (per_device, per_site)
    )
    return (
        flagged.unionByName(confirmed, allowMissingColumns=True)
        .groupBy("site_id", "day", "label")
        .agg(
            _sum_or_zero("n_flagged"),
            F.count_if(F.col("n_flagged") > 0).cast("int").alias("n_devices"),
            _sum_or_zero("n_confirmed"),
            _sum_or_zero("n_status"),
        )
    )


def sweep_pose_limits(
    detections: DataFrame, rules: SiteRules, percents: Sequence[int] = SWEEP_PERCENTS
) -> DataFrame:
    """Count how often each pose rule would fire per site with its distance threshold scaled by each of ``percents``.

    Distances are computed and cameras aligned only once, so each threshold costs just a comparison.
    """
    pose_rules = [rule for rule in rules.local_rules if rule.pose]
    columns = [rule.column for rule in pose_rules]
    distances = materialize(
        flatten_boxes(detections)
        .select(
            *DETECTION_KEY,
            *[
                F.when(
                    satisfies_rule(replace(rule, pose=None)),
                    _rule_keypoint_distance(rule),
                ).alias(rule.column)
                for rule in pose_rules
            ],
        )
        .distinct()
    )
    matched = join_nearest_peers(
        distances,
        AlignmentSpec(tolerance=rules.tolerance),
        rules.anchor,
        rules.peers,
        columns,
    )

    def max_across_cameras(column: str) -> Column:
        camera_distances = F.array(
            named(column), *[F.col("matches")[peer][column] for peer in rules.peers]
        )
        return F.when(
            F.size(F.array_compact(camera_distances)) == len(rules.devices),
            F.array_max(camera_distances),
        ).alias(column)

    all_distances = distances.select(
        "site_id", F.lit(False).alias("is_fused"), *map(named, columns)
    ).union(matched.select("site_id", F.lit(True), *map(max_across_cameras, columns)))

    def count_within_threshold(rule: LocalRule, percent: int) -> Column:
        threshold = rule.pose.max_dist * percent / 100
        return record(
            label=rule.column,
            scale_pct=percent,
            max_dist=threshold,
            n=F.count_if(named(rule.column) <= threshold),
        )

    threshold_counts = F.array(
        *[
            count_within_threshold(rule, percent)
            for rule in pose_rules
            for percent in percents
        ]
    )
    return (
        all_distances.groupBy("site_id", "is_fused")
        .agg(threshold_counts.alias("settings"))
        .select("site_id", "is_fused", F.inline("settings"))
        .withColumn("n_flagged", F.when(~F.col("is_fused"), F.col("n")))
        .withColumn("n_confirmed", F.when(F.col("is_fused"), F.col("n")))
        .groupBy("site_id", "label", "scale_pct", "max_dist")
        .agg(_sum_or_zero("n_flagged"), _sum_or_zero("n_confirmed"))
    )


def compute_pose_distance_quantiles(
    detections: DataFrame, rules: Sequence[LocalRule]
) -> DataFrame:
    """Compute approximate quantiles per camera for each keypoint distance used by the rules."""
    distances_by_pair = {
        rule.pose[:2]: _rule_keypoint_distance(rule) for rule in rules if rule.pose
    }
    people = detections.where(has_type(PERSON_LABEL)).select(
        "seq",
        *NODE_KEYS,
        *[
            distance.alias(f"d_{a}_{b}")
            for (a, b), distance in distances_by_pair.items()
        ],
    )
    entries = [
        record(point_a=a, point_b=b, value=F.col(f"d_{a}_{b}"))
        for a, b in distances_by_pair
    ]
    distances = people.distinct().select(*NODE_KEYS, F.inline(F.array(*entries)))
    return _compute_quantiles(
        distances, [*NODE_KEYS, "point_a", "point_b"], (5, 50, 95)
    )


def compute_delivery_lag_quantiles(
    detections: DataFrame, model_updates: DataFrame
) -> DataFrame:
    """Compute approximate quantiles of the send-to-arrival lag, in seconds, per site and feed."""
    detection_lag = (
        F.unix_micros("arrival_ts") - F.unix_micros("ts")
    ) / MICROS_PER_SECOND
    detection_lags = (
        detections.select("seq", "site_id", detection_lag.alias("value"))
        .distinct()
        .drop("seq")
    )
    update_lags = model_updates.select(
        "site_id", (to_epoch_seconds("arrival_ts") - F.col("ts")).alias("value")
    )
    lags = detection_lags.withColumn("feed", F.lit("detections")).union(
        update_lags.withColumn("feed", F.lit("model_updates"))
    )
    return _compute_quantiles(lags, ["site_id", "feed"], (50, 90, 99))


def summarise_daily_traffic(messages: DataFrame) -> DataFrame:
    """Count deliveries, payload bytes and approximate distinct publications per UTC day and message kind."""
    # xxhash64 skips nulls, so include a null flag to distinguish a missing payload from an empty one.
    publication_hash = F.xxhash64("site_id", "topic", F.isnull("payload"), "payload")
    return messages.groupBy(
        utc_day("arrival_ts").alias("day"), message_kind(F.col("topic")).alias("kind")
    ).agg(
        F.count("*").alias("n_deliveries"),
        F.sum(F.coalesce(F.octet_length("payload"), F.lit(0))).alias("n_bytes"),
        F.hll_sketch_estimate(F.hll_sketch_agg(publication_hash, SKETCH_BITS)).alias(
            "n_distinct"
        ),
    )


def _aggregate_per_label(
    rules: Sequence[LocalRule], **aggregations: Callable[[LocalRule], Column]
) -> Column:
    """Build an array with one struct per rule, holding its label and the named aggregations."""
    entries = [
        record(
            label=rule.column,
            **{name: agg_fn(rule) for name, agg_fn in aggregations.items()},
        )
        for rule in rules
    ]
    return F.array(*entries).alias("labels")


def _sum_or_zero(name: str) -> Column:
    return F.coalesce(F.sum(name), F.lit(0)).alias(name)


def _rule_keypoint_distance(rule: LocalRule) -> Column:
    return keypoint_distance(F.lit(rule.pose.point_a), F.lit(rule.pose.point_b))


def _compute_quantiles(
    df: DataFrame, keys: list[str], percents: Sequence[int]
) -> DataFrame:
    quantiles = F.percentile_approx(
        "value", [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        df.where(is_finite("value"))
        .groupBy(*keys)
        .agg(F.count("*").alias("n_values"), quantiles.alias("quantiles"))
        .withColumns(
            {
                f"p{percent:02}": F.col("quantiles")[i]
                for i, percent in enumerate(percents)
            }
        )
        .drop("quantiles")
    )
