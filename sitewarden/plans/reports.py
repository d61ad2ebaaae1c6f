"""Reporting queries that summarise hazards and measure each site's rule and camera performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitewarden.operators import alarms, fusion, labels, reports
from sitewarden.plans.safety import detection_times, node_views
from sitewarden.rules import load_local_rules, load_site_rules
from sitewarden.session import materialize
from sitewarden.sources.inputs import DETECTIONS, MESSAGES, MODEL_UPDATES, NODES, Inputs


def status_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each site's incident log by collapsing consecutive identical statuses into episodes."""
    return reports.build_status_episodes(_compute_statuses(spark, data_dir))


def alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's alarm episodes, with how often all cameras confirmed a hazard during each one."""
    episodes_df = alarms.build_alarm_episodes(
        alarms.aggregate_camera_ticks(Inputs(spark, data_dir).read(DETECTIONS))
    )
    return alarms.with_confirmation_counts(
        episodes_df, _compute_statuses(spark, data_dir)
    )


def daily_safety_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare single-camera flags with those confirmed by all three cameras, per site, day and rule."""
    rules = load_site_rules()
    labelled_df = labels.label_detections(
        Inputs(spark, data_dir).read(DETECTIONS), rules.local_rules
    )
    return reports.count_daily_labels(labelled_df, rules)


def rule_condition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which conditions reject detections for each camera's configured rules."""
    inputs = Inputs(spark, data_dir)
    return labels.audit_conditions(
        labels.flatten_boxes(inputs.read(DETECTIONS)), inputs.read(NODES)
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each pose rule would fire per site under tighter and looser distance thresholds."""
    return reports.sweep_pose_limits(
        Inputs(spark, data_dir).read(DETECTIONS), load_site_rules()
    )


def pose_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-camera quantiles of the keypoint distances checked by the pose rules."""
    return reports.compute_pose_distance_quantiles(
        Inputs(spark, data_dir).read(DETECTIONS), load_local_rules()
    )


def fusion_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure time alignment coverage for each pair of cameras at a site."""
    return fusion.compute_pair_coverage(detection_times(spark, data_dir))


def anchor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often two nodes at a site compute different statuses for the same point in time."""
    return fusion.compute_status_disagreement(node_views(spark, data_dir))


def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-site delivery lag quantiles for detections and model updates."""
    inputs = Inputs(spark, data_dir)
    return reports.compute_delivery_lag_quantiles(
        inputs.read(DETECTIONS), inputs.read(MODEL_UPDATES)
    )


def distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery count and approximate distinct publication count per day and message kind."""
    return reports.summarise_daily_traffic(Inputs(spark, data_dir).read(MESSAGES))


def _compute_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = load_site_rules()
    labelled_df = labels.label_detections(
        Inputs(spark, data_dir).read(DETECTIONS), rules.local_rules
    )
    return fusion.fuse_cameras(materialize(labelled_df), rules)
