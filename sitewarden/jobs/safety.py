"""Jobs that derive labels, site statuses and alarms from detections, and correct stored statuses.

Rule file arguments default to the rule files bundled with the package.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.functions.predictors import MarkerPoseDetector, PredictorFactory
from sitewarden.jobs.cameras import build_inference_writes, distribute_pose_model
from sitewarden.operators import alarms, clocks, fusion, labels, poses, recordings
from sitewarden.operators.arrivals import MAX_DELAY, Period, is_late
from sitewarden.operators.frames import find_corrupt_frames
from sitewarden.rules import (
    DEFAULT_ANCHOR,
    DEFAULT_TOLERANCE,
    SiteRules,
    load_local_rules,
    load_site_rules,
)
from sitewarden.session import materialize, run_concurrently
from sitewarden.sources import outputs
from sitewarden.sources.inputs import (
    DETECTIONS,
    FRAMES,
    MESSAGES,
    POSE_RESULTS,
    VIDEO_FRAMES,
    Inputs,
)
from sitewarden.sources.store import Store, day_filter_for_rows


def label_and_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    local_rules_file: str | None = None,
) -> Store:
    """Store deduplicated detections in a raw table and in a labelled table with one 0/1 column per rule."""
    rules = load_local_rules(local_rules_file)
    detections = Inputs(spark, input_dir).read(DETECTIONS)
    store = Store(spark, output_dir)
    store.append_all(
        {
            outputs.RAW_DETECTIONS: labels.flatten_boxes(detections).dropDuplicates(
                ["seq"]
            ),
            outputs.labelled_table(rules): labels.label_detections(detections, rules),
        }
    )
    return store


def site_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    local_rules_file: str | None = None,
    global_rules_file: str | None = None,
    anchor: str = DEFAULT_ANCHOR,
    tolerance: timedelta = DEFAULT_TOLERANCE,
    max_delay: timedelta | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
) -> Store:
    """Store each site's safety status at every timestamp covered by all of its cameras.

    Detections that arrived more than ``max_delay`` late, if set, are left to ``merge_late_detections``. Given a
    period, only statuses within it are appended, and only the relevant detections and days of the table are read.
    """
    rules = load_site_rules(local_rules_file, global_rules_file, anchor, tolerance)
    detections = Inputs(spark, input_dir).read(DETECTIONS)
    store = Store(spark, output_dir)
    period = Period(since, until)
    padded_period = Period(since and since - tolerance, until and until + tolerance)
    detections = padded_period.of(detections, "ts").where(
        F.col("device_id").isin(*rules.devices)
    )
    if max_delay is not None:
        detections = detections.where(~is_late(max_delay))
    labelled = materialize(labels.label_detections(detections, rules.local_rules))
    store.append(
        outputs.status_table(rules),
        period.of(fusion.fuse_cameras(labelled, rules), "ts"),
    )
    return store


def merge_late_detections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    local_rules_file: str | None = None,
    global_rules_file: str | None = None,
    anchor: str = DEFAULT_ANCHOR,
    tolerance: timedelta = DEFAULT_TOLERANCE,
    max_delay: timedelta = MAX_DELAY,
    since: datetime | None = None,
    until: datetime | None = None,
) -> Store:
    """Upsert statuses for late detections: insert new timestamps and update rows that now have a closer match.

    Only the minutes around the late detections that arrived in the period are reread, relabelled and fused. Only the
    affected days of the status table are read, and only changed rows are written. Each correction is logged before it
    is applied, so the log stays complete if the job is interrupted.
    """
    rules = load_site_rules(local_rules_file, global_rules_file, anchor, tolerance)
    detections = Inputs(spark, input_dir).read(DETECTIONS)
    store = Store(spark, output_dir)
    table = outputs.status_table(rules)
    late_detections = (
        Period(since, until)
        .of(detections)
        .where(is_late(max_delay) & F.col("device_id").isin(*rules.devices))
    )
    recomputed = materialize(
        fusion.fuse_affected_blocks(detections, late_detections, rules)
    )
    stored_statuses = store.read(table, day_filter_for_rows(recomputed, "ts")).select(
        "seq",
        fusion.partner_ids(rules).alias("old_partners"),
        F.col("global_status").alias("old_status"),
    )
    corrections = materialize(
        recomputed.withColumn("partners", fusion.partner_ids(rules))
        .join(stored_statuses, "seq", "left")
        .where(~F.col("partners").eqNullSafe(F.col("old_partners")))
        .withColumn(
            "outcome", F.when(F.isnull("old_partners"), "inserted").otherwise("updated")
        )
    )
    store.append(
        outputs.STATUS_CORRECTIONS,
        corrections.withColumnRenamed("global_status", "new_status"),
    )
    store.merge(table, corrections)
    return store


def relabel(
    spark: SparkSession,
    output_dir: str,
    local_rules_file: str | None = None,
    global_rules_file: str | None = None,
    anchor: str = DEFAULT_ANCHOR,
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> Store:
    """Rebuild the labelled and status tables from the stored raw detections after a rule change.

    The rule files are validated and the status changes are logged before any table is overwritten.
    """
    rules = load_site_rules(local_rules_file, global_rules_file, anchor, tolerance)
    store = Store(spark, output_dir)
    table = outputs.status_table(rules)
    raw_detections = store.read(outputs.RAW_DETECTIONS)
    stored_statuses = store.read(table).select(
        "seq", F.col("global_status").alias("old_status")
    )
    if raw_detections.isEmpty() and not stored_statuses.isEmpty():
        raise ValueError(
            f"{output_dir} holds statuses but no raw detections to rebuild them from"
        )
    labelled = materialize(labels.apply_rules(raw_detections, rules.local_rules))
    fused = materialize(fusion.fuse_cameras(labelled, rules))
    changes = fused.join(stored_statuses, "seq").where(
        F.col("global_status") != F.col("old_status")
    )
    rules_version = hashlib.sha256(repr(rules).encode()).hexdigest()[:16]
    store.append(
        outputs.STATUS_CHANGES,
        changes.withColumns(
            {
                "rules_version": F.lit(rules_version),
                "new_status": F.col("global_status"),
            }
        ),
    )
    run_concurrently(
        spark,
        partial(store.replace, outputs.labelled_table(rules.local_rules), labelled),
        partial(store.replace, table, fused),
    )
    return store


def align_clocks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    local_rules_file: str | None = None,
    anchor: str = DEFAULT_ANCHOR,
    max_shift: timedelta = clocks.MAX_SHIFT,
    shift_step: timedelta = clocks.SHIFT_STEP,
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> Store:
    """Estimate each camera's clock offset from the anchor camera, and store all detections with corrected timestamps.

    The output directory can be used as the input of any job that reads only ``detections``.
    """
    search_config = clocks.ShiftSearchConfig(anchor, max_shift, shift_step, tolerance)
    rules = load_local_rules(local_rules_file)
    detections = Inputs(spark, input_dir).read(DETECTIONS)
    store = Store(spark, output_dir)
    tick_patterns = clocks.compute_tick_patterns(
        labels.apply_rules(labels.flatten_boxes(detections), rules), rules
    )
    store.append(
        outputs.CLOCK_SHIFTS, clocks.estimate_clock_shifts(tick_patterns, search_config)
    )
    store.append(
        outputs.ALIGNED_DETECTIONS,
        clocks.apply_clock_shifts(detections, store.read(outputs.CLOCK_SHIFTS)),
    )
    return store


def recordings_to_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    local_rules_file: str | None = None,
    global_rules_file: str | None = None,
    anchor: str = DEFAULT_ANCHOR,
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> Store:
    """Run the full camera pipeline on stored pose results, and store the raw, labelled and fused recordings."""
    rules = load_site_rules(local_rules_file, global_rules_file, anchor, tolerance)
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    saved_frames = recordings.assign_save_batches(
        inputs.read(FRAMES), recordings.commands(inputs.read(MESSAGES))
    )
    _store_recordings(
        store,
        poses.build_frame_detections(saved_frames, inputs.read(POSE_RESULTS)),
        rules,
    )
    return store


def video_to_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    load_predictor: PredictorFactory = MarkerPoseDetector,
    model_file: str | None = None,
    local_rules_file: str | None = None,
    global_rules_file: str | None = None,
    anchor: str = DEFAULT_ANCHOR,
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> Store:
    """Run pose inference on ``video_frames``, then apply the same pipeline as ``recordings_to_status``.

    Boxes and keypoints are converted to full-frame coordinates, in which the rule zones are defined. Only frames saved
    in a recording are processed, and corrupt frames are treated as empty. An ONNX ``model_file`` overrides
    ``load_predictor``.
    """
    rules = load_site_rules(local_rules_file, global_rules_file, anchor, tolerance)
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    commands = recordings.commands(inputs.read(MESSAGES))
    saved_frames = materialize(
        recordings.assign_save_batches(inputs.read(VIDEO_FRAMES), commands)
    )
    inference_frames = inputs.spread(VIDEO_FRAMES).join(
        saved_frames, "frame_id", "left_semi"
    )
    predictor_factory = (
        distribute_pose_model(spark, model_file) if model_file else load_predictor
    )
    quarantine_writes = {
        outputs.quarantine_table(FRAMES): find_corrupt_frames(inputs.read(VIDEO_FRAMES))
    }
    store.append_all(
        {
            **build_inference_writes(
                inference_frames, inputs, predictor_factory, in_picture=True
            ),
            **quarantine_writes,
        }
    )
    _store_recordings(
        store,
        poses.build_frame_detections(saved_frames, store.read(POSE_RESULTS)),
        rules,
    )
    return store


def alarm_telemetry(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    hold: int = alarms.DEFAULT_HOLD_TICKS,
) -> Store:
    """Store an ON record per detected person, and an OFF record once a camera is clear for more than ``hold`` ticks."""
    detections = Inputs(spark, input_dir).read(DETECTIONS)
    store = Store(spark, output_dir)
    telemetry, _ = alarms.build_incremental_telemetry(detections, hold=hold)
    store.append(outputs.TELEMETRY, telemetry)
    return store


def _store_recordings(
    store: Store, raw_detections: DataFrame, rules: SiteRules
) -> None:
    raw_table = outputs.RAW_RECORDINGS
    raw_detections = materialize(raw_detections)
    labelled = materialize(
        labels.apply_rules(
            raw_detections,
            rules.local_rules,
            [*raw_table.key, *NODE_KEYS, "run_seq", "ts"],
        )
    )
    store.append_all(
        {
            raw_table: raw_detections,
            outputs.labelled_table(rules.local_rules, raw_table): labelled,
            outputs.status_table(rules, raw_table): fusion.fuse_cameras(
                labelled, rules, raw_table.key
            ),
        }
    )
