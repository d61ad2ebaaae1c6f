"""Queries for regions, frames, inference and recordings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitewarden.jobs import cameras as jobs
from sitewarden.operators import frames, poses, recordings, regions
from sitewarden.operators.arrivals import split_into_periods
from sitewarden.plans.running import run_job, run_stream
from sitewarden.rules import load_local_rules
from sitewarden.session import new_scratch_folder
from sitewarden.sources import outputs
from sitewarden.sources.inputs import (
    FRAMES,
    MESSAGES,
    NODES,
    POSE_RESULTS,
    ROI_UPLOADS,
    Inputs,
)
from sitewarden.sources.store import Store
from sitewarden.streaming.cameras import InferenceStream, RecordingStream


def upsert_rois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads in two incremental loads and return each camera's current regions of interest."""
    store = Store(spark, new_scratch_folder(spark, "regions"))
    for period in split_into_periods(Inputs(spark, data_dir).read(ROI_UPLOADS), 2):
        jobs.upsert_regions(spark, data_dir, store.root, *period)
    return regions.explode_regions(store.read(outputs.REGIONS))


def frames_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each frame's pixel data against its declared size and report its brightness."""
    return run_job(jobs.check_frames, spark, data_dir).read(outputs.FRAME_CHECKS)


def frame_rois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active regions for each frame, clamped to its camera's working resolution."""
    inputs = Inputs(spark, data_dir)
    return regions.get_frame_regions(
        inputs.read(FRAMES), inputs.read(ROI_UPLOADS), inputs.read(NODES)
    )


def crop_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop each region from each valid frame at the camera's working resolution."""
    inputs = Inputs(spark, data_dir)
    return frames.crop_frames(
        inputs.spread(FRAMES), inputs.read(ROI_UPLOADS), inputs.read(NODES)
    )


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hot-spot detector on every crop and return the bounding boxes."""
    return poses.flat_boxes(
        run_job(jobs.run_inference, spark, data_dir).read(POSE_RESULTS)
    )


def stream_frame_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``batch_inference`` over the frames."""
    return poses.flat_boxes(
        run_stream(InferenceStream, spark, data_dir, input_dir=data_dir).read(
            POSE_RESULTS
        )
    )


def person_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the pose model's raw output into one row per person."""
    inputs = Inputs(spark, data_dir)
    return poses.get_person_detections(inputs.read(POSE_RESULTS), inputs.read(FRAMES))


def frame_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each person's bounding box from crop to frame coordinates and find the zones it falls in."""
    people = poses.people(Inputs(spark, data_dir).read(POSE_RESULTS))
    return poses.to_frame_coordinates(
        people, frame_rois(spark, data_dir), load_local_rules()
    )


def frame_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each frame's person detections as one JSON document."""
    inputs = Inputs(spark, data_dir)
    return poses.build_frame_documents(inputs.read(FRAMES), inputs.read(POSE_RESULTS))


def recording_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording triggered by a START command, with its settings, end and frame count."""
    inputs = Inputs(spark, data_dir)
    return recordings.summarise_runs(
        recordings.commands(inputs.read(MESSAGES)), inputs.read(FRAMES)
    )


def interval_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recording's save batches, with intervals measured from the previous save."""
    inputs = Inputs(spark, data_dir)
    return recordings.summarise_batches(
        recordings.assign_save_batches(
            inputs.read(FRAMES), recordings.commands(inputs.read(MESSAGES))
        )
    )


def record_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw recordings table: one row per person, or a sentinel row per empty frame."""
    return run_job(jobs.record_detections, spark, data_dir).read(outputs.RAW_RECORDINGS)


def stream_record_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``record_detections`` over the frames."""
    return run_stream(RecordingStream, spark, data_dir, input_dir=data_dir).read(
        outputs.RAW_RECORDINGS
    )
