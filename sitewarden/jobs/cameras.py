"""Camera jobs: region upserts, frame validation, inference and detection recording."""

from __future__ import annotations

from datetime import datetime

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.predictors import (
    HotSpotDetector,
    OnnxPoseDetector,
    PredictorFactory,
)
from sitewarden.operators import frames as frame_ops
from sitewarden.operators import poses, recordings, regions
from sitewarden.operators.arrivals import Period
from sitewarden.session import materialize
from sitewarden.sources import outputs
from sitewarden.sources.inputs import (
    FRAMES,
    MESSAGES,
    NODES,
    POSE_RESULTS,
    ROI_UPLOADS,
    Inputs,
)
from sitewarden.sources.store import Store, Writes
from sitewarden.sources.text_files import read_region_folder


def upsert_regions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    since: datetime | None = None,
    until: datetime | None = None,
    text_files: bool = False,
) -> Store:
    """Upsert the uploads that arrived in the given period into each camera's current regions.

    The table has one row per camera, holding its latest upload. Regions missing from that upload are
    therefore removed, and loads are idempotent and order-independent. With ``text_files``, ``input_dir``
    contains the raw YAML uploads; malformed files are quarantined and do not overwrite existing regions.
    """
    store = Store(spark, output_dir)
    if text_files:
        files = materialize(read_region_folder(spark, input_dir))
        store.append(
            outputs.quarantine_table(ROI_UPLOADS),
            files.where(F.col("reason").isNotNull()),
        )
        upload_log = ROI_UPLOADS.conform(files.where(F.isnull("reason")))
    else:
        upload_log = Inputs(spark, input_dir).read(ROI_UPLOADS)
    uploads = Period(since, until).of(upload_log)
    store.merge(
        outputs.REGIONS, regions.get_newer_uploads(uploads, store.read(outputs.REGIONS))
    )
    return store


def check_frames(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Validate each frame's pixel data against its declared dimensions, and quarantine mismatches."""
    frames = Inputs(spark, input_dir).read(FRAMES)
    store = Store(spark, output_dir)
    store.append_all(
        {
            outputs.FRAME_CHECKS: frame_ops.inspect_frames(frames),
            outputs.quarantine_table(FRAMES): frame_ops.find_corrupt_frames(frames),
        }
    )
    return store


def run_inference(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    load_predictor: PredictorFactory = HotSpotDetector,
    model_file: str | None = None,
) -> Store:
    """Run a detector on every region of every frame, and write the results to ``pose_results``.

    If ``model_file`` is given, that ONNX pose model is used instead of ``load_predictor``.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    predictor_factory = (
        distribute_pose_model(spark, model_file) if model_file else load_predictor
    )
    store.append_all(
        build_inference_writes(inputs.spread(FRAMES), inputs, predictor_factory)
    )
    return store


def distribute_pose_model(spark: SparkSession, model_file: str) -> PredictorFactory:
    """Distribute an ONNX file to each executor once, and return a factory that loads the executor's local copy."""
    spark.sparkContext.addFile(model_file)
    file_name = model_file.rpartition("/")[2]
    return lambda: OnnxPoseDetector(SparkFiles.get(file_name))


def build_inference_writes(
    frames: DataFrame,
    inputs: Inputs,
    load_predictor: PredictorFactory,
    in_picture: bool = False,
) -> Writes:
    """Build the table writes for the detector's results on ``frames`` and for quarantined corrupt frames."""
    results = frame_ops.run_detector(
        frames, inputs.read(ROI_UPLOADS), inputs.read(NODES), load_predictor, in_picture
    )
    return {
        POSE_RESULTS: results,
        outputs.quarantine_table(FRAMES): frame_ops.find_corrupt_frames(frames),
    }


def record_detections(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Build each camera's raw detections per save batch from commands, frames and model output.

    Model output for unknown frames is quarantined.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    frames = inputs.read(FRAMES)
    results = inputs.read(POSE_RESULTS)
    saved_frames = recordings.assign_save_batches(
        frames, recordings.commands(inputs.read(MESSAGES))
    )
    orphans = poses.find_orphan_results(results, frames).withColumn(
        "reason", F.lit("unknown_frame")
    )
    store.append_all(
        {
            outputs.RAW_RECORDINGS: poses.build_frame_detections(saved_frames, results),
            outputs.quarantine_table(POSE_RESULTS): orphans,
        }
    )
    return store
