"""Streaming inference and recording jobs for camera frames. ``input_dir`` holds the static input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.functions.predictors import HotSpotDetector, PredictorFactory
from sitewarden.jobs.cameras import build_inference_writes
from sitewarden.operators import poses, recordings
from sitewarden.operators.ordered import first_n_per_key
from sitewarden.session import materialize
from sitewarden.sources import outputs
from sitewarden.sources.inputs import (
    FRAMES,
    MESSAGES,
    NODE_COLUMNS,
    POSE_RESULTS,
    Inputs,
)
from sitewarden.sources.store import Table, filter_by_keys
from sitewarden.streaming.job import SideInput, MicroBatch, StreamJob


class InferenceStream(StreamJob):
    """Resize, crop and run a detector on incoming frames, using the regions in effect at each frame's timestamp."""

    source = FRAMES
    clock = "ts"
    ordered_by = ()

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        output_dir: str,
        input_dir: str,
        predictor_factory: PredictorFactory = HotSpotDetector,
    ) -> None:
        super().__init__(spark, feed_dir, output_dir)
        self.inputs = Inputs(spark, input_dir)
        self.load_predictor = predictor_factory

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        step.write(build_inference_writes(batch_df, self.inputs, self.load_predictor))


class RecordingStream(StreamJob):
    """Record incoming frames as timed batches of raw detections, honouring START, STOP and the batch limit."""

    source = FRAMES
    clock = "ts"
    last_saves = Table(
        "last_saves",
        f"{NODE_COLUMNS}, run_seq bigint, batch_no int, ts timestamp",
        NODE_KEYS,
    )

    def __init__(
        self, spark: SparkSession, feed_dir: str, output_dir: str, input_dir: str
    ) -> None:
        super().__init__(spark, feed_dir, output_dir)
        self.inputs = Inputs(spark, input_dir)
        self.commands = SideInput(self.inputs, MESSAGES, recordings.commands)

    def process(self, batch_df: DataFrame, step: MicroBatch) -> None:
        raw_df, last_saves_df = self.record(batch_df, step)
        step.write(
            {outputs.RAW_RECORDINGS: raw_df}, carry={self.last_saves: last_saves_df}
        )

    def record(
        self, batch_df: DataFrame, step: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        """Return the raw detections for the recorded frames and the latest save for each camera."""
        previous_saves_df = step.carried(self.last_saves)
        saved_frames_df = materialize(
            recordings.assign_save_batches(
                batch_df, self.commands.current(), previous_saves_df
            )
        )
        saves_df = previous_saves_df.unionByName(
            self.last_saves.conform(saved_frames_df.where("closes"))
        )
        pose_results_df = filter_by_keys(
            self.inputs.read(POSE_RESULTS), saved_frames_df.select("frame_id")
        )
        return poses.build_frame_detections(
            saved_frames_df, pose_results_df
        ), first_n_per_key(saves_df, NODE_KEYS, F.desc("ts"))
