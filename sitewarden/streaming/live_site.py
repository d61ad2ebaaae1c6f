"""Streaming jobs that turn a live frame feed into published datasets, or into all camera pipeline outputs."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.clock import max_timestamp
from sitewarden.functions.columns import NODE_KEYS, holds
from sitewarden.operators import alarms, datasets, fusion, labels, recordings
from sitewarden.operators.poses import BOX_KEYS
from sitewarden.rules import (
    DEFAULT_ANCHOR,
    DEFAULT_TOLERANCE,
    load_local_rules,
    load_site_rules,
)
from sitewarden.session import ObservedMetrics, materialize, run_concurrently
from sitewarden.sources import outputs
from sitewarden.sources.inputs import MESSAGES, NODE_COLUMNS, NODES
from sitewarden.sources.outputs import RAW_RECORDINGS
from sitewarden.sources.store import Table, day_filter_from_earliest
from sitewarden.streaming.cameras import RecordingStream
from sitewarden.streaming.job import SideInput, MicroBatch


class FullRecordingStream(RecordingStream):
    """Record and label live frames, and publish a recording's dataset as soon as it reaches its batch limit.

    A recording whose message would exceed ``message_bytes`` is quarantined without failing the stream.
    """

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        output_dir: str,
        input_dir: str,
        local_rules_file: str | None = None,
        message_bytes: int = datasets.MAX_MESSAGE_BYTES,
    ) -> None:
        super().__init__(spark, feed_dir, output_dir, input_dir)
        self.local_rules = load_local_rules(local_rules_file)
        self.message_bytes = message_bytes
        self.labelled = outputs.labelled_table(self.local_rules, RAW_RECORDINGS)

    def process(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        raw, _ = self.record_and_label(batch_df, micro_batch)
        self.publish(raw.where("fills"), micro_batch)

    def record_and_label(
        self, batch_df: DataFrame, micro_batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        """Write the raw and labelled rows of the recorded frames, and return both DataFrames."""
        raw, last_saves = self.record(batch_df, micro_batch)
        raw = materialize(raw)
        labelled = labels.apply_rules(
            raw, self.local_rules, [*BOX_KEYS, *NODE_KEYS, "run_seq", "ts"]
        )
        micro_batch.write(
            {RAW_RECORDINGS: raw, self.labelled: labelled},
            carry={self.last_saves: last_saves},
        )
        return raw, labelled

    def publish(self, runs: DataFrame, micro_batch: MicroBatch) -> None:
        """Publish all stored rows of the given recordings (``run_seq``), pruning partitions before the earliest start."""
        starts = self.commands.current().select(
            F.col("seq").alias("run_seq"), "arrival_ts"
        )
        runs = materialize(starts.join(runs, "run_seq", "left_semi"))
        labelled = self.store.matching(
            self.labelled,
            runs.select("run_seq"),
            day_filter_from_earliest(runs, "arrival_ts"),
        )
        nodes = self.inputs.read(NODES)
        messages, oversized = datasets.pack_datasets_within_limit(
            labelled, self.local_rules, nodes, BOX_KEYS, self.message_bytes
        )
        quarantine_writes = (
            {} if oversized is None else {outputs.OVERSIZED_RECORDINGS: oversized}
        )
        micro_batch.write({outputs.RECORDING_OUTBOX: messages, **quarantine_writes})


class LiveSiteStream(FullRecordingStream):
    """Turn live frames into raw and labelled rows, alarms, dataset messages and site statuses.

    An alarm is written once its camera's watermark passes it, and a status once the watermarks of all fused cameras
    do. A recording is published when it is full, when its camera's watermark reaches the command that ended it, or
    when the feed ends.
    """

    holds_back = True
    unticked = Table("unticked_rows", RAW_RECORDINGS.schema, RAW_RECORDINGS.key)
    recent_ticks = Table(
        "recent_ticks", f"{NODE_COLUMNS}, ts timestamp, n_people int", alarms.TICK_KEY
    )
    open_runs = Table("open_runs", f"run_seq bigint, {NODE_COLUMNS}", ("run_seq",))

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        output_dir: str,
        input_dir: str,
        local_rules_file: str | None = None,
        global_rules_file: str | None = None,
        anchor: str = DEFAULT_ANCHOR,
        tolerance: timedelta = DEFAULT_TOLERANCE,
        hold: int = alarms.DEFAULT_HOLD_TICKS,
        message_bytes: int = datasets.MAX_MESSAGE_BYTES,
    ) -> None:
        super().__init__(
            spark, feed_dir, output_dir, input_dir, local_rules_file, message_bytes
        )
        self.rules = load_site_rules(
            local_rules_file, global_rules_file, anchor, tolerance
        )
        self.hold = hold
        self.unfused = Table("unfused_rows", self.labelled.schema, self.labelled.key)
        self.run_ends = SideInput(
            self.inputs, MESSAGES, lambda _: self._find_run_ends()
        )

    def process(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        raw, labelled = self.record_and_label(batch_df, micro_batch)
        run_concurrently(
            self.spark,
            partial(self._raise_alarms, RAW_RECORDINGS.conform(raw), micro_batch),
            partial(self._fuse, labelled, micro_batch),
            partial(self._publish_ended, raw, micro_batch),
        )

    def _find_run_ends(self) -> DataFrame:
        end_ts = F.coalesce("end.arrival_ts", max_timestamp()).alias("end_ts")
        return materialize(
            recordings.get_run_boundaries(self.commands.current()).select(
                "run_seq", end_ts
            )
        )

    def _raise_alarms(self, raw: DataFrame, micro_batch: MicroBatch) -> None:
        df = micro_batch.with_frontier(
            micro_batch.carried(self.unticked).unionByName(raw)
        )
        is_finalized = F.col("ts") < F.col("frontier")
        detections = labels.with_nested_boxes(df.where(is_finalized)).withColumn(
            "seq", F.struct(*BOX_KEYS)
        )
        telemetry, ticks = alarms.build_incremental_telemetry(
            detections, micro_batch.carried(self.recent_ticks), self.hold
        )
        micro_batch.write(
            {outputs.RECORDING_TELEMETRY: telemetry},
            carry={self.unticked: df.where(~is_finalized), self.recent_ticks: ticks},
        )

    def _fuse(self, labelled: DataFrame, micro_batch: MicroBatch) -> None:
        metrics = ObservedMetrics(n_rows=F.count("*"))
        df = micro_batch.with_frontier(
            micro_batch.carried(self.unfused).unionByName(labelled), self.rules.devices
        )
        df = materialize(metrics.of(df))
        statuses, pending = fusion.fuse_finalized(
            df, metrics["n_rows"], F.col("frontier"), self.rules, BOX_KEYS
        )
        micro_batch.write(
            {outputs.status_table(self.rules, RAW_RECORDINGS): statuses},
            carry={self.unfused: pending},
        )

    def _publish_ended(self, raw: DataFrame, micro_batch: MicroBatch) -> None:
        combined = micro_batch.carried(self.open_runs).unionByName(
            raw, allowMissingColumns=True
        )
        runs = combined.groupBy("run_seq", *NODE_KEYS).agg(
            holds(F.bool_or("fills")).alias("is_full")
        )
        runs = materialize(
            micro_batch.with_frontier(runs).join(self.run_ends.current(), "run_seq")
        )
        is_complete = F.col("is_full") | (F.col("end_ts") <= F.col("frontier"))
        self.publish(runs.where(is_complete), micro_batch)
        micro_batch.write({}, carry={self.open_runs: runs.where(~is_complete)})
