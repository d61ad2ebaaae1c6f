"""Streaming message ingestion, peer discovery and dataset fusion. ``input_dir`` holds the tables read in full."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.operators import datasets, messages, peers, recordings
from sitewarden.operators.fusion import MIN_DEVICES
from sitewarden.operators.ordered import get_latest_arrivals
from sitewarden.rules import DEFAULT_TOLERANCE
from sitewarden.session import materialize
from sitewarden.sources import outputs
from sitewarden.sources.inputs import (
    ANNOUNCEMENTS,
    LOG_COLUMNS,
    MESSAGES,
    NODES,
    Inputs,
)
from sitewarden.sources.store import Table, day_filter_for_rows
from sitewarden.streaming.job import FeedJob, MicroBatch, StreamJob


class IntakeStream(FeedJob):
    """Decode incoming broker messages into typed tables and quarantine the invalid ones."""

    source = MESSAGES

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        parsed = {
            table: messages.parse_messages_of_kind(stream_df, kind)
            for kind, table in outputs.TYPED_MESSAGES.items()
        }
        dfs_by_table = {
            **parsed,
            outputs.REJECTED_MESSAGES: messages.rejected(messages.decode(stream_df)),
        }
        return {
            table.name: self.store.sink(table, df) for table, df in dfs_by_table.items()
        }


class DiscoveryStream(StreamJob):
    """Update each node's roster from incoming announcements and publish every change.

    A ledger table records the first time a node sees each peer. A micro-batch rebuilds rosters only for nodes that
    discovered a new peer and records only those peers, so repeated announcements in a stable fleet cause no writes.
    """

    source = ANNOUNCEMENTS
    ordered_by = ()
    known_peers = Table(
        "ledgers/DiscoveryStream",
        f"{LOG_COLUMNS}, {outputs.PEER_COLUMNS}, step_no int",
        ("seq",),
        "arrival_ts",
    )

    def __init__(
        self, spark: SparkSession, feed_dir: str, output_dir: str, input_dir: str
    ) -> None:
        super().__init__(spark, feed_dir, output_dir)
        self.inputs = Inputs(spark, input_dir)

    def process(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        known_peers = self.store.read(self.known_peers).where(
            F.col("step_no") < micro_batch.number
        )
        announced_peers = peers.parse_peer_announcements(
            batch_df, self.inputs.read(NODES)
        ).withColumn("step_no", F.lit(micro_batch.number))
        new_peers = materialize(
            announced_peers.join(
                known_peers, [*NODE_KEYS, *peers.PEER_COLUMNS], "left_anti"
            )
        )
        if new_peers.isEmpty():
            return
        rosters = peers.growing_rosters(
            known_peers.join(new_peers, list(NODE_KEYS), "left_semi").unionByName(
                new_peers
            ),
            "step_no",
        )
        changes = materialize(rosters.where(F.col("step_no") == micro_batch.number))
        micro_batch.write(
            {
                outputs.ROSTERS: changes,
                outputs.ROSTER_OUTBOX: peers.build_roster_messages(changes),
                self.known_peers: changes,
            }
        )


class DatasetFusionStream(StreamJob):
    """Fuse a recording as soon as its node has enough datasets, and again whenever another one arrives.

    Both sides of each join grow with the fleet or the micro-batch, and Spark estimates their size from the compressed
    input. Shuffle hash joins are therefore hinted so that neither side is collected on the driver for a broadcast.
    """

    source = MESSAGES
    # Only a node's latest recording can receive more datasets, so its START and dataset headers are kept in state.
    open_starts = Table("open_starts", f"{LOG_COLUMNS}, command string", ("seq",))
    open_headers = Table(
        "open_headers",
        f"{LOG_COLUMNS}, sender string, n_rows int, reason string",
        ("seq",),
    )

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        output_dir: str,
        input_dir: str,
        tolerance: timedelta = DEFAULT_TOLERANCE,
        min_devices: int = MIN_DEVICES,
    ) -> None:
        super().__init__(spark, feed_dir, output_dir)
        self.inputs = Inputs(spark, input_dir)
        self.tolerance = tolerance
        self.min_devices = min_devices

    def process(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        prev_headers = micro_batch.carried(self.open_headers)
        new_headers = materialize(datasets.extract_dataset_headers(batch_df))
        headers = prev_headers.union(self.open_headers.conform(new_headers))
        commands = micro_batch.carried(self.open_starts).union(
            self.open_starts.conform(recordings.commands(batch_df))
        )
        commands = materialize(commands)
        latest_datasets = materialize(
            datasets.get_latest_datasets(headers, commands, self.min_devices)
        )
        new_datasets = materialize(
            latest_datasets.join(prev_headers.hint("shuffle_hash"), "seq", "left_anti")
        )
        starts = get_latest_arrivals(
            commands.where(F.col("command") == recordings.START)
        )
        open_datasets = latest_datasets.join(
            starts.select(F.col("seq").alias("run_seq")).hint("shuffle_hash"), "run_seq"
        )
        open_headers = headers.join(
            open_datasets.hint("shuffle_hash"), "seq", "left_semi"
        )
        micro_batch.write(
            {
                outputs.RECEIVED_DATASETS: batch_df.join(
                    new_datasets.hint("shuffle_hash"), "seq", "left_semi"
                ),
                outputs.REJECTED_MESSAGES: messages.rejected(new_headers),
            },
            carry={self.open_starts: starts, self.open_headers: open_headers},
        )

        changed_runs = new_datasets.where("ready").select("run_seq")
        affected_datasets = materialize(
            latest_datasets.join(
                changed_runs.hint("shuffle_hash"), "run_seq", "left_semi"
            )
        )
        partition_filter = day_filter_for_rows(affected_datasets, "arrival_ts")
        received = self.store.matching(
            outputs.RECEIVED_DATASETS,
            affected_datasets.select("seq"),
            partition_filter,
            are_many=True,
        )
        ready_rows = datasets.ready_rows(received, affected_datasets)
        fused = materialize(
            datasets.fuse_datasets(
                materialize(ready_rows), self.inputs.read(NODES), self.tolerance
            )
        )
        self.store.merge(outputs.FUSED_DATASETS, fused, replacing=changed_runs)
