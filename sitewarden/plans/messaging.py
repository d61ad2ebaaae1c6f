"""Queries for the broker log, peer discovery and shared datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS
from sitewarden.jobs import messaging as jobs
from sitewarden.operators import cycle, datasets, messages, peers, recordings
from sitewarden.plans.running import run_job, run_stream
from sitewarden.session import materialize
from sitewarden.sources import outputs
from sitewarden.sources.inputs import MESSAGES, MODEL_UPDATES, NODES, Inputs
from sitewarden.sources.store import Store
from sitewarden.streaming.messaging import (
    DatasetFusionStream,
    DiscoveryStream,
    IntakeStream,
)


def ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every logged message with its kind and sender, or its quarantine reason."""
    return _read_ingested_messages(run_job(jobs.ingest_messages, spark, data_dir))


def stream_ingest_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``ingest_messages`` by replaying the log."""
    return _read_ingested_messages(run_stream(IntakeStream, spark, data_dir))


def topic_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which logged messages match each node's subscriptions, excluding messages it sent itself."""
    inputs = Inputs(spark, data_dir)
    return peers.check_deliveries(inputs.read(MESSAGES), inputs.read(NODES))


def discover_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peer discovered by a node, with the roster the node published as a result."""
    return (
        run_job(jobs.discover_peers, spark, data_dir)
        .read(outputs.ROSTERS)
        .drop("arrival_ts")
    )


def stream_discover_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``discover_peers`` by replaying the announcements."""
    return (
        run_stream(DiscoveryStream, spark, data_dir, input_dir=data_dir)
        .read(outputs.ROSTERS)
        .drop("arrival_ts")
    )


def roster_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's known peers with their validity intervals."""
    return peers.build_roster_history(
        peers.logged_rosters(Inputs(spark, data_dir).read(MESSAGES))
    )


def node_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the aggregator nodes and resolve the coordinator for each remaining node."""
    inputs = Inputs(spark, data_dir)
    rosters_df = messages.parse_messages_of_kind(inputs.read(MESSAGES), "peers")
    return peers.resolve_node_roles(
        inputs.read(NODES), rosters_df, inputs.read(MODEL_UPDATES)
    )


def mesh_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound and outbound peer counts per node and message kind, with the reason for any disconnection."""
    inputs = Inputs(spark, data_dir)
    nodes_df = inputs.read(NODES)
    rosters_df = peers.logged_rosters(inputs.read(MESSAGES))
    return cycle.compute_connectivity(nodes_df, rosters_df, "agg").union(
        cycle.compute_connectivity(nodes_df, rosters_df, "train")
    )


def publish_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset message built from each recording's labelled rows."""
    return run_job(jobs.publish_datasets, spark, data_dir).read(outputs.DATASET_OUTBOX)


def dataset_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all dataset messages into rows with parsed timestamps and their active and inactive labels."""
    return datasets.dataset_rows(Inputs(spark, data_dir).spread(MESSAGES))


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each camera's published datasets into a single history across changes to its label set."""
    return datasets.build_label_history(Inputs(spark, data_dir).spread(MESSAGES))


def ready_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's latest dataset per camera and recording, and whether the datasets are ready to fuse."""
    messages_df = Inputs(spark, data_dir).spread(MESSAGES)
    headers_df = materialize(datasets.extract_dataset_headers(messages_df))
    return datasets.get_latest_datasets(
        headers_df, recordings.commands(messages_df)
    ).drop("n_devices", "arrival_ts")


def fuse_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuse each node's datasets into a status for every timestamp of a recording."""
    return (
        run_job(jobs.fuse_datasets, spark, data_dir)
        .read(outputs.FUSED_DATASETS)
        .drop("labels")
    )


def roster_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the ``fuse_datasets`` statuses using each node's known peers and flag those that change."""
    return run_job(jobs.roster_status, spark, data_dir).read(outputs.ROSTER_STATUSES)


def stream_fuse_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming version of ``fuse_datasets`` by replaying the log."""
    store = run_stream(DatasetFusionStream, spark, data_dir, input_dir=data_dir)
    return store.read(outputs.FUSED_DATASETS).drop("labels")


def _read_ingested_messages(store: Store) -> DataFrame:
    """Union the typed message tables with the quarantine table."""
    all_messages_df = store.read(outputs.REJECTED_MESSAGES)
    for kind, table in outputs.TYPED_MESSAGES.items():
        typed_df = store.read(table).withColumn("kind", F.lit(kind))
        all_messages_df = all_messages_df.unionByName(
            typed_df, allowMissingColumns=True
        )
    return all_messages_df.select(
        "seq", *NODE_KEYS, "kind", "reason", "sender", "sent_ts"
    )
