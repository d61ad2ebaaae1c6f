"""Inter-node messaging jobs: broker log ingestion, peer discovery and dataset sharing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewarden.operators import datasets, labels, messages, peers, recordings
from sitewarden.operators.fusion import MIN_DEVICES
from sitewarden.rules import DEFAULT_TOLERANCE, load_local_rules
from sitewarden.session import materialize
from sitewarden.sources import outputs
from sitewarden.sources.inputs import ANNOUNCEMENTS, DETECTIONS, MESSAGES, NODES, Inputs
from sitewarden.sources.store import Store, Writes


def ingest_messages(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Decode the broker log into one typed table per message kind, and quarantine invalid messages."""
    store = Store(spark, output_dir)
    store.append_all(build_ingest_writes(Inputs(spark, input_dir).spread(MESSAGES)))
    return store


def build_ingest_writes(message_log: DataFrame) -> Writes:
    """Route each message in ``message_log`` to exactly one output table, parsing each payload only once."""
    parsed = materialize(messages.with_parsed_bodies(messages.decode(message_log)))
    valid = parsed.where(F.isnull("reason"))
    typed_writes = {
        table: valid.where(F.col("kind") == kind).select("*", f"{kind}_body.*")
        for kind, table in outputs.TYPED_MESSAGES.items()
    }
    return {**typed_writes, outputs.REJECTED_MESSAGES: messages.rejected(parsed)}


def discover_peers(spark: SparkSession, input_dir: str, output_dir: str) -> Store:
    """Build each node's peer roster from the announcements it received, and publish it whenever a peer is added."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    announcements = inputs.read(ANNOUNCEMENTS)
    rosters = materialize(
        peers.growing_rosters(
            peers.parse_peer_announcements(announcements, inputs.read(NODES))
        )
    )
    store.append_all(
        {
            outputs.ROSTERS: rosters,
            outputs.ROSTER_OUTBOX: peers.build_roster_messages(rosters),
            outputs.quarantine_table(ANNOUNCEMENTS): peers.find_malformed_announcements(
                announcements
            ),
        }
    )
    return store


def publish_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    local_rules_file: str | None = None,
) -> Store:
    """Write each recording's labelled rows to the outbox once, as a dataset message for the camera's peers."""
    rules = load_local_rules(local_rules_file)
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    labelled = materialize(labels.label_detections(inputs.read(DETECTIONS), rules))
    recorded = recordings.assign_runs(
        labelled, recordings.commands(inputs.read(MESSAGES)), "seq"
    )
    store.append(
        outputs.DATASET_OUTBOX,
        datasets.pack_datasets(recorded, rules, inputs.read(NODES)),
    )
    return store


def fuse_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tolerance: timedelta = DEFAULT_TOLERANCE,
    min_devices: int = MIN_DEVICES,
) -> Store:
    """For each node and recording, align the peers' datasets with the node's own and store one status per timestamp.

    Invalid datasets are quarantined, as are rows that fusion skipped because they have no timestamp.
    """
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    message_log = inputs.spread(MESSAGES)
    headers = materialize(datasets.extract_dataset_headers(message_log))
    latest_datasets = datasets.get_latest_datasets(
        headers, recordings.commands(message_log), min_devices
    )
    dataset_rows = materialize(datasets.ready_rows(message_log, latest_datasets))
    store.append_all(
        {
            outputs.FUSED_DATASETS: datasets.fuse_datasets(
                dataset_rows, inputs.read(NODES), tolerance
            ),
            outputs.REJECTED_MESSAGES: messages.rejected(headers),
            outputs.UNTIMED_ROWS: datasets.find_untimed_rows(dataset_rows),
        }
    )
    return store


def roster_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    tolerance: timedelta = DEFAULT_TOLERANCE,
    min_devices: int = MIN_DEVICES,
) -> Store:
    """Recompute each fused recording's statuses using its node's peer roster at the time, and flag any changes."""
    inputs = Inputs(spark, input_dir)
    store = Store(spark, output_dir)
    message_log = inputs.spread(MESSAGES)
    nodes = inputs.read(NODES)
    headers = materialize(datasets.extract_dataset_headers(message_log))
    latest_datasets = materialize(
        datasets.get_latest_datasets(
            headers, recordings.commands(message_log), min_devices
        )
    )
    fused = datasets.fuse_datasets(
        materialize(datasets.ready_rows(message_log, latest_datasets)), nodes, tolerance
    )
    store.append(
        outputs.ROSTER_STATUSES,
        datasets.recompute_statuses_with_rosters(
            fused, latest_datasets, peers.logged_rosters(message_log), nodes
        ),
    )
    return store
