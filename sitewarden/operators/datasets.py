"""Serialize, parse and fuse the labelled datasets that cameras share after a recording."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.clock import (
    DATASET_FORMAT,
    to_epoch_seconds,
    from_epoch_seconds,
    format_utc,
)
from sitewarden.functions.columns import (
    NODE_KEYS,
    named,
    coalesce_to_empty_array,
    record,
)
from sitewarden.functions.topics import build_envelope, build_topic
from sitewarden.operators.fusion import MIN_DEVICES, with_node_status
from sitewarden.operators.messages import (
    LOG_ID_COLUMNS,
    dataset_elements,
    decode,
    select_message_metadata,
    parse_messages_of_kind,
)
from sitewarden.operators.nearest import AlignmentSpec, join_nearest_sources
from sitewarden.operators.ordered import first_n_per_key, asof_join, get_latest_arrivals
from sitewarden.operators.recordings import START
from sitewarden.operators.skew import join_aggregate
from sitewarden.rules import DEFAULT_TOLERANCE, LocalRule
from sitewarden.session import materialize

# A message is a single string, which Spark cannot safely build or shuffle beyond this size.
MAX_MESSAGE_BYTES = 512 << 20


def pack_datasets(
    recorded_rows: DataFrame,
    rules: Sequence[LocalRule],
    nodes: DataFrame,
    identity: Sequence[str] = ("seq",),
    message_bytes: int = MAX_MESSAGE_BYTES,
) -> DataFrame:
    """Serialize the labelled rows of each recording (``run_seq``) into exactly one JSON dataset message.

    Rows are sorted by time and ``identity``, and ``row_ids`` lists their identity values in that order. Sizes are checked
    before rows are collected: a recording over ``message_bytes`` raises a ValueError instead of being truncated or dropped.
    """
    packed, oversized = pack_datasets_within_limit(
        recorded_rows, rules, nodes, identity, message_bytes
    )
    if oversized is not None:
        largest_run = oversized.orderBy(F.desc("n_bytes")).first()
        raise ValueError(
            f"recording {largest_run.run_seq} needs a message of {largest_run.n_bytes} bytes, but the limit is {message_bytes}; "
            "divide it with a further START command"
        )
    return packed


def pack_datasets_within_limit(
    recorded_rows: DataFrame,
    rules: Sequence[LocalRule],
    nodes: DataFrame,
    identity: Sequence[str],
    message_bytes: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the ``pack_datasets`` messages that fit the limit, and the oversized recordings with a ``reason`` (or None)."""
    fields = [F.lit("ts"), format_utc("ts", DATASET_FORMAT).cast("variant")]
    for rule in rules:
        fields += [
            F.concat(F.lit(f"{rule.label}_"), "device_id"),
            named(rule.column).cast("variant"),
        ]
    row = record(
        ts=F.col("ts"), id=F.struct(*identity), text=F.to_json(F.create_map(*fields))
    )
    n_flags = sum(named(rule.column) for rule in rules)
    serialized = materialize(
        recorded_rows.select(
            "run_seq", *NODE_KEYS, row.alias("row"), n_flags.alias("n_flags")
        )
    )
    message_sizes = serialized.groupBy("run_seq", *NODE_KEYS).agg(
        F.max("row.ts").alias("last_ts"),
        F.sum(F.octet_length("row.text") + 1).alias("n_bytes"),
    )
    oversized = message_sizes.where(F.col("n_bytes") > message_bytes).withColumn(
        "reason", F.lit("message_too_large")
    )
    if oversized.isEmpty():
        oversized = None
    else:
        serialized = join_aggregate(serialized, oversized, ["run_seq"], "left_anti")
    runs = serialized.groupBy("run_seq", *NODE_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.sum("n_flags").alias("n_flags"),
        F.min("row.ts").alias("first_ts"),
        F.max("row.ts").alias("last_ts"),
        F.sort_array(F.collect_list("row")).alias("rows"),
    )
    # The envelope ends with an empty JSON array; splice the serialized rows into it.
    envelope = build_envelope(
        F.col("device_id"),
        to_epoch_seconds("last_ts"),
        labelled_df=F.array().cast("array<string>"),
    )
    payload = F.concat(
        F.left(envelope, F.length(envelope) - len("]}")),
        F.array_join("rows.text", ","),
        F.lit("]}"),
    )
    topics = nodes.select(*NODE_KEYS, build_topic("ip", "dataset").alias("topic"))
    packed = (
        runs.withColumns({"payload": payload, "row_ids": F.col("rows.id")})
        .drop("rows")
        .join(topics, list(NODE_KEYS))
    )
    return packed, oversized


def extract_dataset_headers(messages: DataFrame) -> DataFrame:
    """Return each dataset's sender and ``n_rows``, or its rejection ``reason`` and payload if it is invalid.

    Datasets are selected using these headers, so that only the selected ones are exploded into rows.
    """
    return select_message_metadata(
        decode(messages, "dataset"), n_rows=F.size(dataset_elements())
    )


def dataset_rows(messages: DataFrame, *keep: str) -> DataFrame:
    """Explode each valid dataset into rows with a parsed timestamp and the active and inactive labels."""
    rows = parse_messages_of_kind(messages, "dataset", *keep).select(
        "*", F.posexplode(coalesce_to_empty_array("rows")).alias("row_no", "row")
    )
    return rows.select("seq", "row_no", *NODE_KEYS, "sender", "row.*", *keep)


def build_label_history(messages: DataFrame) -> DataFrame:
    """Return each camera's deduplicated published rows, expanded to one row per label that the camera has ever used.

    ``flag`` is null where a dataset did not include the label.
    """
    sender_keys = ["site_id", "sender"]
    valid_headers = extract_dataset_headers(messages).where(F.isnull("reason"))
    first_arrivals = materialize(
        first_n_per_key(
            valid_headers, [*sender_keys, "sent_ts"], "arrival_ts", "seq"
        ).select("seq", from_epoch_seconds(F.col("sent_ts")).alias("published_ts"))
    )
    rows = materialize(
        dataset_rows(messages.join(first_arrivals, "seq", "left_semi")).join(
            first_arrivals, "seq"
        )
    )
    labels = rows.select(
        *sender_keys, F.explode(F.concat("labels_on", "labels_off")).alias("label")
    ).distinct()
    label = F.col("label")
    flag = F.when(F.array_contains("labels_on", label), 1).when(
        F.array_contains("labels_off", label), 0
    )
    return join_aggregate(rows, labels, sender_keys).select(
        "seq", "row_no", "label", *sender_keys, "published_ts", "ts", flag.alias("flag")
    )


def get_latest_datasets(
    headers: DataFrame, commands: DataFrame, min_devices: int = MIN_DEVICES
) -> DataFrame:
    """Return the latest dataset received from each sender per recording, and whether fusion can start.

    Datasets are sent after recording ends, so each is assigned to the receiver's latest START, even after a
    STOP. A recording is ``ready`` once it has the node's own dataset and at least ``min_devices`` datasets in total.
    """
    start_commands = commands.where(F.col("command") == START).select(*LOG_ID_COLUMNS)
    valid_headers = headers.where(F.isnull("reason")).select(
        *LOG_ID_COLUMNS, "sender", "n_rows"
    )
    assigned_headers = asof_join(
        valid_headers, start_commands, "arrival_ts", "seq", "start", same_log=True
    )
    latest_datasets = (
        assigned_headers.where(F.col("start").isNotNull())
        .groupBy(F.col("start.seq").alias("run_seq"), "sender", *NODE_KEYS)
        .agg(
            F.max(F.struct("arrival_ts", "seq", "n_rows")).alias("last"),
            F.count("*").cast("int").alias("n_received"),
        )
    )
    run_window = Window.partitionBy("run_seq")
    is_own = F.col("sender") == F.col("device_id")
    n_devices = F.count("*").over(run_window).cast("int")
    return latest_datasets.select(
        "run_seq",
        "sender",
        *NODE_KEYS,
        "last.seq",
        "last.arrival_ts",
        "last.n_rows",
        "n_received",
        is_own.alias("is_own"),
        (F.bool_or(is_own).over(run_window) & (n_devices >= min_devices)).alias(
            "ready"
        ),
        n_devices.alias("n_devices"),
    )


def ready_rows(messages: DataFrame, held: DataFrame) -> DataFrame:
    """Return the dataset rows of ready recordings, with ``run_seq`` and ``n_devices``.

    Spark estimates join sizes from the compressed log, which is far smaller than the exploded rows. Messages are therefore
    joined to recordings before exploding, using a shuffle hash join that also distributes that work by actual data size.
    """
    ready_datasets = materialize(
        held.where("ready").select("seq", "run_seq", "n_devices")
    )
    return dataset_rows(
        messages.join(ready_datasets.hint("shuffle_hash"), "seq"),
        "run_seq",
        "n_devices",
    )


def find_untimed_rows(rows: DataFrame) -> DataFrame:
    """Return the dataset rows that cannot be aligned because ``ts`` is null, tagged with a ``reason``."""
    return rows.where(F.isnull("ts")).withColumn("reason", F.lit("no_time"))


def fuse_datasets(
    rows: DataFrame, nodes: DataFrame, tolerance: timedelta = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return the rows of each node's own dataset that have a match in every other dataset, with the node's status.

    ``labels`` maps each device to the labels of its matched row.
    """
    timestamped_rows = rows.where(F.col("ts").isNotNull()).drop("seq")
    alignment = AlignmentSpec(
        group="run_seq", source="sender", identity=("row_no",), tolerance=tolerance
    )
    is_own = F.col("sender") == F.col("device_id")
    matched = join_nearest_sources(
        timestamped_rows,
        alignment,
        ("labels_on", "labels_off"),
        is_own,
        min_matches=F.col("n_devices"),
    )
    n_flags = F.aggregate(
        F.map_values("matches"),
        F.lit(0),
        lambda acc, match: acc + F.size(match["labels_on"]),
    )
    return (
        with_node_status(matched, nodes)
        .withColumns({"n_flags": n_flags, "labels": F.col("matches")})
        .select(
            "run_seq",
            "row_no",
            *NODE_KEYS,
            "ts",
            "n_devices",
            "n_flags",
            "global_status",
            "labels",
        )
    )


def recompute_statuses_with_rosters(
    fused: DataFrame, held: DataFrame, rosters: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Recompute the statuses from ``fuse_datasets`` using the devices known to each node.

    Known devices are the node itself and the peers in its roster (``roster_seq``) as of the arrival of the
    recording's last dataset. ``changed`` flags the rows whose status differs as a result.
    """
    latest_arrivals = get_latest_arrivals(held.where("ready"), ["run_seq"]).select(
        "run_seq", *LOG_ID_COLUMNS
    )
    run_rosters = asof_join(
        latest_arrivals,
        rosters.select(*LOG_ID_COLUMNS, "peers"),
        "arrival_ts",
        "seq",
        "roster",
        same_log=True,
    )
    device_ids = F.array_distinct(
        F.array_append(
            coalesce_to_empty_array("roster.peers.peer_device_id"), F.col("device_id")
        )
    )
    known_devices = run_rosters.select(
        "run_seq", F.col("roster.seq").alias("roster_seq"), device_ids.alias("known")
    )
    rows = fused.withColumnRenamed("global_status", "fused_status").withColumnRenamed(
        "labels", "matches"
    )
    # Avoid a broadcast join: the compressed log size is a poor estimate of the size of the per-recording rosters.
    rows = rows.join(known_devices.hint("shuffle_hash"), "run_seq")
    return with_node_status(rows, nodes, roster=F.col("known")).withColumns(
        {
            "n_known": F.size("known"),
            "changed": F.col("global_status") != F.col("fused_status"),
        }
    )
