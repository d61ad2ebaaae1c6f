"""Peer discovery, rosters, node roles, quorum checks, subscriptions and result routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.functions.columns import (
    NODE_KEYS,
    holds,
    size_or_zero,
    coalesce_to_empty_array,
    record,
)
from sitewarden.functions.topics import (
    PEERS_TOPIC,
    ip_to_address_id,
    matches_topic_filter,
    build_topic,
)
from sitewarden.operators.messages import LOG_ID_COLUMNS, parse_messages_of_kind
from sitewarden.operators.ordered import (
    order_by_arrival,
    first_n_per_key,
    following,
    asof_join,
)
from sitewarden.session import materialize

PEER_COLUMNS = ("peer_ip", "peer_port", "peer_node_id", "peer_device_id")

# An announcement has four whitespace-separated fields: a greeting and the sender's port, node id and device id.
GREETING_PATTERN = r"\A(?:hello|hi)"
ANNOUNCEMENT_PATTERN = GREETING_PATTERN + r"\S*\s+(\d{1,9})\s+(\d{1,9})\s+(\S+)\s*\z"


def find_malformed_announcements(announcements: DataFrame) -> DataFrame:
    """Return the datagrams that do not match the announcement format, with a ``reason`` column."""
    datagram = F.col("datagram")
    return announcements.where(~holds(datagram.rlike(ANNOUNCEMENT_PATTERN))).withColumn(
        "reason",
        F.when(datagram.rlike(GREETING_PATTERN), "bad_fields").otherwise("no_greeting"),
    )


def parse_peer_announcements(announcements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Parse the announcements received by known nodes into peer columns, excluding each node's own."""
    port, node_id, device_id = (
        F.regexp_extract("datagram", ANNOUNCEMENT_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        announcements.where(F.col("datagram").rlike(ANNOUNCEMENT_PATTERN))
        .join(nodes.select(*NODE_KEYS, "ip"), list(NODE_KEYS))
        .where(F.col("source_ip") != F.col("ip"))
        .select(
            "seq",
            *NODE_KEYS,
            "arrival_ts",
            F.col("source_ip").alias("peer_ip"),
            port.try_cast("int").alias("peer_port"),
            node_id.try_cast("int").alias("peer_node_id"),
            device_id.alias("peer_device_id"),
        )
    )


def growing_rosters(sightings: DataFrame, *first: str) -> DataFrame:
    """Return the first sighting per node and peer, with the node's cumulative sorted ``roster``.

    Sightings are ordered by the columns in ``first``, then by arrival.
    """
    first_sightings = first_n_per_key(
        sightings, [*NODE_KEYS, *PEER_COLUMNS], *first, "arrival_ts", "seq"
    )
    entry = record(
        ip=F.col("peer_ip"),
        node_id=F.col("peer_node_id"),
        device_id=F.col("peer_device_id"),
    )
    window = Window.partitionBy(*NODE_KEYS).orderBy(*first, "arrival_ts", "seq")
    return first_sightings.withColumns(
        {
            "n_peers": F.row_number().over(window),
            "roster": F.sort_array(F.collect_list(entry).over(window)),
        }
    )


def build_roster_messages(rosters: DataFrame) -> DataFrame:
    """Build the message that a node publishes to its own services for each new roster."""
    triples = F.transform(
        "roster",
        lambda peer: F.array(
            *[peer[field].cast("variant") for field in ("ip", "node_id", "device_id")]
        ),
    )
    return rosters.select(
        *LOG_ID_COLUMNS,
        F.lit(PEERS_TOPIC).alias("topic"),
        F.to_json(triples).alias("payload"),
    )


def logged_rosters(messages: DataFrame) -> DataFrame:
    """Parse the roster messages in the broker log, materialised because every consumer reads them twice."""
    return materialize(parse_messages_of_kind(messages, "peers"))


def build_roster_history(rosters: DataFrame) -> DataFrame:
    """Explode parsed roster messages into one row per entry, valid until the node's next roster."""
    with_valid_to = following(
        rosters, order_by_arrival(), valid_to=(F.min, F.col("arrival_ts"))
    )
    return with_valid_to.select(
        "*", F.col("arrival_ts").alias("valid_from"), F.inline("peers")
    ).select(
        "seq",
        "entry_no",
        *NODE_KEYS,
        "peer_ip",
        "peer_node_id",
        "peer_device_id",
        "valid_from",
        "valid_to",
    )


def is_federated() -> Column:
    """Return whether a node delegates aggregation to a single coordinator instead of gossiping."""
    return holds(F.col("run_mode") == "federated")


def is_central() -> Column:
    """Return whether a node is its own coordinator."""
    return holds(F.col("node_id") == F.col("central_id"))


def aggregates() -> Column:
    """Return whether a node aggregates the updates that it receives."""
    return is_central() | ~is_federated()


def resolve_node_roles(
    nodes: DataFrame, rosters: DataFrame, model_updates: DataFrame
) -> DataFrame:
    """Return each node's role, its coordinator's last known IP and the number of updates it had to aggregate."""
    addresses = rosters.select(
        *NODE_KEYS, "arrival_ts", "seq", F.inline(coalesce_to_empty_array("peers"))
    )
    latest_addresses = first_n_per_key(
        addresses,
        [*NODE_KEYS, "peer_node_id"],
        F.desc("arrival_ts"),
        F.desc("seq"),
        F.desc("entry_no"),
    )
    update_counts = (
        model_updates.where(F.col("kind") == "agg").groupBy(*NODE_KEYS).count()
    )
    coordinator_ip = F.when(is_central(), F.col("ip")).otherwise(F.col("peer_ip"))
    return (
        nodes.join(
            latest_addresses.withColumnRenamed("peer_node_id", "central_id"),
            [*NODE_KEYS, "central_id"],
            "left",
        )
        .join(update_counts, list(NODE_KEYS), "left")
        .select(
            *NODE_KEYS,
            is_central().alias("is_central"),
            aggregates().alias("aggregates"),
            F.when(is_federated(), coordinator_ip).alias("coordinator_ip"),
            F.coalesce(F.when(aggregates(), F.col("count")), F.lit(0)).alias(
                "n_updates"
            ),
        )
    )


def with_quorum(updates: DataFrame, rosters: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``passes``, which is true if the receiving node had a quorum of peers when the update arrived.

    Also adds ``roster_seq`` (the roster in effect at arrival), ``n_peers`` (its size) and ``min_peers`` (the quorum).
    """
    return (
        asof_join(
            updates,
            rosters.select(*LOG_ID_COLUMNS, "n_peers"),
            "arrival_ts",
            "seq",
            "roster",
        )
        .join(nodes.select(*NODE_KEYS, "min_peers"), list(NODE_KEYS), "left")
        .select(
            *updates.columns,
            F.col("roster.seq").alias("roster_seq"),
            "roster.n_peers",
            "min_peers",
        )
        .fillna(0, ["n_peers", "min_peers"])
        .withColumn("passes", F.col("n_peers") >= F.col("min_peers"))
    )


def target_addresses(known_peers: Column, kind: str) -> Column:
    """Resolve a gossiping node's targets for ``kind`` to IP addresses, in target order and then roster order."""

    def lookup_peer_ips(target_id: Column) -> Column:
        return F.filter(known_peers, lambda peer: peer["peer_node_id"] == target_id)[
            "peer_ip"
        ]

    return F.when(
        ~is_federated(), F.flatten(F.transform(f"{kind}_targets", lookup_peer_ips))
    )


def route_results(
    results: DataFrame,
    at: str,
    result_id: str,
    kind: str,
    rosters: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Route results with ``address``, using each node's roster as of the timestamp column ``at``."""
    with_roster = asof_join(
        results, rosters.select(*LOG_ID_COLUMNS, "peers"), at, result_id, "roster"
    )
    return address(with_roster.select(*results.columns, "roster.peers"), kind, nodes)


def address(results: DataFrame, kind: str, nodes: DataFrame) -> DataFrame:
    """Fan out results as messages of ``kind`` (agg or train), using the node's known ``peers``.

    A node emits one copy per configured target and peer with that node id, including duplicates.
    If it is federated or no peer matches, it publishes once under its own address instead.
    Adds ``copy_no``, ``target_ip``, ``topic`` and the node's own ``ip``.
    """
    exploded_targets = F.posexplode_outer(target_addresses(F.col("peers"), kind)).alias(
        "copy_no", "target_ip"
    )
    return (
        results.join(
            nodes.select(*NODE_KEYS, "ip", "run_mode", f"{kind}_targets"),
            list(NODE_KEYS),
        )
        .select(*results.drop("peers").columns, "ip", exploded_targets)
        .fillna(0, ["copy_no"])
        .withColumn("topic", build_topic(F.coalesce("target_ip", "ip"), kind))
    )


def join_recipient_nodes(copies: DataFrame, nodes: DataFrame, *keep: str) -> DataFrame:
    """Join each node to the distinct values of the ``keep`` columns in the message copies it receives.

    A copy goes to the nodes at its site that match its ``target_ip``, or to all of them if that is null.
    """
    addresses = nodes.select(
        *NODE_KEYS, F.explode(F.array("ip", F.lit(None))).alias("target_ip")
    )
    # Wrap the join key in a struct to make the join null-safe.
    outgoing, recipients = (
        df.withColumn("target_ip", F.struct("target_ip")) for df in (copies, addresses)
    )
    deliveries = (
        outgoing.select("site_id", "target_ip", *keep)
        .distinct()
        .join(recipients, ["site_id", "target_ip"])
    )
    return deliveries.select(*NODE_KEYS, *keep)


def check_deliveries(messages: DataFrame, nodes: DataFrame) -> DataFrame:
    """Check that each message to a known node matches a subscription and is not an echo of the node's own message."""
    filters = F.transform(
        F.array_distinct(F.array_compact("subscriptions")),
        lambda topic_filter: F.split(topic_filter, "/"),
    )
    subscribers = nodes.select(
        *NODE_KEYS,
        F.concat(ip_to_address_id("ip"), F.lit("/")).alias("own_prefix"),
        filters.alias("filters"),
    )
    matching_filters = F.filter(
        "filters", lambda levels: matches_topic_filter(levels, F.col("topic_levels"))
    )
    return (
        messages.select(
            "seq", *NODE_KEYS, "topic", F.split("topic", "/").alias("topic_levels")
        )
        .join(subscribers, list(NODE_KEYS))
        .select(
            "seq",
            *NODE_KEYS,
            size_or_zero(matching_filters).alias("n_matches"),
            F.col("topic").startswith(F.col("own_prefix")).alias("is_echo"),
        )
        .withColumn("delivered", (F.col("n_matches") > 0) & ~F.col("is_echo"))
    )
