"""Column expressions for building broker topics, classifying messages and matching subscription filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitewarden.functions.columns import record

PEERS_TOPIC = "system/peers"
CONTROL_TOPIC = "system/control"

# Maps each message kind that nodes publish under an address to the payload field containing its body.
BODY_FIELDS = {"agg": "trained_params", "train": "agg_params", "dataset": "labelled_df"}


def ip_to_address_id(ip: Column | str) -> Column:
    """Convert an IP address to the form used in topics and message IDs by replacing dots with underscores."""
    return F.translate(ip, ".", "_")


def build_topic(ip: Column | str, kind: str) -> Column:
    """Build the ``<address_id>/<kind>`` topic for an IP address."""
    return F.concat(ip_to_address_id(ip), F.lit(f"/{kind}"))


def message_kind(topic: Column) -> Column:
    """Classify a topic as peers, control, agg, train, dataset or other."""
    levels = F.split(topic, "/")
    last_level = F.element_at(levels, -1)
    return (
        F.when(topic == PEERS_TOPIC, "peers")
        .when(
            (topic == CONTROL_TOPIC) | topic.startswith(f"{CONTROL_TOPIC}/"), "control"
        )
        .when((F.size(levels) == 2) & last_level.isin(*BODY_FIELDS), last_level)
        .otherwise("other")
    )


def matches_topic_filter(filter_levels: Column, topic_levels: Column) -> Column:
    """Return whether a topic matches a filter: ``+`` matches one level, and a trailing ``#`` all remaining levels."""
    is_multi_level = F.element_at(filter_levels, -1) == "#"
    n_fixed = F.size(filter_levels) - is_multi_level.cast("int")
    depth_matches = F.when(is_multi_level, F.size(topic_levels) >= n_fixed).otherwise(
        F.size(topic_levels) == n_fixed
    )
    mismatches = F.filter(
        filter_levels,
        lambda level, i: (i < n_fixed)
        & (level != "+")
        & (level != F.get(topic_levels, i)),
    )
    return depth_matches & (F.size(mismatches) == 0)


def build_envelope(sender: Column, sent_ts: Column, **body: Column) -> Column:
    """Build a JSON payload from the sender's ``id``, its timestamp ``ts`` in epoch seconds, and the body fields."""
    return F.to_json(
        record(id=sender, ts=sent_ts, **body), {"ignoreNullFields": "false"}
    )
