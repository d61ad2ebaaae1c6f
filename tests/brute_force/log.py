"""Helpers for parsing and validating messages in the broker log."""

from tests.brute_force.fleet import (
    Record,
    group_by_node,
    sort_by_arrival,
    is_valid_count,
    is_number,
    parse_json,
)

BODY_FIELD_BY_KIND = {
    "agg": "trained_params",
    "train": "agg_params",
    "dataset": "labelled_df",
}


def get_message_kind(topic):
    levels = topic.split("/")
    if topic == "system/peers":
        return "peers"
    if levels[:2] == ["system", "control"]:
        return "control"
    return (
        levels[1] if len(levels) == 2 and levels[1] in BODY_FIELD_BY_KIND else "other"
    )


def _get_rejection_reason(kind, document):
    if kind == "other":
        return "unknown_topic"
    if not isinstance(document, list if kind == "peers" else dict):
        return "bad_json"
    if kind == "control" and not isinstance(document.get("command"), str):
        return "no_command"
    if kind not in BODY_FIELD_BY_KIND:
        return None
    if not isinstance(document.get("id"), str):
        return "no_id"
    if not is_number(document.get("ts")):
        return "no_ts"
    body = document.get(BODY_FIELD_BY_KIND[kind])
    has_body = (
        isinstance(body, list) and body if kind == "dataset" else isinstance(body, dict)
    )
    return None if has_body else "no_body"


def decode_messages(fleet):
    for message in sort_by_arrival(fleet.messages):
        kind = get_message_kind(message.topic)
        document = parse_json(message.payload)
        row = Record(
            message,
            kind=kind,
            document=document,
            reason=_get_rejection_reason(kind, document),
            sender=None,
            sent_ts=None,
        )
        if kind in BODY_FIELD_BY_KIND and not row.reason:
            row.update(
                sender=document["id"],
                sent_ts=float(document["ts"]),
                body=document[BODY_FIELD_BY_KIND[kind]],
            )
        yield row


def get_valid_messages(fleet, kind):
    """Return the valid messages of the given kind in arrival order."""
    return [
        row for row in decode_messages(fleet) if row.kind == kind and not row.reason
    ]


def commands(fleet):
    return group_by_node(
        row
        for row in get_valid_messages(fleet, "control")
        if row.document["command"] in ("START", "STOP")
    )


def rosters(fleet):
    return group_by_node(get_valid_messages(fleet, "peers"))


def get_latest_as_of(as_of_ts, rows):
    """Return the latest row that arrived at or before ``as_of_ts``, or None. ``rows`` must be in arrival order."""
    return next((row for row in reversed(rows) if row["arrival_ts"] <= as_of_ts), None)


def parse_roster_peers(roster):
    return [
        Record(
            entry_no=position,
            peer_ip=entry[0],
            peer_node_id=entry[1],
            peer_device_id=entry[2],
        )
        for position, entry in enumerate(roster.document if roster else [])
        if isinstance(entry, list)
        and [type(part) for part in entry] == [str, int, str]
        and is_valid_count(entry[1])
    ]
