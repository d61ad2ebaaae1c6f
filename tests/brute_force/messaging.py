"""Reference implementations of the broker log, peer discovery and shared dataset queries."""

import re
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import product, zip_longest

from tests.brute_force import cameras, log, safety
from tests.brute_force.fleet import (
    MICROS_PER_SECOND,
    Fleet,
    Record,
    arrival,
    group_by_node,
    group_by,
    sort_by_arrival,
    is_number,
    node_of,
    nodes_by_key,
    deduplicate,
    ip_to_node_id,
)


def ingest_messages(fleet):
    return [
        row.pick("seq", "site_id", "device_id", "kind", "reason", "sender", "sent_ts")
        for row in log.decode_messages(fleet)
    ]


def _matches_topic_filter(filter_levels, topic_levels):
    if filter_levels == ["#"]:
        return True
    if not filter_levels or not topic_levels:
        return filter_levels == topic_levels
    return filter_levels[0] in ("+", topic_levels[0]) and _matches_topic_filter(
        filter_levels[1:], topic_levels[1:]
    )


def topic_filter(fleet):
    nodes, result = nodes_by_key(fleet), []
    for message in fleet.messages:
        if node := nodes.get(node_of(message)):
            filters = set(node.subscriptions or []) - {None}
            n_matches = sum(
                _matches_topic_filter(pattern.split("/"), message.topic.split("/"))
                for pattern in filters
            )
            is_echo = message.topic.startswith(ip_to_node_id(node.ip) + "/")
            delivery = {
                "n_matches": n_matches,
                "is_echo": is_echo,
                "delivered": n_matches > 0 and not is_echo,
            }
            result.append(message.pick("seq", "site_id", "device_id", **delivery))
    return result


def discover_peers(fleet):
    announcements = group_by_node(sort_by_arrival(fleet.announcements))
    result = []
    for node in fleet.nodes:
        known_peers = set()
        for row in announcements[node_of(node)]:
            tokens = [token.decode() for token in (row.datagram or "").encode().split()]
            if (
                len(tokens) != 4
                or not row.datagram.startswith(("hello", "hi"))
                or row.source_ip == node.ip
            ):
                continue
            if not all(re.fullmatch("[0-9]{1,9}", token) for token in tokens[1:3]):
                continue
            peer = (row.source_ip, int(tokens[1]), int(tokens[2]), tokens[3])
            if peer not in known_peers:
                known_peers.add(peer)
                entries = sorted(
                    (ip, node_id, device_id)
                    for ip, _, node_id, device_id in known_peers
                )
                roster = [
                    dict(zip(("ip", "node_id", "device_id"), entry, strict=True))
                    for entry in entries
                ]
                details = dict(
                    zip(
                        ("peer_ip", "peer_port", "peer_node_id", "peer_device_id"),
                        peer,
                        strict=True,
                    )
                )
                result.append(
                    row.pick(
                        "seq",
                        "site_id",
                        "device_id",
                        **details,
                        n_peers=len(known_peers),
                        roster=roster,
                    )
                )
    return result


def roster_entries(fleet):
    return [
        roster.pick(
            "seq",
            "site_id",
            "device_id",
            **peer,
            valid_from=roster.arrival_ts,
            valid_to=next_roster and next_roster.arrival_ts,
        )
        for rosters in log.rosters(fleet).values()
        for roster, next_roster in zip_longest(rosters, rosters[1:])
        for peer in log.parse_roster_peers(roster)
    ]


def is_central(node):
    return node.node_id is not None and node.node_id == node.central_id


def aggregates(node):
    return is_central(node) or node.run_mode != "federated"


def node_roles(fleet):
    entries = group_by_node(roster_entries(fleet))
    updates = group_by_node(fleet.model_updates)
    result = []
    for node in fleet.nodes:
        central_ips = [None] + [
            entry.peer_ip
            for entry in entries[node_of(node)]
            if entry.peer_node_id == node.central_id
        ]
        role = {
            "is_central": is_central(node),
            "aggregates": aggregates(node),
            "coordinator_ip": (
                None
                if node.run_mode != "federated"
                else node.ip if is_central(node) else central_ips[-1]
            ),
            "n_updates": (
                sum(row.kind == "agg" for row in updates[node_of(node)])
                if aggregates(node)
                else 0
            ),
        }
        result.append(node.pick("site_id", "device_id", **role))
    return result


def _build_links(fleet):
    latest_rosters = {node: rosters[-1] for node, rosters in log.rosters(fleet).items()}
    n_peers = {node: len(roster.document) for node, roster in latest_rosters.items()}
    listeners = group_by(
        (
            node
            for node in fleet.nodes
            if n_peers.get(node_of(node), 0) >= (node.min_peers or 0)
        ),
        "site_id",
    )
    result = []
    for sender, kind in product(fleet.nodes, ("agg", "train")):
        peers = log.parse_roster_peers(latest_rosters.get(node_of(sender)))
        targets = (
            [] if sender.run_mode == "federated" else sender[f"{kind}_targets"] or []
        )
        target_ips = {peer.peer_ip for peer in peers if peer.peer_node_id in targets}
        recipient_ips = target_ips or {sender.ip, *(peer.peer_ip for peer in peers)}
        result += [
            node.pick("site_id", "device_id", kind=kind, sender=sender.device_id)
            for node in listeners[sender.site_id]
            if node.ip in recipient_ips and (kind == "train" or aggregates(node))
        ]
    return result


def mesh_links(fleet):
    links = [link for link in _build_links(fleet) if link.sender != link.device_id]
    rosters = log.rosters(fleet)
    inbound, outbound = (
        group_by(links, "site_id", endpoint, "kind")
        for endpoint in ("device_id", "sender")
    )

    def summarize_links(node, kind):
        n_senders = len(inbound[*node_of(node), kind])
        n_receivers = len(outbound[*node_of(node), kind])
        reason = None if n_senders else "nobody_sends"
        if sum(len(roster.document) for roster in rosters[node_of(node)][-1:]) < (
            node.min_peers or 0
        ):
            reason = "no_quorum"
        if kind == "agg" and not aggregates(node):
            reason = "does_not_aggregate"
        counts = {"n_senders": n_senders, "n_receivers": n_receivers}
        return node.pick(
            "site_id", "device_id", kind=kind, **counts, cut_off_reason=reason
        )

    return [
        summarize_links(node, kind) for node in fleet.nodes for kind in ("agg", "train")
    ]


def publish_datasets(fleet):
    nodes, result = nodes_by_key(fleet), []
    for run, rows in cameras.group_by_recording(fleet, safety.label_and_store(fleet)):
        if not rows or node_of(run) not in nodes:
            continue
        rows.sort(key=lambda row: (row.ts, row.seq))
        fields = {f"{label.upper()}_{run.device_id}": label for label in safety.LABELS}
        body = [
            {
                "ts": cameras.format_timestamp(row.ts, " "),
                **{field: row[label] for field, label in fields.items()},
            }
            for row in rows
        ]
        result.append(
            run.pick(
                *("run_seq", "site_id", "device_id"),
                topic=ip_to_node_id(nodes[node_of(run)].ip) + "/dataset",
                n_rows=len(rows),
                n_flags=sum(row[label] for row in rows for label in safety.LABELS),
                first_ts=rows[0].ts,
                last_ts=rows[-1].ts,
                payload={
                    "id": run.device_id,
                    "ts": rows[-1].ts / MICROS_PER_SECOND,
                    "labelled_df": body,
                },
            )
        )
    return result


def stream_publish_full_recordings(fleet):
    recorded_fleet = Fleet(
        fleet.folder,
        detections=list(map(safety.as_detection, cameras.record_detections(fleet))),
    )
    runs, batches = (
        group_by(query(fleet), "run_seq")
        for query in (cameras.recording_runs, cameras.interval_batches)
    )
    result = []
    for message in publish_datasets(recorded_fleet):
        (run,), run_batches = runs[message.run_seq], batches[message.run_seq]
        publish_fields = message.pick(
            "topic", "payload", published_ts=message.last_ts, state="full"
        )
        if sum(batch.closed for batch in run_batches) < run.max_saves:
            publish_fields = dict.fromkeys(publish_fields) | {
                "state": "open" if run.end_ts is None else "cut_short"
            }
        result.append(
            message.pick(
                "run_seq",
                "site_id",
                "device_id",
                "n_rows",
                "n_flags",
                n_batches=len(run_batches),
                **publish_fields,
            )
        )
    return result


def _parse_row_timestamp(text):
    if not isinstance(text, str) or not re.fullmatch(
        r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?", text, re.ASCII
    ):
        return None
    try:
        parsed = datetime.strptime(text[:19], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return (parsed - datetime(1970, 1, 1)) // timedelta(microseconds=1) + int(
        text[20:26].ljust(6, "0")
    )


def _parse_dataset_rows(message):
    suffix = "_" + message.sender
    for row_no, element in enumerate(message.body):
        fields = element if isinstance(element, dict) else {}
        flags = {
            name.removesuffix(suffix): value
            for name, value in fields.items()
            if name.endswith(suffix) and name != suffix and is_number(value)
        }
        yield message.pick(
            *("seq", "site_id", "device_id", "sender"),
            row_no=row_no,
            ts=_parse_row_timestamp(fields.get("ts")),
            labels_on=sorted(label for label, value in flags.items() if value == 1),
            labels_off=sorted(label for label, value in flags.items() if value == 0),
        )


def dataset_rows(fleet):
    return [
        row
        for message in log.get_valid_messages(fleet, "dataset")
        for row in _parse_dataset_rows(message)
    ]


def label_history(fleet):
    result = []
    for sender_messages in group_by(
        deduplicate(
            log.get_valid_messages(fleet, "dataset"), "site_id", "sender", "sent_ts"
        ),
        "site_id",
        "sender",
    ).values():
        rows = [
            (message.sent_ts, row)
            for message in sender_messages
            for row in _parse_dataset_rows(message)
        ]
        labels = {label for _, row in rows for label in row.labels_on + row.labels_off}
        for sent_ts, row in rows:
            published_ts = (
                int(Fraction(sent_ts) * MICROS_PER_SECOND + Fraction(1, 2))
                if 0 <= sent_ts <= 4e9
                else None
            )
            base_row = row.pick(
                "seq", "row_no", "site_id", "sender", "ts", published_ts=published_ts
            )
            flags = {
                **dict.fromkeys(row.labels_on, 1),
                **dict.fromkeys(row.labels_off, 0),
            }
            result += [
                Record(base_row, label=label, flag=flags.get(label)) for label in labels
            ]
    return result


def ready_datasets(fleet):
    commands = log.commands(fleet)
    assigned_messages = []
    result = []
    for message in log.get_valid_messages(fleet, "dataset"):
        prior_commands = [
            row for row in commands[node_of(message)] if arrival(row) < arrival(message)
        ]
        start_commands = [
            row for row in prior_commands if row.document["command"] == "START"
        ]
        if start_commands:
            assigned_messages.append(Record(message, run_seq=start_commands[-1].seq))
    for run_messages in group_by(assigned_messages, "run_seq").values():
        by_sender = group_by(run_messages, "sender")
        result += [
            received[-1].pick(
                *("run_seq", "sender", "site_id", "device_id", "seq"),
                n_rows=len(received[-1].body),
                n_received=len(received),
                is_own=sender == run_messages[0].device_id,
                ready=run_messages[0].device_id in by_sender and len(by_sender) >= 3,
            )
            for sender, received in by_sender.items()
        ]
    return result


def _build_fused_rows(fleet):
    nodes, result = nodes_by_key(fleet), []
    rows_by_seq = group_by(
        (row for row in dataset_rows(fleet) if row.ts is not None), "seq"
    )
    for run_seq, datasets in group_by(
        (row for row in ready_datasets(fleet) if row.ready), "run_seq"
    ).items():
        for row in rows_by_seq[
            next(dataset.seq for dataset in datasets if dataset.is_own)
        ]:
            matches = [
                (
                    row
                    if dataset.is_own
                    else safety.nearest(row.ts, rows_by_seq[dataset.seq], "row_no")
                )
                for dataset in datasets
            ]
            if None not in matches:
                labels_on = {match.sender: match.labels_on for match in matches}
                result.append(
                    row.pick(
                        *("row_no", "site_id", "device_id", "ts"),
                        run_seq=run_seq,
                        labels_on=labels_on,
                        n_devices=len(datasets),
                        n_flags=sum(map(len, labels_on.values())),
                        global_status=safety.resolve_node_status(
                            nodes.get(node_of(row)), labels_on
                        )[0],
                    )
                )
    return result


def fuse_datasets(fleet):
    return [row.pick(*(row.keys() - {"labels_on"})) for row in _build_fused_rows(fleet)]


def roster_status(fleet):
    nodes = nodes_by_key(fleet)
    rosters = log.rosters(fleet)
    datasets_by_run = group_by(ready_datasets(fleet), "run_seq")
    arrivals = {message.seq: arrival(message) for message in fleet.messages}
    result = []
    for row in _build_fused_rows(fleet):
        last_arrival = max(
            arrivals[dataset.seq] for dataset in datasets_by_run[row.run_seq]
        )
        roster = next(
            (
                candidate
                for candidate in reversed(rosters[node_of(row)])
                if arrival(candidate) < last_arrival
            ),
            None,
        )
        known_devices = {
            row.device_id,
            *(peer.peer_device_id for peer in log.parse_roster_peers(roster)),
        }
        status, _ = safety.resolve_node_status(
            nodes.get(node_of(row)),
            {device: row.labels_on.get(device, []) for device in known_devices},
        )
        status_fields = {
            "n_known": len(known_devices),
            "global_status": status,
            "changed": status != row.global_status,
        }
        base_row = row.pick("run_seq", "row_no", "site_id", "device_id", "ts")
        result.append(
            Record(base_row, roster_seq=roster and roster.seq, **status_fields)
        )
    return result


stream_ingest_messages = ingest_messages
stream_discover_peers = discover_peers
stream_fuse_datasets = fuse_datasets
