"""Reference implementations of the hazard, rule and camera reports."""

from collections import Counter
from datetime import date, timedelta
from itertools import permutations

from tests.brute_force import safety
from tests.brute_force.fleet import (
    MICROS_PER_SECOND,
    Record,
    group_by_node,
    group_by,
    node_of,
)
from tests.brute_force.safety import (
    RULES,
    detections,
    get_rule_flag,
    match_camera_triples,
)


def to_date(ts):
    return date(1970, 1, 1) + timedelta(days=ts // (86_400 * MICROS_PER_SECOND))


def status_episodes(fleet):
    result = []
    for site_rows in group_by(safety.compute_site_statuses(fleet), "site_id").values():
        episodes = []
        for row in site_rows:
            current = episodes[-1] if episodes else None
            if (
                not current
                or current.global_status != row.global_status
                or row.ts - current.end_ts > 5 * MICROS_PER_SECOND
            ):
                current = row.pick(
                    "site_id",
                    "global_status",
                    episode_no=len(episodes) + 1,
                    start_ts=row.ts,
                    n_rows=0,
                )
                episodes.append(current)
            current.update(
                end_ts=row.ts,
                duration_us=row.ts - current.start_ts,
                n_rows=current.n_rows + 1,
            )
        result += episodes
    return result


def alarm_episodes(fleet):
    hazards = group_by(
        (
            row
            for row in safety.compute_site_statuses(fleet)
            if row.global_status != "SAFE"
        ),
        "site_id",
    )

    def build_episode(on_events, off_ts):
        hits = Counter(row.ts for row in on_events)
        first_ts, last_ts = min(hits), max(hits)
        return on_events[0].pick(
            "site_id",
            "device_id",
            on_ts=first_ts,
            off_ts=off_ts,
            last_hit_ts=last_ts,
            n_hits=len(hits),
            max_people=max(hits.values()),
            n_confirmed=sum(
                first_ts <= row.ts <= last_ts for row in hazards[on_events[0].site_id]
            ),
        )

    result = []
    for telemetry in group_by_node(safety.alarm_telemetry(fleet)).values():
        on_events = []
        for row in telemetry:
            if row.kind == "on":
                on_events.append(row)
            elif row.kind == "off":
                result.append(build_episode(on_events, row.ts))
                on_events = []
        if on_events:
            result.append(build_episode(on_events, None))
    return result


def daily_safety_report(fleet):
    daily_rows = group_by(
        (Record(row, day=to_date(row.ts)) for row in detections(fleet)),
        "site_id",
        "day",
    )
    daily_matches = group_by(
        (
            Record(t[0], day=to_date(t[0].ts), trio=t)
            for t in match_camera_triples(detections(fleet))
        ),
        "site_id",
        "day",
    )
    result = []
    for key, rows in daily_rows.items():
        for name, rule in RULES.items():
            flagged = [row for row in rows if get_rule_flag(row, rule)]
            confirmed = [
                match.trio
                for match in daily_matches[key]
                if all(get_rule_flag(row, rule) for row in match.trio)
            ]
            counts = {
                "n_flagged": len(flagged),
                "n_devices": len({row.device_id for row in flagged}),
                "n_confirmed": len(confirmed),
                "n_status": sum(
                    safety.get_triple_status(triple) == name for triple in confirmed
                ),
            }
            result.append(rows[0].pick("site_id", "day", label=rule["label"], **counts))
    return result


def rule_condition_audit(fleet):
    feeds = group_by_node(detections(fleet))
    result = []
    for node in fleet.nodes:
        for label, rule in safety.get_node_rules(node).items():
            outcome_counts = Counter(
                safety.outcome(row, rule) for row in feeds[node_of(node)]
            )
            outcome_names = (
                "wrong_type",
                "low_confidence",
                "outside_area",
                "wrong_pose",
                "fired",
            )
            counts = {f"n_{name}": outcome_counts[name] for name in outcome_names}
            result.append(
                node.pick(
                    "site_id",
                    "device_id",
                    label=label,
                    n_detections=outcome_counts.total(),
                    **counts,
                )
            )
    return result


def rule_threshold_sweep(fleet):
    result = []
    for site_id, rows in group_by(detections(fleet), "site_id").items():
        triples = match_camera_triples(rows)
        for default_rule in (rule for rule in RULES.values() if rule["pose"]):
            for percent in (50, 75, 100, 125, 150):
                rule = safety.with_max_dist(
                    default_rule, default_rule["pose"]["max_dist"] * percent / 100
                )
                result.append(
                    Record(
                        site_id=site_id,
                        label=rule["label"],
                        scale_pct=percent,
                        max_dist=rule["pose"]["max_dist"],
                        n_flagged=sum(get_rule_flag(row, rule) for row in rows),
                        n_confirmed=sum(
                            all(get_rule_flag(row, rule) for row in triple)
                            for triple in triples
                        ),
                    )
                )
    return result


def fusion_coverage(fleet):
    result = []
    for site_id, rows in group_by(detections(fleet), "site_id").items():
        feeds = group_by(rows, "device_id")
        for anchor, peer in permutations(feeds, 2):
            gaps = [
                match.ts - row.ts
                for row in feeds[anchor]
                if (match := safety.nearest(row.ts, feeds[peer]))
            ]
            result.append(
                Record(
                    site_id=site_id,
                    anchor_device=anchor,
                    peer_device=peer,
                    n_rows=len(feeds[anchor]),
                    n_matched=len(gaps),
                    match_rate=len(gaps) / len(feeds[anchor]),
                    mean_gap_us=sum(gaps) / len(gaps) if gaps else None,
                    max_abs_gap_us=max(map(abs, gaps), default=None),
                )
            )
    return result


def anchor_disagreement(fleet):
    status_by_seq = {
        row.seq: row.global_status for row in safety.node_rule_status(fleet)
    }
    comparisons = [
        Record(
            row,
            peer_device=row.device_id,
            own=status_by_seq[row.anchor_seq],
            peer=status_by_seq[row.matched_seq],
        )
        for row in safety.fuse_devices(fleet)
        if row.device_id != row.anchor_device and row.matched_seq in status_by_seq
    ]
    group_keys = ("site_id", "anchor_device", "peer_device")
    return [
        rows[0].pick(
            *group_keys,
            n_compared=len(rows),
            n_different=sum(row.own != row.peer for row in rows),
            n_missed=sum(row.own == "SAFE" != row.peer for row in rows),
        )
        for rows in group_by(comparisons, *group_keys).values()
    ]
