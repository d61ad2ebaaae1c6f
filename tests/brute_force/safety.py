"""Reference implementations of the labelling, fusion, status and alarm queries."""

import math
from bisect import bisect

from tests.brute_force import cameras
from tests.brute_force.fleet import (
    MICROS_PER_SECOND,
    Fleet,
    Record,
    group_by_node,
    group_by,
    item,
    node_of,
    nodes_by_key,
    deduplicate,
)

CAMERAS = ("cam1", "cam2", "cam3")


def _make_rule(label, confidence_min=None, area=None, pose=None):
    return {
        "label": label,
        "label_type": "person",
        "confidence_min": confidence_min,
        "area": area and dict(zip(("x1", "x2", "y1", "y2"), area, strict=True)),
        "pose": pose
        and dict(zip(("point_a", "point_b", "max_dist"), pose, strict=True)),
    }


# Default rules in priority order, keyed by the status each one produces.
RULES = {
    "Operacao Grua": _make_rule("perigo_grua", 0.5, pose=(9, 10, 50)),
    "Possível Queda": _make_rule("queda_detetada", 0.6, pose=(0, 11, 30)),
    "Pedido de Auxílio": _make_rule("sinal_sos", 0.5, pose=(10, 0, 100)),
    "Acesso a Corredor Logístico": _make_rule(
        "zona_forklift", area=(1500, 1920, 100, 1080)
    ),
    "Interação Proibida": _make_rule("proximidade_maquina", pose=(10, 6, 150)),
    "Zona de Perigo": _make_rule("intrusao", area=(10, 1900, 10, 1000)),
}
LABELS = [rule["label"] for rule in RULES.values()]


def with_max_dist(rule, max_dist):
    return {**rule, "pose": {**rule["pose"], "max_dist": max_dist}}


def distance(keypoints, index_a, index_b):
    a = item(keypoints, index_a)
    b = item(keypoints, index_b)
    if a is None or b is None or len(keypoints) < 17:
        return None
    if len(a) >= 3 and not all(
        item(point, 2) is not None and point[2] >= 0.001 for point in (a, b)
    ):
        return None
    if None in (item(a, 0), item(a, 1), item(b, 0), item(b, 1)):
        return None
    return math.sqrt((a[0] - b[0]) * (a[0] - b[0]) + (a[1] - b[1]) * (a[1] - b[1]))


def _is_non_decreasing(*values):
    return None not in values and all(
        low <= high for low, high in zip(values, values[1:], strict=False)
    )


def _box_centre(box, axis):
    bounds = box and (box[f"{axis}1"], box[f"{axis}2"])
    return None if not bounds or None in bounds else sum(bounds) / 2


def outcome(row, rule):
    area, pose = rule["area"], rule["pose"]
    if rule["label_type"] is not None and row.label_type != rule["label_type"]:
        return "wrong_type"
    if rule["confidence_min"] is not None and not _is_non_decreasing(
        rule["confidence_min"], row.confidence
    ):
        return "low_confidence"
    if area and not all(
        _is_non_decreasing(
            area[f"{axis}1"], _box_centre(row.bbox_coords, axis), area[f"{axis}2"]
        )
        for axis in "xy"
    ):
        return "outside_area"
    if pose and not _is_non_decreasing(
        distance(row.keypoints, pose["point_a"], pose["point_b"]), pose["max_dist"]
    ):
        return "wrong_pose"
    return "fired"


def get_rule_flag(row, rule):
    return int(outcome(row, rule) == "fired")


def get_node_rules(node):
    rules = (node and node.local_rules) or []
    return {rule["label"]: rule for rule in rules if rule and rule["label"] is not None}


def detections(fleet):
    return deduplicate(fleet.detections, "seq")


def drop_late_detections(fleet):
    return Fleet(
        fleet.folder,
        detections=[
            row
            for row in fleet.detections
            if row.arrival_ts - row.ts <= 60 * MICROS_PER_SECOND
        ],
    )


def nearest(ts, candidates, tiebreak_key="seq"):
    within_tolerance = [
        row for row in candidates if abs(row["ts"] - ts) <= MICROS_PER_SECOND // 2
    ]
    if not within_tolerance:
        return None
    nearest_ts = min((abs(row.ts - ts), row.ts) for row in within_tolerance)[1]
    return (max if nearest_ts <= ts else min)(
        (row for row in within_tolerance if row.ts == nearest_ts),
        key=lambda row: row[tiebreak_key],
    )


def match_camera_triples(rows):
    """Match each cam1 row to its nearest cam2 and cam3 rows and return the complete triples by site, time and seq."""
    feeds = group_by_node(rows)
    anchors = sorted(
        (row for row in rows if row.device_id == "cam1"),
        key=lambda row: (row.site_id, row.ts, row.seq),
    )
    triples = [
        [row, *(nearest(row.ts, feeds[row.site_id, peer]) for peer in CAMERAS[1:])]
        for row in anchors
    ]
    return [triple for triple in triples if None not in triple]


def get_triple_status(triple, rules=RULES):
    return next(
        (
            name
            for name, rule in rules.items()
            if all(get_rule_flag(row, rule) for row in triple)
        ),
        "SAFE",
    )


def label_and_store(fleet):
    return [
        row.pick(
            "seq",
            "site_id",
            "device_id",
            "ts",
            **{rule["label"]: get_rule_flag(row, rule) for rule in RULES.values()},
        )
        for row in detections(fleet)
    ]


def stream_label_counts(fleet):
    rows = [
        Record(row, minute_ts=row.ts - row.ts % (60 * MICROS_PER_SECOND))
        for row in detections(fleet)
    ]
    return [
        window_rows[0].pick(
            "site_id",
            "device_id",
            "minute_ts",
            n_detections=len(window_rows),
            n_people=sum(row.label_type == "person" for row in window_rows),
            **{
                rule["label"]: sum(get_rule_flag(row, rule) for row in window_rows)
                for rule in RULES.values()
            },
        )
        for window_rows in group_by(rows, "site_id", "device_id", "minute_ts").values()
    ]


def label_with_node_rules(fleet):
    nodes = nodes_by_key(fleet)
    return [
        row.pick(
            "seq", "site_id", "device_id", label=label, flag=get_rule_flag(row, rule)
        )
        for row in detections(fleet)
        for label, rule in get_node_rules(nodes.get(node_of(row))).items()
    ]


def asof_nearest(fleet):
    feeds = group_by_node(detections(fleet))
    result = []
    for row in detections(fleet):
        if row.device_id == "cam1":
            match = nearest(row.ts, feeds[row.site_id, "cam2"])
            seq, gap = (match.seq, match.ts - row.ts) if match else (None, None)
            result.append(row.pick("seq", "site_id", "ts", matched_seq=seq, gap_us=gap))
    return result


def iter_anchor_matches(fleet):
    for site_rows in group_by(detections(fleet), "site_id").values():
        feeds = group_by(site_rows, "device_id")
        for row in site_rows if len(feeds) >= 3 else []:
            matches = {
                device: row if device == row.device_id else nearest(row.ts, feed)
                for device, feed in feeds.items()
            }
            if None not in matches.values():
                yield row, matches


def fuse_devices(fleet):
    return [
        match.pick(
            "site_id",
            "device_id",
            anchor_seq=row.seq,
            anchor_device=row.device_id,
            matched_seq=match.seq,
            gap_us=match.ts - row.ts,
        )
        for row, matches in iter_anchor_matches(fleet)
        for match in matches.values()
    ]


def resolve_node_status(node, labels_on):
    """Return the name and priority of the top-priority matching rule, given each roster device's active labels."""
    best = ("SAFE", None)
    for rule in filter(None, (node and node.global_rules) or []):
        is_eligible = (
            rule["rule_name"] is not None
            and rule["priority"] is not None
            and rule["priority"] < 999
        )
        conditions_met = all(
            condition
            and condition["device_id"] in labels_on
            and condition["required"]
            in (None, int(rule["label"] in labels_on[condition["device_id"]]))
            for condition in rule["needs"] or []
        )
        if (
            is_eligible
            and conditions_met
            and (best[1] is None or rule["priority"] < best[1])
        ):
            best = (rule["rule_name"], rule["priority"])
    return best


def node_rule_status(fleet):
    nodes = nodes_by_key(fleet)
    flags = group_by(label_with_node_rules(fleet), "seq")
    result = []
    for row, matches in iter_anchor_matches(fleet):
        labels_on = {
            device: {entry.label for entry in flags[match.seq] if entry.flag}
            for device, match in matches.items()
        }
        status, priority = resolve_node_status(nodes.get(node_of(row)), labels_on)
        result.append(
            row.pick(
                "seq",
                "site_id",
                "device_id",
                "ts",
                global_status=status,
                priority=priority,
            )
        )
    return result


def compute_site_statuses(fleet):
    return [
        triple[0].pick(
            "seq",
            "site_id",
            "ts",
            cam2_seq=triple[1].seq,
            cam3_seq=triple[2].seq,
            global_status=get_triple_status(triple),
        )
        for triple in match_camera_triples(detections(fleet))
    ]


def site_safety_status(fleet):
    site_groups = group_by(compute_site_statuses(fleet), "site_id").values()
    return [
        Record(row, row_no=row_no)
        for site_rows in site_groups
        for row_no, row in enumerate(site_rows)
    ]


def align_camera_clocks(fleet):
    ticks, result = {}, []
    for (*node_key, ts), rows in group_by(
        label_and_store(fleet), "site_id", "device_id", "ts"
    ).items():
        ticks.setdefault(tuple(node_key), {})[ts] = {
            label for row in rows for label in LABELS if row[label]
        }
    for (site_id, device_id), labels_by_ts in ticks.items():
        if device_id == "cam1" or (site_id, "cam1") not in ticks:
            continue
        timestamps, agreements = sorted(labels_by_ts), {}
        for shift in range(-10_000, 10_001, 100):
            agreements[shift] = []
            for ts, anchor_labels in ticks[site_id, "cam1"].items():
                index = bisect(timestamps, ts - 1000 * shift)
                neighbours = timestamps[max(index - 1, 0) : index + 1]
                gap, nearest_ts = min(
                    (abs(neighbour + 1000 * shift - ts), neighbour)
                    for neighbour in neighbours
                )
                agreements[shift] += (
                    [labels_by_ts[nearest_ts] == anchor_labels]
                    if gap <= MICROS_PER_SECOND // 2
                    else []
                )
        best_shift = min(
            agreements, key=lambda shift: (-sum(agreements[shift]), abs(shift), shift)
        )
        alignment = Record(
            site_id=site_id,
            device_id=device_id,
            shift_ms=best_shift,
            n_anchor_ticks=len(ticks[site_id, "cam1"]),
        )
        counts = {
            "n_matched": len(agreements[best_shift]),
            "n_agree": sum(agreements[best_shift]),
        }
        result.append(Record(alignment, **counts, n_agree_before=sum(agreements[0])))
    return result


def stream_site_status(fleet):
    return compute_site_statuses(drop_late_detections(fleet))


def late_detections_merge(fleet):
    initial_rows = {
        row.seq: row for row in compute_site_statuses(drop_late_detections(fleet))
    }
    result = []
    for row in compute_site_statuses(fleet):
        old_row = initial_rows.get(row.seq)
        change_type = (
            "inserted"
            if old_row is None
            else "unchanged" if old_row == row else "updated"
        )
        result.append(
            Record(
                row, outcome=change_type, old_status=old_row and old_row.global_status
            )
        )
    return result


def relabel_backfill(fleet):
    thresholds = {"Possível Queda": 45, "Interação Proibida": 110}
    new_rules = {
        **RULES,
        **{
            name: with_max_dist(RULES[name], max_dist)
            for name, max_dist in thresholds.items()
        },
    }
    rows = [
        triple[0].pick(
            "seq",
            "site_id",
            "ts",
            old_status=get_triple_status(triple),
            new_status=get_triple_status(triple, new_rules),
        )
        for triple in match_camera_triples(detections(fleet))
    ]
    return [row for row in rows if row.old_status != row.new_status]


def as_detection(row):
    box = {coord: row[f"box_{coord}"] for coord in ("x1", "y1", "x2", "y2")}
    return Record(row, seq=(row.frame_id, row.roi_id, row.box_no), bbox_coords=box)


def recordings_to_status(fleet):
    return [
        triple[0].pick(
            *("frame_id", "roi_id", "box_no", "site_id", "run_seq", "ts"),
            cam2_frame_id=triple[1].frame_id,
            cam3_frame_id=triple[2].frame_id,
            global_status=get_triple_status(triple),
        )
        for triple in match_camera_triples(
            [as_detection(row) for row in cameras.record_detections(fleet)]
        )
    ]


def stream_frames_to_status(fleet):
    rows = sorted(
        map(as_detection, cameras.record_detections(fleet)),
        key=lambda row: (row.ts, row.seq),
    )
    statuses = {
        triple[0].seq: get_triple_status(triple)
        for triple in match_camera_triples(rows)
    }
    nodes = nodes_by_key(fleet)
    row_numbers = {
        row.seq: n
        for run_rows in group_by(rows, "run_seq").values()
        for n, row in enumerate(run_rows)
    }
    ticks = group_by(rows, "site_id", "device_id", "ts")
    events = [
        event
        for event in alarm_telemetry(Fleet(None, detections=rows))
        if event.kind != "initial"
    ]
    alarms = {
        event.seq or ticks[*node_of(event), event.ts][0].seq: event.kind
        for event in events
    }
    return [
        row.pick(
            *("frame_id", "roi_id", "box_no", "site_id", "device_id", "run_seq", "ts"),
            n_flags=sum(get_rule_flag(row, rule) for rule in RULES.values()),
            alarm=alarms.get(row.seq),
            dataset_row_no=row_numbers[row.seq] if node_of(row) in nodes else None,
            global_status=statuses.get(row.seq),
        )
        for row in rows
    ]


def alarm_telemetry(fleet):
    result = []
    for feed in group_by_node(detections(fleet)).values():
        n_clear_ticks = None
        for tick_index, (ts, rows) in enumerate(sorted(group_by(feed, "ts").items())):
            base_event = rows[0].pick(
                "site_id",
                "device_id",
                "ts",
                polygon_id=-1,
                status=False,
                ts_ms=ts // 1000,
                seq=None,
                roi_id=None,
            )
            people = sorted(
                (row for row in rows if row.label_type == "person"),
                key=lambda row: row.seq,
            )
            if tick_index == 0:
                result.append(Record(base_event, kind="initial"))
            for polygon_id, row in enumerate(people):
                result.append(
                    Record(
                        base_event,
                        kind="on",
                        polygon_id=polygon_id,
                        status=True,
                        seq=row.seq,
                        roi_id=row.roi_id,
                    )
                )
            n_clear_ticks = (
                0 if people else None if n_clear_ticks is None else n_clear_ticks + 1
            )
            if n_clear_ticks == 11:
                result.append(Record(base_event, kind="off"))
    return result


def stream_alarm_telemetry(fleet):
    return alarm_telemetry(drop_late_detections(fleet))


stream_label_and_store = label_and_store
