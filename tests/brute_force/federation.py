"""Brute-force reference queries for aggregation rounds, model weights, validation metrics and model gating."""

import math
import re
from collections import Counter
from fractions import Fraction
from functools import partial
from itertools import accumulate, product

import numpy as np

from tests.brute_force import log
from tests.brute_force.fleet import (
    MICROS_PER_SECOND,
    Fleet,
    Record,
    group_by_node,
    finite,
    group_by,
    sort_by_arrival,
    is_number,
    node_of,
    nodes_by_key,
    deduplicate,
    parse_json,
    ip_to_node_id,
)
from tests.brute_force.messaging import aggregates


def _annotate_quorum(fleet, updates):
    nodes = nodes_by_key(fleet)
    rosters = log.rosters(fleet)
    for row in sort_by_arrival(updates):
        node = nodes.get(node_of(row))
        roster = log.get_latest_as_of(row.arrival_ts, rosters[node_of(row)])
        n_peers = len(roster.document) if roster else 0
        min_peers = (node and node.min_peers) or 0
        yield Record(
            row,
            roster_seq=roster and roster.seq,
            n_peers=n_peers,
            min_peers=min_peers,
            passes=n_peers >= min_peers,
        )


def quorum_gate(fleet):
    columns = (
        "seq",
        "site_id",
        "device_id",
        "roster_seq",
        "n_peers",
        "min_peers",
        "passes",
    )
    return [row.pick(*columns) for row in _annotate_quorum(fleet, fleet.model_updates)]


def _is_valid_update(update):
    return (
        update.sender is not None and update.model_id is not None and finite(update.ts)
    )


def _iter_fresh_updates(fleet):
    latest_ts = {}
    for row in sort_by_arrival(filter(_is_valid_update, fleet.model_updates)):
        key = (*node_of(row), row.kind, row.sender)
        if row.ts > latest_ts.get(key, -math.inf):
            latest_ts[key] = row.ts
            yield row


def drop_stale(fleet):
    return [
        row.pick("seq", "site_id", "device_id", "kind", "sender", "ts", "model_id")
        for row in _iter_fresh_updates(fleet)
    ]


def _assign_updates_to_rounds(fleet, updates=None):
    """Yield each aggregator's updates in arrival order, with ``round_seq`` set to None for those outside a round."""
    if updates is None:
        updates = [
            row
            for row in fleet.model_updates
            if row.kind == "agg" and _is_valid_update(row)
        ]
    updates_by_node = group_by_node(_annotate_quorum(fleet, updates))
    for node in filter(aggregates, fleet.nodes):
        round_seq = None
        close_ts = -math.inf
        last_opener_ts = {}
        for row in updates_by_node[node_of(node)]:
            if (
                row.arrival_ts >= close_ts
                and row.passes
                and row.ts > last_opener_ts.get(row.sender, -math.inf)
            ):
                round_seq, close_ts, last_opener_ts[row.sender] = (
                    row.seq,
                    row.arrival_ts + 5 * MICROS_PER_SECOND,
                    row.ts,
                )
            yield Record(
                row,
                round_seq=round_seq if row.arrival_ts < close_ts else None,
                close_ts=close_ts,
            )


def _group_by_round(fleet, updates=None):
    return list(
        group_by(
            (
                row
                for row in _assign_updates_to_rounds(fleet, updates)
                if row.round_seq is not None
            ),
            "round_seq",
        ).values()
    )


def _get_round_members(updates):
    return [
        Record(
            max(sender_updates, key=lambda row: row.ts),
            n_updates=len(sender_updates),
            node_order=position,
        )
        for position, sender_updates in enumerate(group_by(updates, "sender").values())
    ]


def assign_rounds(fleet):
    columns = ("seq", "site_id", "device_id", "sender", "round_seq", "close_ts")
    return [row.pick(*columns) for updates in _group_by_round(fleet) for row in updates]


def replay_safe_rounds(fleet):
    columns = ("round_seq", "site_id", "device_id", "close_ts")
    rounds = [
        updates[0].pick(
            *columns, n_updates=len(updates), n_senders=len(_get_round_members(updates))
        )
        for updates in _group_by_round(
            fleet, [row for row in _iter_fresh_updates(fleet) if row.kind == "agg"]
        )
    ]
    return [
        Record(row, round_no=round_no)
        for node_rounds in group_by_node(rounds).values()
        for round_no, row in enumerate(node_rounds, 1)
    ]


def latest_updates(fleet):
    columns = (
        "round_seq",
        "sender",
        "site_id",
        "device_id",
        "seq",
        "ts",
        "model_id",
        "n_updates",
        "node_order",
    )
    return [
        member.pick(*columns)
        for updates in _group_by_round(fleet)
        for member in _get_round_members(updates)
    ]


def round_participation(fleet):
    used_seqs = {row.seq for row in latest_updates(fleet)}
    result = []
    for updates in group_by_node(_assign_updates_to_rounds(fleet)).values():
        n_rounds = sum(row.seq == row.round_seq for row in updates)
        for sender_updates in group_by(updates, "sender").values():
            n_used = sum(row.seq in used_seqs for row in sender_updates)
            result.append(
                sender_updates[0].pick(
                    *("site_id", "device_id", "sender"),
                    n_received=len(sender_updates),
                    n_dropped=sum(row.round_seq is None for row in sender_updates),
                    n_used=n_used,
                    n_superseded=sum(
                        row.round_seq is not None and row.seq not in used_seqs
                        for row in sender_updates
                    ),
                    n_opened=sum(row.seq == row.round_seq for row in sender_updates),
                    n_rounds=n_rounds,
                    participation=n_used / n_rounds if n_rounds else None,
                )
            )
    return result


def _iter_routed_copies(node, roster, kind):
    peers = log.parse_roster_peers(roster)
    target_ips = [
        peer.peer_ip
        for target in node[f"{kind}_targets"] or []
        for peer in peers
        if peer.peer_node_id == target
    ]
    for copy_no, ip in enumerate(
        target_ips if target_ips and node.run_mode != "federated" else [None]
    ):
        yield {
            "copy_no": copy_no,
            "target_ip": ip,
            "topic": f"{ip_to_node_id(node.ip if ip is None else ip)}/{kind}",
        }


def route_updates(fleet):
    nodes = nodes_by_key(fleet)
    rosters = log.rosters(fleet)
    return [
        opener.pick("round_seq", "site_id", "device_id", **route)
        for opener, *_ in _group_by_round(fleet)
        for route in _iter_routed_copies(
            nodes[node_of(opener)],
            log.get_latest_as_of(opener.close_ts, rosters[node_of(opener)]),
            "train",
        )
    ]


def _index_tensors_by_model(fleet):
    return {
        model_id: {(row.tensor, row.chunk): row for row in rows}
        for model_id, rows in group_by(fleet.tensors, "model_id").items()
    }


def average_weights(fleet):
    models = _index_tensors_by_model(fleet)
    result = []
    for round_seq, members in group_by(latest_updates(fleet), "round_seq").items():
        round_models = [
            models[member.model_id] for member in members if member.model_id in models
        ]
        rows, mismatched_tensors = [], set()
        for key, ref_chunk in round_models[0].items() if round_models else []:
            template = ref_chunk.pick(
                "tensor",
                "chunk",
                round_seq=round_seq,
                n_models=1,
                mean_value=None,
                int_value=None,
            )
            chunks = [model[key] for model in round_models if key in model]
            if not ref_chunk.dtype.startswith("float"):
                rows += [
                    Record(template, pos=pos, int_value=value)
                    for pos, value in enumerate(ref_chunk.int_values or [])
                ]
            elif (
                len(
                    {
                        (tuple(chunk.shape), len(chunk.float_values or []))
                        for chunk in chunks
                    }
                )
                > 1
            ):
                mismatched_tensors.add(ref_chunk.tensor)
            else:
                for pos, values in enumerate(
                    zip(*[chunk.float_values or [] for chunk in chunks], strict=True)
                ):
                    mean = (
                        sum(values) / len(values) if all(map(finite, values)) else None
                    )
                    rows.append(
                        Record(template, pos=pos, n_models=len(values), mean_value=mean)
                    )
        result += [row for row in rows if row.tensor not in mismatched_tensors]
    return result


def deploy_averaged_models(fleet):
    nodes = nodes_by_key(fleet)
    models = _index_tensors_by_model(fleet)
    result = []
    members = group_by(latest_updates(fleet), "round_seq")
    for round_seq, elements in group_by(average_weights(fleet), "round_seq").items():
        ref_model, averaged = (
            next(
                models[row.model_id]
                for row in members[round_seq]
                if models.get(row.model_id)
            ),
            {},
        )
        for key, rows in group_by(elements, "tensor", "chunk").items():
            means = [
                None if row.mean_value is None else float(np.float32(row.mean_value))
                for row in rows
            ]
            float_fields = {
                "dtype": "float32",
                "float_values": means,
                "int_values": None,
            }
            overrides = (
                float_fields
                if ref_model[key].dtype.startswith("float")
                else {"float_values": None}
            )
            averaged[key] = Record(ref_model[key], **overrides)
        base = (
            models.get(nodes[node_of(members[round_seq][0])].base_model_id) or averaged
        )
        incompatible_tensors = {
            key[0]
            for key in base
            if key not in averaged or averaged[key].shape != base[key].shape
        }
        for key in base:
            origin, chunk = (
                ("base", base[key])
                if key[0] in incompatible_tensors
                else ("averaged", averaged[key])
            )
            columns = (
                "tensor",
                "chunk",
                "dtype",
                "shape",
                "float_values",
                "int_values",
            )
            result.append(chunk.pick(*columns, round_seq=round_seq, origin=origin))
    return result


def weight_divergence(fleet):
    means = {
        (row.round_seq, row.tensor, row.chunk, row.pos): row.mean_value
        for row in average_weights(fleet)
    }
    models = _index_tensors_by_model(fleet)
    result = []
    for member in latest_updates(fleet):
        abs_diffs = [
            abs(value - mean)
            for key, chunk in models.get(member.model_id, {}).items()
            for pos, value in enumerate(chunk.float_values or [])
            if (mean := means.get((member.round_seq, *key, pos))) is not None
        ]
        rms = (
            math.sqrt(sum(diff * diff for diff in abs_diffs) / len(abs_diffs))
            if abs_diffs
            else None
        )
        metrics = {
            "n_elements": len(abs_diffs),
            "rms_distance": rms,
            "max_distance": max(abs_diffs, default=None),
        }
        result.append(member.pick("round_seq", "sender", "model_id", **metrics))
    return result


def model_checkpoints(fleet):
    nodes = nodes_by_key(fleet)
    models = _index_tensors_by_model(fleet)
    result = []
    for update in (
        row
        for row in _iter_fresh_updates(fleet)
        if row.kind == "train" and node_of(row) in nodes
    ):
        base, received = models.get(
            nodes[node_of(update)].base_model_id, {}
        ), models.get(update.model_id, {})
        incompatible_tensors = {
            key[0]
            for key, chunk in base.items()
            if key not in received or received[key].shape != chunk.shape
        }
        for key in base:
            origin, chunk = (
                ("base", base[key])
                if key[0] in incompatible_tensors
                else ("received", received[key])
            )
            values = chunk.float_values or []
            digest = {
                "n_floats": len(values),
                "float_sum": math.fsum(filter(finite, values)),
            }
            result.append(
                chunk.pick(
                    "tensor",
                    "chunk",
                    "int_values",
                    seq=update.seq,
                    origin=origin,
                    **digest,
                )
            )
    return result


def _iter_param_rounds(fleet):
    updates = [
        Record(row, ts=row.sent_ts)
        for row in log.get_valid_messages(fleet, "agg")
        if finite(row.sent_ts)
    ]
    for members in map(_get_round_members, _group_by_round(fleet, updates)):
        for param in {name for member in members for name in member.body}:
            yield members, param, [
                member.body[param] for member in members if param in member.body
            ]


def aggregate_params(fleet):
    return [
        members[0].pick(
            *("round_seq", "site_id", "device_id", "close_ts"),
            param=param,
            n_nodes=len(members),
            n_values=len(numeric_values),
            mean_value=sum(map(float, numeric_values)) / len(members),
        )
        for members, param, values in _iter_param_rounds(fleet)
        if (numeric_values := list(filter(is_number, values)))
    ]


def build_param_messages(fleet, best_candidates):
    """Yield the routed parameter messages for every round and for ``best_candidates``, whose payload ``ts`` is None."""
    nodes = nodes_by_key(fleet)
    rosters = log.rosters(fleet)
    means = group_by(aggregate_params(fleet), "round_seq")

    def iter_routed_messages(row, kind, round_seq, as_of_ts, sender, ts, **body):
        (params,) = body.values()
        for route in _iter_routed_copies(
            nodes[node_of(row)],
            log.get_latest_as_of(as_of_ts, rosters[node_of(row)]),
            kind,
        ):
            content = {
                "n_params": len(params),
                "payload": {"id": sender, "ts": ts, **body},
            }
            yield row.pick(
                "site_id",
                "device_id",
                kind=kind,
                round_seq=round_seq,
                **route,
                **content,
            )

    updates = [
        Record(row, ts=row.sent_ts)
        for row in log.get_valid_messages(fleet, "agg")
        if finite(row.sent_ts)
    ]
    for row, *_ in _group_by_round(fleet, updates):
        params, sender = {
            mean_row.param: mean_row.mean_value for mean_row in means[row.seq]
        }, ip_to_node_id(nodes[node_of(row)].ip)
        yield from iter_routed_messages(
            row,
            "train",
            row.seq,
            row.close_ts,
            sender,
            row.close_ts / MICROS_PER_SECOND,
            agg_params=params,
        )
    for row in best_candidates:
        params = {
            f"classifier__{name}": row[name]
            for name in ("min_samples_leaf", "n_estimators", "max_depth")
        }
        yield from iter_routed_messages(
            row,
            "agg",
            -1,
            math.inf,
            nodes[node_of(row)].ip,
            None,
            trained_params=params,
        )


def _normalize_vote(value):
    if is_number(value):
        return "number", float(value), None
    if isinstance(value, bool):
        return "boolean", None, str(value).lower()
    return ("null", None, None) if value is None else ("string", None, value)


def param_majority(fleet):
    result = []
    for members, param, values in _iter_param_rounds(fleet):
        votes = Counter(
            _normalize_vote(value)
            for value in values
            if not isinstance(value, list | dict)
        )
        for winner, n_votes in votes.most_common(1):
            value = dict(
                zip(("value_kind", "number_value", "text_value"), winner, strict=True)
            )
            result.append(
                members[0].pick(
                    "round_seq",
                    param=param,
                    **value,
                    n_votes=n_votes,
                    n_voters=votes.total(),
                )
            )
    return result


def annotations_scan(fleet):
    json_by_path = {
        file.file_path: parse_json(file.file_text) for file in fleet.label_files
    }
    number_pattern = r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
    result = []
    for file in fleet.label_files:
        if not (
            path_match := re.fullmatch(
                r"(.*)/labels/([^/]+)/([^/]+)\.txt", file.file_path, re.DOTALL
            )
        ):
            continue
        class_names = json_by_path.get(f"{path_match[1]}/names.json")
        for line_no, line in enumerate((file.file_text or "").split("\n"), 1):
            class_token, *box_tokens = re.split(r"[ \t\r]+", line.strip(" \t\r"))
            if (
                len(box_tokens) != 4
                or not re.fullmatch("[0-9]{1,9}", class_token)
                or not all(re.fullmatch(number_pattern, token) for token in box_tokens)
            ):
                continue
            box = Record(
                zip(("cx", "cy", "w", "h"), map(float, box_tokens), strict=True)
            )
            if max(box.values()) <= 1 and box.w > 0 and box.h > 0:
                class_name = (
                    class_names.get(str(int(class_token)))
                    if isinstance(class_names, dict)
                    else None
                )
                label = {
                    "class_id": int(class_token),
                    "class_name": class_name if isinstance(class_name, str) else None,
                }
                source = file.pick(
                    "file_path",
                    "site_id",
                    line_no=line_no,
                    split=path_match[2],
                    image_id=path_match[3],
                )
                result.append(Record(source, **label, **box))
    return result


def _get_ground_truth_boxes(fleet):
    boxes = (box for box in annotations_scan(fleet) if box.split == "val")
    return sorted(boxes, key=lambda box: (box.file_path, box.line_no))


def _iou(one, other):
    intersection = 1.0
    for center, size in (("cx", "w"), ("cy", "h")):
        low = max(box[center] - max(box[size], 0) / 2 for box in (one, other))
        high = min(box[center] + max(box[size], 0) / 2 for box in (one, other))
        intersection *= max(high - low, 0)
    return intersection / (
        sum(max(box.w, 0) * max(box.h, 0) for box in (one, other)) - intersection
    )


def _match_predictions(fleet):
    """Match valid predictions to ground-truth boxes and yield them in descending order of confidence."""
    ground_truth = group_by(
        _get_ground_truth_boxes(fleet), "site_id", "image_id", "class_id"
    )
    matched_keys = set()
    numeric_columns = ("class_id", "cx", "cy", "w", "h", "confidence")
    valid_predictions = [
        row
        for row in fleet.predictions
        if all(finite(row[column]) for column in numeric_columns)
    ]
    for row in sorted(valid_predictions, key=lambda row: (-row.confidence, row.seq)):
        overlaps = [
            (_iou(row, box), box)
            for box in ground_truth[row.site_id, row.image_id, row.class_id]
        ]
        iou, box = max(overlaps, key=lambda pair: pair[0], default=(0.0, None))
        is_hit = (
            iou >= 0.5
            and (row.model_id, box.file_path, box.line_no) not in matched_keys
        )
        if is_hit:
            matched_keys.add((row.model_id, box.file_path, box.line_no))
        yield Record(row, iou=iou, is_hit=is_hit)


def match_predictions(fleet):
    return [
        row.pick("seq", "site_id", "model_id", "iou", "is_hit")
        for row in _match_predictions(fleet)
    ]


def class_confusion(fleet):
    ground_truth = group_by(_get_ground_truth_boxes(fleet), "site_id")
    result = []
    detections = group_by(
        (row for row in _match_predictions(fleet) if row.confidence >= 0.25),
        "site_id",
        "model_id",
    )
    for model in deduplicate(fleet.predictions, "site_id", "model_id"):
        unmatched_boxes, confusion_counts = list(ground_truth[model.site_id]), Counter()
        for row in detections[model.site_id, model.model_id] if unmatched_boxes else []:
            boxes = [
                box
                for box in ground_truth[model.site_id]
                if box.image_id == row.image_id and _iou(row, box) >= 0.5
            ]
            best_match = max(boxes, key=partial(_iou, row), default=None)
            confusion_counts[
                best_match.class_id if best_match in unmatched_boxes else -1,
                row.class_id,
            ] += 1
            unmatched_boxes = [box for box in unmatched_boxes if box is not best_match]
        confusion_counts.update((box.class_id, -1) for box in unmatched_boxes)
        for (true_class, predicted_class), n_boxes in confusion_counts.items():
            class_pair = {"true_class": true_class, "predicted_class": predicted_class}
            result.append(
                model.pick("site_id", "model_id", **class_pair, n_boxes=n_boxes)
            )
    return result


def _positive_responses(image, weights):
    pixels = np.frombuffer(image.pixels, np.uint8).reshape(image.height, image.width, 3)
    padded, responses = np.pad(pixels / 255, ((1, 1), (1, 1), (0, 0))), weights.bias
    for weight, (row, column, channel) in zip(
        weights.kernel, product(range(3), repeat=3), strict=True
    ):
        responses = (
            responses
            + weight
            * padded[row : row + image.height, column : column + image.width, channel]
        )
    return {
        (y, x): responses[y, x].item() for y, x in np.argwhere(responses > 0).tolist()
    }


def _flood_fill_boxes(image, responses):
    while responses:
        component = [min(responses)]
        response_sum = responses.pop(component[0])
        for y, x in component:
            for neighbor in {
                (y - 1, x),
                (y + 1, x),
                (y, x - 1),
                (y, x + 1),
            } & responses.keys():
                component.append(neighbor)
                response_sum += responses.pop(neighbor)
        (top, left), (bottom, right) = (
            np.min(component, axis=0).tolist(),
            (np.max(component, axis=0) + 1).tolist(),
        )
        yield {
            "cx": (left + right) / 2 / image.width,
            "cy": (top + bottom) / 2 / image.height,
            "w": (right - left) / image.width,
            "h": (bottom - top) / image.height,
            "confidence": 1 / (1 + math.exp(-response_sum / len(component))),
        }


def predict_validation_images(fleet):
    images = [
        row
        for row in deduplicate(fleet.validation_images, "site_id", "image_id")
        if row.channels == 3
        and row.height
        and row.width
        and len(row.pixels or b"") == row.height * row.width * 3
    ]
    return [
        weights.pick(
            "site_id",
            "device_id",
            "class_id",
            image_id=image.image_id,
            box_no=box_no,
            **box,
        )
        for weights in deduplicate(
            fleet.detector_weights, "site_id", "device_id", "class_id"
        )
        if len(weights.kernel or []) == 27
        and all(map(finite, [*weights.kernel, weights.bias]))
        for image in images
        if image.site_id == weights.site_id
        for box_no, box in enumerate(
            _flood_fill_boxes(image, _positive_responses(image, weights))
        )
    ]


def class_average_precision(fleet):
    ground_truth = group_by(_get_ground_truth_boxes(fleet), "site_id")
    matches = group_by(_match_predictions(fleet), "site_id", "model_id", "class_id")
    result = []
    for model in deduplicate(fleet.predictions, "site_id", "model_id"):
        for class_id, n_true in Counter(
            box.class_id for box in ground_truth[model.site_id]
        ).items():
            cumulative_hits = list(
                accumulate(
                    int(row.is_hit)
                    for row in matches[model.site_id, model.model_id, class_id]
                )
            )
            pr_curve = [
                (Fraction(n, n_true), n / rank)
                for rank, n in enumerate(cumulative_hits, 1)
            ]
            interpolated_precisions = [
                max(
                    (p for recall, p in pr_curve if recall >= Fraction(k, 100)),
                    default=0,
                )
                for k in range(101)
            ]
            counts = {
                "n_true": n_true,
                "n_predictions": len(cumulative_hits),
                "n_hits": max(cumulative_hits, default=0),
            }
            result.append(
                model.pick(
                    "site_id",
                    "model_id",
                    class_id=class_id,
                    **counts,
                    average_precision=sum(interpolated_precisions) / 101,
                )
            )
    return result


def map50(fleet):
    return [
        class_rows[0].pick(
            "site_id",
            "model_id",
            n_classes=len(class_rows),
            n_true=sum(row.n_true for row in class_rows),
            n_hits=sum(row.n_hits for row in class_rows),
            map50=sum(row.average_precision for row in class_rows) / len(class_rows),
        )
        for class_rows in group_by(
            class_average_precision(fleet), "site_id", "model_id"
        ).values()
    ]


def precision_recall_curves(fleet):
    matches = group_by(_match_predictions(fleet), "site_id", "model_id")
    result = []
    for model in map50(fleet):
        for threshold_pct in range(0, 100, 10):
            detections = [
                row
                for row in matches[model.site_id, model.model_id]
                if row.confidence >= threshold_pct / 100
            ]
            n_hits = sum(row.is_hit for row in detections)
            metrics = {
                "n_predictions": len(detections),
                "n_hits": n_hits,
                "precision": n_hits / len(detections) if detections else None,
                "recall": n_hits / model.n_true,
                "f1": 2 * n_hits / (len(detections) + model.n_true),
            }
            result.append(
                model.pick(
                    "site_id", "model_id", threshold_pct=threshold_pct, **metrics
                )
            )
    return result


def _get_gate_decisions(fleet):
    """Yield each node with its baseline score and its gate decisions in arrival order."""
    scores = {(row.site_id, row.model_id): row.map50 for row in map50(fleet)}
    updates_by_node = group_by_node(
        _annotate_quorum(
            fleet, [row for row in fleet.model_updates if row.kind == "train"]
        )
    )
    for node in fleet.nodes:
        baseline = best_score = scores.get((node.site_id, node.base_model_id), 0.0)
        latest_ts, decisions = {}, []
        for row in updates_by_node[node_of(node)]:
            score = None
            if not row.passes:
                decision = "no_quorum"
            elif not _is_valid_update(row):
                decision = "invalid"
            elif row.ts <= latest_ts.get(row.sender, -math.inf):
                decision = "stale"
            else:
                latest_ts[row.sender], score = row.ts, scores.get(
                    (row.site_id, row.model_id)
                )
                decision = (
                    "unscored"
                    if score is None
                    else "accepted" if score >= best_score - 1e-9 else "rejected"
                )
            decisions.append(
                Record(row, decision=decision, score=score, best_before=best_score)
            )
            best_score = (
                max(best_score, score) if decision == "accepted" else best_score
            )
        yield node, baseline, decisions


def validate_and_gate_models(fleet):
    columns = (
        "seq",
        "site_id",
        "device_id",
        "model_id",
        "decision",
        "score",
        "best_before",
    )
    return [
        row.pick(*columns)
        for _, _, decisions in _get_gate_decisions(fleet)
        for row in decisions
    ]


def republish_accepted_models(fleet):
    rosters = log.rosters(fleet)
    return [
        row.pick(
            *("seq", "site_id", "device_id", "model_id"),
            **route,
            payload={
                "id": ip_to_node_id(node.ip),
                "ts": row.arrival_ts / MICROS_PER_SECOND,
                "weights": row.model_id,
            },
        )
        for node, _, decisions in _get_gate_decisions(fleet)
        for row in decisions
        if row.decision == "accepted"
        for route in _iter_routed_copies(
            node, log.get_latest_as_of(row.arrival_ts, rosters[node_of(node)]), "agg"
        )
    ]


def best_model_registry(fleet):
    result = []
    for node, baseline, decisions in _get_gate_decisions(fleet):
        accepted, rejected = (
            [row for row in decisions if row.decision == status]
            for status in ("accepted", "rejected")
        )
        current_model = (
            accepted[-1]
            if accepted
            else Record(model_id=node.base_model_id, score=baseline, seq=None)
        )
        if current_model.model_id is not None:
            entry = current_model.pick(
                "model_id", "score", accepted_seq=current_model.seq, baseline=baseline
            )
            result.append(
                node.pick(
                    "site_id",
                    "device_id",
                    **entry,
                    n_accepted=len(accepted),
                    n_rejected=len(rejected),
                )
            )
    return result


stream_drop_stale = drop_stale
stream_average_weights = average_weights
stream_aggregate_params = aggregate_params
stream_gate_models = validate_and_gate_models


def _get_detectors_by_node(fleet):
    """Return the valid detector weights, keyed by node and then by class ID."""
    valid_weights = [
        row for row in fleet.detector_weights if len(row.kernel or []) == 27
    ]
    valid_weights = [
        row for row in valid_weights if all(map(finite, [*row.kernel, row.bias]))
    ]
    return {
        node_key: {row.class_id: [*row.kernel, row.bias] for row in rows}
        for node_key, rows in group_by_node(valid_weights).items()
    }


def _average_detectors(models):
    return {
        class_id: np.mean(
            [model[class_id] for model in models if class_id in model], axis=0
        )
        .astype("f4")
        .tolist()
        for class_id in models[0]
    }


def _make_scorer(fleet):
    files_by_site = group_by(fleet.label_files, "site_id")
    score_cache = {}
    labeled_sites = {box.site_id for box in _get_ground_truth_boxes(fleet)}

    def compute_map50(site_id, detector):
        class_ids = {
            box.class_id
            for box in _get_ground_truth_boxes(
                Fleet(None, label_files=files_by_site[site_id])
            )
        }
        weight_rows = [
            Record(
                site_id=site_id,
                device_id="",
                class_id=class_id,
                kernel=values[:-1],
                bias=values[-1],
            )
            for class_id, values in detector.items()
            if class_id in class_ids
        ]
        boxes = predict_validation_images(
            Fleet(
                None,
                detector_weights=weight_rows,
                validation_images=fleet.validation_images,
            )
        )
        predictions = [
            Record(box, model_id="", seq=(box.image_id, box.box_no)) for box in boxes
        ]
        return sum(
            (
                row.map50
                for row in map50(
                    Fleet(
                        None,
                        predictions=predictions,
                        label_files=files_by_site[site_id],
                    )
                )
            ),
            0.0,
        )

    def score_detector(site_id, detector):
        if site_id in labeled_sites and (site_id, repr(detector)) not in score_cache:
            score_cache[site_id, repr(detector)] = compute_map50(site_id, detector)
        return score_cache.get((site_id, repr(detector)))

    return score_detector


def _get_recipient_nodes(fleet, site_id, routes):
    target_ips = {route["target_ip"] for route in routes}
    return [
        node
        for node in fleet.nodes
        if node.site_id == site_id and target_ips & {None, node.ip}
    ]


def gate_fresh_averages(fleet):
    detectors = _get_detectors_by_node(fleet)
    score_detector = _make_scorer(fleet)
    routes = group_by(route_updates(fleet), "round_seq")
    nodes_by_sender = {
        (node.site_id, ip_to_node_id(node.ip)): node
        for node in sorted(fleet.nodes, key=node_of, reverse=True)
    }
    arrivals, best_scores, result = [], {}, []
    for first, *others in map(_get_round_members, _group_by_round(fleet)):
        sender_nodes = [
            nodes_by_sender[key]
            for member in (first, *others)
            if (key := (member.site_id, member.sender)) in nodes_by_sender
        ]
        models = [
            detectors[node_of(node)]
            for node in sender_nodes
            if node_of(node) in detectors
        ]
        message = first.pick(
            "round_seq",
            "close_ts",
            seq=first.round_seq,
            arrival_ts=first.close_ts,
            models=models,
        )
        recipients = _get_recipient_nodes(fleet, first.site_id, routes[first.round_seq])
        arrivals += [
            node.pick("site_id", "device_id", **message) for node in recipients
        ]
    for row in _annotate_quorum(fleet, arrivals):
        previous_best = best_scores.setdefault(
            node_of(row),
            score_detector(row.site_id, detectors.get(node_of(row), {})) or 0.0,
        )
        score = (
            score_detector(row.site_id, _average_detectors(row.models))
            if row.passes and row.models
            else None
        )
        if score is None:
            decision = (
                "no_quorum"
                if not row.passes
                else "unscored" if row.models else "no_model"
            )
        elif score >= previous_best - 1e-9:
            decision, best_scores[node_of(row)] = "accepted", max(previous_best, score)
        else:
            decision = "rejected"
        outcome = {
            "n_models": len(row.models),
            "decision": decision,
            "score": score,
            "best_before": previous_best,
        }
        result.append(
            row.pick("round_seq", "site_id", "device_id", "close_ts", **outcome)
        )
    return result


def federated_detector_cycle(fleet):
    detectors = _get_detectors_by_node(fleet)
    score_detector = _make_scorer(fleet)
    nodes = nodes_by_key(fleet)
    result = []
    latest_rosters = {
        node_key: node_rosters[-1]
        for node_key, node_rosters in log.rosters(fleet).items()
    }
    best_scores = {
        node_key: score_detector(node_key[0], detectors.get(node_key, {})) or 0.0
        for node_key in nodes
    }

    def deliver_messages(messages, kind):
        inboxes = {}
        for sender_key, message in sorted(messages.items()):
            for node in _get_recipient_nodes(
                fleet,
                sender_key[0],
                _iter_routed_copies(
                    nodes[sender_key], latest_rosters.get(sender_key), kind
                ),
            ):
                n_peers = (
                    len(latest_rosters[node_of(node)].document)
                    if node_of(node) in latest_rosters
                    else 0
                )
                if n_peers >= (node.min_peers or 0) and (
                    kind == "train" or aggregates(node)
                ):
                    inboxes.setdefault(node_of(node), {})[sender_key[1]] = message
        return inboxes

    outgoing_models = {
        node_key: detector
        for node_key, detector in detectors.items()
        if node_key in nodes
    }
    for turn_no in (1, 2, 3):
        models_by_aggregator, outgoing_models = {
            node_key: list(inbox.values())
            for node_key, inbox in deliver_messages(outgoing_models, "agg").items()
        }, {}
        for node_key, inbox in deliver_messages(models_by_aggregator, "train").items():
            for aggregator, models in inbox.items():
                score = score_detector(node_key[0], _average_detectors(models))
                accepted = score is not None and score >= best_scores[node_key] - 1e-9
                candidate = {
                    "turn_no": turn_no,
                    "aggregator": aggregator,
                    "n_models": len(models),
                    "score": score,
                }
                outcome = {"best_before": best_scores[node_key], "accepted": accepted}
                result.append(
                    nodes[node_key].pick("site_id", "device_id", **candidate, **outcome)
                )
                if accepted:
                    best_scores[node_key], outgoing_models[node_key] = max(
                        best_scores[node_key], score
                    ), _average_detectors(models)
    return result
