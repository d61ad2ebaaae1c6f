"""Assertions on the output tables of each batch or streaming job after it has processed a fleet."""

import json

from sitewarden.functions.clock import utc_day
from sitewarden.operators import weights
from sitewarden.rules import load_site_rules
from sitewarden.sources import inputs, outputs
from sitewarden.sources.outputs import quarantine_table
from sitewarden.sources.store import day_filter
from tests.brute_force import cameras, federation, log, messaging, safety
from tests.brute_force.fleet import (
    MICROS_PER_SECOND,
    finite,
    group_by,
    node_of,
    nodes_by_key,
    deduplicate,
    ip_to_node_id,
)
from tests.support import (
    assert_dataframe_rows,
    assert_rows_equal,
    get_scanned_day_partitions,
    collect_records,
)

RULES = load_site_rules()
LABELLED = outputs.labelled_table(RULES.local_rules)
STATUSES = outputs.status_table(RULES)


def check_raw_recordings(store, fleet):
    assert_dataframe_rows(
        store.read(outputs.RAW_RECORDINGS), cameras.record_detections(fleet)
    )
    frame_ids = {frame.frame_id for frame in fleet.frames}
    orphan_rows = [
        row
        for row in deduplicate(fleet.pose_results, "frame_id", "roi_id")
        if row.frame_id not in frame_ids
    ]
    assert_dataframe_rows(
        store.read(quarantine_table(inputs.POSE_RESULTS)), orphan_rows
    )


def check_raw_and_labelled(store, fleet):
    def flatten_bbox(row):
        corners = {
            name: (row.bbox_coords or {}).get(name[-2:])
            for name in cameras.BOX_CORNER_COLUMNS
        }
        return row.pick(*(name for name in row if name != "bbox_coords"), **corners)

    assert_dataframe_rows(
        store.read(outputs.RAW_DETECTIONS),
        [flatten_bbox(row) for row in safety.detections(fleet)],
    )
    assert_dataframe_rows(store.read(LABELLED), safety.label_and_store(fleet))


def check_statuses(store, fleet):
    labels_by_seq = {row.seq: row for row in safety.label_and_store(fleet)}

    def with_labels(row):
        seq_by_camera = {"cam1": row.seq, "cam2": row.cam2_seq, "cam3": row.cam3_seq}
        return row | {
            f"{name}_{camera}": labels_by_seq[seq][name]
            for camera, seq in seq_by_camera.items()
            for name in RULES.labels
        }

    assert_dataframe_rows(
        store.read(STATUSES),
        [with_labels(row) for row in safety.compute_site_statuses(fleet)],
    )


def check_whole_flow(store, fleet):
    raw_table = outputs.RAW_RECORDINGS
    expected = cameras.record_detections(fleet)
    assert_dataframe_rows(store.read(raw_table), expected)
    assert_dataframe_rows(
        store.read(outputs.labelled_table(RULES.local_rules, raw_table)),
        [row.pick(*raw_table.key) for row in expected],
    )
    assert_dataframe_rows(
        store.read(outputs.status_table(RULES, raw_table)),
        safety.recordings_to_status(fleet),
    )


def check_telemetry(store, fleet):
    detections_by_seq = {row.seq: row for row in fleet.detections}
    assert_dataframe_rows(store.read(outputs.TELEMETRY), safety.alarm_telemetry(fleet))
    for record in collect_records(store.read(outputs.TELEMETRY)):
        values = {"status": record.status}
        if record.status:
            detection = detections_by_seq[record.seq]
            bbox = [
                (detection.bbox_coords or {}).get(corner)
                for corner in ("x1", "y1", "x2", "y2")
            ]
            values |= detection.pick(
                "roi_id", "label_type", "confidence", "keypoints", bbox_coords=bbox
            )
            values |= {
                "polygonID": record.polygon_id,
                "ts": record.ts / MICROS_PER_SECOND,
            }
        assert_rows_equal(
            [record.pick("payload")],
            [{"payload": {"ts": record.ts_ms, "values": values}}],
        )


def check_intake(store, fleet):
    for kind, table in outputs.TYPED_MESSAGES.items():
        assert_dataframe_rows(
            store.read(table),
            [
                row.pick("seq", "arrival_ts")
                for row in log.get_valid_messages(fleet, kind)
            ],
        )
    rejected = [
        row.pick("seq", "topic", "reason", "payload")
        for row in log.decode_messages(fleet)
        if row.reason
    ]
    assert_dataframe_rows(store.read(outputs.REJECTED_MESSAGES), rejected)
    rosters = [
        row.pick("seq", n_peers=len(row.document), peers=log.parse_roster_peers(row))
        for row in log.get_valid_messages(fleet, "peers")
    ]
    assert_dataframe_rows(store.read(outputs.TYPED_MESSAGES["peers"]), rosters)


def check_discovery(store, fleet):
    expected_messages = [
        row.pick(
            "seq",
            topic="system/peers",
            payload=[list(peer.values()) for peer in row.roster],
        )
        for row in messaging.discover_peers(fleet)
    ]
    assert_dataframe_rows(store.read(outputs.ROSTER_OUTBOX), expected_messages)
    reasons = {
        row.datagram: row.reason
        for row in collect_records(store.read(quarantine_table(inputs.ANNOUNCEMENTS)))
    }
    assert (reasons[None], reasons["hello 1 2"]) == ("no_greeting", "bad_fields")
    assert "hello 2884 2 cam1" not in reasons


def check_published_datasets(store, fleet):
    assert_dataframe_rows(
        store.read(outputs.DATASET_OUTBOX), messaging.publish_datasets(fleet)
    )


def check_fused_datasets(store, fleet):
    assert_dataframe_rows(
        store.read(outputs.FUSED_DATASETS), messaging.fuse_datasets(fleet)
    )
    assert (
        store.read(outputs.FUSED_DATASETS).where("size(labels) != n_devices").isEmpty()
    )
    rejected = [
        row.pick("seq", "reason")
        for row in log.decode_messages(fleet)
        if row.reason and row.kind == "dataset"
    ]
    assert_dataframe_rows(store.read(outputs.REJECTED_MESSAGES), rejected)
    ready_seqs = {row.seq for row in messaging.ready_datasets(fleet) if row.ready}
    missing_ts_rows = [
        row.pick("seq", "row_no")
        for row in messaging.dataset_rows(fleet)
        if row.seq in ready_seqs and not row.ts
    ]
    assert_dataframe_rows(store.read(outputs.UNTIMED_ROWS), missing_ts_rows)


def build_train_message(row, fleet, **body):
    sender = ip_to_node_id(nodes_by_key(fleet)[node_of(row)].ip)
    return {
        "seq": row.round_seq,
        "topic": f"{sender}/train",
        "payload": {"id": sender, "ts": row.close_ts / MICROS_PER_SECOND, **body},
    }


def check_averaged_weights(store, fleet):
    assert_dataframe_rows(
        weights.elements(store.read(outputs.AVERAGED_MODELS)),
        federation.average_weights(fleet),
    )
    rounds = deduplicate(federation.assign_rounds(fleet), "round_seq")
    model_id_by_round = {
        row["round_seq"]: f"round-{row['round_seq']}"
        for row in federation.average_weights(fleet)
    }
    expected_messages = [
        build_train_message(
            row, fleet, agg_weights=model_id_by_round.get(row.round_seq)
        )
        for row in rounds
    ]
    assert_dataframe_rows(store.read(outputs.WEIGHTS_OUTBOX), expected_messages)
    agg_updates = [row for row in fleet.model_updates if row.kind == "agg"]
    invalid_updates = [
        row
        for row in agg_updates
        if None in (row.sender, row.model_id) or not finite(row.ts)
    ]
    assert_dataframe_rows(
        store.read(quarantine_table(inputs.MODEL_UPDATES)), invalid_updates
    )
    errors = collect_records(store.read(outputs.AVERAGING_PROBLEMS))
    assert {(row.reason, row.model_id) for row in errors} == {
        ("no_tensors", "unknown"),
        ("mismatched_tensor", None),
    }


def check_combined_params(store, fleet):
    expected_messages = [
        build_train_message(
            rows[0], fleet, agg_params={row.param: row.mean_value for row in rows}
        )
        for rows in group_by(federation.aggregate_params(fleet), "round_seq").values()
    ]
    outbox = collect_records(
        store.read(outputs.PARAMS_OUTBOX).select("seq", "topic", "payload")
    )
    assert_rows_equal(
        [row for row in outbox if json.loads(row.payload)["agg_params"]],
        expected_messages,
    )
    invalid_messages = [
        row
        for row in log.decode_messages(fleet)
        if row.kind == "agg" and not finite(row.sent_ts)
    ]
    assert_dataframe_rows(
        store.read(outputs.REJECTED_MESSAGES),
        [row.pick("seq", reason=row.reason or "no_ts") for row in invalid_messages],
    )


def check_checkpoints(store, fleet):
    expected = federation.model_checkpoints(fleet)
    assert_dataframe_rows(
        weights.with_chunk_digests(store.read(outputs.MODEL_CHECKPOINTS)), expected
    )
    invalid_tensors = collect_records(store.read(outputs.UNUSABLE_TENSORS))
    assert {row.reason for row in invalid_tensors} == {"incomplete", "wrong_shape"}
    assert {(row.seq, row.tensor) for row in invalid_tensors} < {
        (row.seq, row.tensor) for row in expected if row.origin == "base"
    }


def check_gate(store, fleet):
    assert_dataframe_rows(store.read(outputs.MODEL_SCORES), federation.map50(fleet))
    assert_dataframe_rows(
        store.read(outputs.GATE_DECISIONS), federation.validate_and_gate_models(fleet)
    )
    assert_dataframe_rows(
        store.read(outputs.ACCEPTED_OUTBOX), federation.republish_accepted_models(fleet)
    )


def check_day_partition_pruning(store, table):
    (day, n_rows), *other_days = (
        store.read(table).groupBy(utc_day(table.dated_by)).count().collect()
    )
    single_day_df = store.read(table, day_filter(day))
    assert other_days and (
        get_scanned_day_partitions(single_day_df),
        single_day_df.count(),
    ) == ({str(day)}, n_rows)
