"""Output table definitions. Tables whose schema depends on a rule file are built by factory functions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from sitewarden.functions.columns import NODE_KEYS, quote_identifier
from sitewarden.rules import LocalRule, SiteRules
from sitewarden.sources import inputs
from sitewarden.sources.inputs import (
    KEYPOINTS_TYPE,
    LOG_COLUMNS,
    NODE_COLUMNS,
    REGIONS_TYPE,
)
from sitewarden.sources.store import Table

# Timestamp column used to partition each feed's quarantined rows by date.
_FEED_TIME_COLUMNS = {
    inputs.FRAMES: "ts",
    **dict.fromkeys(
        [
            inputs.DETECTIONS,
            inputs.MESSAGES,
            inputs.ANNOUNCEMENTS,
            inputs.MODEL_UPDATES,
        ],
        "arrival_ts",
    ),
}


def quarantine_table(source: Table) -> Table:
    """Return the quarantine table for an input table's invalid rows: the original columns plus a ``reason``."""
    return Table(
        f"quarantine/{source.name}",
        f"{source.schema}, reason string",
        source.key,
        _FEED_TIME_COLUMNS.get(source),
    )


def out_of_order_table(source: Table) -> Table:
    """Return the quarantine table for feed rows delivered after later rows were already processed."""
    return Table(
        f"quarantine/out_of_order_{source.name}",
        source.schema,
        source.key,
        _FEED_TIME_COLUMNS[source],
    )


def outbox_table(name: str, *key_ddl: str, dated_by: str | None = None) -> Table:
    """Return an outbox table of messages for a broker bridge to publish.

    The ``key_ddl`` columns identify the event that triggered each message, and ``dated_by`` names its timestamp.
    """
    key_names = tuple(column.split()[0] for column in key_ddl)
    time_ddl = [f"{dated_by} timestamp"] if dated_by else []
    schema = ", ".join(
        [*key_ddl, NODE_COLUMNS, *time_ddl, "topic string, payload string"]
    )
    return Table(f"outbox/{name}", schema, (*key_names, *NODE_KEYS), dated_by)


# Cameras

REGIONS = Table(
    "regions", f"{LOG_COLUMNS}, rois {REGIONS_TYPE}", key=NODE_KEYS, revisable=True
)
FRAME_CHECKS = Table(
    "frame_checks",
    f"frame_id bigint, {NODE_COLUMNS}, ts timestamp, state string, n_bytes bigint, mean_level double",
    key=("frame_id",),
)

# Detections and statuses

_DETECTION_COLUMNS = f"""label_type string, confidence double, box_x1 int, box_y1 int, box_x2 int, box_y2 int,
               keypoints {KEYPOINTS_TYPE}"""
RAW_DETECTIONS = Table(
    "raw_detections",
    f"seq bigint, {NODE_COLUMNS}, ts timestamp, arrival_ts timestamp, roi_id int, {_DETECTION_COLUMNS}",
    key=("seq",),
    dated_by="ts",
    kept_apart_by=NODE_KEYS,
)
RAW_RECORDINGS = Table(
    "raw_recordings",
    f"frame_id bigint, roi_id int, box_no int, {NODE_COLUMNS}, run_seq bigint, batch_no int, ts timestamp, {_DETECTION_COLUMNS}",
    key=("frame_id", "roi_id", "box_no"),
    dated_by="ts",
    kept_apart_by=NODE_KEYS,
)
_LABELLED_ID_COLUMNS = {
    RAW_DETECTIONS: f"seq bigint, {NODE_COLUMNS}, ts timestamp",
    RAW_RECORDINGS: f"frame_id bigint, roi_id int, box_no int, {NODE_COLUMNS}, run_seq bigint, ts timestamp",
}


def labelled_table(
    rules: Sequence[LocalRule], raw_table: Table = RAW_DETECTIONS
) -> Table:
    """Return the labelled table for ``raw_table``, with one 0/1 indicator column per rule."""
    schema = ", ".join(
        [
            _LABELLED_ID_COLUMNS[raw_table],
            *_build_column_ddl((rule.column for rule in rules), "int"),
        ]
    )
    name = raw_table.name.replace("raw", "labelled")
    return Table(
        name,
        schema,
        raw_table.key,
        dated_by="ts",
        kept_apart_by=NODE_KEYS,
        revisable=True,
    )


def status_table(rules: SiteRules, raw_table: Table = RAW_DETECTIONS) -> Table:
    """Return the global status table: each fused row with its matched peer keys, all camera labels and the status."""
    peer_key_ddl = _build_column_ddl(
        (f"{peer}_{raw_table.key[0]}" for peer in rules.peers), "bigint"
    )
    schema = ", ".join(
        [
            _LABELLED_ID_COLUMNS[raw_table],
            *peer_key_ddl,
            *_build_column_ddl(rules.fused_labels, "int"),
            "global_status string",
        ]
    )
    return Table(
        raw_table.name.replace("raw", "fused"),
        schema,
        raw_table.key,
        dated_by="ts",
        revisable=True,
    )


STATUS_CORRECTIONS = Table(
    "status_corrections",
    "seq bigint, partners array<bigint>, ts timestamp, outcome string, old_status string, new_status string",
    key=("seq", "partners"),
    dated_by="ts",
)
STATUS_CHANGES = Table(
    "status_changes",
    "rules_version string, seq bigint, site_id string, ts timestamp, old_status string, new_status string",
    key=("rules_version", "seq"),
)
TELEMETRY = Table(
    "telemetry",
    f"""{NODE_COLUMNS}, ts timestamp, kind string, polygon_id int, status boolean, ts_ms bigint, seq bigint,
        roi_id int, payload string""",
    key=(*NODE_KEYS, "ts", "kind", "seq"),
    dated_by="ts",
)
_BOX_ID_TYPE = "struct<frame_id: bigint, roi_id: int, box_no: int>"
RECORDING_TELEMETRY = Table(
    "recording_telemetry",
    TELEMETRY.schema.replace("seq bigint", f"seq {_BOX_ID_TYPE}"),
    TELEMETRY.key,
    dated_by="ts",
)
LATE_DETECTIONS = Table(
    "late_detections", inputs.DETECTIONS.schema, key=("seq",), dated_by="arrival_ts"
)
CLOCK_SHIFTS = Table(
    "clock_shifts",
    f"{NODE_COLUMNS}, shift_ms int, n_anchor_ticks bigint, n_matched bigint, n_agree bigint, n_agree_before bigint",
    key=NODE_KEYS,
)
# Named like the input table so that downstream jobs can use the output directory as their input.
ALIGNED_DETECTIONS = Table("detections.parquet", inputs.DETECTIONS.schema, key=("seq",))


def label_counts_table(rules: Sequence[LocalRule]) -> Table:
    """Return the table of detection, person and rule-match counts per camera and minute.

    The counts are current as of micro-batch ``last_step``.
    """
    count_ddl = _build_column_ddl(
        ["n_detections", "n_people", *(rule.column for rule in rules), "last_step"],
        "bigint",
    )
    schema = ", ".join([NODE_COLUMNS, "minute_ts timestamp", *count_ddl])
    return Table(
        "label_counts",
        schema,
        (*NODE_KEYS, "minute_ts"),
        dated_by="minute_ts",
        revisable=True,
    )


# Messages

_MESSAGE_HEADER_COLUMNS = f"{LOG_COLUMNS}, sender string, sent_ts double"
_LABEL_LISTS = "labels_on: array<string>, labels_off: array<string>"
PARAMS_TYPE = "array<struct<param: string, value_kind: string, number_value: double, text_value: string>>"
_MESSAGE_SCHEMAS = {
    "agg": f"{_MESSAGE_HEADER_COLUMNS}, params {PARAMS_TYPE}",
    "train": f"{_MESSAGE_HEADER_COLUMNS}, params {PARAMS_TYPE}",
    "dataset": f"{_MESSAGE_HEADER_COLUMNS}, rows array<struct<ts: timestamp, {_LABEL_LISTS}>>",
    "control": f"{LOG_COLUMNS}, command string, save_interval double, max_saves int",
    "peers": f"""{LOG_COLUMNS}, n_peers int,
                 peers array<struct<entry_no: int, peer_ip: string, peer_node_id: int, peer_device_id: string>>""",
}
TYPED_MESSAGES = {
    kind: Table(f"{kind}_messages", schema, ("seq",), dated_by="arrival_ts")
    for kind, schema in _MESSAGE_SCHEMAS.items()
}
REJECTED_MESSAGES = Table(
    "quarantine/messages",
    f"{LOG_COLUMNS}, topic string, kind string, reason string, payload string",
    key=("seq",),
    dated_by="arrival_ts",
)
UNTIMED_ROWS = Table(
    "quarantine/dataset_rows",
    f"""seq bigint, row_no int, {NODE_COLUMNS}, sender string, labels_on array<string>,
        labels_off array<string>, reason string""",
    key=("seq", "row_no"),
)
PEER_COLUMNS = "peer_ip string, peer_port int, peer_node_id int, peer_device_id string"
ROSTERS = Table(
    "rosters",
    f"""{LOG_COLUMNS}, {PEER_COLUMNS},
        n_peers int, roster array<struct<ip: string, node_id: int, device_id: string>>""",
    key=("seq",),
    dated_by="arrival_ts",
)
ROSTER_OUTBOX = outbox_table("rosters", "seq bigint", dated_by="arrival_ts")
DATASET_OUTBOX = Table(
    "outbox/datasets",
    f"""run_seq bigint, {NODE_COLUMNS}, topic string, n_rows bigint, n_flags bigint,
        first_ts timestamp, last_ts timestamp, payload string""",
    key=("run_seq",),
)
RECORDING_OUTBOX = Table(
    "outbox/recordings",
    f"{DATASET_OUTBOX.schema}, row_ids array<{_BOX_ID_TYPE}>",
    DATASET_OUTBOX.key,
    dated_by="last_ts",
)
OVERSIZED_RECORDINGS = Table(
    "quarantine/recordings",
    f"run_seq bigint, {NODE_COLUMNS}, last_ts timestamp, n_bytes bigint, reason string",
    key=("run_seq",),
    dated_by="last_ts",
)
RECEIVED_DATASETS = Table(
    "received_datasets", inputs.MESSAGES.schema, key=("seq",), dated_by="arrival_ts"
)
FUSED_DATASETS = Table(
    "fused_datasets",
    f"""run_seq bigint, row_no int, {NODE_COLUMNS}, ts timestamp, n_devices int, n_flags int,
        global_status string, labels map<string, struct<ts: timestamp, row_no: int, {_LABEL_LISTS}>>""",
    key=("run_seq", "row_no"),
    dated_by="ts",
    kept_apart_by=NODE_KEYS,
    revisable=True,
)
ROSTER_STATUSES = Table(
    "roster_statuses",
    f"""run_seq bigint, row_no int, {NODE_COLUMNS}, ts timestamp, roster_seq bigint, n_known int,
        global_status string, changed boolean""",
    key=("run_seq", "row_no"),
)

# Federation

FRESH_UPDATES = Table(
    "fresh_updates", inputs.MODEL_UPDATES.schema, key=("seq",), dated_by="arrival_ts"
)
AVERAGED_MODELS = Table(
    "averaged_models",
    """round_seq bigint, model_id string, tensor string, chunk int, dtype string, shape array<int>,
       float_values array<double>, int_values array<bigint>, n_models int, close_ts timestamp""",
    key=("round_seq", "tensor", "chunk"),
    dated_by="close_ts",
)
AVERAGING_PROBLEMS = Table(
    "quarantine/averaging",
    "round_seq bigint, model_id string, tensor string, reason string, close_ts timestamp",
    key=("round_seq", "model_id", "tensor"),
    dated_by="close_ts",
)
DEPLOYED_MODELS = Table(
    "deployed_models", f"{inputs.TENSORS.schema}, origin string", inputs.TENSORS.key
)
DEPLOYMENTS = Table(
    "deployments",
    f"model_id string, round_seq bigint, {NODE_COLUMNS}, base_model_id string",
    key=("model_id",),
)
INCOMPATIBLE_TENSORS = Table(
    "quarantine/averaged_tensors",
    "round_seq bigint, tensor string, reason string",
    key=("round_seq", "tensor"),
)
WEIGHTS_OUTBOX = outbox_table("averaged_weights", "seq bigint", dated_by="close_ts")
COMBINED_PARAMS = Table(
    "combined_params",
    f"""round_seq bigint, param string, {NODE_COLUMNS}, close_ts timestamp, n_nodes int, n_values int,
        n_votes int, value_kind string, number_value double, text_value string""",
    key=("round_seq", "param"),
    dated_by="close_ts",
)
PARAMS_OUTBOX = outbox_table("combined_params", "seq bigint", dated_by="close_ts")
ROUTED_PARAMS_OUTBOX = Table(
    "outbox/routed_params",
    f"""{NODE_COLUMNS}, kind string, round_seq bigint, copy_no int, target_ip string, topic string, n_params int,
        payload string""",
    key=(*NODE_KEYS, "kind", "round_seq", "copy_no"),
)
MODEL_CHECKPOINTS = Table(
    "model_checkpoints",
    f"{inputs.TENSORS.schema}, seq bigint, origin string",
    key=("seq", "tensor", "chunk"),
)
UNUSABLE_TENSORS = Table(
    "quarantine/received_tensors",
    "seq bigint, model_id string, tensor string, reason string",
    key=("seq", "tensor"),
)
ANNOTATIONS = Table(
    "annotations",
    """file_path string, line_no int, site_id string, split string, image_id string, class_id int,
       class_name string, cx double, cy double, w double, h double""",
    key=("file_path", "line_no"),
)
INVALID_LABEL_LINES = Table(
    "quarantine/label_lines",
    "file_path string, line_no int, line string, reason string",
    key=("file_path", "line_no"),
)
MODEL_SCORES = Table(
    "model_scores",
    "site_id string, model_id string, n_classes int, n_true bigint, n_hits bigint, map50 double",
    key=("site_id", "model_id"),
)
GATE_DECISIONS = Table(
    "gate_decisions",
    f"""{LOG_COLUMNS}, sender string, ts double, model_id string, roster_seq bigint, passes boolean,
        baseline double, decision string, score double, best_before double""",
    key=("seq",),
    dated_by="arrival_ts",
)
ACCEPTED_OUTBOX = Table(
    "outbox/accepted_models",
    f"""seq bigint, copy_no int, {NODE_COLUMNS}, arrival_ts timestamp, model_id string, target_ip string,
        topic string, payload string""",
    key=("seq", "copy_no"),
    dated_by="arrival_ts",
)
MODEL_REGISTRY = Table(
    "model_registry",
    f"""{NODE_COLUMNS}, model_id string, score double, accepted_seq bigint, baseline double,
        n_accepted bigint, n_rejected bigint""",
    key=NODE_KEYS,
    revisable=True,
)
VALIDATION_PREDICTIONS = Table(
    "predictions",
    f"{inputs.PREDICTIONS.schema}, device_id string, box_no int",
    key=(*NODE_KEYS, "image_id", "class_id", "box_no"),
)
AVERAGED_DETECTORS = Table(
    "averaged_detectors",
    f"{inputs.DETECTOR_WEIGHTS.schema}, model_id string",
    key=("model_id", "class_id"),
)
DETECTOR_SCORES = Table(
    "detector_scores", "model_id string, score double", key=("model_id",)
)
TURN_DECISIONS = Table(
    "turn_decisions",
    f"""{NODE_COLUMNS}, turn_no int, aggregator string, n_models int, score double, best_before double,
        accepted boolean, model_id string""",
    key=(*NODE_KEYS, "turn_no", "aggregator"),
)
TURN_OUTBOX = outbox_table(
    "detector_turns", "turn_no int", "kind string", "copy_no int"
)
FRESH_DECISIONS = Table(
    "fresh_decisions",
    f"""round_seq bigint, {NODE_COLUMNS}, close_ts timestamp, n_models int, decision string, score double,
        best_before double, model_id string""",
    key=("round_seq", "device_id"),
)
FRESH_OUTBOX = outbox_table("accepted_averages", "round_seq bigint")
CYCLE_TENSORS = Table("cycle_tensors", inputs.TENSORS.schema, inputs.TENSORS.key)
CYCLE_STANDINGS = Table(
    "cycle_standings",
    f"""{NODE_COLUMNS}, cycle_no int, n_offers int, offered_model_id string, offered_score double,
        publishes boolean, model_id string, score double""",
    key=(*NODE_KEYS, "cycle_no"),
)

# Learning

SCALERS = Table(
    "scalers",
    f"{NODE_COLUMNS}, feature_no int, n_rows bigint, mean_value double, scale double",
    key=(*NODE_KEYS, "feature_no"),
)
STANDARDISED_ROWS = Table(
    "standardised_rows", inputs.TRAINING_ROWS.schema, key=("row_id",)
)
_TUNING_RESULT_COLUMNS = """n_train bigint, n_test bigint, n_candidates int, min_samples_leaf int, n_estimators int,
                    max_depth int, cv_accuracy double, train_accuracy double, test_accuracy double"""
TUNED_NODES = Table(
    "tuned_nodes", f"{NODE_COLUMNS}, {_TUNING_RESULT_COLUMNS}", key=NODE_KEYS
)
TUNED_OUTBOX = outbox_table("tuned_params")
PIPELINE_SCORES = Table(
    "pipeline_scores",
    f"""{NODE_COLUMNS}, candidate_no int, params string, n_features int, n_train bigint, n_test bigint,
        cv_accuracy double, is_best boolean, train_accuracy double, test_accuracy double""",
    key=(*NODE_KEYS, "candidate_no"),
)
PIPELINE_OUTBOX = outbox_table("pipeline_params")
RETUNED_NODES = Table(
    "retuned_nodes",
    f"{NODE_COLUMNS}, seq bigint, {_TUNING_RESULT_COLUMNS}",
    key=("seq",),
)
RETUNED_OUTBOX = outbox_table("retuned_params", "seq bigint")
TUNING_WINNERS = Table(
    "tuning_winners",
    f"{NODE_COLUMNS}, round_no int, param string, n_nodes int, best_value int, site_mean double, cv_accuracy double",
    key=(*NODE_KEYS, "round_no", "param"),
)
TUNING_GRIDS = Table(
    "tuning_grids",
    "site_id string, round_no int, param_grid array<struct<param: string, choices: array<int>>>",
    key=("site_id", "round_no"),
)
SITE_MODELS = Table(
    "site_models",
    "site_id string, round_no int, classes array<int>, weights array<double>",
    key=("site_id", "round_no"),
)
TRAINING_LOSSES = Table(
    "training_losses",
    f"{NODE_COLUMNS}, round_no int, n_rows bigint, loss double, weight_norm double",
    key=(*NODE_KEYS, "round_no"),
)


def _build_column_ddl(names: Iterable[str], data_type: str) -> list[str]:
    return [f"{quote_identifier(name)} {data_type}" for name in names]
