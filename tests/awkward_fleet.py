"""Generate a small random fleet dataset with many ties, boundary values and malformed rows.

All data, including the IP addresses and the deliberately corrupted payloads, is synthetic.
Timestamps lie on a coarse grid around midnight, so they often tie and cross every kind of time bucket boundary.
"""

import json
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from sitewarden.sources import inputs
from tests.brute_force.cameras import format_timestamp
from tests.brute_force.fleet import MICROS_PER_SECOND

NAN, INF = float("nan"), float("inf")
MIDNIGHT_US = int(datetime(2026, 3, 8, tzinfo=UTC).timestamp()) * MICROS_PER_SECOND

CAMERAS = ["cam1", "cam2", "cam3"]
SITES = {
    "north": [*CAMERAS, "ir1"],
    "007": CAMERAS,
    "a/b c=é": ["cam1", "cam2"],
    "": ["cam1", "Cam2", "cam.3"],
}
NODES = [
    {"site_id": site, "device_id": device}
    for site, devices in SITES.items()
    for device in devices
]
ADDRESSES = [f"192.0.2.{n}" for n in (1, 2, 10, 11)]
LABELS = ["UP", "DOWN", "PÁTIO", "up", "A_B"]
MODELS = [f"m{n}" for n in range(8)]
PARAMS = ["min_samples_leaf", "n_estimators", "max_depth"]


class EdgeCaseRandom(random.Random):
    """Random generator that mixes occasional edge cases into typical values."""

    def mostly(self, default, *edge_cases, rate=0.15):
        return self.choice(edge_cases) if self.random() < rate else default

    def several(self, factory, max_count, min_count=0):
        return [factory() for _ in range(self.randint(min_count, max_count))]

    def time(self, seconds=45, step_us=MICROS_PER_SECOND // 2):
        return (
            MIDNIGHT_US
            + self.randint(
                -seconds * MICROS_PER_SECOND // step_us,
                seconds * MICROS_PER_SECOND // step_us,
            )
            * step_us
        )

    def clock(self, arrival_ts):
        return float(
            arrival_ts // MICROS_PER_SECOND - self.mostly(0, 5, 20, 60, rate=0.4)
        )

    def numbered(self, rows, id_column="seq"):
        self.shuffle(rows)
        return [{id_column: index - 3, **row} for index, row in enumerate(rows)]

    def with_repeats(self, rows):
        return rows + self.sample(rows, len(rows) // 10)

    def log(self, rows_per_node, row_factory):
        arrivals = [(node, self.time()) for node in NODES for _ in range(rows_per_node)]
        return [
            {**node, "arrival_ts": arrival_ts, **row_factory(node, arrival_ts)}
            for node, arrival_ts in arrivals
        ]


def write_edge_case_fleet(output_dir, seed=1):
    """Generate all input tables and write them to ``output_dir``."""
    dice = EdgeCaseRandom(seed)
    generators = {
        inputs.DETECTIONS: _generate_detections,
        inputs.FRAMES: _generate_frames,
        inputs.POSE_RESULTS: _generate_pose_results,
        inputs.ROI_UPLOADS: _generate_roi_uploads,
        inputs.NODES: _generate_nodes,
        inputs.MESSAGES: _messages,
        inputs.ANNOUNCEMENTS: _generate_announcements,
        inputs.MODEL_UPDATES: _generate_model_updates,
        inputs.TENSORS: _generate_tensors,
        inputs.TRAINING_ROWS: _generate_training_rows,
        inputs.LABEL_FILES: _generate_label_files,
        inputs.PREDICTIONS: _generate_predictions,
        inputs.VALIDATION_IMAGES: _generate_validation_images,
        inputs.DETECTOR_WEIGHTS: _generate_detector_weights,
    }
    for table, generate_rows in generators.items():
        write_table(output_dir, table, generate_rows(dice))


def write_table(output_dir, table, rows):
    """Write a list of dicts to Parquet using the input table's schema. Missing fields are written as null."""
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(table.struct)),
        f"{output_dir}/{table.name}.parquet",
    )


def _generate_pose(dice):
    def make_keypoint():
        x, y = dice.choice(
            [
                (0.0, 0.0),
                (0.0, 0.0),
                (30.0, 40.0),
                (0.0, 30.0),
                (0.0, 40.0),
                (60.0, 80.0),
                (150.0, 0.0),
            ]
        )
        edge_cases = (
            [x, y],
            [x],
            [],
            None,
            [NAN, y, 0.9],
            [x, None, 0.9],
            [x, y, NAN],
            [x, y, None],
            [INF, y, 1.0],
        )
        return dice.mostly(
            [x, y, dice.mostly(0.9, 0.001, 0.0009, rate=0.06)], *edge_cases, rate=0.06
        )

    return dice.mostly(
        [make_keypoint() for _ in range(dice.mostly(17, 16, 18, 0, rate=0.06))],
        None,
        rate=0.02,
    )


def _generate_detections(dice):
    def choose_label_type(ts):
        is_near_midnight = abs(ts - MIDNIGHT_US) < 3 * MICROS_PER_SECOND
        return (
            dice.mostly("person", "Person", None)
            if is_near_midnight
            else dice.mostly("none", "person", rate=0.04)
        )

    def make_detection(node):
        ts = dice.mostly(
            dice.time(8, MICROS_PER_SECOND // 4), dice.time(400, MICROS_PER_SECOND // 4)
        ) + dice.mostly(0, 1, -1)
        x = dice.choice([10, 700, 1500, 1600, 1900, 1920])
        y = dice.choice([10, 100, 500, 1000, 1080])
        box = {"x1": x - 5, "y1": y - 5, "x2": x + dice.mostly(5, 4, 6), "y2": y + 5}
        return {
            **node,
            "ts": ts,
            "arrival_ts": ts
            + dice.mostly(
                MICROS_PER_SECOND,
                -MICROS_PER_SECOND,
                30 * MICROS_PER_SECOND,
                60 * MICROS_PER_SECOND,
                60 * MICROS_PER_SECOND + 1,
                10**9,
                rate=0.5,
            ),
            "roi_id": dice.mostly(1, 2, None),
            "label_type": choose_label_type(ts),
            "confidence": dice.mostly(0.9, 0.5, 0.6, 0.4999, NAN, None, INF, rate=0.3),
            "bbox_coords": dice.mostly(
                box, None, {**box, "y1": None}, dict.fromkeys(box, 2**31 - 1), rate=0.06
            ),
            "keypoints": _generate_pose(dice),
        }

    return dice.with_repeats(
        dice.numbered([make_detection(node) for node in NODES for _ in range(90)])
    )


def _generate_frames(dice):
    def make_frame(node):
        height, width, channels = dice.choice(
            [(6, 8, 1), (3, 5, 3), (1, 1, 1), (13, 17, 2)]
        )
        pixels = dice.randbytes(height * width * channels)
        return {
            **node,
            "ts": dice.time(45, MICROS_PER_SECOND // 10),
            "height": dice.mostly(height, 0, None, 2**31 - 1, rate=0.05),
            "width": dice.mostly(width, -1, 2**31 - 1, rate=0.05),
            "channels": channels,
            "pixels": dice.mostly(
                pixels, None, b"", pixels[1:], bytes(len(pixels)), rate=0.4
            ),
        }

    return dice.numbered(
        [make_frame(node) for node in NODES for _ in range(120)], "frame_id"
    )


def _generate_pose_results(dice):
    def make_box():
        x = dice.choice([-0.9, 4.5, 1492.7, 1895.2])
        y = dice.choice([2.5, 95.5, 500.0])
        edge_cases = (
            None,
            [x, y, x],
            [x, y, x, y, x],
            [NAN, y, x, y],
            [x, None, x, y],
            [2.0**31, y, x, y],
            [2.0**31 - 1] * 4,
        )
        return dice.mostly([x, y, x + 10, y + 8], *edge_cases)

    def make_result(frame_id, roi_id):
        n_boxes = dice.randint(0, 2)
        factories = {
            "cls": lambda: dice.mostly(0, 1, None),
            "conf": lambda: dice.mostly(0.8, NAN, None),
            "xyxy": make_box,
            "keypoints": lambda: _generate_pose(dice),
        }
        arrays = {
            name: [factory() for _ in range(dice.mostly(n_boxes, 1, 3, rate=0.05))]
            for name, factory in factories.items()
        }
        arrays = {
            name: dice.mostly(values, None, rate=0.03)
            for name, values in arrays.items()
        }
        return {"frame_id": frame_id, "roi_id": roi_id, **arrays}

    frame_ids = range(-10, 120 * len(NODES))
    return dice.with_repeats(
        [
            make_result(frame_id, roi_id)
            for frame_id in frame_ids
            for roi_id in (1, 2)
            if dice.random() < 0.6
        ]
    )


def _generate_roi_uploads(dice):
    def make_roi():
        bounds = {
            "x1": dice.randint(-2, 5),
            "x2": dice.randint(3, 12),
            "y1": dice.randint(-2, 3),
            "y2": dice.randint(2, 9),
        }
        return dice.mostly({"roi_name": "gate", **bounds}, None, {**bounds, "x2": None})

    return dice.numbered(
        dice.log(
            5,
            lambda node, arrival_ts: {
                "rois": dice.mostly(dice.several(make_roi, 3), None)
            },
        )
    )


def _generate_nodes(dice):
    def make_local_rule():
        area = {"x1": dice.mostly(10, None), "x2": 1600, "y1": 100, "y2": 1080}
        pose = {
            "point_a": dice.mostly(9, 17, -1, None),
            "point_b": 10,
            "max_dist": dice.mostly(50.0, NAN, None, INF),
        }
        rule = {
            "label": dice.mostly(dice.choice(LABELS), None),
            "label_type": dice.choice(["person", "none", None, None]),
            "confidence_min": dice.mostly(None, 0.5, 0.6, NAN, rate=0.4),
            "area": dice.mostly(None, area, rate=0.4),
            "pose": dice.mostly(None, pose, rate=0.4),
        }
        return dice.mostly(rule, None, rate=0.05)

    def make_requirement():
        requirement = {
            "device_id": dice.mostly(dice.choice(CAMERAS), "cam9", None),
            "required": dice.choice([0, 1, 1, None, 2]),
        }
        return dice.mostly(requirement, None, rate=0.05)

    def make_global_rule():
        rule = {
            "rule_name": dice.mostly(f"Alert {dice.randint(1, 9)}", None, "SAFE"),
            "label": dice.mostly(dice.choice(LABELS), None),
            "priority": dice.mostly(dice.randint(-1, 2), 999, 998, None),
            "needs": dice.mostly(
                dice.several(make_requirement, 2, 1), None, [], rate=0.05
            ),
        }
        return dice.mostly(rule, None, rate=0.05)

    def make_targets():
        return dice.mostly(
            dice.several(lambda: dice.mostly(dice.randint(0, 3), None), 4, 1), None, []
        )

    def make_param_grid():
        entries = [
            {
                "param": name,
                "choices": [dice.randint(2, 6), dice.mostly(3, 0, None, 50, rate=0.4)],
            }
            for name in PARAMS
        ]
        edge_cases = [
            None,
            {"choices": [1]},
            {"param": "Zeta", "choices": [7, 7]},
            {"param": "max_depth", "choices": [4]},
        ]
        return dice.mostly(
            entries + dice.sample(edge_cases, 2),
            None,
            [],
            [*entries, {"param": "x"}],
            entries[:2],
            rate=0.3,
        )

    def make_node(node_key):
        topic_filters = [
            "#",
            "+/agg",
            "+/+",
            "system/control/#",
            "system/+/#",
            "+/#/x",
            "system/peers",
            "",
            "+",
            "sy.tem/#",
            None,
        ]
        return {
            **node_key,
            "ip": dice.choice(ADDRESSES),
            "node_id": dice.mostly(dice.randint(0, 1), None),
            "run_mode": dice.choice(
                ["gossip", "gossip", "federated", "federated", "Federated", None]
            ),
            "central_id": dice.mostly(0, None),
            "min_peers": dice.choice([0, 1, 2, None, -1]),
            "agg_targets": make_targets(),
            "train_targets": make_targets(),
            "frame_width": (
                8 if node_key["device_id"] == "ir1" else dice.mostly(8, 7, 0, None)
            ),
            "frame_height": dice.mostly(6, 5),
            "base_model_id": dice.mostly(dice.choice(MODELS), None, "unknown"),
            "subscriptions": dice.mostly(dice.choices(topic_filters, k=4), None),
            "local_rules": dice.mostly(
                dice.several(make_local_rule, 8, 3), None, [], rate=0.1
            ),
            "global_rules": dice.mostly(
                dice.several(make_global_rule, 8, 3), None, rate=0.1
            ),
            "param_grid": make_param_grid(),
        }

    return [
        make_node(node_key)
        for node_key in [*NODES[:-1], {"site_id": "idle", "device_id": "cam1"}]
    ]


def _messages(dice):
    def make_params_json():
        edge_cases = [
            *r'10.0 1e1 2.5 0.5 -3 0 true false null "10" "true" "1\n" [1] {} 1e15'.split(),
            "9" * 25,
        ]
        extra_names = dice.sample(["classifier__max_depth", "Other", "", "a.b"], 1)
        names = [f"classifier__{name}" for name in PARAMS] + extra_names
        members = [
            f'"{name}": {dice.mostly(dice.choice("234"), "10", *edge_cases, rate=0.3)}'
            for name in names
        ]
        return "{" + ", ".join(members) + "}"

    def make_dataset_row(sender):
        ts_text = format_timestamp(dice.time(1, MICROS_PER_SECOND // 4), " ")
        ts_edge_cases = (
            "NaT",
            None,
            5,
            ts_text[:19],
            ts_text + "999",
            ts_text + "9999",
            ts_text + "\n",
            "2026-02-30 00:00:00",
            ts_text[:17] + "60",
        )
        flags = {
            f"{label}_{sender}": dice.mostly(
                dice.randint(0, 1), 1.0, 2, "1", True, None
            )
            for label in dice.sample(LABELS, 3)
        }
        row = {
            "ts": dice.mostly(ts_text, *ts_edge_cases),
            **flags,
            **dice.mostly({}, {f"_{sender}": 1}, {"UP_cam9": 1}),
        }
        return dice.mostly(row, None, 7, [row], rate=0.05)

    def make_envelope(kind, body_field, sender, arrival_ts, body):
        fields = {
            "id": dice.mostly(json.dumps(sender), "null", "7", rate=0.04),
            "ts": dice.mostly(
                repr(dice.clock(arrival_ts) + dice.mostly(0, 0.1234565)),
                '"5"',
                "true",
                "-1",
                "5e9",
                "1e999",
                rate=0.08,
            ),
            body_field: dice.mostly(body, "null", "[]", "{}", '"[1]"', rate=0.06),
        }
        duplicate_member = dice.mostly("", '"id": 0, ')
        members = ", ".join(f'"{name}": {value}' for name, value in fields.items())
        return (
            f"{dice.choice(ADDRESSES).replace('.', '_')}/{kind}",
            "{" + duplicate_member + members + "}",
        )

    def make_command():
        interval = dice.mostly(
            dice.choice([1, 1.1, 2.5]), 0, -1, "2", True, 1e-9, 1e300
        )
        config = {
            "save_interval": interval,
            "max_saves": dice.mostly(dice.choice([2, 30]), 0, 3.0, "3", 10**9),
        }
        name = dice.mostly(dice.choice(["START", "START", "STOP"]), "start", None, 1)
        topic = dice.choice(["system/control", "system/control/", "system/control/all"])
        return topic, json.dumps(
            {"command": name, "config": dice.mostly(config, None, [config])}
        )

    def make_peer():
        ip = dice.choice(ADDRESSES)
        edge_cases = (
            None,
            [ip],
            [ip, "1", "cam1"],
            [ip, 1.0, "cam1"],
            [ip, -1, "cam1"],
            [ip, 1, None],
            [ip, 1, "cam1", 0],
            {},
        )
        return dice.mostly([ip, dice.randint(0, 3), dice.choice(CAMERAS)], *edge_cases)

    def make_message(node, arrival_ts):
        sender = dice.mostly(dice.choice(CAMERAS), node["device_id"], "cam_1", rate=0.1)
        rows = dice.several(lambda: make_dataset_row(sender), 8, 3)
        candidates = [
            make_envelope(
                "agg",
                "trained_params",
                dice.choice(ADDRESSES),
                arrival_ts,
                make_params_json(),
            ),
            make_envelope(
                "train",
                "agg_params",
                dice.choice(ADDRESSES),
                arrival_ts,
                make_params_json(),
            ),
            make_envelope(
                "dataset", "labelled_df", sender, arrival_ts, json.dumps(rows)
            ),
            make_command(),
            ("system/peers", json.dumps(dice.several(make_peer, 5))),
        ]
        topic, payload = dice.choices(candidates, weights=[8, 2, 8, 1.5, 2])[0]
        corrupted_payloads = (
            None,
            "",
            payload[:-1],
            payload + " x",
            payload * 2,
            payload + "]",
            f"{payload},1",
            f"[{payload}]",
            "null",
            payload.replace('"', "'"),
            f" {payload}\n",
        )
        unexpected_topics = (
            "agg",
            "/agg",
            "a/b/agg",
            "x/agg/",
            "x/AGG",
            "system/controller",
            "system/peers/",
            "system",
            "",
        )
        return {
            "topic": dice.mostly(topic, *unexpected_topics, rate=0.05),
            "payload": dice.mostly(payload, *corrupted_payloads, rate=0.08),
        }

    return dice.numbered(dice.with_repeats(dice.log(80, make_message)))


def _generate_announcements(dice):
    def make_announcement(node, arrival_ts):
        port = dice.mostly("2884", "02884", "1", "x", "1234567890", "٣")
        node_id = dice.choice(["2", "10"])
        tokens = [
            dice.mostly("hello", "hi", "hive", "HI"),
            port,
            node_id,
            dice.mostly("cam1", "câmara", "Z", "a\u00a0b"),
        ]
        text = dice.mostly(" ", "\t", "  ", "\x0b", "\u00a0").join(tokens)
        edge_cases = (None, "", f" {text}", f"{text}\n", f"{text} more", "hello 1 2")
        return {
            "source_ip": dice.choice(ADDRESSES),
            "datagram": dice.mostly(text, *edge_cases),
        }

    return dice.numbered(dice.log(30, make_announcement))


def _generate_model_updates(dice):
    def make_update(node, arrival_ts):
        return {
            "kind": dice.mostly(dice.choice(["agg", "train"]), "AGG", rate=0.03),
            "sender": dice.mostly(dice.choice(ADDRESSES), None, "", rate=0.05),
            "ts": dice.mostly(
                dice.clock(arrival_ts), None, NAN, INF, -INF, 0.0, rate=0.08
            ),
            "model_id": dice.mostly(dice.choice(MODELS), None, "unknown"),
        }

    return dice.numbered(dice.with_repeats(dice.log(70, make_update)))


def _generate_tensors(dice):
    def make_chunk(model_id, tensor, chunk_index):
        size = dice.mostly(3, 2, rate=0.04)
        float_values = [
            dice.mostly(dice.gauss(0, 1), NAN, None, INF, 3e38, rate=0.06)
            for _ in range(size)
        ]
        is_integer = dice.mostly(tensor == "steps", True, False, rate=0.06)
        return {
            "model_id": model_id,
            "tensor": tensor,
            "chunk": chunk_index,
            "dtype": "int64" if is_integer else dice.choice(["float32", "float16"]),
            "shape": dice.mostly([2, 3], [3, 2], [], [None], rate=0.06),
            "float_values": (
                None if is_integer else dice.mostly(float_values, None, rate=0.03)
            ),
            "int_values": (
                dice.mostly([2**53 + dice.randint(1, 9), None], None)
                if is_integer
                else None
            ),
        }

    chunk_keys = [("weight", 0), ("weight", 1), ("bias", 0), ("gain", 0), ("steps", 0)]
    return dice.with_repeats(
        [
            make_chunk(model, *key)
            for model in MODELS
            for key in chunk_keys
            if dice.random() < 0.85
        ]
    )


def _generate_training_rows(dice):
    def make_sample(node, classes):
        target = dice.choice(classes)
        features = [
            dice.gauss(classes.index(target), 0.7) * 10**power for power in range(-4, 8)
        ] + [0.1]
        edge_cases = (
            None,
            features[1:],
            [NAN, *features[1:]],
            [None, *features[1:]],
            [INF, *features[1:]],
            [*features, 1.0],
        )
        return {
            **node,
            "features": dice.mostly(features, *edge_cases, rate=0.05),
            "target_class": dice.mostly(target, None, rate=0.02),
        }

    dataset_specs = [
        (90, [0, 1, 2]),
        (60, [0, 1]),
        (20, [2]),
        (3, [0, 7]),
        (50, [-4, 1_000_000]),
        (14, [0, 1]),
        (1, [0]),
        (40, [5]),
    ]
    rows = [
        make_sample(node, classes)
        for node, (n_rows, classes) in zip(NODES, dataset_specs, strict=False)
        for _ in range(n_rows)
    ]
    return dice.numbered(rows, "row_id")


def _generate_box(dice):
    return dice.choice([0.25, 0.3125, 0.375, 0.75]), 0.5, dice.choice([0.25, 0.5]), 0.25


def _generate_label_files(dice):
    def make_label_line():
        text = " ".join(
            map(str, [dice.mostly(dice.randint(0, 2), "01", 9), *_generate_box(dice)])
        )
        edge_cases = [
            "",
            " \r",
            f"\t{text} \r",
            f"{text} 1",
            f"-{text}",
            text.replace(".", ","),
            "1 .5 5e-1 1. 25E-2",
            "1 0.5 0.5 0 0.1",
        ]
        return dice.mostly(
            text,
            *edge_cases,
            "1 1.5 0.5 0.1 0.1",
            "1 NaN 0.5 0.1 0.1",
            "1 0.5d 0.5 0.1 0.1",
            "1 +0.5 0.5 0.1 0.1",
            rate=0.3,
        )

    class_names_json = {
        "north": '{"0": "crate", "1": 5, "2": "old", "2": "pallet"}',
        "007": '{"0": "cut',
    }
    rows = [
        {"file_path": f"{site}/names.json", "site_id": site, "file_text": text}
        for site, text in class_names_json.items()
    ]
    folders = [
        "labels/val",
        "labels/train",
        "old/labels/val",
        "labels/val/deep",
        "labels/",
        "Labels/val",
    ]
    for site in list(SITES)[:3]:
        for path in (
            f"{site}/{folder}/{filename}"
            for folder in folders
            for filename in ("a.txt", "b.txt", "c.txt", ".txt", "a.TXT")
        ):
            rows.append(
                {
                    "file_path": path,
                    "site_id": site,
                    "file_text": dice.mostly(
                        "\n".join(dice.several(make_label_line, 6)), None, rate=0.05
                    ),
                }
            )
    return rows


def _generate_predictions(dice):
    def make_prediction(site, model):
        box = dict(zip(("cx", "cy", "w", "h"), _generate_box(dice), strict=True))
        values = {
            "class_id": dice.randint(0, 3),
            **box,
            "confidence": dice.choice([0.1, 0.3, 0.3, 0.7, 0.9, 1.5, 0.0, -0.2]),
        }
        invalid_overrides = dice.mostly(
            {},
            {"class_id": None},
            {"cx": NAN},
            {"w": 0.0},
            {"w": -0.25, "h": -0.25},
            {"confidence": None},
        )
        return {
            "site_id": site,
            "model_id": model,
            "image_id": dice.choice("abcz"),
            **values,
            **invalid_overrides,
        }

    rows = [
        make_prediction(site, model)
        for site in SITES
        for model in MODELS[:6]
        for _ in range(30)
    ]
    return dice.numbered(
        [*rows, {"site_id": "north", "model_id": MODELS[6], "image_id": "a"}]
    )


def _generate_validation_images(dice):
    def make_image(site, image_id):
        height, width, channels = dice.choice(
            [(6, 8, 3), (9, 5, 3), (1, 1, 3), (4, 4, 1)]
        )
        pixels = dice.randbytes(height * width * channels)
        dimensions = {
            "height": dice.mostly(height, None, rate=0.1),
            "width": width,
            "channels": channels,
        }
        return {
            "site_id": site,
            "image_id": image_id,
            **dimensions,
            "pixels": dice.mostly(pixels, None, pixels[1:]),
        }

    return dice.with_repeats(
        [make_image(site, image_id) for site in SITES for image_id in "abcdef"]
    )


def _generate_detector_weights(dice):
    def make_weights(node, class_id):
        kernel = [dice.gauss(0, 1) for _ in range(27)]
        edge_cases = (None, kernel[1:], [NAN, *kernel[1:]], [None, *kernel[1:]])
        bias = dice.mostly(-sum(kernel) / 2, None, INF, -99.0, 99.0)
        return {
            **node,
            "class_id": class_id,
            "kernel": dice.mostly(kernel, *edge_cases),
            "bias": bias,
        }

    return dice.with_repeats(
        [make_weights(node, class_id) for node in NODES[:-1] for class_id in (0, 2, 10)]
    )
