"""Tests for the federated averaging cycle, using a stub model whose only tensor is its predicted box position."""

import json
from statistics import fmean

import pytest

from sitewarden.functions.predictors import DetectionResult
from sitewarden.jobs.cycle import weight_cycle
from sitewarden.jobs.detector_gates import detector_cycle, gate_averages
from sitewarden.operators import cycle, peers
from sitewarden.sources import inputs, outputs
from sitewarden.sources.outputs import CYCLE_STANDINGS, CYCLE_TENSORS
from tests.awkward_fleet import write_table
from tests.brute_force import federation
from tests.support import assert_dataframe_rows, collect_records

# The ground-truth box starts at x = 40. A predicted box of the same size matches if it starts within 6 pixels.
BASE_WEIGHTS = {
    "helped": {"a": 20.0, "b": 60.0},
    "harmed": {"a": 40.0, "b": 60.0},
    "gossip": {"a": 40.0, "b": 40.0, "c": 40.0},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("loop"))
    nodes, tensors, rosters = [], [], []
    for site, weights in BASE_WEIGHTS.items():
        roster = [[f"192.0.2.{n}", n, device] for n, device in enumerate(weights)]
        for ip, node_id, device in roster:
            node_key, model_id = {
                "site_id": site,
                "device_id": device,
            }, f"{site}-{device}"
            mode_config = {"run_mode": "federated", "central_id": 0}
            if site == "gossip":
                mode_config = {
                    "agg_targets": {"a": [1, 1, 9], "b": [9]}.get(device),
                    "min_peers": 3 if device == "c" else 2,
                }
            nodes.append(
                {
                    **node_key,
                    "ip": ip,
                    "node_id": node_id,
                    "base_model_id": model_id,
                    **mode_config,
                }
            )
            tensors += [
                {
                    "model_id": model_id,
                    "tensor": "at",
                    "chunk": chunk,
                    "dtype": "float32",
                    "shape": [2],
                    "float_values": [coordinate],
                }
                for chunk, coordinate in [(1, weights[device]), (0, 0.0), (0, 0.0)]
            ]
            payload = json.dumps([entry for entry in roster if entry[0] != ip])
            rosters.append(
                {
                    **node_key,
                    "seq": len(rosters),
                    "arrival_ts": 0,
                    "topic": "system/peers",
                    "payload": payload,
                }
            )
    image = {
        "image_id": "i",
        "height": 2,
        "width": 100,
        "channels": 1,
        "pixels": bytes(200),
    }
    tables = {
        inputs.NODES: nodes,
        inputs.TENSORS: tensors,
        inputs.MESSAGES: rosters,
        inputs.VALIDATION_IMAGES: [
            {"site_id": site, **image, **overrides}
            for site in BASE_WEIGHTS
            for overrides in ({}, {"image_id": "j", "pixels": b""})
        ],
        inputs.LABEL_FILES: [
            {
                "site_id": site,
                "file_path": f"{site}/labels/val/i.txt",
                "file_text": "0 0.5 0.5 0.2 1",
            }
            for site in BASE_WEIGHTS
        ],
    }
    for table, rows in tables.items():
        write_table(folder, table, rows)
    return folder


def test_links_respect_targets_roles_and_quorum(spark, folder):
    tables = inputs.Inputs(spark, folder)
    links = collect_records(
        cycle.links(
            tables.read(inputs.NODES),
            peers.logged_rosters(tables.read(inputs.MESSAGES)),
            "agg",
        )
    )
    links_by_site = {
        site: sorted(row.sender + row.device_id for row in links if row.site_id == site)
        for site in BASE_WEIGHTS
    }
    assert links_by_site["helped"] == ["aa", "ba"]
    assert links_by_site["gossip"] == ["ab", "ba", "bb", "ca", "cb"]


def test_nodes_accept_averaged_model_unless_it_scores_worse(spark, folder, out):
    def load_predictor(weights):
        top, left = weights["at"]
        return lambda image: DetectionResult(
            [0], [0.9], [(left, top, left + 20, top + len(image))]
        )

    weight_cycle(spark, folder, out, load_predictor, n_cycles=1)
    store = weight_cycle(spark, folder, out, load_predictor, n_cycles=2)
    model_scores = {
        (row.site_id, row.device_id, row.cycle_no): (row.model_id, row.score)
        for row in collect_records(store.read(CYCLE_STANDINGS))
    }
    assert [model_scores["helped", "b", n] for n in range(3)] == [
        ("helped-b", 0),
        ("cycle-1/helped/a", 1),
        ("cycle-2/helped/a", 1),
    ]
    assert [model_scores["harmed", "a", n] for n in range(3)] == [
        ("harmed-a", 1),
        ("harmed-a", 1),
        ("cycle-2/harmed/a", 1),
    ]
    averaged_weights = {
        row.model_id: row.float_values
        for row in collect_records(store.read(CYCLE_TENSORS))
        if row.chunk == 1
    }
    assert (
        averaged_weights["cycle-1/harmed/a"],
        averaged_weights["cycle-2/harmed/a"],
    ) == ([50], [45])


def test_detector_cycle_resumes_and_improves_local_detectors(spark, sample, out):
    detector_cycle(spark, sample.folder, out, n_turns=1)
    store = detector_cycle(spark, sample.folder, out)
    assert_dataframe_rows(
        store.read(outputs.TURN_DECISIONS), federation.federated_detector_cycle(sample)
    )
    decisions = collect_records(store.read(outputs.TURN_DECISIONS))
    outbox = collect_records(store.read(outputs.TURN_OUTBOX))
    first_score, last_score = (
        fmean(row.best_before for row in decisions if row.turn_no == turn_no)
        for turn_no in (1, 3)
    )
    assert 0.3 < first_score < last_score
    published_model_ids = {
        json.loads(row.payload)["agg_weights"] for row in outbox if row.kind == "train"
    }
    assert published_model_ids == {
        row.model_id for row in collect_records(store.read(outputs.AVERAGED_DETECTORS))
    }
    senders = {
        (row.site_id, row.device_id, row.turn_no - 1)
        for row in outbox
        if row.kind == "agg" and row.turn_no > 1
    }
    accepted_decisions = [row for row in decisions if row.accepted and row.turn_no < 3]
    assert senders == {
        (row.site_id, row.device_id, row.turn_no) for row in accepted_decisions
    }


def test_receivers_evaluate_each_round_average_and_republish_accepted_models(
    spark, sample, out
):
    store = gate_averages(spark, sample.folder, out)
    expected = federation.gate_fresh_averages(sample)
    assert {"accepted", "rejected", "no_quorum"} <= {row.decision for row in expected}
    assert_dataframe_rows(store.read(outputs.FRESH_DECISIONS), expected)
    expected_messages = [
        row.pick("round_seq", "device_id")
        for row in expected
        if row.decision == "accepted"
    ]
    assert_dataframe_rows(store.read(outputs.FRESH_OUTBOX), expected_messages)
    saved_df = spark.read.schema(inputs.DETECTOR_WEIGHTS.schema).parquet(
        f"{out}/{outputs.AVERAGED_DETECTORS.name}"
    )
    assert {len(row.kernel) for row in saved_df.collect()} == {27}
