"""Tests that dataset fusion avoids broadcasting datasets, rules and rosters through the driver.

These are far larger in memory than their file sizes suggest.
"""

import json
from datetime import UTC, datetime

import pytest

from sitewarden.operators import datasets, peers, recordings
from sitewarden.plans.messaging import stream_fuse_datasets
from sitewarden.session import materialize
from sitewarden.sources import outputs
from sitewarden.sources.inputs import MESSAGES, NODES, Inputs
from sitewarden.streaming.messaging import DatasetFusionStream
from tests.awkward_fleet import write_table
from tests.support import assert_dataframe_rows, get_physical_plan, with_settings

CAMERAS = ("cam1", "cam2", "cam3")
EXPECTED_FUSED_ROWS = [
    {"run_seq": 1, "row_no": n, "n_devices": 3, "n_flags": 3} for n in range(50)
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Build a synthetic message log for one node: a roster, a START command and three datasets."""

    def make_dataset_message(camera):
        rows = [
            {"ts": f"2026-03-02 00:00:{second:02}", f"fall_{camera}": 1}
            for second in range(50)
        ]
        return "192_0_2_1/dataset", {"id": camera, "ts": 1.0, "labelled_df": rows}

    folder = str(tmp_path_factory.mktemp("log"))
    node = {"site_id": "yard", "device_id": "cam1"}
    system_messages = [
        ("system/peers", [["192.0.2.2", 2, "cam2"]]),
        ("system/control", {"command": "START"}),
    ]
    messages = [
        {
            **node,
            "seq": seq,
            "arrival_ts": seq,
            "topic": topic,
            "payload": json.dumps(body),
        }
        for seq, (topic, body) in enumerate(
            [*system_messages, *map(make_dataset_message, CAMERAS)]
        )
    ]
    write_table(folder, MESSAGES, messages)
    write_table(folder, NODES, [node])
    return Inputs(spark, folder)


@pytest.fixture(scope="module")
def held(inputs):
    messages_df = inputs.read(MESSAGES)
    return materialize(
        datasets.get_latest_datasets(
            datasets.extract_dataset_headers(messages_df),
            recordings.commands(messages_df),
        )
    )


def test_exploded_rows_and_rules_are_not_broadcast(inputs, held):
    rows_df = datasets.ready_rows(inputs.read(MESSAGES), held)
    assert "Broadcast" not in get_physical_plan(rows_df)
    fused_df = datasets.fuse_datasets(materialize(rows_df), inputs.read(NODES))
    assert "Broadcast" not in get_physical_plan(fused_df)
    assert_dataframe_rows(fused_df, EXPECTED_FUSED_ROWS)


def test_recomputing_statuses_with_rosters_does_not_broadcast(inputs, held):
    messages_df = inputs.read(MESSAGES)
    nodes_df = inputs.read(NODES)
    fused_df = datasets.fuse_datasets(datasets.ready_rows(messages_df, held), nodes_df)
    statuses_df = datasets.recompute_statuses_with_rosters(
        fused_df, held, peers.logged_rosters(messages_df), nodes_df
    )
    assert "Broadcast" not in get_physical_plan(statuses_df)
    assert_dataframe_rows(
        statuses_df,
        [{**row, "roster_seq": 0, "n_known": 2} for row in EXPECTED_FUSED_ROWS],
    )


def test_stream_does_not_broadcast_reloaded_datasets(spark, inputs, monkeypatch):
    captured_dfs = []
    original_ready_rows = datasets.ready_rows
    monkeypatch.setattr(
        datasets,
        "ready_rows",
        lambda *args: captured_dfs.append(original_ready_rows(*args))
        or captured_dfs[-1],
    )
    assert_dataframe_rows(
        stream_fuse_datasets(spark, inputs.folder), EXPECTED_FUSED_ROWS
    )
    assert (
        "Generate" not in get_physical_plan(captured_dfs[-1]).partition("Broadcast")[2]
    )


def test_stream_fuses_and_updates_recording_without_broadcast(
    spark, inputs, tmp_path, out
):
    # A second synthetic dataset for cam2 that covers only the first 20 of the 50 timestamps.
    rows = [
        {"ts": f"2026-03-02 00:00:{second:02}", "fall_cam2": 0} for second in range(20)
    ]
    payload = json.dumps({"id": "cam2", "ts": 2.0, "labelled_df": rows})
    newer_message = (
        5,
        "yard",
        "cam1",
        datetime(2026, 3, 9, tzinfo=UTC),
        "192_0_2_2/dataset",
        payload,
    )
    stream = DatasetFusionStream(spark, str(tmp_path / "feed"), out, inputs.folder)
    # This limit leaves join strategy selection unchanged but makes any broadcast fail.
    with with_settings(spark, {"spark.sql.maxBroadcastTableSize": "1b"}):
        inputs.read(MESSAGES).write.parquet(stream.feed_dir)
        stream.catch_up()
        assert_dataframe_rows(
            stream.store.read(outputs.FUSED_DATASETS), EXPECTED_FUSED_ROWS
        )
        spark.createDataFrame([newer_message], MESSAGES.schema).write.parquet(
            stream.feed_dir, mode="append"
        )
        assert_dataframe_rows(
            stream.finish().read(outputs.FUSED_DATASETS),
            [{**row, "n_flags": 2} for row in EXPECTED_FUSED_ROWS[:20]],
        )
