"""Batch jobs that were stopped in mid-write and run again leave every table whole: results, quarantine and outbox."""

import json
import random
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sitewarden.jobs import cameras, federation, messaging, safety
from sitewarden.operators import regions
from sitewarden.operators.arrivals import MAX_DELAY, split_into_periods
from sitewarden.rules import RuleFileError, load_site_rules, shipped_file
from sitewarden.sources import inputs, outputs
from sitewarden.streaming.safety import SiteStatusStream
from tests import table_checks
from tests.awkward_fleet import write_table
from tests.brute_force import cameras as slow_cameras
from tests.brute_force import federation as slow_federation
from tests.brute_force import safety as slow_safety
from tests.brute_force.fleet import (
    MICROS_PER_SECOND,
    Fleet,
    group_by_node,
    group_by,
    sort_by_arrival,
    node_of,
)
from tests.support import (
    assert_dataframe_rows,
    get_scanned_day_partitions,
    collect_records,
    run_concurrently,
)
from tests.table_checks import LABELLED, STATUSES

# Each job, how many of its writes succeed before it is stopped, and what its tables must hold in the end.
RERUN_CASES = {
    cameras.record_detections: (0, table_checks.check_raw_recordings),
    safety.label_and_store: (0, table_checks.check_raw_and_labelled),
    safety.site_status: (0, table_checks.check_statuses),
    safety.recordings_to_status: (1, table_checks.check_whole_flow),
    safety.alarm_telemetry: (0, table_checks.check_telemetry),
    messaging.ingest_messages: (2, table_checks.check_intake),
    messaging.discover_peers: (0, table_checks.check_discovery),
    messaging.publish_datasets: (0, table_checks.check_published_datasets),
    messaging.fuse_datasets: (0, table_checks.check_fused_datasets),
    federation.average_weights: (3, table_checks.check_averaged_weights),
    federation.aggregate_params: (0, table_checks.check_combined_params),
    federation.save_checkpoints: (0, table_checks.check_checkpoints),
    federation.gate_models: (1, table_checks.check_gate),
}


@pytest.fixture(scope="module")
def stores(request, spark, awkward, faults, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")

    def stop_and_rerun(job):
        folder = str(root / job.__name__)
        with faults.breaking(folder, after=RERUN_CASES[job][0]):
            job(spark, awkward.folder, folder)
        return job(spark, awkward.folder, folder)

    yield from run_concurrently(request, "job", stop_and_rerun)


@pytest.mark.parametrize("job", RERUN_CASES)
def test_a_rerun_after_a_stop_loses_and_repeats_nothing(job, stores, awkward):
    RERUN_CASES[job][1](stores[job].result(), awkward)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (cameras.record_detections, outputs.RAW_RECORDINGS),
        (safety.label_and_store, outputs.RAW_DETECTIONS),
        (safety.label_and_store, LABELLED),
        (messaging.fuse_datasets, outputs.FUSED_DATASETS),
    ],
)
def test_tables_have_few_files_a_day_in_which_each_cameras_rows_lie_together(
    job, table, stores
):
    loads = defaultdict(list)
    for file in sorted(
        Path(stores[job].result().root, table.name).rglob("utc_day=*/part-*")
    ):
        loads[file.parent, file.name.split("-")[2]].append(file)
    assert loads
    for files in loads.values():
        cameras_in_order = [
            node_of(row)
            for file in files
            for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert cameras_in_order == sorted(cameras_in_order) and len(files) <= 3


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (safety.site_status, STATUSES),
        (safety.alarm_telemetry, outputs.TELEMETRY),
        (messaging.ingest_messages, outputs.TYPED_MESSAGES["agg"]),
        (federation.average_weights, outputs.AVERAGED_MODELS),
        (federation.aggregate_params, outputs.PARAMS_OUTBOX),
        (federation.gate_models, outputs.GATE_DECISIONS),
    ],
)
def test_one_day_of_a_table_can_be_read_alone(job, table, stores):
    table_checks.check_day_partition_pruning(stores[job].result(), table)


@pytest.mark.parametrize("is_streamed", [False, True])
def test_merging_one_days_late_detection_scans_only_that_day(
    spark, tmp_path, out, monkeypatch, is_streamed
):
    ticks = [
        (f"cam{n}", day * 86_400 * MICROS_PER_SECOND + n, 0)
        for day in range(4)
        for n in (1, 2, 3)
    ]
    rows = [
        {
            "seq": seq,
            "site_id": "yard",
            "device_id": camera,
            "ts": time,
            "arrival_ts": time + delay,
        }
        for seq, (camera, time, delay) in enumerate(
            [*ticks, ("cam3", 2 * 86_400 * MICROS_PER_SECOND, 900 * MICROS_PER_SECOND)]
        )
    ]
    (folder := tmp_path / "in").mkdir()
    write_table(folder, inputs.DETECTIONS, rows)
    if is_streamed:
        SiteStatusStream(spark, str(folder), out).finish()
    else:
        safety.site_status(spark, str(folder), out, max_delay=MAX_DELAY)
    scanned, materialize = set(), safety.materialize
    monkeypatch.setattr(
        safety,
        "materialize",
        lambda rows: scanned.update(get_scanned_day_partitions(rows))
        or materialize(rows),
    )
    store = safety.merge_late_detections(spark, str(folder), out)
    assert scanned == {"1970-01-03"}
    assert_dataframe_rows(
        store.read(STATUSES), [{"cam3_seq": seq} for seq in (2, 5, 12, 11)]
    )
    table_checks.check_day_partition_pruning(store, STATUSES)


def test_a_known_clock_offset_is_found_and_fusion_works_on_the_corrected_detections(
    spark, tmp_path, out
):
    dice = random.Random(0)
    offsets = {"cam1": 0, "cam2": 7 * MICROS_PER_SECOND, "cam3": -4 * MICROS_PER_SECOND}
    scenes = [
        {"label_type": dice.choice(["person", "none"]), "at": 2 * n * MICROS_PER_SECOND}
        for n in range(400)
    ]
    in_zone = {
        "site_id": "yard",
        "arrival_ts": 0,
        "bbox_coords": {"x1": 50, "y1": 50, "x2": 60, "y2": 60},
    }
    rows = [
        {**scene, "device_id": name, "ts": scene["at"] + offsets[name]}
        for name in offsets
        for scene in scenes
    ]
    write_table(
        tmp_path,
        inputs.DETECTIONS,
        [{**row, **in_zone, "seq": seq} for seq, row in enumerate(rows)],
    )
    store = safety.align_clocks(
        spark, str(tmp_path), out, shift_step=timedelta(seconds=1)
    )
    found = [
        {"device_id": name, "shift_ms": -offsets[name] // 1000, "n_agree": 400}
        for name in ("cam2", "cam3")
    ]
    assert_dataframe_rows(store.read(outputs.CLOCK_SHIFTS), found)
    assert safety.site_status(spark, out, out).read(STATUSES).count() == 400


@pytest.mark.parametrize(
    "aggregate", [federation.average_weights, federation.aggregate_params]
)
def test_an_unknown_aggregator_is_refused_before_anything_is_written(
    spark, awkward, out, aggregate
):
    with pytest.raises(ValueError, match="unknown"):
        aggregate(spark, awkward.folder, out, aggregator="median")
    assert not Path(out).exists()


def test_replays_can_be_kept_out_of_the_rounds(spark, awkward, out):
    store = federation.average_weights(spark, awkward.folder, out, drop_replays=True)
    expected = [
        {"seq": row.round_seq} for row in slow_federation.replay_safe_rounds(awkward)
    ]
    assert_dataframe_rows(store.read(outputs.WEIGHTS_OUTBOX), expected)


def test_majority_messages_keep_the_json_types(spark, awkward, out):
    store = federation.aggregate_params(
        spark, awkward.folder, out, aggregator="majority"
    )
    sent = {
        row.seq: json.loads(row.payload)["agg_params"]
        for row in collect_records(store.read(outputs.PARAMS_OUTBOX))
    }
    for row in slow_federation.param_majority(awkward):
        values = {
            "number": row.number_value,
            "string": row.text_value,
            "boolean": row.text_value == "true",
            "null": None,
        }
        assert repr(sent[row.round_seq][row.param]) == repr(values[row.value_kind])


def test_region_loads_may_come_backwards_and_twice(spark, awkward, out):
    first, second, third = split_into_periods(
        inputs.Inputs(spark, awkward.folder).read(inputs.ROI_UPLOADS), 3
    )
    for period in (third, first, second, first):
        store = cameras.upsert_regions(spark, awkward.folder, out, *period)
    assert_dataframe_rows(
        regions.explode_regions(store.read(outputs.REGIONS)),
        slow_cameras.upsert_rois(awkward),
    )


@pytest.mark.parametrize("job", [federation.gate_models])
def test_repeating_an_earlier_load_leaves_the_registry_right(
    spark, awkward, job, stores
):
    first, _ = split_into_periods(
        inputs.Inputs(spark, awkward.folder).read(inputs.MODEL_UPDATES), 2
    )
    store = federation.update_registry(
        spark, awkward.folder, stores[job].result().root, *first
    )
    table_checks.check_gate(store, awkward)
    assert_dataframe_rows(
        store.read(outputs.MODEL_REGISTRY), slow_federation.best_model_registry(awkward)
    )


@pytest.mark.parametrize("job", [federation.gate_models])
def test_repeating_the_period_of_a_rejected_model_publishes_nothing(
    spark, awkward, job, stores
):
    store = stores[job].result()
    decisions = sort_by_arrival(collect_records(store.read(outputs.GATE_DECISIONS)))
    rejected = next(
        row
        for own in group_by_node(decisions).values()
        for place, row in enumerate(own)
        if row.decision == "rejected" and row.score > row.baseline
        if any(
            later.decision == "accepted" and later.score > row.best_before
            for later in own[place:]
        )
    )
    since = datetime.fromtimestamp(rejected.arrival_ts / MICROS_PER_SECOND, UTC)
    federation.gate_models(
        spark, awkward.folder, store.root, since, since + timedelta(milliseconds=1)
    )
    table_checks.check_gate(store, awkward)


def test_deployed_models_can_be_read_as_tensors(spark, awkward, out):
    for _ in range(2):
        federation.deploy_averaged_models(spark, awkward.folder, out)
    saved = spark.read.schema(inputs.TENSORS.schema).parquet(
        f"{out}/{outputs.DEPLOYED_MODELS.name}"
    )
    expected = slow_federation.deploy_averaged_models(awkward)
    assert_dataframe_rows(
        saved,
        [
            row.pick(*saved.columns[1:], model_id=f"deployed-{row.round_seq}")
            for row in expected
        ],
    )


def test_region_files_are_read_from_a_folder(spark, out, tmp_path):
    files = {
        "cam1": "door: {y2: 4, x1: 1, x2: 2, y1: 3}\nbay: {x1: 0, x2: 9, y1: 0, y2: 9}",
        "cam2": "door: {x1: 1}",
        "cam3": "door: [",
        "cam4": "{}",
    }
    (tmp_path / "uploads/north").mkdir(parents=True)
    for device, text in files.items():
        (tmp_path / f"uploads/north/{device}.yaml").write_text(text)
    store = cameras.upsert_regions(
        spark, str(tmp_path / "uploads"), out, text_files=True
    )
    listed = (
        regions.explode_regions(store.read(outputs.REGIONS))
        .drop("upload_seq")
        .collect()
    )
    assert listed == [
        ("north", "cam1", 1, "door", 1, 2, 3, 4),
        ("north", "cam1", 2, "bay", 0, 9, 0, 9),
    ]
    refused = [
        {"device_id": device, "reason": "bad_file"} for device in ("cam2", "cam3")
    ]
    assert_dataframe_rows(
        store.read(outputs.quarantine_table(inputs.ROI_UPLOADS)), refused
    )


def test_late_detections_are_merged_once_despite_a_stop(spark, awkward, faults, out):
    store = safety.site_status(spark, awkward.folder, out, max_delay=MAX_DELAY)
    with faults.breaking(out, after=1):
        safety.merge_late_detections(spark, awkward.folder, out)
    repairs = [
        row.pick("seq", "outcome")
        for row in slow_safety.late_detections_merge(awkward)
        if row.outcome != "unchanged"
    ]
    for _ in range(2):
        safety.merge_late_detections(spark, awkward.folder, out)
        table_checks.check_statuses(store, awkward)
        assert_dataframe_rows(store.read(outputs.STATUS_CORRECTIONS), repairs)


def test_relabelling_never_shows_a_half_written_table(
    spark, awkward, faults, out, tmp_path
):
    store = safety.label_and_store(spark, awkward.folder, out)
    safety.site_status(spark, awkward.folder, out)
    raw_files = store.read(outputs.RAW_DETECTIONS).inputFiles()
    (tmp_path / "bad.yaml").write_text("rules: none")
    with pytest.raises(RuleFileError):
        safety.relabel(spark, out, str(tmp_path / "bad.yaml"))
    with faults.breaking(out, after=1):
        safety.relabel(spark, out, shipped_file("recalibrated_rules.yaml"))
    table_checks.check_statuses(store, awkward)

    safety.relabel(spark, out, shipped_file("recalibrated_rules.yaml"))
    changes = slow_safety.relabel_backfill(awkward)
    new = {
        row.seq: row.global_status for row in slow_safety.compute_site_statuses(awkward)
    } | {row.seq: row.new_status for row in changes}
    assert_dataframe_rows(
        store.read(STATUSES),
        [{"seq": seq, "global_status": status} for seq, status in new.items()],
    )
    assert_dataframe_rows(store.read(outputs.STATUS_CHANGES), changes)
    before = slow_safety.label_and_store(awkward)
    after = collect_records(store.read(LABELLED))
    assert len(after) == len(before)
    assert sum(row.queda_detetada for row in after) > sum(
        row.queda_detetada for row in before
    )
    assert sorted(store.read(outputs.RAW_DETECTIONS).inputFiles()) == sorted(raw_files)


def test_own_rule_files_anchor_and_tolerance_with_odd_names(
    spark, awkward, out, tmp_path
):
    (tmp_path / "local.yaml").write_text(
        "rules: [{label: No one.1, conditions: {label_type: none}}]"
    )
    (tmp_path / "global.yaml").write_text(
        "rules: [{name: Idle, label: No one.1, priority: 1, conditions: {cam.3: 1}}]"
    )
    settings = (
        str(tmp_path / "local.yaml"),
        str(tmp_path / "global.yaml"),
        "Cam2",
        timedelta(0),
    )
    store = safety.site_status(spark, awkward.folder, out, *settings)
    feeds = group_by(slow_safety.detections(awkward), "device_id")
    last = {
        row.ts: row.label_type
        for row in sorted(feeds["cam.3"], key=lambda row: row.seq)
    }
    expected = Counter(
        "Idle" if last[row.ts] == "none" else "SAFE"
        for row in feeds["Cam2"]
        if row.ts in last
    )
    stored = collect_records(
        store.read(outputs.status_table(load_site_rules(*settings)))
    )
    assert (
        Counter(row.global_status for row in stored) == expected and len(expected) == 2
    )


def test_label_files_are_read_from_a_folder(spark, awkward, out, tmp_path):
    files = [
        row
        for row in awkward.label_files
        if row.site_id == "north" and "/." not in row.file_path
    ]
    for file in files:
        path = tmp_path / "ground truth" / file.file_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((file.file_text or "").encode())
    store = federation.scan_annotations(
        spark, str(tmp_path / "ground truth"), out, text_files=True
    )
    assert_dataframe_rows(
        store.read(outputs.ANNOTATIONS),
        slow_federation.annotations_scan(Fleet(None, label_files=files)),
    )
    reasons = {
        row.reason for row in collect_records(store.read(outputs.INVALID_LABEL_LINES))
    }
    assert {"bad_number", "out_of_range"} <= reasons
