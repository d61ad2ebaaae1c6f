"""Streams give the batch result whatever the cuts between pieces, and across a crash in mid-write."""

import inspect
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sitewarden.operators.arrivals import Period
from sitewarden.operators.poses import flat_boxes
from sitewarden.plans.safety import read_live_outcomes, read_recording_outcomes
from sitewarden.sources import outputs
from sitewarden.sources.inputs import (
    ANNOUNCEMENTS,
    DETECTIONS,
    FRAMES,
    MESSAGES,
    MODEL_UPDATES,
    NODES,
    POSE_RESULTS,
    Inputs,
)
from sitewarden.sources.store import Store
from sitewarden.streaming.cameras import InferenceStream, RecordingStream
from sitewarden.streaming.federation import (
    FreshUpdateStream,
    GateStream,
    ParamAggregatorStream,
    WeightAggregatorStream,
)
from sitewarden.streaming.job import SideInput
from sitewarden.streaming.live_site import FullRecordingStream, LiveSiteStream
from sitewarden.streaming.messaging import (
    DatasetFusionStream,
    DiscoveryStream,
    IntakeStream,
)
from sitewarden.streaming.safety import (
    AlarmStream,
    LabelCountStream,
    LabelStream,
    SiteStatusStream,
)
from tests import table_checks
from tests.awkward_fleet import MIDNIGHT_US, write_table
from tests.brute_force import cameras, federation, messaging, safety
from tests.brute_force.fleet import (
    MICROS_PER_SECOND,
    Fleet,
    Record,
    group_by_node,
    node_of,
)
from tests.support import assert_dataframe_rows, run_concurrently
from tests.table_checks import RULES, STATUSES

# Cuts through the densest part of the awkward fleet, and one after which most detections are settled.
CHUNK_BOUNDARIES = [
    datetime.fromtimestamp(MIDNIGHT_US / MICROS_PER_SECOND + offset, UTC)
    for offset in (-1, 2.5, 62)
]
CHUNK_PERIODS = [Period(*ends) for ends in pairwise([None, *CHUNK_BOUNDARIES, None])]


def holds(table, brute_force, view=lambda rows: rows):
    return lambda store, fleet: assert_dataframe_rows(
        view(store.read(table)), brute_force(fleet)
    )


CHECKS = {
    InferenceStream: holds(POSE_RESULTS, cameras.batch_inference, flat_boxes),
    RecordingStream: holds(outputs.RAW_RECORDINGS, cameras.record_detections),
    LiveSiteStream: lambda store, fleet: assert_dataframe_rows(
        read_live_outcomes(store), safety.stream_frames_to_status(fleet)
    ),
    FullRecordingStream: lambda store, fleet: assert_dataframe_rows(
        read_recording_outcomes(store, Inputs(store.spark, fleet.folder)),
        messaging.stream_publish_full_recordings(fleet),
    ),
    LabelStream: table_checks.check_raw_and_labelled,
    LabelCountStream: holds(
        outputs.label_counts_table(RULES.local_rules), safety.stream_label_counts
    ),
    SiteStatusStream: holds(STATUSES, safety.stream_site_status),
    AlarmStream: holds(outputs.TELEMETRY, safety.stream_alarm_telemetry),
    IntakeStream: table_checks.check_intake,
    DiscoveryStream: holds(outputs.ROSTERS, messaging.discover_peers),
    DatasetFusionStream: holds(outputs.FUSED_DATASETS, messaging.fuse_datasets),
    FreshUpdateStream: holds(outputs.FRESH_UPDATES, federation.drop_stale),
    WeightAggregatorStream: table_checks.check_averaged_weights,
    ParamAggregatorStream: table_checks.check_combined_params,
    GateStream: table_checks.check_gate,
}
# Tables that must have some of their rows, and not all, before the last piece is delivered.
APPEND_ONLY_OUTPUTS = [
    (SiteStatusStream, STATUSES),
    (WeightAggregatorStream, outputs.WEIGHTS_OUTBOX),
    (LiveSiteStream, outputs.RECORDING_OUTBOX),
    (LiveSiteStream, outputs.RECORDING_TELEMETRY),
]


def deliver_ticks(job, ticks):
    """Feed one site's punctual detections, given as camera and second."""
    time = F.timestamp_seconds("second")
    fields = {
        "seq": F.xxhash64("device_id", "second"),
        "site_id": F.lit("yard"),
        "ts": time,
        "arrival_ts": time,
    }
    rows = job.spark.createDataFrame(ticks, ["device_id", "second"]).withColumns(fields)
    rows.coalesce(1).write.parquet(job.feed_dir, mode="append")
    job.catch_up()


def delete_last_commits(out):
    """Leave the checkpoints as a stop would that came after a micro-batch's files and before its commit."""
    for log in Path(out, "streams").rglob("commits"):
        last = max(log.glob("[0-9]*"), key=lambda commit: int(commit.name))
        last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
        last.unlink()


@pytest.fixture(scope="module")
def early_counts():
    return {}


@pytest.fixture(scope="module")
def stores(request, spark, awkward, faults, tmp_path_factory, early_counts):
    root = tmp_path_factory.mktemp("streams")

    def run(job):
        feed, out = (str(root / job.__name__ / name) for name in ("feed", "out"))
        side_tables = (
            [awkward.folder] if "input_dir" in inspect.signature(job).parameters else []
        )
        log = Inputs(spark, awkward.folder).read(job.source)
        for piece_no, piece in enumerate(CHUNK_PERIODS):
            rows = piece.of(log, job.clock)
            if job.source is DETECTIONS:
                # The detections right on a cut are delivered on both sides of it.
                rows = rows.union(log.where(log.arrival_ts == piece.until))
            rows.write.parquet(feed, mode="append")
            # The second piece changes only the alarms' state store, so their tables are broken in the third.
            if piece_no == 1 and job in (IntakeStream, AlarmStream):
                job(spark, feed, out).catch_up()
                delete_last_commits(out)
            elif piece_no == (2 if job is AlarmStream else 1):
                with faults.breaking(out, after=int(job is GateStream)):
                    job(spark, feed, out, *side_tables).catch_up()
            job(spark, feed, out, *side_tables).catch_up()
            if piece_no == 2:
                early_counts.update(
                    {
                        key: Store(spark, out).read(key[1]).count()
                        for key in APPEND_ONLY_OUTPUTS
                        if key[0] is job
                    }
                )
        return job(spark, feed, out, *side_tables).finish()

    yield from run_concurrently(request, "job", run)


@pytest.mark.parametrize("job", CHECKS)
def test_neither_cuts_nor_a_crash_change_the_result(job, stores, awkward):
    CHECKS[job](stores[job].result(), awkward)


@pytest.mark.parametrize("job", [SiteStatusStream, AlarmStream])
def test_late_detections_are_set_aside(job, stores, awkward):
    late = [
        row
        for row in safety.detections(awkward)
        if row.arrival_ts - row.ts > 60 * MICROS_PER_SECOND
    ]
    assert_dataframe_rows(stores[job].result().read(outputs.LATE_DETECTIONS), late)


@pytest.mark.parametrize(("job", "table"), APPEND_ONLY_OUTPUTS)
def test_results_appear_as_the_stream_advances(job, table, stores, early_counts):
    n_rows = stores[job].result().read(table).count()
    assert 0 < early_counts[job, table] < n_rows


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (LabelStream, outputs.RAW_DETECTIONS),
        (SiteStatusStream, STATUSES),
        (AlarmStream, outputs.TELEMETRY),
        (IntakeStream, outputs.TYPED_MESSAGES["agg"]),
        (LabelCountStream, outputs.label_counts_table(RULES.local_rules)),
        (DatasetFusionStream, outputs.RECEIVED_DATASETS),
        (WeightAggregatorStream, outputs.AVERAGED_MODELS),
        (WeightAggregatorStream, outputs.WEIGHTS_OUTBOX),
        (ParamAggregatorStream, outputs.COMBINED_PARAMS),
        (ParamAggregatorStream, outputs.PARAMS_OUTBOX),
        (GateStream, outputs.GATE_DECISIONS),
    ],
)
def test_a_stream_writes_into_days_of_which_one_can_be_read_alone(job, table, stores):
    store = stores[job].result()
    assert all(
        Path(file).parent.name.startswith("utc_day=")
        for file in store.read(table).inputFiles()
    )
    table_checks.check_day_partition_pruning(store, table)


@pytest.mark.parametrize("job", CHECKS)
def test_only_results_without_a_time_get_a_folder_per_micro_batch(job, stores):
    root = Path(stores[job].result().root)
    stepped = {
        folder.parent.relative_to(root).parts[0] for folder in root.rglob("step=*")
    }
    assert stepped <= {"streams", POSE_RESULTS.name}


@pytest.mark.parametrize("job", [IntakeStream])
def test_a_table_of_the_file_sink_refuses_rows_that_its_readers_would_miss(
    job, stores, spark
):
    with pytest.raises(ValueError, match="belongs to a stream"):
        stores[job].result().append(
            outputs.REJECTED_MESSAGES, outputs.REJECTED_MESSAGES.empty(spark)
        )


@pytest.mark.parametrize("stream", [FullRecordingStream, LiveSiteStream])
def test_full_recordings_are_published_at_once_and_an_oversized_one_stops_nothing(
    spark, tmp_path, out, stream
):
    start = {
        "topic": "system/control",
        "payload": '{"command": "START", "config": {"max_saves": 2}}',
        "arrival_ts": 0,
    }
    seconds = {
        "full": range(0, 11, 5),
        "oversized": np.arange(0, 11, 0.25),
        "unfinished": range(10),
    }
    nodes = [
        {"site_id": "yard", "device_id": name, "seq": n, "ip": "192.0.2.1"}
        for n, name in enumerate(seconds)
    ]
    frames = [
        {**node, "ts": int(second * MICROS_PER_SECOND)}
        for node in nodes
        for second in seconds[node["device_id"]]
    ]
    for table, rows in {
        NODES: nodes,
        MESSAGES: [node | start for node in nodes],
        POSE_RESULTS: [],
    }.items():
        write_table(tmp_path, table, rows)
    (tmp_path / "feed").mkdir()
    write_table(
        tmp_path / "feed",
        FRAMES,
        [{**frame, "frame_id": n} for n, frame in enumerate(frames)],
    )
    job = stream(spark, str(tmp_path / "feed"), out, str(tmp_path), message_bytes=3000)
    job.catch_up()
    assert_dataframe_rows(
        job.store.read(outputs.RECORDING_OUTBOX), [{"device_id": "full", "n_rows": 3}]
    )
    assert_dataframe_rows(
        job.store.read(outputs.OVERSIZED_RECORDINGS), [{"device_id": "oversized"}]
    )
    assert job.store.read(outputs.RECORDING_TELEMETRY).count() == 3 * (
        stream is LiveSiteStream
    )


@pytest.mark.parametrize(
    ("faulty", "n_statuses", "n_set_aside"), [("cam6", 6, 0), ("cam2", 1, 5)]
)
def test_a_wrong_clock_costs_only_its_own_cameras_rows(
    spark, tmp_path, out, faulty, n_statuses, n_set_aside
):
    job = SiteStatusStream(spark, str(tmp_path / "feed"), out)
    deliver_ticks(
        job, [*((camera, 0) for camera in RULES.devices), (faulty, 10 * 365 * 86_400)]
    )
    deliver_ticks(
        job,
        [
            (camera, second)
            for camera in RULES.devices
            for second in range(100, 600, 100)
        ],
    )
    assert job.finish().read(STATUSES).count() == n_statuses
    set_aside = job.store.read(outputs.out_of_order_table(DETECTIONS)).collect()
    assert [row.device_id for row in set_aside] == [faulty] * n_set_aside


def test_a_site_waits_for_its_slowest_camera(spark, tmp_path, out):
    job = SiteStatusStream(spark, str(tmp_path / "feed"), out)
    seconds = range(0, 500, 100)
    deliver_ticks(
        job, [(camera, second) for camera in ("cam1", "cam2") for second in seconds]
    )
    assert job.store.read(STATUSES).count() == 0
    deliver_ticks(job, [("cam3", second) for second in seconds])
    assert job.store.read(STATUSES).count() == 4
    assert job.finish().read(STATUSES).count() == 5


def test_a_running_stream_follows_its_feed_and_clears_its_old_state(
    spark, awkward, tmp_path, out
):
    feed = tmp_path / "feed"
    feed.mkdir()
    log = Inputs(spark, awkward.folder).read(ANNOUNCEMENTS)
    job = DiscoveryStream(spark, str(feed), out, awkward.folder)
    query = job.start("100 milliseconds", max_files=1)
    try:
        for piece in CHUNK_PERIODS:
            piece.of(log).coalesce(1).write.parquet(str(feed), mode="append")
            query.drain()
    finally:
        query.stop()
    assert_dataframe_rows(
        job.finish().read(outputs.ROSTERS), messaging.discover_peers(awkward)
    )
    assert len(list(Path(out, "streams").glob("*/step=*"))) == 2
    with pytest.raises(ValueError, match="finished"):
        job.start()


def test_state_writes_follow_the_keys_touched_and_not_their_rows_or_the_fleet(
    spark, tmp_path, out
):
    job = FreshUpdateStream(spark, str(tmp_path / "feed"), out)
    n_written = []
    for ids, device in [((0, 200), "string(id)"), ((200, 5200), "'7'")]:
        spark.range(*ids).selectExpr(
            *(
                "id AS seq",
                "'yard' AS site_id",
                f"{device} AS device_id",
                "timestamp_seconds(id) AS arrival_ts",
            ),
            *(
                "'agg' AS kind",
                "'a' AS sender",
                "double(id % 200) AS ts",
                "'m' AS model_id",
            ),
        ).write.parquet(job.feed_dir, mode="append")
        running = job.start(interval=None)
        running.wait()
        n_written.append(
            running.queries[0].lastProgress.stateOperators[0].numRowsUpdated
        )
    assert n_written == [400, 2]
    assert job.store.read(outputs.FRESH_UPDATES).count() == 200 + len(range(8, 200))


def test_rows_delivered_behind_the_feed_are_quarantined(spark, awkward, tmp_path, out):
    log = Inputs(spark, awkward.folder).read(MODEL_UPDATES)
    job = FreshUpdateStream(spark, str(tmp_path / "feed"), out)
    for piece in (Period(since=CHUNK_BOUNDARIES[0]), Period(until=CHUNK_BOUNDARIES[0])):
        piece.of(log).write.parquet(job.feed_dir, mode="append")
        job.catch_up()
    behind = [
        row
        for row in awkward.model_updates
        if row.arrival_ts < MIDNIGHT_US - MICROS_PER_SECOND
    ]
    in_order = Fleet(
        None, model_updates=[row for row in awkward.model_updates if row not in behind]
    )
    assert_dataframe_rows(
        job.store.read(outputs.out_of_order_table(MODEL_UPDATES)), behind
    )
    assert_dataframe_rows(
        job.store.read(outputs.FRESH_UPDATES), federation.drop_stale(in_order)
    )


def test_a_clock_far_ahead_holds_up_only_its_own_node(spark, awkward, tmp_path, out):
    log = Inputs(spark, awkward.folder).read(MODEL_UPDATES)
    job = FreshUpdateStream(spark, str(tmp_path / "feed"), out)
    is_faulty = (log.site_id == "north") & (log.device_id == "cam1")
    ahead = (
        log.where(is_faulty)
        .limit(1)
        .withColumn("arrival_ts", F.timestamp_seconds(F.lit(4e9)))
    )
    for rows in (
        Period(until=CHUNK_BOUNDARIES[0]).of(log).union(ahead),
        Period(since=CHUNK_BOUNDARIES[0]).of(log),
    ):
        rows.write.parquet(job.feed_dir, mode="append")
        job.catch_up(max_lag=timedelta(0))
    held_up = [
        row
        for row in awkward.model_updates
        if row.arrival_ts >= MIDNIGHT_US - MICROS_PER_SECOND
    ]
    others = [
        row
        for row in federation.drop_stale(awkward)
        if node_of(row) != ("north", "cam1")
    ]
    assert_dataframe_rows(
        job.store.read(outputs.out_of_order_table(MODEL_UPDATES)),
        group_by_node(held_up)["north", "cam1"],
    )
    assert_dataframe_rows(
        job.store.read(outputs.FRESH_UPDATES).where(
            "site_id != 'north' OR device_id != 'cam1'"
        ),
        others,
    )


@pytest.mark.parametrize(
    ("max_lag", "n_released"), [(None, 0), (timedelta(minutes=5), 1)]
)
def test_a_silent_sites_status_is_released_once_the_fleet_is_ahead(
    spark, tmp_path, out, max_lag, n_released
):
    rows = [("silent", f"cam{n}", 0) for n in (1, 2, 3)] + [
        (site, "cam1", 3600 * MICROS_PER_SECOND) for site in "abc"
    ]
    detections = [
        {
            "seq": seq,
            "site_id": site,
            "device_id": device,
            "ts": time,
            "arrival_ts": time,
        }
        for seq, (site, device, time) in enumerate(rows)
    ]
    (tmp_path / "feed").mkdir()
    write_table(tmp_path / "feed", DETECTIONS, detections)
    job = SiteStatusStream(spark, str(tmp_path / "feed"), out)
    job.catch_up(max_lag)
    assert job.store.read(STATUSES).count() == n_released


@pytest.mark.parametrize("stream", [LabelStream, LabelCountStream])
def test_label_streams_take_every_row_once_whatever_its_clock(
    spark, awkward, tmp_path, out, stream
):
    clocks = [
        MIDNIGHT_US,
        4_000_000_000 * MICROS_PER_SECOND,
        0,
        MIDNIGHT_US - 86_400 * MICROS_PER_SECOND,
    ]
    rows = [Record(row, arrival_ts=clocks[row.seq % 4]) for row in awkward.detections]
    write_table(tmp_path, DETECTIONS, rows)
    log = Inputs(spark, str(tmp_path)).read(DETECTIONS)
    job = stream(spark, str(tmp_path / "feed"), out)
    for delivered in (clocks[:2], clocks[2:] + clocks[:1]):
        log.where(F.unix_micros("arrival_ts").isin(delivered)).write.parquet(
            job.feed_dir, mode="append"
        )
        job.catch_up()
    CHECKS[stream](job.store, Fleet(None, detections=rows))


def test_a_side_input_is_derived_again_only_when_its_files_change(spark, tmp_path):
    def deliver():
        MESSAGES.empty(spark).write.parquet(
            str(tmp_path / "messages.parquet"), mode="append"
        )

    deliver()
    side = SideInput(Inputs(spark, str(tmp_path)), MESSAGES, lambda rows: rows)
    first = side.current()
    assert side.current() is first
    deliver()
    assert side.current() is not first
