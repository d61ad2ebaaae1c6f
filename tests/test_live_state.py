"""The alarm, gate, roster and count streams process only the keys and day partitions affected by a micro-batch."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.pandas.types import to_arrow_schema

from sitewarden.operators import alarms, peers
from sitewarden.sources import outputs
from sitewarden.sources.inputs import (
    DETECTIONS,
    LABEL_FILES,
    MESSAGES,
    MODEL_UPDATES,
    NODES,
    PREDICTIONS,
)
from sitewarden.sources.store import Store
from sitewarden.streaming import tails
from sitewarden.streaming.federation import GateStream
from sitewarden.streaming.messaging import DiscoveryStream
from sitewarden.streaming.safety import AlarmStream, LabelCountStream
from tests.awkward_fleet import write_table
from tests.brute_force.fleet import MICROS_PER_SECOND
from tests.support import (
    assert_dataframe_rows,
    get_scanned_day_partitions,
    collect_records,
)
from tests.table_checks import check_day_partition_pruning

CENTURY_SECONDS = 100 * 365 * 86_400
TIMES = st.integers(0, 12)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return str(tmp_path / "feed")


def process_chunk(job, rows, max_lag=None):
    """Write ``rows`` as one input file, run the stream, and return the progress of its micro-batches."""
    chunk = pa.Table.from_pylist(rows, to_arrow_schema(job.source.struct))
    pq.write_table(chunk, f"{job.feed_dir}/{rows[0]['seq']}.parquet")
    stream = job.start(interval=None, max_lag=max_lag)
    stream.wait()
    return stream.queries[0].recentProgress


def make_detection(seq, camera, second, label_type="person", delay=0, **extra_fields):
    timestamps = {
        "ts": second * MICROS_PER_SECOND,
        "arrival_ts": (second + delay) * MICROS_PER_SECOND,
    }
    return {
        "seq": seq,
        "site_id": "yard",
        "device_id": camera,
        "label_type": label_type,
        **timestamps,
        **extra_fields,
    }


@settings(deadline=None, max_examples=50)
@given(
    st.lists(
        st.tuples(st.sampled_from("ab"), TIMES, st.integers(0, 2), TIMES), min_size=1
    )
)
def test_partition_tails_are_correct_across_batch_boundaries(rows):
    expected = set()
    for camera in {row[0] for row in rows}:
        camera_rows = [row for row in rows if row[0] == camera]
        cutoff = max(row[3] for row in camera_rows)
        recent_times = sorted({row[1] for row in camera_rows if row[1] < cutoff})[-2:]
        expected |= {
            (*row[:3], cutoff)
            for row in camera_rows
            if row[1] >= cutoff or row[1] in recent_times
        }
    columns = ["device_id", "ts_us", "person_id", "cut_us"]
    table = pa.Table.from_pylist(
        [
            dict(zip(columns, row, strict=True), site_id="yard", person=row[2])
            for row in rows
        ]
    )
    actual = pa.Table.from_batches(
        tails._compute_partition_tails(2, iter(table.to_batches(3)))
    ).select(columns)
    assert sorted(tuple(row.values()) for row in actual.to_pylist()) == sorted(expected)


def test_large_partition_tails_are_flushed_early_with_first_row_flagged(monkeypatch):
    monkeypatch.setattr(tails, "_FLUSH_BYTES", 1)
    common_fields = {"site_id": "yard", "cut_us": 0, "person": 0, "person_id": 0}
    table = pa.Table.from_pylist(
        [{**common_fields, "device_id": "ab"[n % 2], "ts_us": n} for n in range(8)]
    )
    batches = list(tails._compute_partition_tails(2, iter(table.to_batches(4))))
    assert [batch["is_first"].to_pylist() for batch in batches] == [
        [True, True, False, False]
    ] * 2
    assert pa.Table.from_batches(batches).drop_columns("is_first") == table


def test_alarm_micro_batch_writes_one_file_per_day_partition(
    spark, tmp_path, feed, out
):
    job = AlarmStream(spark, feed, out)
    process_chunk(job, [make_detection(n, f"cam{n % 20}", 10 * n) for n in range(100)])
    assert job.store.read(outputs.TELEMETRY).where("status").count() == 80
    assert (
        len(list((tmp_path / "out" / outputs.TELEMETRY.name).glob("*/*.parquet"))) == 1
    )


def test_high_volume_camera_updates_only_its_own_bounded_state(spark, feed, out):
    job = AlarmStream(spark, feed, out)
    fleet_rows = [make_detection(n, f"cam{n}", 0) for n in range(100)]
    hot_key_rows = [
        make_detection(n, "cam7", n, "none" if n % 20 else "person")
        for n in range(100, 20_100)
    ]
    random.Random(0).shuffle(hot_key_rows)
    assert [
        process_chunk(job, rows)[0].stateOperators[0].numRowsUpdated
        for rows in (fleet_rows, hot_key_rows)
    ] == [100, 1]
    state = (
        tails.read_final_tails(spark, job.checkpoint_dir)
        .where("device_id = 'cam7'")
        .first()
    )
    assert state.ts_us == [
        second * MICROS_PER_SECOND for second in range(20_099 - 60 - 11, 20_100)
    ]
    counts = job.finish().read(outputs.TELEMETRY).groupBy("kind").count().collect()
    assert dict(counts) == {"initial": 100, "on": 1_100, "off": 1_000}


def test_person_detections_round_trip_through_state_store(spark, feed, out):
    edge_values = {
        "confidence": float("nan"),
        "keypoints": [[0.1 + 0.2, float("-inf"), None], None, [], [-0.0, 1e-320]],
    }
    rows = [
        make_detection(2**62 + 1, "cam1", 5, **edge_values),
        make_detection(2**62, "cam1", 5, bbox_coords={}),
        make_detection(-1, "cam1", -5),
    ]
    job = AlarmStream(spark, feed, out)
    process_chunk(job, rows)
    batch_df, _ = alarms.build_incremental_telemetry(
        spark.read.schema(DETECTIONS.schema).parquet(feed)
    )
    assert_dataframe_rows(
        job.finish().read(outputs.TELEMETRY), collect_records(batch_df)
    )


def test_finalised_ticks_store_only_hit_flag(spark, feed, out):
    def make_person_detections(*seq_second_pairs):
        return [
            make_detection(seq, "cam1", second, keypoints=[[1.5, 2.5, 0.5]] * 17)
            for seq, second in seq_second_pairs
        ]

    job = AlarmStream(spark, feed, out, hold=3)
    process_chunk(
        job,
        make_person_detections(
            (1, 0),
            (1, 0),
            (2, 0),
            (None, 1),
            (3, 100),
            (3, 100),
            (None, 100),
            (None, 101),
        ),
    )
    process_chunk(
        job,
        [
            *[
                make_detection(second, "cam1", second, "none")
                for second in (200, 201, 202)
            ],
            *make_person_detections((4, 203)),
        ],
    )
    state = tails.read_final_tails(spark, job.checkpoint_dir).first()
    ticks = [
        (ts_us // MICROS_PER_SECOND, person)
        for ts_us, person in zip(state.ts_us, state.person, strict=True)
        if person
    ]
    assert ticks[:-1] == [(0, tails._PERSON_HIT_JSON), (100, tails._PERSON_HIT_JSON)]
    assert "keypoints" in ticks[-1][1]

    batch_df, _ = alarms.build_incremental_telemetry(
        spark.read.schema(DETECTIONS.schema).parquet(feed), hold=3
    )
    assert [row.ts for row in collect_records(batch_df.where("kind = 'off'"))] == [
        202 * MICROS_PER_SECOND
    ]
    assert_dataframe_rows(
        job.finish().read(outputs.TELEMETRY), collect_records(batch_df)
    )


def test_state_function_input_has_no_timestamp_columns(spark, feed, monkeypatch):
    input_dtypes = []
    stream_df = spark.readStream.schema(DETECTIONS.schema).parquet(feed)
    group_by = type(stream_df).groupBy
    monkeypatch.setattr(
        type(stream_df),
        "groupBy",
        lambda *args: input_dtypes.extend(args[0].dtypes) or group_by(*args),
    )
    tails.get_previous_tails(stream_df, 11, timedelta(minutes=1), timedelta(0))
    assert {dtype for _, dtype in input_dtypes} == {"string", "bigint"}


def test_timeout_flushes_idle_camera_and_is_not_triggered_by_future_timestamps(
    spark, feed, out
):
    job = AlarmStream(spark, feed, out)
    max_lag = timedelta(minutes=5)

    def get_alarm_seqs():
        return {
            row.seq
            for row in job.store.read(outputs.TELEMETRY).where("status").collect()
        }

    clock_skew_rows = [
        make_detection(0, "behind", -5 * CENTURY_SECONDS),
        make_detection(2, "ahead", 5 * CENTURY_SECONDS),
    ]
    process_chunk(job, [make_detection(1, "silent", 10), *clock_skew_rows], max_lag)
    assert get_alarm_seqs() == set()
    process_chunk(job, [make_detection(3, "talking", 3_600)], max_lag)
    assert get_alarm_seqs() == {0, 1}
    process_chunk(
        job,
        [
            make_detection(4, "silent", 10, delay=5),
            make_detection(5, "silent", 20),
            make_detection(6, "silent", 200),
        ],
        max_lag,
    )
    assert get_alarm_seqs() == {0, 1, 5}
    assert_dataframe_rows(
        job.store.read(outputs.out_of_order_table(DETECTIONS)), [{"seq": 4}]
    )


def test_gate_merges_only_senders_in_batch_and_recovers_from_lost_commit(
    spark, tmp_path, feed, out
):
    def make_model_update(seq, node, second, ts, model_id):
        fields = {
            "kind": "train",
            "sender": "hub",
            "ts": ts,
            "model_id": model_id,
            "arrival_ts": second * MICROS_PER_SECOND,
        }
        return {"seq": seq, "site_id": "yard", "device_id": f"cam{node}", **fields}

    nodes = [
        {
            "site_id": "yard",
            "device_id": f"cam{n}",
            "ip": f"192.0.2.{n}",
            "min_peers": 0,
        }
        for n in range(50)
    ]
    for table, rows in {
        NODES: nodes,
        MESSAGES: [],
        PREDICTIONS: [],
        LABEL_FILES: [],
    }.items():
        write_table(tmp_path, table, rows)
    job = GateStream(spark, feed, out, str(tmp_path))
    scores = [
        ("yard", name, 1, 1, 1, score)
        for name, score in {"poor": 0.2, "fair": 0.5, "good": 0.9}.items()
    ]
    job.store.append(
        outputs.MODEL_SCORES, spark.createDataFrame(scores, outputs.MODEL_SCORES.schema)
    )

    process_chunk(job, [make_model_update(n, n, 10, 5.0, "fair") for n in range(50)])
    later_updates = [
        (10, 5.0, "good"),
        (11, 6.0, "poor"),
        (12, 7.0, "good"),
        (9, 8.0, "good"),
    ]
    process_chunk(
        job,
        [
            make_model_update(seq, 7, *fields)
            for seq, fields in enumerate(later_updates, 100)
        ],
    )
    for name in ("1", ".1.crc"):
        (tmp_path / "out/streams/GateStream/checkpoint/commits" / name).unlink()
    job.catch_up()

    assert_dataframe_rows(
        job.store.read(outputs.GATE_DECISIONS).where("seq >= 100"),
        [
            {"seq": seq, "decision": decision, "best_before": 0.5}
            for seq, decision in enumerate(["stale", "rejected", "accepted"], 100)
        ],
    )
    assert_dataframe_rows(
        job.store.read(outputs.out_of_order_table(MODEL_UPDATES)), [{"seq": 103}]
    )
    revisions = sorted((tmp_path / "out" / job.marks.name).glob("*/revision=*"))
    assert [len(pq.read_table(revision)) for revision in revisions] == [50, 1, 1]


def test_discovery_rebuilds_only_rosters_with_new_peers(
    spark, tmp_path, feed, out, monkeypatch
):
    def make_announcement(seq, node, peer):
        fields = {
            "source_ip": f"198.51.100.{peer}",
            "datagram": f"hi 1883 {peer} cam{peer}",
        }
        return {
            "seq": seq,
            "site_id": "yard",
            "device_id": f"cam{node}",
            "arrival_ts": seq * 600 * MICROS_PER_SECOND,
            **fields,
        }

    write_table(
        tmp_path,
        NODES,
        [
            {"site_id": "yard", "device_id": f"cam{n}", "ip": f"192.0.2.{n}"}
            for n in range(50)
        ],
    )
    job = DiscoveryStream(spark, feed, out, str(tmp_path))
    input_counts = []
    build_rosters = peers.growing_rosters
    monkeypatch.setattr(
        peers,
        "growing_rosters",
        lambda df, by: input_counts.append(df.count()) or build_rosters(df, by),
    )
    for start_seq in (0, 150):
        process_chunk(
            job, [make_announcement(start_seq + n, n % 50, n // 50) for n in range(150)]
        )
    process_chunk(job, [make_announcement(300, 7, 3), make_announcement(301, 8, 0)])

    assert input_counts == [150, 4]
    assert dict(
        job.store.read(job.known_peers).groupBy("step_no").count().collect()
    ) == {0: 150, 2: 1}
    assert_dataframe_rows(
        job.store.read(outputs.ROSTERS).where("seq >= 150"),
        [{"seq": 300, "n_peers": 4}],
    )
    check_day_partition_pruning(job.store, outputs.ROSTER_OUTBOX)


def test_late_detection_recount_scans_only_affected_partition(
    spark, feed, out, monkeypatch
):
    job = LabelCountStream(spark, feed, out)
    scanned_days = []
    merge = Store.merge
    process_chunk(job, [make_detection(day, "cam1", day * 86_400) for day in range(4)])
    monkeypatch.setattr(
        Store,
        "merge",
        lambda *args: scanned_days.append(get_scanned_day_partitions(args[-1]))
        or merge(*args),
    )
    process_chunk(job, [make_detection(4, "cam1", 2 * 86_400 + 1, delay=3 * 86_400)])

    assert scanned_days == [{"1970-01-03"}]
    expected_counts = [
        {"minute_ts": day * 86_400 * MICROS_PER_SECOND, "n_people": 1 + (day == 2)}
        for day in range(4)
    ]
    assert_dataframe_rows(
        job.store.read(outputs.label_counts_table(job.rules)), expected_counts
    )
