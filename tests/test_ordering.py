"""Operators that split a hot key into blocks match a single pass over the whole key."""

import random
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitewarden.operators import peers, recordings, rounds, throttle
from sitewarden.operators.nearest import (
    AlignmentSpec,
    join_nearest_sources,
    join_nearest_peers,
)
from sitewarden.operators.ordered import order_by_time, following, preceding
from sitewarden.sources.inputs import FRAMES, MESSAGES, MODEL_UPDATES, NODES, Inputs
from tests.brute_force import cameras, federation
from tests.support import (
    assert_rows_equal,
    counted_jobs,
    collect_records,
    with_settings,
)


@pytest.fixture(scope="module")
def log(spark):
    """Return an hour of rows with many duplicate timestamps, skewed towards one key."""
    return spark.range(3000).selectExpr(
        "id AS seq",
        "CASE WHEN id % 10 < 7 THEN 'hot' WHEN id % 10 < 9 THEN 'cold' END AS key",
        "timestamp_seconds(pmod(hash(id), 360) * 10 - 1800) AS ts",
        "nullif(pmod(hash(id, 1), 1000), id % 1000) AS value",
    )


@pytest.mark.parametrize(
    ("operator", "frame"),
    [
        (preceding, (Window.unboundedPreceding, -1)),
        (following, (1, Window.unboundedFollowing)),
    ],
)
def test_running_aggregates_match_native_window(log, operator, frame):
    aggregates = {"total": F.sum, "least": F.min, "greatest": F.max}
    window = Window.partitionBy("key").orderBy("ts", "seq").rowsBetween(*frame)
    actual_df = operator(
        log,
        order_by_time(["key"], "ts", "seq"),
        **{name: (agg, F.col("value")) for name, agg in aggregates.items()},
    )
    expected_df = log.withColumns(
        {name: agg("value").over(window) for name, agg in aggregates.items()}
    )
    assert_rows_equal(collect_records(actual_df), collect_records(expected_df))


@pytest.mark.parametrize("tolerance_ms", [0, 10, 500])
def test_nearest_joins_match_pandas_when_windows_spill(spark, tolerance_ms):
    rng = random.Random(tolerance_ms)
    step_ms = max(tolerance_ms // 2, 5)
    rows = [
        (seq, "site", rng.choice("abc"), rng.randint(-400, 400) * step_ms)
        for seq in range(1500)
    ]
    pdf = pd.DataFrame(rows, columns=["seq", "site_id", "device_id", "ms"]).sort_values(
        ["ms", "seq"]
    )
    feeds = dict(list(pdf.groupby("device_id")))
    expected = {}
    for peer in "bc":
        merged = pd.merge_asof(
            feeds["a"],
            feeds[peer],
            on="ms",
            direction="nearest",
            tolerance=tolerance_ms,
        ).dropna()
        expected.update({(row.seq_x, peer): row.seq_y for row in merged.itertuples()})

    df = spark.createDataFrame(rows, list(pdf.columns)).withColumn(
        "ts", F.timestamp_millis("ms")
    )
    alignment = AlignmentSpec(tolerance=timedelta(milliseconds=tolerance_ms))
    spill_conf = {
        f"spark.sql.windowExec.buffer.{limit}.threshold": "16"
        for limit in ("in.memory", "spill")
    }
    with with_settings(spark, spill_conf):
        peer_rows = join_nearest_peers(df, alignment, "a", ["b", "c"]).collect()
        source_rows = join_nearest_sources(
            df, alignment, is_anchor=F.col("device_id") == "a"
        ).collect()
    assert len(peer_rows) == len(source_rows) == len(feeds["a"])
    assert {
        (row.seq, peer): row.matches[peer].seq
        for row in peer_rows
        for peer in "bc"
        if row.matches[peer]
    } == expected
    assert {
        (row.seq, peer): match.seq
        for row in source_rows
        for peer, match in row.matches.items()
        if peer != "a"
    } == expected


def collect_round_seqs(spark, arrivals, **options):
    rows = [
        (seq, "site", "node", *arrival, True) for seq, arrival in enumerate(arrivals)
    ]
    schema = "seq long, site_id string, device_id string, second int, sender string, ts double, passes boolean"
    updates_df = spark.createDataFrame(rows, schema).withColumn(
        "arrival_ts", F.timestamp_seconds("second")
    )
    return [
        row.round_seq
        for row in rounds.assign_rounds(updates_df, **options).orderBy("seq").collect()
    ]


def test_later_updates_do_not_extend_a_round(spark):
    assert collect_round_seqs(
        spark,
        [(0, "a", 1.0), (4, "a", 2.0), (8, "a", 3.0), (12, "a", 4.0), (13, "a", 5.0)],
    ) == [0, 0, 2, 2, 4]


def test_replay_is_stale_only_if_original_opened_a_round(spark):
    assert collect_round_seqs(
        spark, [(0, "a", 1.0), (1, "b", 1.0), (9, "a", 1.0), (10, "b", 1.0)]
    ) == [0, 0, None, 3]


def test_continuous_traffic_is_exact_when_pieces_never_converge(spark):
    arrivals = [(second, "a", float(second)) for second in range(70)]
    expected = [second - second % 7 for second in range(70)]
    assert (
        collect_round_seqs(spark, arrivals, length=timedelta(seconds=7), piece_rows=10)
        == expected
    )


def test_continuous_traffic_scan_is_bounded_by_piece_size_plus_seeds(
    spark, monkeypatch
):
    arrivals = [(second, "ab"[second % 2], float(second % 55)) for second in range(70)]
    expected = collect_round_seqs(spark, arrivals, length=timedelta(seconds=7))
    scan_sizes, original_scan = [], throttle._scan

    def spy_scan(staged_df, keys, *args, **kwargs):
        scan_sizes.extend(
            row["count"] for row in staged_df.groupBy(*keys, "_piece").count().collect()
        )
        return original_scan(staged_df, keys, *args, **kwargs)

    monkeypatch.setattr(throttle, "_scan", spy_scan)
    assert (
        collect_round_seqs(spark, arrivals, length=timedelta(seconds=7), piece_rows=10)
        == expected
    )
    assert None in expected and max(scan_sizes) <= 10 + 2


def test_job_count_is_independent_of_piece_count_for_continuous_updates_with_replays(
    spark,
):
    arrivals = [
        (n // 2, "abc"[n % 3], float(n - 30 * (n % 11 == 0))) for n in range(600)
    ]
    expected = collect_round_seqs(spark, arrivals)
    job_counts = []
    for piece_rows in (200, 6):
        with counted_jobs(spark) as jobs, with_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            assert (
                collect_round_seqs(spark, arrivals, piece_rows=piece_rows) == expected
            )
        job_counts.append(len(jobs))
    assert job_counts[0] == job_counts[1]


def test_leaders_match_sequential_scan_on_random_traffic(spark):
    rows, expected = [], {}
    for key in range(60):
        rng = random.Random(key)
        second = 0
        leader_versions = {}
        leader = None
        n_leaders = 0
        for n in range(key * 1000, key * 1000 + 150):
            second += rng.choice([0, 1, 1, 2, 9][: 2 + key % 4])
            origin = rng.choice("abcde"[: 1 + key % 5])
            is_eligible = rng.random() < [1, 0.8, 0.1][key % 3]
            version = float(n - rng.randrange(40) * (rng.random() < key / 60))
            rows.append((key, n, second, origin, version, is_eligible))
            if (
                is_eligible
                and (not leader or second >= leader[1] + 5)
                and version > leader_versions.get(origin, -99)
            ):
                leader, leader_versions[origin], n_leaders = (
                    (n, second),
                    version,
                    n_leaders + 1,
                )
            expected[n] = (n_leaders, leader and leader[0])
    df = spark.createDataFrame(
        rows, "key int, id long, second int, origin string, version double, fit boolean"
    )
    rule = throttle.Throttle(
        ["key"],
        "ts",
        "id",
        F.lit(5_000_000),
        F.col("fit"),
        F.col("origin"),
        F.col("version"),
    )
    actual_df = throttle.with_leaders(
        df.withColumn("ts", F.timestamp_seconds("second")), rule, piece_rows=23
    )
    assert {
        row.id: (row.n_leaders, row.leader_id) for row in actual_df.collect()
    } == expected


# Each pattern returns the sender and version of the nth update.
TRAFFIC_PATTERNS = {
    "rare replays": lambda n: ("abc"[n % 3], float(n if n % 2000 else 0)),
    "a third are copies of one": lambda n: ("a", float(n)) if n % 3 else ("b", 0.0),
    "two stuck senders": lambda n: ("bc"[n % 2], 0.0) if n % 101 else ("a", float(n)),
}


@pytest.mark.parametrize("traffic", TRAFFIC_PATTERNS)
def test_per_key_scan_scales_with_replayed_messages_not_row_count(
    spark, monkeypatch, traffic
):
    stride_counts = []
    original_strides = throttle._strides

    def spy_strides(*args):
        stride_counts.append(original_strides(*args).count())
        return original_strides(*args)

    monkeypatch.setattr(throttle, "_strides", spy_strides)
    arrivals = [(n, *TRAFFIC_PATTERNS[traffic](n)) for n in range(20_000)]
    assert collect_round_seqs(spark, arrivals, piece_rows=5000) == collect_round_seqs(
        spark, arrivals
    )
    assert stride_counts[0] < 100


@settings(deadline=None, max_examples=100)
@given(st.integers(0, 2**32), st.integers(1, 4), st.floats(0, 1), st.integers(4, 60))
def test_strides_seed_each_piece_with_correct_leader_under_heavy_replay(
    seed, n_stuck, stuck_fraction, piece_rows
):
    rng = random.Random(seed)
    rows = []
    states = [(0, None, -5)]
    max_versions = {}
    leader_versions = {}
    time_us = 0
    for n in range(180):
        time_us = time_us + rng.choice([0, 1, 1, 2, 9])
        origin = rng.choice("abc")
        version = n - rng.choice([0, 0, 0, 9.0])
        if rng.random() < stuck_fraction:
            origin = rng.choice("azyx"[:n_stuck])
            version = float(n // 70 * 70)
        fields = {
            "_us": time_us,
            "_id": n,
            "_origin": origin,
            "_version": version,
            "_may_bar": True,
        }
        rows.append({**fields, "_is_replay": version <= max_versions.get(origin, -99)})
        max_versions[origin] = max(version, max_versions.get(origin, -99))
        states.append(states[-1])
        if time_us >= states[-1][2] + 5 and version > leader_versions.get(origin, -99):
            states[-1], leader_versions[origin] = (
                states[-1][0] + 1,
                n,
                time_us,
            ), version

    offsets = range(0, len(rows), piece_rows)
    pieces = [
        pa.Table.from_pylist(rows[offset : offset + piece_rows]) for offset in offsets
    ]
    strides = [
        {"_wait_us": 5, "version": None, **stride}
        for piece in pieces
        for stride in throttle._compress_to_strides(piece, 5)
    ]
    seeds = {
        (row["_seeded_leaders"], row["_id"], row["_us"])
        for row in throttle._traverse_strides(iter(strides))
    }
    assert seeds == {states[offset] for offset in offsets if offset}


def test_job_count_is_independent_of_piece_count_for_continuous_recording(spark):
    frames_df = spark.range(600).selectExpr(
        "id", "1 AS run", "timestamp_seconds(id DIV 2) AS ts"
    )
    rule = throttle.Throttle(
        ["run"], "ts", "id", wait_us=F.lit(7_000_000), eligible=F.col("id") >= 14
    )
    job_counts = []
    for piece_rows in (200, 5):
        with counted_jobs(spark) as jobs:
            rows = (
                throttle.with_leaders(frames_df, rule, piece_rows)
                .select("id", "n_leaders", "leader_id")
                .collect()
            )
        assert sorted(rows) == [(n, n // 14, n - n % 14 or None) for n in range(600)]
        job_counts.append(len(jobs))
    assert job_counts[0] == job_counts[1]


def test_piece_can_span_arrow_batches(spark):
    arrivals = [(second, "a", float(second % 20)) for second in range(40)]
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert (
            collect_round_seqs(spark, arrivals)
            == [second - second % 5 for second in range(20)] + [None] * 16 + [36] * 4
        )


def test_rounds_with_replays_match_brute_force_when_split_into_pieces(spark, awkward):
    inputs = Inputs(spark, awkward.folder)
    rosters_df = peers.logged_rosters(inputs.read(MESSAGES))
    assigned_df = rounds.assign_rounds(
        rounds.get_weight_updates(
            inputs.read(MODEL_UPDATES), rosters_df, inputs.read(NODES)
        ),
        piece_rows=6,
    )
    expected = federation.assign_rounds(awkward)
    assert_rows_equal(
        collect_records(rounds.filter_round_updates(assigned_df).select(*expected[0])),
        expected,
    )


def test_save_batches_match_brute_force_when_split_into_pieces(spark, awkward):
    inputs = Inputs(spark, awkward.folder)
    batched_df = recordings.assign_save_batches(
        inputs.read(FRAMES), recordings.commands(inputs.read(MESSAGES)), piece_rows=12
    )
    assert_rows_equal(
        collect_records(recordings.summarise_batches(batched_df)),
        cameras.interval_batches(awkward),
    )
