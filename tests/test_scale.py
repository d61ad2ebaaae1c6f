"""Scalability tests: physical plan checks, and the code paths that only run on skewed data."""

import math
import re

import pytest
from pyspark.sql import functions as F

from sitewarden.operators import (
    alarms,
    datasets,
    frames,
    fusion,
    labels,
    nearest,
    ordered,
    recordings,
    regions,
    scoring,
    skew,
    weights,
)
from sitewarden.plans import cameras, federation, messaging, reports, safety
from sitewarden.rules import load_local_rules, load_site_rules
from sitewarden.sources.inputs import (
    DETECTIONS,
    FRAMES,
    MESSAGES,
    NODES,
    ROI_UPLOADS,
    Inputs,
)
from tests.support import (
    assert_dataframe_rows,
    get_brute_force_impl,
    counted_jobs,
    get_physical_plan,
    get_shuffle_write_bytes,
    with_settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_partition_fraction(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_stats = (
        df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.hash(*df.columns)))
        .collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def make_single_camera_df(spark, ts_expr):
    return spark.range(40_000).selectExpr(
        "id AS seq", "'busy' AS site_id", "'cam1' AS device_id", f"{ts_expr} AS ts"
    )


@pytest.mark.parametrize(
    "query",
    [
        safety.asof_nearest,
        safety.node_rule_status,
        reports.rule_condition_audit,
        cameras.frame_coordinates,
        messaging.topic_filter,
        federation.map50,
    ],
)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    spark, awkward, query
):
    with with_settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(query(spark, awkward.folder))
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition|Python|Pandas|Arrow", plan
    )


def test_labelling_does_not_shuffle_keypoints(spark, awkward):
    plan = get_physical_plan(
        labels.label_detections(
            Inputs(spark, awkward.folder).read(DETECTIONS), load_local_rules()
        )
    )
    assert plan.count("Exchange") == 1
    assert "keypoints" not in plan[: plan.index("Project")]


def test_all_cameras_are_aligned_in_one_shuffle(spark):
    assert (
        get_physical_plan(
            nearest.join_nearest_sources(
                make_single_camera_df(spark, "timestamp_seconds(id)"),
                nearest.AlignmentSpec(),
            )
        ).count("Exchange")
        == 1
    )


def test_roi_lookup_prunes_pixels_column(spark, awkward):
    assert "pixels" not in get_physical_plan(cameras.frame_rois(spark, awkward.folder))


@pytest.mark.parametrize(
    "limit", [None, "BROADCAST_ENTRIES", "BROADCAST_ENTRIES_PER_CAMERA"]
)
def test_pixels_are_shuffled_only_when_upload_history_exceeds_broadcast_limit(
    spark, awkward, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(regions, limit, 5)
    input_dfs = map(Inputs(spark, awkward.folder).read, (FRAMES, ROI_UPLOADS, NODES))
    with with_settings(spark, NO_BROADCAST_CONF):
        crops_df = frames.crop_frames(*input_dfs)
        plan = get_physical_plan(crops_df)
        assert_dataframe_rows(
            crops_df, get_brute_force_impl(cameras.crop_frames)(awkward)
        )
    assert ("Broadcast" in plan, "hashpartitioning(frame_id" in plan) == (
        not limit,
        bool(limit),
    )


def test_payload_is_parsed_once(spark, awkward):
    plan = get_physical_plan(messaging.dataset_rows(spark, awkward.folder))
    assert (plan.count("parseJson"), plan.count("transform_values")) == (1, 1)


def test_idle_ticks_are_limited_before_shuffle(spark):
    ticks_df = make_single_camera_df(spark, "timestamp_seconds(id)").withColumn(
        "n_people", (F.col("seq") == 0).cast("int")
    )
    assert re.search(
        r"WindowGroupLimit .* 11, Partial",
        get_physical_plan(alarms.find_alarm_releases(ticks_df)),
    )


@pytest.mark.parametrize(
    "time",
    ["timestamp_seconds(id)", "timestamp_seconds(0)"],
    ids=["running", "stalled"],
)
def test_row_numbering_spreads_single_camera_across_partitions(
    spark, monkeypatch, time
):
    monkeypatch.setattr(skew, "UNCROWDED_ROWS", 1_000)
    with with_settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        numbered_df = ordered.numbered(
            make_single_camera_df(spark, time),
            ordered.order_by_time(["site_id"], "ts", "seq"),
            "row_no",
        )
        assert numbered_df.where("row_no != seq").isEmpty()
        assert max_partition_fraction(numbered_df) < 0.2


def test_aggregate_join_splits_skewed_partition(spark):
    df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, 0, id % 500) AS node")
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "32",
    }
    with with_settings(spark, {**NO_BROADCAST_CONF, **skew_join_conf}):
        joined_df = skew.join_aggregate(df, df.groupBy("node").count(), ["node"])
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "query",
    [
        safety.site_safety_status,
        safety.fuse_devices,
        safety.alarm_telemetry,
        cameras.recording_runs,
        messaging.ready_datasets,
    ],
)
def test_timestamp_skew_fallback_matches_brute_force(
    spark, awkward, monkeypatch, query
):
    for module in (skew, ordered, alarms):
        monkeypatch.setattr(module, "is_crowded", lambda *args: True)
    with with_settings(spark, NO_COALESCE_CONF):
        assert_dataframe_rows(
            query(spark, awkward.folder), get_brute_force_impl(query)(awkward)
        )


def test_map_side_weight_aggregation_matches_brute_force(spark, awkward, monkeypatch):
    monkeypatch.setattr(weights, "GATHERED_MEMBERS", 2)
    assert_dataframe_rows(
        federation.average_weights(spark, awkward.folder),
        get_brute_force_impl(federation.average_weights)(awkward),
    )


def test_large_round_sums_are_partition_independent_with_bounded_shuffle(spark):
    def compute_sums(n_members, n_partitions):
        chunks_df = spark.range(n_members, numPartitions=n_partitions).selectExpr(
            *(
                "1 AS round_seq",
                "'w' AS tensor",
                "0 AS chunk",
                "id = 0 AS is_lead",
                "'float32' AS dtype",
            ),
            *("array(16) AS shape", "CAST(NULL AS array<bigint>) AS int_values"),
            "transform(sequence(1, 16), n -> float(hash(id, n) * pow(1e9, id % 3 - 2))) AS float_values",
        )
        with counted_jobs(spark) as jobs:
            (row,) = weights.compute_exact_sums(chunks_df).collect()
        return row.sums, get_shuffle_write_bytes(spark, jobs), chunks_df

    (
        (sums, shuffle_bytes, chunks_df),
        (repartitioned_sums, _, _),
        (_, large_shuffle_bytes, _),
    ) = (compute_sums(5000, 4), compute_sums(5000, 7), compute_sums(80_000, 4))
    exact_sums = [
        math.fsum(values)
        for values in zip(*[row.float_values for row in chunks_df.collect()])
    ]
    assert sums == repartitioned_sums == pytest.approx(exact_sums, rel=1e-15)
    assert large_shuffle_bytes < 1.5 * shuffle_bytes


@pytest.mark.parametrize(
    "query", [federation.match_predictions, federation.class_confusion]
)
def test_spatial_grid_join_matches_brute_force(spark, awkward, monkeypatch, query):
    monkeypatch.setattr(scoring, "UNCROWDED_BOXES", 1)
    assert_dataframe_rows(
        query(spark, awkward.folder), get_brute_force_impl(query)(awkward)
    )


def test_spatial_grid_join_limits_candidate_pairs_on_dense_image(spark, monkeypatch):
    join_sides = []
    original_in_cells = scoring._in_cells
    monkeypatch.setattr(
        scoring,
        "_in_cells",
        lambda *args: join_sides.append(original_in_cells(*args)) or join_sides[-1],
    )
    ground_truth_df = spark.range(5000).selectExpr(
        *(
            "'s' AS site_id",
            "'i' AS image_id",
            "0 AS class_id",
            "'f' AS file_path",
            "id AS line_no",
        ),
        *("(id % 100 + 0.5D) / 100 AS cx", "(id DIV 100 + 0.5D) / 50 AS cy"),
        *("0.008D AS w", "if(id = 7, 1, 0.016D) AS h"),
    )
    predictions_df = ground_truth_df.selectExpr(
        "*", "line_no AS seq", "'m' AS model_id", "0.5D AS confidence"
    )
    assert (
        scoring.match_predictions(
            predictions_df.withColumn("cx", F.col("cx") + 0.001), ground_truth_df
        )
        .where("is_hit")
        .count()
        == 5000
    )
    assert join_sides[0].join(join_sides[1], ["cell_x", "cell_y"]).count() < 20 * 5000


def test_recording_over_message_size_limit_is_rejected_not_truncated(spark, awkward):
    inputs = Inputs(spark, awkward.folder)
    rules = load_local_rules()
    labelled_df = labels.label_detections(inputs.read(DETECTIONS), rules)
    recorded_df = recordings.assign_runs(
        labelled_df, recordings.commands(inputs.read(MESSAGES)), "seq"
    )
    with pytest.raises(
        ValueError, match=r"recording -?\d+ needs a message of \d+ bytes"
    ):
        datasets.pack_datasets(
            recorded_df, rules, inputs.read(NODES), message_bytes=1_000
        )


def test_late_data_merge_pushes_down_device_site_and_time_filters(spark, awkward):
    affected_blocks_df = spark.createDataFrame(
        [("north", 10)], "site_id string, block bigint"
    )
    with with_settings(
        spark, {**NO_BROADCAST_CONF, "spark.sql.maxMetadataStringLength": "2000"}
    ):
        detections_df = Inputs(spark, awkward.folder).read(DETECTIONS)
        plan = get_physical_plan(
            fusion.filter_detections_near_blocks(
                detections_df, affected_blocks_df, load_site_rules()
            )
        )
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    for predicate in (
        "In(device_id",
        "(site_id,north)",
        "GreaterThanOrEqual(ts",
        "LessThanOrEqual(ts",
    ):
        assert predicate in pushed_filters


def test_frames_with_invalid_pixels_are_filtered_before_python_udf(spark, awkward):
    plan = get_physical_plan(
        frames.inspect_frames(Inputs(spark, awkward.folder).read(FRAMES))
    )
    assert re.search(r"ArrowEvalPython .*\n(.*Project .*\n)?.*Filter .*pixels", plan)


def test_only_predictions_for_ground_truth_classes_are_matched(spark, monkeypatch):
    box_exprs = [
        "'yard' AS site_id",
        "'i' AS image_id",
        *[f"0.5D AS {name}" for name in ("cx", "cy", "w", "h")],
    ]
    ground_truth_df = spark.range(1).selectExpr(
        *box_exprs, "'i.txt' AS file_path", "1 AS line_no", "0 AS class_id"
    )
    prediction_exprs = [
        "id AS seq",
        "if(id < 40, 'right', 'astray') AS model_id",
        "int(id) AS class_id",
        "0.9D AS confidence",
    ]
    prediction_counts = []
    original_match = scoring.match_predictions

    def spy_match(predictions_df, *args):
        prediction_counts.append(predictions_df.count())
        return original_match(predictions_df, *args)

    monkeypatch.setattr(scoring, "match_predictions", spy_match)
    scores_df = scoring.compute_mean_average_precision(
        spark.range(80).selectExpr(*box_exprs, *prediction_exprs), ground_truth_df
    )
    assert_dataframe_rows(
        scores_df,
        [{"model_id": "right", "map50": 1.0}, {"model_id": "astray", "map50": 0.0}],
    )
    assert prediction_counts == [1]
