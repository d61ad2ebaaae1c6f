"""Tests that detector averaging and scoring avoid unnecessary shuffles of weights and images."""

from pyspark.sql import functions as F

from sitewarden.functions.predictors import ConvFilterDetector
from sitewarden.operators import cycle, detectors
from sitewarden.sources.inputs import DETECTOR_WEIGHTS, VALIDATION_IMAGES
from tests.support import assert_dataframe_rows, get_physical_plan

DETECTOR_SCHEMA = f"{DETECTOR_WEIGHTS.schema}, model_id string"
MEMBER_SCHEMA = "average_id string, site_id string, device_id string, model_id string, node_order int"


def make_red_detector(model_id, class_id, bias=-0.5, site_id="yard"):
    """Build a detector row for one class whose kernel responds only to the centre pixel's red channel."""
    return (
        site_id,
        "cam1",
        class_id,
        [float(index == 12) for index in range(27)],
        bias,
        model_id,
    )


def make_images(spark, n_images, site_id="yard"):
    """Build a DataFrame of synthetic 4x4 images whose upper half is white."""
    rows = [
        (site_id, f"i{index}", 4, 4, 3, b"\xff" * 24 + bytes(24))
        for index in range(n_images)
    ]
    return spark.createDataFrame(rows, VALIDATION_IMAGES.schema)


def test_averages_map_to_nodes_without_shuffle_despite_null_or_duplicate_ids(spark):
    detectors_df = spark.createDataFrame(
        [
            make_red_detector("a", 0, 1.0),
            make_red_detector("a", 0, 1.0),
            make_red_detector("b", 0, 2.0),
        ],
        DETECTOR_SCHEMA,
    )
    members = [
        ("shared", "yard", "cam1", "a", 0),
        ("shared", "dock", "cam2", "b", 1),
        ("nameless", None, None, "b", 0),
        (None, "yard", "cam1", "a", 0),
    ]
    averages_df = detectors.average_detectors(
        spark.createDataFrame(members, MEMBER_SCHEMA), detectors_df
    )
    assert "Exchange" not in get_physical_plan(averages_df)
    assert sorted(
        map(
            tuple,
            averages_df.select("model_id", "site_id", "device_id", "bias").collect(),
        )
    ) == [
        ("nameless", None, None, 2.0),
        ("shared", "dock", "cam2", 1.5),
        ("shared", "yard", "cam1", 1.5),
    ]


def test_batching_models_shuffles_fewer_images_and_predicts_same_boxes(
    spark, monkeypatch
):
    shuffled_row_counts = []
    original_cogroup = cycle.cogroup_in_shards

    def cogroup_spy(df, *args, **kwargs):
        shuffled_row_counts.append(df.count())
        return original_cogroup(df, *args, **kwargs)

    monkeypatch.setattr(cycle, "cogroup_in_shards", cogroup_spy)
    rows = [make_red_detector(f"m{n}", n % 3, -0.1 * n - 0.05) for n in range(20)] + [
        make_red_detector("lost", 0, site_id=None)
    ]
    detectors_df = spark.createDataFrame(rows, DETECTOR_SCHEMA)
    images_df = make_images(spark, 30).union(make_images(spark, 1, None))
    run_args = (
        detectors_df.select("site_id", "model_id"),
        detectors.detectors_to_tensors(detectors_df.union(detectors_df)),
        images_df,
        ConvFilterDetector,
    )
    unbatched, batched = (
        sorted(cycle.run_models(*run_args, batch_size).collect())
        for batch_size in (1, 10)
    )
    assert len(unbatched) == 10 * 30 and batched == unbatched
    assert shuffled_row_counts == [20 * 30, 2 * 30]


def test_runs_only_classes_with_ground_truth_and_scores_all_site_detectors(
    spark, monkeypatch
):
    evaluated_classes = set()
    original_run_models = cycle.run_models

    def run_models_spy(models_df, tensors_df, *args):
        evaluated_classes.update(row.tensor for row in tensors_df.collect())
        return original_run_models(models_df, tensors_df, *args)

    monkeypatch.setattr(cycle, "run_models", run_models_spy)
    rows = [
        *[make_red_detector("keen", class_id) for class_id in (0, 0, 1, None)],
        make_red_detector("twin", 0),
        make_red_detector("blind", 0, -2.0),
        make_red_detector("astray", 1),
        make_red_detector("unlabelled", 0, site_id="dock"),
        make_red_detector("lost", 0, site_id=None),
    ]
    ground_truth_df = spark.range(1).selectExpr(
        *(
            "'yard' AS site_id",
            "'i0' AS image_id",
            "0 AS class_id",
            "'i0.txt' AS file_path",
            "1 AS line_no",
        ),
        *("0.5D AS cx", "0.25D AS cy", "1D AS w", "0.5D AS h"),
    )
    ground_truth_df = ground_truth_df.union(
        ground_truth_df.withColumn("site_id", F.lit(None))
    )
    scores_df = detectors.score_detectors(
        spark.createDataFrame(rows, DETECTOR_SCHEMA),
        make_images(spark, 1),
        ground_truth_df,
    )
    expected = {"keen": 1.0, "twin": 1.0, "blind": 0.0, "astray": 0.0}
    assert_dataframe_rows(
        scores_df,
        [
            {"model_id": model_id, "score": score}
            for model_id, score in expected.items()
        ],
    )
    assert evaluated_classes == {"0"}
