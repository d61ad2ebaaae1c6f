"""Tests for image resizing, the built-in detectors, and inference with a custom predictor."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from sitewarden.functions.pixels import LazyCrop, resize_and_crop
from sitewarden.functions.predictors import (
    DetectionResult,
    ConvFilterDetector,
    HotSpotDetector,
    MarkerPoseDetector,
    OnnxPoseDetector,
    predict_crops,
)
from sitewarden.jobs.cameras import run_inference
from sitewarden.operators.frames import run_detector
from sitewarden.sources.inputs import FRAMES, NODES, POSE_RESULTS, ROI_UPLOADS, Inputs
from sitewarden.sources.outputs import quarantine_table
from tests.brute_force import cameras
from tests.support import assert_rows_equal, collect_records

image_arrays = arrays(np.uint8, array_shapes(min_dims=3, max_dims=3, max_side=9))
sizes = st.integers(1, 20)


def resize_image(image, width, height):
    return resize_and_crop(image, width, height, range(width), range(height))


def test_resize_rounds_half_up():
    assert resize_image(np.array([[[0], [2]]], np.uint8), 4, 1).ravel().tolist() == [
        0,
        1,
        2,
        2,
    ]


@given(image_arrays, sizes, sizes)
def test_resize_stays_within_input_intensity_range(image, width, height):
    result = resize_image(image, width, height)
    assert result.shape == (height, width, image.shape[2])
    assert image.min() <= result.min() <= result.max() <= image.max()


@given(image_arrays, sizes, sizes, st.data())
def test_crop_matches_slice_of_resized_image(image, width, height, data):
    x = data.draw(st.integers(0, width - 1))
    y = data.draw(st.integers(0, height - 1))
    crop = resize_and_crop(image, width, height, range(x, width), range(y + 1))
    assert np.array_equal(crop, resize_image(image, width, height)[: y + 1, x:])


def test_hot_spots_are_runs_of_bright_columns():
    intensities = np.array(
        [[255, 0, 0, 0], [0, 205, 179, 180], [0, 0, 0, 180]], np.uint8
    )
    result = HotSpotDetector()(intensities[:, :, None])
    assert result.boxes == [(0, 0, 2, 2), (3, 1, 4, 3)]
    assert result.scores == [230 / 255, 180 / 255]
    assert result.keypoints is None


@settings(deadline=None)
@given(arrays(np.uint8, (4, 3, 6, 1)))
def test_batch_prediction_matches_per_crop_prediction(crops):
    assert HotSpotDetector(100).predict_batch(crops) == list(
        map(HotSpotDetector(100), crops)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 10_000),
    st.integers(1, 60),
    st.integers(1, 60),
    st.integers(1, 255),
    st.integers(0, 255),
)
def test_lazy_crop_detections_match_materialized_crop(
    seed, width, height, threshold, saturation
):
    rng = np.random.default_rng(seed)
    image = rng.integers(0, 256, (*rng.integers(1, 10, 2), 3), np.uint8)
    spans = [
        range(*sorted(rng.choice(size + 1, 2, replace=False)))
        for size in (width, height)
    ]
    crop = LazyCrop(image, width, height, *spans)
    for detector in (
        HotSpotDetector(threshold),
        MarkerPoseDetector(threshold, saturation),
    ):
        np.testing.assert_equal(
            detector.predict_enlarged(crop), detector(crop.pixels())
        )


def test_detects_person_without_upscaling_background():
    image = np.full((36, 64, 3), 40, np.uint8)
    image[10:25, 40:45, 0], image[15, 41, 1:] = 230, (16 * 9, 255)
    crop = LazyCrop(image, 1920, 1080, range(1920), range(1080))
    tracemalloc.start()
    (result,) = predict_crops(MarkerPoseDetector(), [crop])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_equal(result, MarkerPoseDetector()(crop.pixels()))
    assert result.keypoints[0, 9, 2] == 1
    assert peak_bytes < crop.pixels().size / 5


def test_dark_crop_is_not_resized_when_rest_of_image_is_bright():
    image = np.full((36, 64, 3), 179, np.uint8)
    image[:, 40:] = image[30:] = 255
    crop = LazyCrop(image, 1920, 1080, range(900), range(600))
    with patch("sitewarden.functions.pixels._blend", side_effect=AssertionError):
        assert MarkerPoseDetector().predict_enlarged(crop).boxes == []


@pytest.mark.parametrize("side", [70, 70_000])
def test_lazy_crop_intensities_match_resized_crop_on_checkerboard(side):
    image = (np.indices((5, 4, 1)).sum(axis=0) % 2 * 255).astype(np.uint8)
    crop = LazyCrop(image, side, side, range(side // 2, side // 2 + 9), range(side))
    assert np.array_equal(
        crop.levels(0, np.arange(side), np.arange(9)), crop.pixels()[:, :, 0]
    )


def test_detections_for_mixed_crop_shapes_share_output_batches(spark, monkeypatch):
    map_funcs = []
    input_dfs = [table.empty(spark) for table in (FRAMES, ROI_UPLOADS, NODES)]
    monkeypatch.setattr(
        type(input_dfs[0]), "mapInArrow", lambda _, func, schema: map_funcs.append(func)
    )
    run_detector(*input_dfs, HotSpotDetector)
    regions = [{"roi_id": n, "x1": 0, "x2": n, "y1": 0, "y2": 1} for n in range(1, 101)]
    dimensions = {
        "height": 1,
        "width": 100,
        "channels": 1,
        "frame_width": 100,
        "frame_height": 1,
    }
    frame = {
        "frame_id": None,
        **dimensions,
        "pixels": b"\xff" * 100,
        "regions": regions,
    }
    batches = list(
        map_funcs[0](
            iter([pa.RecordBatch.from_pylist([frame, {**frame, "regions": []}])])
        )
    )
    assert [len(batch) for batch in batches] == [64, 36]
    assert pa.Table.from_batches(batches)["xyxy"].to_pylist() == [
        [[0, 0, n, 1]] for n in range(1, 101)
    ]
    assert list(map_funcs[0](iter([]))) == []


@settings(deadline=None)
@given(st.integers(0, 1000), st.integers(1, 14), st.integers(1, 4))
def test_tiled_detection_matches_untiled(seed, height, tile_rows):
    rng = np.random.default_rng(seed)
    weights = {str(n): rng.normal(size=28) for n in range(3)}
    image = rng.integers(0, 256, (height, 9, 3), np.uint8)
    untiled = ConvFilterDetector(weights)(image)
    tiled = ConvFilterDetector(weights, tile_rows * 9 * 30)(image)
    assert np.array_equal(tiled.boxes, untiled.boxes) and np.array_equal(
        tiled.classes, untiled.classes
    )
    assert tiled.scores == pytest.approx(untiled.scores, rel=1e-12)


def test_full_hd_image_with_80_classes_uses_under_100_mb():
    red_centre_filter = np.zeros(28)
    red_centre_filter[[12, 27]] = 1, -0.5
    image = np.zeros((1080, 1920, 3), np.uint8)
    image[100:900, 200:210] = image[100:900, 400:410] = image[890:900, 200:410] = image[
        5:9, 1000:1900
    ] = 255
    tracemalloc.start()
    result = ConvFilterDetector({str(n): red_centre_filter for n in range(80)})(image)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert result.boxes.tolist() == [[1000, 5, 1900, 9], [200, 100, 410, 900]] * 80
    assert peak_bytes < 100e6


def _encode_protobuf(*fields):
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number):
        return (
            bytes([number])
            if number < 128
            else bytes([number % 128 + 128]) + encode_varint(number // 128)
        )

    return b"".join(
        (
            encode_varint(8 * field_number) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
        )
        for field_number, value in fields
    )


def _make_onnx_model(op_type, input_names, constant, input_shape, output_shape):
    """Build a single-node ONNX model over ``images`` and the constant ``fixed``. Named dimensions are dynamic."""

    def encode_value_info(name, shape):
        dimensions = _encode_protobuf(
            *[
                (1, _encode_protobuf((2 if isinstance(size, bytes) else 1, size)))
                for size in shape
            ]
        )
        return _encode_protobuf(
            (1, name),
            (2, _encode_protobuf((1, _encode_protobuf((1, 1), (2, dimensions))))),
        )

    data_type = {"float32": 1, "int64": 7}[constant.dtype.name]
    tensor = _encode_protobuf(
        *[(1, size) for size in constant.shape],
        (2, data_type),
        (8, b"fixed"),
        (9, constant.tobytes()),
    )
    node = _encode_protobuf(
        *[(1, name) for name in input_names], (2, b"out"), (4, op_type)
    )
    io_fields = [
        (11, encode_value_info(b"images", input_shape)),
        (12, encode_value_info(b"out", output_shape)),
    ]
    return _encode_protobuf(
        (1, 8),
        (7, _encode_protobuf((1, node), (2, b"test"), (5, tensor), *io_fields)),
        (8, _encode_protobuf((2, 13))),
    )


def _make_constant_model(proposals):
    """Build a model that takes a 16 x 16 image and always returns ``proposals``."""
    values = np.array(proposals, np.float32).T[None]
    return _make_onnx_model(
        b"Identity", [b"fixed"], values, (1, 3, 16, 16), values.shape
    )


def _make_passthrough_model(shape):
    """Build a model that reshapes the pixels of a 28 x 28 image into its proposals."""
    return _make_onnx_model(
        b"Reshape",
        [b"images", b"fixed"],
        np.array([-1, 56, 42], np.int64),
        shape,
        (shape[0], 56, 42),
    )


@pytest.mark.parametrize(
    ("shape", "batch_sizes"),
    [
        ((3, 3, 28, 28), [3, 3, 3]),
        ((b"n", 3, 28, 28), [4, 3]),
        ((b"n", 3, b"height", b"width"), [4, 3]),
    ],
)
def test_onnx_batching_reduces_calls_and_matches_per_crop_results(
    tmp_path, shape, batch_sizes
):
    pytest.importorskip("onnxruntime")
    (tmp_path / "single.onnx").write_bytes(_make_passthrough_model((1, 3, 28, 28)))
    (tmp_path / "batched.onnx").write_bytes(_make_passthrough_model(shape))
    crops = np.random.default_rng(0).integers(256, size=(7, 20, 30, 3), dtype=np.uint8)
    expected = list(map(OnnxPoseDetector(str(tmp_path / "single.onnx")), crops))
    detector = OnnxPoseDetector(str(tmp_path / "batched.onnx"), max_batch=4, side=28)
    with patch.object(detector._session, "run", wraps=detector._session.run) as spy_run:
        np.testing.assert_equal(detector.predict_batch(crops), expected)
    assert [
        len(call.args[1]["images"]) for call in spy_run.call_args_list
    ] == batch_sizes
    assert len({result.boxes.tobytes() for result in expected}) == len(crops)


def test_onnx_proposals_are_filtered_suppressed_and_rescaled(tmp_path):
    pytest.importorskip("onnxruntime")
    pose = [4.0, 2.0, 0.5] * 17
    proposals = [
        [4, 4, 4, 4, 0.5, *pose],
        [4, 4, 4, 4.5, 0.75, *pose],
        [12, 4, 2, 2, 0.25, *pose],
        [8, 2, 2, 2, 0.1, *pose],
    ]
    (tmp_path / "pose.onnx").write_bytes(_make_constant_model(proposals))
    crop = np.zeros((16, 32, 1), np.uint8)
    result = OnnxPoseDetector(str(tmp_path / "pose.onnx"))(crop)
    assert result.boxes.tolist() == [[4, 3.5, 12, 12.5], [22, 6, 26, 10]]
    assert result.scores.tolist() == [0.75, 0.25]
    assert result.keypoints.tolist() == [[[8, 4, 0.5]] * 17] * 2
    assert (
        OnnxPoseDetector(str(tmp_path / "pose.onnx"), min_score=0.9)(crop).classes == []
    )


def test_model_file_is_distributed_to_executors(spark, awkward, tmp_path, out):
    pytest.importorskip("onnxruntime")
    (tmp_path / "shipped.onnx").write_bytes(
        _make_constant_model([[4, 4, 4, 4, 0.5, *[0.0] * 51]])
    )
    store = run_inference(
        spark, awkward.folder, out, model_file=str(tmp_path / "shipped.onnx")
    )
    assert [row.conf for row in collect_records(store.read(POSE_RESULTS))] == [
        [0.5]
    ] * len(cameras.crop_frames(awkward))


def test_task_calls_batch_predictor_once_per_crop_shape(spark, awkward):
    class CallCounter:
        n_calls = 0

        def predict_batch(self, crops):
            self.n_calls += 1
            return [
                DetectionResult([self.n_calls], [int(crop.sum())], [(0, 0, 1, 1)])
                for crop in crops
            ]

    frames_df, *config_dfs = map(
        Inputs(spark, awkward.folder).read, (FRAMES, ROI_UPLOADS, NODES)
    )
    results = collect_records(
        run_detector(frames_df.coalesce(1), *config_dfs, CallCounter)
    )
    crops = cameras.crop_frames(awkward)
    checksums = [
        row.pick("frame_id", "roi_id", byte_sum=int(row.conf[0])) for row in results
    ]
    assert_rows_equal(checksums, [crop.pick(*checksums[0]) for crop in crops])
    n_shapes = len(
        {(crop.crop_width, crop.crop_height, crop.channels) for crop in crops}
    )
    assert max(row.cls[0] for row in results) == n_shapes < len(crops)


def test_custom_predictor_returns_one_result_per_crop(spark, awkward, out):
    def load_predictor():
        def predict(crop):
            height, width, channels = crop.shape
            if channels == 1:
                return DetectionResult([], [], [])
            return DetectionResult(
                np.array([7]), [0.5], [(0, 0, width, height)], np.ones((1, 2, 3))
            )

        return predict

    def make_expected_row(crop):
        if crop.channels == 1:
            return crop.pick(
                "frame_id", "roi_id", cls=[], conf=[], xyxy=[], keypoints=None
            )
        box = [0, 0, crop.crop_width, crop.crop_height]
        return crop.pick(
            "frame_id",
            "roi_id",
            cls=[7],
            conf=[0.5],
            xyxy=[box],
            keypoints=[[[1] * 3] * 2],
        )

    store = run_inference(spark, awkward.folder, out, load_predictor)
    assert_rows_equal(
        collect_records(store.read(POSE_RESULTS)),
        [make_expected_row(crop) for crop in cameras.crop_frames(awkward)],
    )
    corrupt_frames = [
        row.pick("frame_id", reason=row.state)
        for row in cameras.frames_scan(awkward)
        if "bad" in row.state
    ]
    assert_rows_equal(
        collect_records(
            store.read(quarantine_table(FRAMES)).select("frame_id", "reason")
        ),
        corrupt_frames,
    )
