"""Image processing: frame validation, region cropping and detector inference.

Resizing, cropping and detection run in a single pass within one task, so crops are never stored or shuffled. Each task
buckets incoming crops by shape and passes each bucket to the detector as one batch. A crop's pixels are computed
lazily, only when the detector requests them.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitewarden.functions.columns import all_of, holds
from sitewarden.functions.pixels import LazyCrop
from sitewarden.functions.predictors import (
    DetectionResult,
    PredictorFactory,
    predict_crops,
)
from sitewarden.operators.recordings import FRAME_ID_COLUMNS
from sitewarden.operators.regions import FRAME_SIZE_COLUMNS, with_regions
from sitewarden.sources.inputs import POSE_RESULTS

FRAME_SHAPE_COLUMNS = ("height", "width", "channels")
CROP_SCHEMA = """frame_id bigint, roi_id int, crop_width int, crop_height int, channels int, pixels binary,
                 byte_sum bigint"""

# A task flushes its buffered crops at this many bytes, which bounds memory however much the frames are upscaled.
_FLUSH_BYTES = 32 << 20
# Shape buckets of large crops are small, and Spark's per-batch overhead outweighs the cost of one crop's detections,
# so results are buffered until there are this many rows.
_RESULT_BATCH_SIZE = 64


class _Crop(NamedTuple):
    """A region of interest in a resized frame."""

    frame_id: int
    roi_id: int
    region: LazyCrop

    def to_picture(self, points: ArrayLike) -> np.ndarray:
        """Translate (x, y[, confidence]) points to frame coordinates, except undetected ones (confidence 0)."""
        translated = np.array(points, float)
        origin = (self.region.columns.start, self.region.rows.start)
        translated[..., :2] += origin * (translated[..., 2:] != 0).all(
            axis=-1, keepdims=True
        )
        return translated


def frame_state() -> Column:
    """Return a frame's validation state: no_pixels, bad_size, bad_length or ok."""
    height, width, channels = map(F.col, FRAME_SHAPE_COLUMNS)
    return (
        F.when(F.isnull("pixels"), "no_pixels")
        .when(
            ~holds(all_of(size >= 1 for size in (height, width, channels))), "bad_size"
        )
        .when(
            F.length("pixels") != height.cast("double") * width * channels, "bad_length"
        )
        .otherwise("ok")
    )


def find_corrupt_frames(frames: DataFrame) -> DataFrame:
    """Return the frames whose pixel data does not match their declared shape, with a ``reason`` column."""
    return (
        frames.where(F.col("pixels").isNotNull())
        .withColumn("reason", frame_state())
        .where(F.col("reason") != "ok")
    )


def inspect_frames(frames: DataFrame) -> DataFrame:
    """Return each frame's ``state``, its size in bytes and, for valid frames, its mean brightness."""

    @F.pandas_udf("double")
    def mean_level(buffers: pd.Series) -> pd.Series:
        return buffers.map(lambda buffer: np.frombuffer(buffer, np.uint8).mean())

    checked = frames.withColumns(
        {"state": frame_state(), "n_bytes": F.length("pixels").cast("bigint")}
    )
    is_valid = F.col("state") == "ok"
    output_columns = (*FRAME_ID_COLUMNS, "state", "n_bytes")
    valid_stats = checked.where(is_valid).select(
        *output_columns, mean_level("pixels").alias("mean_level")
    )
    return valid_stats.unionByName(
        checked.where(~is_valid).select(*output_columns), allowMissingColumns=True
    )


def crop_frames(frames: DataFrame, uploads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Resize each valid frame to its camera's working resolution and crop each active region."""

    def to_row(crop: _Crop) -> tuple:
        pixels = crop.region.pixels()
        height, width, channels = pixels.shape
        return (
            width,
            height,
            channels,
            pixels.tobytes(),
            int(pixels.sum(dtype=np.int64)),
        )

    return _map_crops(frames, uploads, nodes, lambda: partial(map, to_row), CROP_SCHEMA)


def run_detector(
    frames: DataFrame,
    uploads: DataFrame,
    nodes: DataFrame,
    load_predictor: PredictorFactory,
    use_frame_coords: bool = False,
) -> DataFrame:
    """Run a predictor on every crop and return the results, including empty ones, in the ``pose_results`` schema.

    Coordinates are relative to the crop by default. With ``use_frame_coords`` they are relative to the full resized
    frame, as zone rules require.
    """

    def to_row(crop: _Crop, result: DetectionResult) -> tuple:
        classes, scores, boxes, keypoints = result
        if use_frame_coords and len(classes):
            boxes = crop.to_picture(np.reshape(boxes, (-1, 2, 2))).reshape(-1, 4)
            keypoints = None if keypoints is None else crop.to_picture(keypoints)
        float_fields = [
            None if values is None else np.asarray(values, float).tolist()
            for values in (scores, boxes, keypoints)
        ]
        return np.asarray(classes, int).tolist(), *float_fields

    def make_batch_fn() -> Callable[[list[_Crop]], Iterable[tuple]]:
        predictor = load_predictor()
        return lambda crops: map(
            to_row, crops, predict_crops(predictor, [crop.region for crop in crops])
        )

    return _map_crops(
        frames, uploads, nodes, make_batch_fn, POSE_RESULTS.schema, _RESULT_BATCH_SIZE
    )


def _map_crops(
    frames: DataFrame,
    uploads: DataFrame,
    nodes: DataFrame,
    make_batch_fn: Callable[[], Callable[[list[_Crop]], Iterable[tuple]]],
    schema: str,
    min_batch_size: int = 1,
) -> DataFrame:
    """Return one row per crop: its frame and region IDs, followed by the batch function's output.

    Each task calls ``make_batch_fn`` once, and emits its buffered rows as soon as it has at least ``min_batch_size``.
    """
    valid_frames = with_regions(frames, uploads, nodes).where(
        F.col("pixels").isNotNull() & (frame_state() == "ok")
    )
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_fn, rows = make_batch_fn(), []
        for crops in _batch_by_shape(_iter_crops(batches)):
            rows += [
                (crop.frame_id, crop.roi_id, *fields)
                for crop, fields in zip(crops, batch_fn(crops), strict=True)
            ]
            if len(rows) >= min_batch_size:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows = []
        if rows:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return valid_frames.select(
        "frame_id", *FRAME_SHAPE_COLUMNS, "pixels", *FRAME_SIZE_COLUMNS, "regions"
    ).mapInArrow(process_partition, schema)


def _iter_crops(batches: Iterator[pa.RecordBatch]) -> Iterator[_Crop]:
    for batch in batches:
        for frame in batch.to_pylist():
            image = np.frombuffer(frame["pixels"], np.uint8).reshape(
                [frame[dim] for dim in FRAME_SHAPE_COLUMNS]
            )
            for region in frame["regions"]:
                pixel_ranges = range(region["x1"], region["x2"]), range(
                    region["y1"], region["y2"]
                )
                crop = LazyCrop(
                    image, *[frame[name] for name in FRAME_SIZE_COLUMNS], *pixel_ranges
                )
                yield _Crop(frame["frame_id"], region["roi_id"], crop)


def _batch_by_shape(crops: Iterator[_Crop]) -> Iterator[list[_Crop]]:
    buckets, n_bytes = defaultdict(list), 0
    for crop in crops:
        buckets[crop.region.shape].append(crop)
        n_bytes += max(math.prod(crop.region.shape), crop.region.picture.size)
        if n_bytes >= _FLUSH_BYTES:
            yield from buckets.values()
            buckets, n_bytes = defaultdict(list), 0
    yield from buckets.values()
