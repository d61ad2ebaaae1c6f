"""The predictor interface used by the jobs, three simple detectors, and an ONNX pose model adapter."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.typing import ArrayLike

from sitewarden.functions.conditions import N_POSE_KEYPOINTS
from sitewarden.functions.pixels import LazyCrop, resize_and_crop, find_tiled_components


class DetectionResult(NamedTuple):
    """Detections for one crop, with one entry per bounding box, in crop-relative pixel coordinates."""

    classes: ArrayLike
    scores: ArrayLike
    boxes: ArrayLike  # x1, y1, x2, y2
    keypoints: ArrayLike | None = (
        None  # (x, y, confidence) for each keypoint of each box
    )


# Takes a height x width x channels uint8 array. If it implements ``predict_batch``, it receives same-shaped crops stacked
# into one array instead and returns one result per crop. If it implements ``predict_enlarged``, it receives each upscaled
# crop as a ``LazyCrop`` and must return the same detections as it would for the fully materialized pixels.
Predictor = Callable[[np.ndarray], DetectionResult]
# Called once per task, so the model is not reloaded for every crop.
PredictorFactory = Callable[[], Predictor]
# Builds a predictor from model weights, given as a mapping of tensor name to array.
Network = Callable[[dict[str, np.ndarray]], Predictor]


def predict_crops(
    predictor: Predictor, crops: Sequence[LazyCrop]
) -> Sequence[DetectionResult]:
    """Run a predictor on same-shaped crops, in a single call if it supports batching."""
    if hasattr(predictor, "predict_enlarged") and all(
        crop.is_enlarged for crop in crops
    ):
        return list(map(predictor.predict_enlarged, crops))
    if hasattr(predictor, "predict_batch"):
        return predictor.predict_batch(np.stack([crop.pixels() for crop in crops]))
    return [predictor(crop.pixels()) for crop in crops]


@dataclass(frozen=True)
class HotSpotDetector:
    """Thermal person detector: each contiguous run of columns with a bright pixel in the first channel is a person."""

    threshold: int = 180

    def __call__(self, crop: np.ndarray) -> DetectionResult:
        return self.predict_batch(crop[None])[0]

    def predict_batch(self, crops: np.ndarray) -> list[DetectionResult]:
        """Return the detections for each crop in a batch."""
        intensities = np.pad(crops[..., 0], ((0, 0), (0, 0), (0, 1)))
        mask = intensities >= self.threshold
        (_, height, width), column_mask = mask.shape, mask.any(axis=1)
        starts, ends = (
            np.flatnonzero(np.diff(column_mask.ravel(), prepend=False)).reshape(-1, 2).T
        )
        tops = np.minimum.reduceat(
            np.where(column_mask, mask.argmax(axis=1), height).ravel(), starts
        )
        bottoms = np.maximum.reduceat(
            (column_mask * (height - mask[:, ::-1].argmax(axis=1))).ravel(), starts
        )
        totals, sizes = (
            np.add.reduceat(values.sum(axis=1).ravel(), starts)
            for values in (intensities * mask, mask)
        )
        boxes = np.column_stack([starts % width, tops, ends % width, bottoms])
        results = [DetectionResult([], [], []) for _ in crops]
        for crop_idx, score, box in zip(
            starts // width, totals / sizes / 255, boxes.tolist(), strict=True
        ):
            for field, value in zip(results[crop_idx], (0, score, tuple(box))):
                field.append(value)
        return results

    def predict_enlarged(self, crop: LazyCrop) -> DetectionResult:
        """Return the detections for an upscaled crop, reading only rows and columns that can reach the threshold."""
        rows, columns = crop.reaching(0, self.threshold)
        intensities = crop.levels(0, rows, columns)
        result = DetectionResult([], [], [])
        mask = intensities >= self.threshold
        bright_columns = np.flatnonzero(mask.any(axis=0))
        if not len(bright_columns):
            return result
        totals = (intensities * mask).sum(
            axis=0, dtype=np.min_scalar_type(255 * len(rows))
        )
        for run in np.split(
            bright_columns, np.flatnonzero(np.diff(columns[bright_columns]) > 1) + 1
        ):
            person_mask = mask[:, run[0] : run[-1] + 1]
            xs = columns[run]
            ys = rows[person_mask.any(axis=1)]
            result.classes.append(0)
            result.scores.append(
                int(totals[run].sum()) / np.count_nonzero(person_mask) / 255
            )
            result.boxes.append(
                (int(xs[0]), int(ys[0]), int(xs[-1]) + 1, int(ys[-1]) + 1)
            )
        return result


@dataclass(frozen=True)
class MarkerPoseDetector:
    """Pose detector for three-channel crops of people wearing bright suits with a marker on each joint.

    People are located with ``HotSpotDetector``. A marker is saturated in the third channel, and its second channel is
    about 16 times its keypoint index. Each keypoint is placed at its marker's first pixel, or has confidence 0 if absent.
    """

    threshold: int = 180
    saturation: int = 240

    def __call__(self, crop: np.ndarray) -> DetectionResult:
        if crop.shape[2] != 3:
            return DetectionResult([], [], [], [])
        people = HotSpotDetector(self.threshold)(crop)
        poses = np.zeros((len(people.boxes), N_POSE_KEYPOINTS, 3))
        for pose, (left, top, right, bottom) in zip(poses, people.boxes, strict=True):
            person_crop = crop[top:bottom, left:right]
            rows, columns = np.nonzero(person_crop[:, :, 2] >= self.saturation)
            self._place_joints(
                pose, person_crop[rows, columns, 1], columns + left, rows + top
            )
        return people._replace(keypoints=poses)

    def predict_enlarged(self, crop: LazyCrop) -> DetectionResult:
        """Return the detections for an upscaled crop, reading only rows and columns that can hold a person or marker."""
        if crop.shape[2] != 3:
            return DetectionResult([], [], [], [])
        people = HotSpotDetector(self.threshold).predict_enlarged(crop)
        poses = np.zeros((len(people.boxes), N_POSE_KEYPOINTS, 3))
        for pose, (left, top, right, bottom) in zip(poses, people.boxes, strict=True):
            person_crop = crop.part(left, top, right, bottom)
            ys, xs = person_crop.reaching(2, self.saturation)
            rows, columns = np.nonzero(person_crop.levels(2, ys, xs) >= self.saturation)
            self._place_joints(
                pose,
                person_crop.levels(1, ys, xs)[rows, columns],
                xs[columns] + left,
                ys[rows] + top,
            )
        return people._replace(keypoints=poses)

    @staticmethod
    def _place_joints(
        pose: np.ndarray, marker_codes: np.ndarray, xs: np.ndarray, ys: np.ndarray
    ) -> None:
        """Fill ``pose`` in place from the marker pixels' second-channel values and coordinates, in row-major order."""
        joints, first_indices = np.unique(
            (marker_codes.astype(int) + 8) // 16, return_index=True
        )
        pose[joints] = np.column_stack(
            [xs[first_indices], ys[first_indices], np.ones(len(joints))]
        )


class ConvFilterDetector:
    """Single-layer CNN for three-channel images, with a 3 x 3 filter and bias per class in a tensor named by class ID.

    Each connected component of positive activations is a detection, scored by the sigmoid of its mean activation.
    Images are processed in tiles with a one-pixel halo, so memory use does not scale with image size.
    """

    N_WEIGHTS = 3 * 3 * 3

    def __init__(
        self, weights: dict[str, np.ndarray], max_tile_values: int = 1_000_000
    ) -> None:
        self._tile_values = max_tile_values
        self._classes = np.array([int(name) for name in weights], int)
        self._filters = np.array(list(weights.values()), float).reshape(
            -1, self.N_WEIGHTS + 1
        )

    def __call__(self, image: np.ndarray) -> DetectionResult:
        blobs = find_tiled_components(self._responses(image))
        return DetectionResult(
            self._classes[blobs.planes],
            1 / (1 + np.exp(-blobs.totals / blobs.sizes)),
            blobs.boxes,
        )

    def _responses(self, image: np.ndarray) -> Iterator[np.ndarray]:
        (height, width, _), padded = image.shape, np.pad(
            image, ((1, 1), (1, 1), (0, 0))
        )
        rows_per_tile = max(
            self._tile_values // (width * (self.N_WEIGHTS + len(self._classes))), 1
        )
        for top in range(0, height, rows_per_tile):
            patches = sliding_window_view(
                padded[top : top + rows_per_tile + 2] / 255, (3, 3, 3)
            )
            activations = self._filters[:, :-1] @ patches.reshape(-1, self.N_WEIGHTS).T
            activations += self._filters[:, -1:]
            yield activations.reshape(len(self._classes), *patches.shape[:2])


class OnnxPoseDetector:
    """Runs a single-class pose model from an ONNX file.

    The model takes a batch of ``3 x height x width`` images normalized to [0, 1]. For each image it outputs one column
    per proposal: centre x and y, width, height, score, and then x, y and confidence for each keypoint. A dynamic batch
    dimension is run ``max_batch`` images at a time, and a dynamic height or width is set to ``side``.
    """

    # The grey letterbox padding value that these models conventionally expect.
    PADDING = 114

    def __init__(
        self,
        model_file: str,
        min_score: float = 0.25,
        max_iou: float = 0.7,
        max_batch: int = 16,
        side: int = 640,
    ) -> None:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        self._session = onnxruntime.InferenceSession(model_file, options)
        self._min_score = min_score
        self._max_overlap = max_iou
        self._max_batch = max_batch
        self._side = side

    def __call__(self, crop: np.ndarray) -> DetectionResult:
        return self.predict_batch(crop[None])[0]

    def predict_batch(self, crops: np.ndarray) -> list[DetectionResult]:
        """Return the detections for each crop in a batch."""
        model_input = self._session.get_inputs()[0]
        fixed_batch_size = (
            model_input.shape[0] if isinstance(model_input.shape[0], int) else None
        )
        input_size = [
            size if isinstance(size, int) else self._side
            for size in model_input.shape[2:]
        ]
        scale = min(input_size[0] / crops.shape[1], input_size[1] / crops.shape[2])
        height, width = (max(1, round(size * scale)) for size in crops.shape[1:3])
        images = crops[..., : 3 if crops.shape[3] >= 3 else 1]
        batch_size = fixed_batch_size or self._max_batch
        results = []
        for start in range(0, len(crops), batch_size):
            batch = images[start : start + batch_size]
            padded_batch = np.full(
                (fixed_batch_size or len(batch), *input_size, 3),
                self.PADDING,
                np.float32,
            )
            for padded_image, crop in zip(padded_batch, batch):
                padded_image[:height, :width] = resize_and_crop(
                    crop, width, height, range(width), range(height)
                )
            outputs = self._session.run(
                None, {model_input.name: padded_batch.transpose(0, 3, 1, 2) / 255}
            )[0]
            results += [
                self._decode(proposals.T, scale) for proposals in outputs[: len(batch)]
            ]
        return results

    def _decode(self, proposals: np.ndarray, scale: float) -> DetectionResult:
        proposals = proposals[proposals[:, 4] >= self._min_score]
        centres = proposals[:, :2]
        sizes = proposals[:, 2:4]
        scores = proposals[:, 4]
        boxes = np.hstack([centres - sizes / 2, centres + sizes / 2]) / scale
        keep = non_max_suppression(boxes, scores, self._max_overlap)
        keypoints = proposals[keep, 5:].reshape(-1, N_POSE_KEYPOINTS, 3) / (
            scale,
            scale,
            1,
        )
        return DetectionResult([0] * len(keep), scores[keep], boxes[keep], keypoints)


def non_max_suppression(
    boxes: np.ndarray, scores: np.ndarray, max_iou: float
) -> list[int]:
    """Return box indices by descending score, dropping any whose IoU with an already kept box exceeds ``max_iou``."""
    areas = (boxes[:, 2:] - boxes[:, :2]).prod(axis=1)
    keep: list[int] = []
    for index in np.argsort(-scores, kind="stable"):
        overlap_size = np.minimum(boxes[keep, 2:], boxes[index, 2:]) - np.maximum(
            boxes[keep, :2], boxes[index, :2]
        )
        intersection = overlap_size.clip(0).prod(axis=1)
        if np.all(
            intersection <= max_iou * (areas[keep] + areas[index] - intersection)
        ):
            keep.append(int(index))
    return keep
