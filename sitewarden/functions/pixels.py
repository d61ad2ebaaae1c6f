"""Pixel operations on a single image, stored as a ``height x width x channels`` uint8 array."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Rows are resized in chunks that fit in the CPU cache.
ROWS_PER_CHUNK = 16
LEVELS_PER_CHUNK = 30_000

# Up to this many pixels, computing the whole crop is faster than searching it for candidate pixels.
SMALL_CROP_PIXELS = 10_000


def resize_and_crop(
    image: np.ndarray, width: int, height: int, columns: range, rows: range
) -> np.ndarray:
    """Resize ``image`` to ``width`` by ``height`` and crop it to the given columns and rows.

    Uses bilinear interpolation between pixel centres, in integer arithmetic with a single half-up
    rounding, so the output is byte-identical across machines. Pixels outside the crop are never computed.
    """
    if image.shape[:2] == (height, width):
        return image[rows.start : rows.stop, columns.start : columns.stop].copy()
    width, height = int(width), int(height)
    y0, y1, y_weight = _compute_bilinear_samples(rows, image.shape[0], height)
    x0, x1, x_weight = _compute_bilinear_samples(columns, image.shape[1], width)
    scale = 4 * width * height
    int_dtype = np.promote_types(np.min_scalar_type(256 * scale), np.uint32)
    y_weight = y_weight.astype(int_dtype)[:, None, None]
    x_weight = x_weight.astype(int_dtype)[None, :, None]
    source = image[y0[0] : y1[-1] + 1]
    scanlines = (
        source.take(x0, axis=1) * (2 * width - x_weight)
        + source.take(x1, axis=1) * x_weight
    )
    crop = np.empty((len(rows), len(columns), image.shape[2]), np.uint8)
    for start in range(0, len(rows), ROWS_PER_CHUNK):
        chunk = slice(start, start + ROWS_PER_CHUNK)
        scaled = (
            scanlines[y0[chunk] - y0[0]] * (2 * height - y_weight[chunk])
            + scanlines[y1[chunk] - y0[0]] * y_weight[chunk]
        )
        crop[chunk] = (scaled + scale // 2) // scale
    return crop


class LazyCrop(NamedTuple):
    """A lazy ``resize_and_crop`` that computes only the requested pixels, with byte-identical results."""

    picture: np.ndarray
    width: int
    height: int
    columns: range
    rows: range

    @property
    def shape(self) -> tuple[int, int, int]:
        """The shape of the array returned by ``pixels``."""
        return len(self.rows), len(self.columns), self.picture.shape[2]

    @property
    def is_enlarged(self) -> bool:
        """Whether the image is upscaled and the crop is larger than ``SMALL_CROP_PIXELS``."""
        is_upscaled = (
            self.width * self.height > self.picture.shape[0] * self.picture.shape[1]
        )
        return is_upscaled and len(self.rows) * len(self.columns) > SMALL_CROP_PIXELS

    def pixels(self) -> np.ndarray:
        """Materialise the full crop."""
        return resize_and_crop(*self)

    def part(self, left: int, top: int, right: int, bottom: int) -> LazyCrop:
        """Return a lazy sub-crop. ``right`` and ``bottom`` are exclusive."""
        return self._replace(
            columns=self.columns[left:right], rows=self.rows[top:bottom]
        )

    def reaching(self, channel: int, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted candidate row and column indices. All pixels outside them are below ``threshold`` in ``channel``.

        A bilinear sample lies between two values interpolated along a single axis, so it cannot exceed their maximum.
        """
        y0, y1, y_weight = _compute_bilinear_samples(
            self.rows, self.picture.shape[0], self.height
        )
        x0, x1, x_weight = _compute_bilinear_samples(
            self.columns, self.picture.shape[1], self.width
        )
        plane = self.picture[:, :, channel]
        if plane[y0[0] : y1[-1] + 1, x0[0] : x1[-1] + 1].max() < threshold:
            return np.arange(0), np.arange(0)
        return (
            _find_samples_above_threshold(
                plane.T[x0[0] : x1[-1] + 1], y0, y1, y_weight, self.height, threshold
            ),
            _find_samples_above_threshold(
                plane[y0[0] : y1[-1] + 1], x0, x1, x_weight, self.width, threshold
            ),
        )

    def levels(self, channel: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Compute one channel's intensities on the grid defined by the sorted ``rows`` and ``columns`` indices."""
        intensities = np.empty((len(rows), len(columns)), np.uint8)
        if not intensities.size:
            return intensities
        y0, y1, y_weight = _compute_bilinear_samples(
            self.rows, self.picture.shape[0], self.height
        ).take(rows, axis=1)
        x0, x1, x_weight = _compute_bilinear_samples(
            self.columns, self.picture.shape[1], self.width
        ).take(columns, axis=1)
        scale = 4 * self.width * self.height
        source = self.picture[y0[0] : y1[-1] + 1, :, channel]
        int_dtype = np.promote_types(np.min_scalar_type(256 * scale), np.uint32)
        # Add the rounding offset to the source scanlines, since there are fewer of them than output rows.
        scanlines = (
            _blend(source, x0, x1, x_weight, self.width).astype(int_dtype, copy=False)
            + self.width
        )
        # Each row is its upper scanline plus a weighted delta to the next. Negative deltas wrap around in
        # unsigned arithmetic, and the addition wraps back to the correct value.
        deltas = np.diff(scanlines, axis=0, append=scanlines[-1:])
        scanlines *= 2 * self.height
        y0 = y0 - y0[0]
        y_weight = y_weight.astype(int_dtype)[:, None]
        chunk_size = max(LEVELS_PER_CHUNK // len(columns), 1)
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            scaled = deltas.take(y0[chunk], axis=0)
            scaled *= y_weight[chunk]
            scaled += scanlines.take(y0[chunk], axis=0)
            scaled //= scale
            intensities[chunk] = scaled
        return intensities


class ConnectedComponents(NamedTuple):
    """The plane index, bounding box, pixel count and sum of pixel values of each connected component."""

    planes: np.ndarray
    boxes: np.ndarray
    sizes: np.ndarray
    totals: np.ndarray


def find_tiled_components(tiles: Iterable[np.ndarray]) -> ConnectedComponents:
    """Find the 4-connected components of positive values in planes supplied as consecutive full-width tiles.

    Boxes are x1, y1, x2, y2 with exclusive ends, and each plane's components are ordered by their first pixel. Each
    tile is reduced to its local components and discarded, then components that touch across tile boundaries are
    merged. Labelling operates on *runs* (contiguous pixels within a row) rather than on individual pixels.
    """
    tile_components = []
    boundary_edges = [np.zeros((2, 0), int)]
    prev_runs = None
    y_offset = 0
    n_components = 0
    for tile in tiles:
        (_, height, width), indices = tile.shape, np.flatnonzero(tile > 0)
        run_starts = np.flatnonzero(
            (np.diff(indices, prepend=-2) > 1) | (indices % width == 0)
        )
        run_lengths = np.diff(run_starts, append=len(indices))
        planes, rows, columns = np.unravel_index(indices[run_starts], tile.shape)
        # Flatten runs to 1-D spans, with a padding row between planes so runs in different planes are never adjacent.
        x_bounds = np.array([columns, columns + run_lengths])
        spans = (planes * (height + 1) + rows) * width + x_bounds
        roots, labels = _label_components(
            len(run_starts), *_find_overlapping_spans(spans + width, spans)
        )
        boxes = _merge_bounding_boxes(
            np.column_stack(
                [columns, rows + y_offset, columns + run_lengths, rows + y_offset + 1]
            ),
            roots,
            labels,
        )
        pixel_labels = np.repeat(labels, run_lengths)
        global_labels = labels + n_components
        sizes = np.bincount(pixel_labels)
        totals = np.bincount(pixel_labels, tile.take(indices))
        tile_components.append(ConnectedComponents(planes[roots], boxes, sizes, totals))
        row_spans = planes * width + x_bounds
        is_first_row = rows == 0
        is_last_row = rows == height - 1
        if prev_runs is not None:
            upper_idx, lower_idx = _find_overlapping_spans(
                prev_runs[0], row_spans[:, is_first_row]
            )
            boundary_edges.append(
                np.unique(
                    [prev_runs[1][upper_idx], global_labels[is_first_row][lower_idx]],
                    axis=1,
                )
            )
        prev_runs = row_spans[:, is_last_row], global_labels[is_last_row]
        y_offset = y_offset + height
        n_components = n_components + len(boxes)
    if len(tile_components) == 1:
        return tile_components[0]
    planes, boxes, sizes, totals = map(
        np.concatenate, zip(*tile_components, strict=True)
    )
    roots, labels = _label_components(n_components, *np.hstack(boundary_edges))
    merged = (
        planes[roots],
        _merge_bounding_boxes(boxes, roots, labels),
        np.bincount(labels, sizes),
        np.bincount(labels, totals),
    )
    return ConnectedComponents(
        *[field[planes[roots].argsort(kind="stable")] for field in merged]
    )


def _find_overlapping_spans(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of overlapping spans. Each input holds the starts and ends of sorted, disjoint spans."""
    first_matches = np.searchsorted(left[1], right[0], "right")
    counts = np.searchsorted(left[0], right[1]) - first_matches
    right_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(right_idx))
        + (first_matches + counts - counts.cumsum())[right_idx],
        right_idx,
    )


def _label_components(
    n_vertices: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find on an edge list. Return each component's root (smallest vertex) and each vertex's label."""
    parent = np.arange(n_vertices)
    while (parent[src] != parent[dst]).any():
        np.minimum.at(
            parent,
            np.maximum(parent[src], parent[dst]),
            np.minimum(parent[src], parent[dst]),
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return np.unique(parent, return_inverse=True)


def _merge_bounding_boxes(
    boxes: np.ndarray, roots: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    bounds = boxes[roots].T.copy()
    for bound, coords, reducer in zip(
        bounds, boxes.T, (np.minimum, np.minimum, np.maximum, np.maximum)
    ):
        reducer.at(bound, labels, coords)
    return bounds.T


def _find_samples_above_threshold(
    scanlines: np.ndarray,
    idx0: np.ndarray,
    idx1: np.ndarray,
    weight: np.ndarray,
    target_size: int,
    threshold: int,
) -> np.ndarray:
    """Return the indices of the bilinear samples at which any resized scanline rounds to at least ``threshold``."""
    meets_threshold = scanlines >= threshold
    scanlines = scanlines[meets_threshold.any(axis=1)]
    meets_threshold = meets_threshold.any(axis=0)
    candidates = np.flatnonzero(meets_threshold.take(idx0) | meets_threshold.take(idx1))
    peaks = _blend(
        scanlines, idx0[candidates], idx1[candidates], weight[candidates], target_size
    ).max(axis=0, initial=0)
    return candidates[peaks >= (2 * threshold - 1) * target_size]


def _blend(
    scanlines: np.ndarray,
    idx0: np.ndarray,
    idx1: np.ndarray,
    weight: np.ndarray,
    target_size: int,
) -> np.ndarray:
    """Linearly interpolate each scanline at the given samples. The result is scaled by ``2 * target_size``."""
    int_dtype = np.promote_types(np.min_scalar_type(512 * target_size), np.uint32)
    scanlines = scanlines.astype(int_dtype)
    weight = weight.astype(int_dtype)
    return (
        scanlines.take(idx0, axis=1) * (2 * target_size - weight)
        + scanlines.take(idx1, axis=1) * weight
    )


@lru_cache(maxsize=256)
def _compute_bilinear_samples(
    targets: range, source_size: int, target_size: int
) -> np.ndarray:
    """Return each target index's two source indices and the weight of the second, scaled by ``2 * target_size``."""
    scale = 2 * target_size
    centres = (
        2 * np.arange(targets.start, targets.stop, dtype=np.int64) + 1
    ) * source_size - target_size
    centres = np.minimum(np.maximum(centres, 0), (source_size - 1) * scale)
    idx0 = centres // scale
    return np.array(
        [idx0, np.minimum(idx0 + 1, source_size - 1), centres - idx0 * scale]
    )
