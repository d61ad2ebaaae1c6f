"""Predicates that a safety rule can apply to a single detection.

They read the flat detection columns and take thresholds as columns, so rule files (literals) and
per-node rules (data) share one implementation. Predicates never return null: they evaluate to
false if a required value is missing, null or NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitewarden.functions.columns import holds, nan_to_null

PERSON_LABEL = "person"
BOX_COLUMNS = ("box_x1", "box_y1", "box_x2", "box_y2")

# Number of keypoints in a full pose, and the confidence below which a keypoint counts as not visible.
N_POSE_KEYPOINTS = 17
MIN_KEYPOINT_CONFIDENCE = 0.001


def has_type(label_type: Column | str) -> Column:
    """Check that the detection's label type equals ``label_type``."""
    return holds(F.col("label_type") == label_type)


def has_min_confidence(min_confidence: Column) -> Column:
    """Check that the detection's confidence is at least ``min_confidence``."""
    return holds(nan_to_null(F.col("confidence")) >= min_confidence)


def is_centred_in(x1: Column, x2: Column, y1: Column, y2: Column) -> Column:
    """Check that the bounding box's unrounded centre is inside the rectangle, bounds inclusive."""
    centre_x = (F.col("box_x1").cast("double") + F.col("box_x2")) / 2
    centre_y = (F.col("box_y1").cast("double") + F.col("box_y2")) / 2
    return holds(centre_x.between(x1, x2) & centre_y.between(y1, y2))


def keypoint_distance(index_a: Column, index_b: Column) -> Column:
    """Return the pixel distance between two keypoints, given by zero-based index, or null if it cannot be computed.

    Requires a full pose. If the first keypoint has a confidence score, both keypoints must be visible.
    """
    a = F.get("keypoints", index_a)
    b = F.get("keypoints", index_b)
    dx = F.get(a, 0) - F.get(b, 0)
    dy = F.get(a, 1) - F.get(b, 1)
    a_visible, b_visible = (
        nan_to_null(F.get(point, 2)) >= MIN_KEYPOINT_CONFIDENCE for point in (a, b)
    )
    is_valid = (F.size("keypoints") >= N_POSE_KEYPOINTS) & (
        (F.size(a) < 3) | (a_visible & b_visible)
    )
    return F.when(is_valid, nan_to_null(F.sqrt(dx * dx + dy * dy)))


def has_keypoints_within(index_a: Column, index_b: Column, max_dist: Column) -> Column:
    """Check that two keypoints are at most ``max_dist`` apart."""
    return holds(keypoint_distance(index_a, index_b) <= nan_to_null(max_dist))
