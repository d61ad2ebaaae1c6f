"""Regions of interest. An upload replaces all of a camera's regions, which are numbered from 1 in list order.

Each frame uses the regions in effect at its timestamp, clamped to the camera's working frame size and dropped if the
clamped area is empty. A camera with no regions uses the full frame; one with no working size is excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.columns import NODE_KEYS, size_or_zero, record
from sitewarden.operators.ordered import asof_join, get_latest_arrivals
from sitewarden.operators.recordings import FRAME_ID_COLUMNS

FRAME_SIZE_COLUMNS = ("frame_width", "frame_height")
_EDGE_LIMITS = {
    "x1": "frame_width",
    "x2": "frame_width",
    "y1": "frame_height",
    "y2": "frame_height",
}

# Broadcast thresholds for upload histories, counting cameras, uploads and regions. The total limit is
# about 50 MB; the per-camera limit keeps the history scan for each frame fast.
BROADCAST_ENTRIES = 500_000
BROADCAST_ENTRIES_PER_CAMERA = 2_000


def get_newer_uploads(uploads: DataFrame, current: DataFrame) -> DataFrame:
    """Return each camera's latest upload if it is newer than the one in ``current``, or the camera has none there."""
    sort_key = F.struct("arrival_ts", "seq")
    stored = current.select(*NODE_KEYS, sort_key.alias("stored"))
    latest = get_latest_arrivals(uploads).join(stored, list(NODE_KEYS), "left")
    return latest.where(F.isnull("stored") | (sort_key > F.col("stored"))).drop(
        "stored"
    )


def explode_regions(uploads: DataFrame) -> DataFrame:
    """Explode uploads into one row per region, without clamping or filtering."""
    return uploads.select(
        *NODE_KEYS, "seq", F.posexplode("rois").alias("position", "region")
    ).select(
        *NODE_KEYS,
        (F.col("position") + 1).alias("roi_id"),
        "region.*",
        F.col("seq").alias("upload_seq"),
    )


def get_frame_regions(
    frames: DataFrame, uploads: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return one row per frame and usable region."""
    frame_regions = _join_uploads(frames, uploads, nodes).select(
        "*", F.inline(_usable_regions())
    )
    return frame_regions.select(
        "frame_id",
        "roi_id",
        *NODE_KEYS,
        F.col("upload.seq").alias("upload_seq"),
        *_EDGE_LIMITS,
    )


def with_regions(frames: DataFrame, uploads: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the working size and an array of usable ``regions`` to frames that are expensive to shuffle.

    Small upload histories are broadcast, so no image data is shuffled. Otherwise the as-of join runs on
    the frames' id columns alone, and the image data is shuffled once, evenly partitioned by frame id.
    """
    if _can_broadcast_histories(uploads, nodes):
        roi_bounds = F.transform(
            "rois", lambda region: region.dropFields("roi_name")
        ).alias("rois")
        histories = uploads.groupBy(*NODE_KEYS).agg(
            F.sort_array(
                F.collect_list(F.struct("arrival_ts", "seq", roi_bounds)), asc=False
            ).alias("history")
        )
        cameras = _get_working_sizes(nodes).join(histories, list(NODE_KEYS), "left")
        prior_uploads = F.filter(
            "history", lambda upload: upload["arrival_ts"] <= F.col("ts")
        )
        with_upload = frames.join(F.broadcast(cameras), list(NODE_KEYS)).withColumn(
            "upload", F.get(prior_uploads, 0)
        )
    else:
        with_upload = frames.join(
            _join_uploads(frames, uploads, nodes).drop(*NODE_KEYS, "ts"), "frame_id"
        )
    return with_upload.select(
        *frames.columns, *FRAME_SIZE_COLUMNS, _usable_regions().alias("regions")
    )


def _can_broadcast_histories(uploads: DataFrame, nodes: DataFrame) -> bool:
    entry_counts = uploads.select(
        *NODE_KEYS, (1 + size_or_zero("rois")).alias("n")
    ).union(nodes.select(*NODE_KEYS, F.lit(1)))
    total, max_per_camera = (
        entry_counts.groupBy(*NODE_KEYS)
        .agg(F.sum("n").alias("n"))
        .agg(F.sum("n"), F.max("n"))
        .first()
    )
    return total is None or (
        total <= BROADCAST_ENTRIES and max_per_camera <= BROADCAST_ENTRIES_PER_CAMERA
    )


def _get_working_sizes(nodes: DataFrame) -> DataFrame:
    return nodes.select(*NODE_KEYS, *FRAME_SIZE_COLUMNS).where(
        (F.col("frame_width") >= 1) & (F.col("frame_height") >= 1)
    )


def _join_uploads(frames: DataFrame, uploads: DataFrame, nodes: DataFrame) -> DataFrame:
    with_upload = asof_join(
        frames.select(*FRAME_ID_COLUMNS), uploads, "ts", "frame_id", "upload"
    )
    return with_upload.join(_get_working_sizes(nodes), list(NODE_KEYS))


def _usable_regions() -> Column:
    def clamp(edge: Column, limit: Column) -> Column:
        return F.when(edge < 0, 0).when(edge > limit, limit).otherwise(edge)

    def clamp_region(region: Column, index: Column) -> Column:
        edges = {
            edge: clamp(region[edge], F.col(limit))
            for edge, limit in _EDGE_LIMITS.items()
        }
        return record(roi_id=index + 1, **edges)

    def has_area(region: Column) -> Column:
        return (region["x2"] > region["x1"]) & (region["y2"] > region["y1"])

    valid_regions = F.filter(F.transform("upload.rois", clamp_region), has_area)
    full_frame = record(
        roi_id=1, x1=0, x2=F.col("frame_width"), y1=0, y2=F.col("frame_height")
    )
    return F.when(size_or_zero("upload.rois") > 0, valid_regions).otherwise(
        F.array(full_frame)
    )
