"""Flatten a pose model's raw output arrays into one row per person."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.clock import ISO_FORMAT, to_epoch_seconds, format_utc
from sitewarden.functions.columns import (
    NODE_KEYS,
    all_of,
    size_or_zero,
    named,
    coalesce_to_empty_array,
    record,
)
from sitewarden.functions.conditions import (
    BOX_COLUMNS,
    PERSON_LABEL,
    N_POSE_KEYPOINTS,
    is_centred_in,
)
from sitewarden.operators.recordings import FRAME_ID_COLUMNS
from sitewarden.rules import LocalRule

BOX_KEYS = ("frame_id", "roi_id", "box_no")
PERSON_CLASS = 0

# Placeholder row for a frame with no people, so that an idle camera is still included in fusion.
SENTINEL = {
    "roi_id": 1_000_000,
    "box_no": 0,
    "label_type": "none",
    "confidence": -999.0,
    "box_x1": -500,
    "box_y1": -500,
    "box_x2": -500,
    "box_y2": -500,
}
SENTINEL_KEYPOINT = [-1.0, -1.0, -1.0]


def boxes(pose_results: DataFrame) -> DataFrame:
    """Explode the model's parallel arrays into one row per bounding box, for all classes."""
    box_no = F.col("box_no")
    return pose_results.select(
        "*", F.posexplode("cls").alias("box_no", "box_class")
    ).select(
        *BOX_KEYS,
        F.col("box_class").alias("cls"),
        F.get("conf", box_no).alias("confidence"),
        F.get("xyxy", box_no).alias("corners"),
        F.get("keypoints", box_no).alias("keypoints"),
    )


def flat_boxes(pose_results: DataFrame) -> DataFrame:
    """Return the rows of ``boxes`` with integer pixel coordinates ``x1``, ``y1``, ``x2`` and ``y2``."""
    corners = [
        F.get("corners", i).try_cast("int").alias(name)
        for i, name in enumerate(("x1", "y1", "x2", "y2"))
    ]
    return boxes(pose_results).select(*BOX_KEYS, "cls", "confidence", *corners)


def people(pose_results: DataFrame) -> DataFrame:
    """Return deduplicated people with a valid box and keypoints, truncating corners to integer crop coordinates."""
    corners = [F.get("corners", i) for i in range(len(BOX_COLUMNS))]
    has_valid_box = (F.size("corners") == len(corners)) & all_of(
        F.abs(corner) < 2**31 for corner in corners
    )
    return (
        boxes(pose_results)
        .where(
            (F.col("cls") == PERSON_CLASS)
            & has_valid_box
            & F.col("keypoints").isNotNull()
        )
        .select(
            *BOX_KEYS,
            "confidence",
            *[
                corner.try_cast("int").alias(name)
                for corner, name in zip(corners, BOX_COLUMNS, strict=True)
            ],
            "keypoints",
        )
        .dropDuplicates(list(BOX_KEYS))
    )


def get_person_detections(pose_results: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the people detected in known frames, with each frame's camera and timestamp."""
    return (
        people(pose_results)
        .join(frames.select(*FRAME_ID_COLUMNS), "frame_id")
        .select(*BOX_KEYS, *NODE_KEYS, "ts", "confidence", *BOX_COLUMNS, "keypoints")
    )


def find_orphan_results(pose_results: DataFrame, frames: DataFrame) -> DataFrame:
    """Return the model results with no matching frame, deduplicated by frame and region."""
    return pose_results.join(frames, "frame_id", "left_anti").dropDuplicates(
        ["frame_id", "roi_id"]
    )


def build_frame_detections(frames: DataFrame, pose_results: DataFrame) -> DataFrame:
    """Return one flat detection row per person in each frame, or one sentinel row if the frame has no people."""
    joined = frames.join(
        people(pose_results).withColumn("label_type", F.lit(PERSON_LABEL)),
        "frame_id",
        "left",
    )
    sentinel = {name: F.lit(value) for name, value in SENTINEL.items()}
    sentinel["keypoints"] = F.array_repeat(F.lit(SENTINEL_KEYPOINT), N_POSE_KEYPOINTS)
    is_empty = F.isnull("box_no")
    return joined.withColumns(
        {
            name: F.when(is_empty, value).otherwise(F.col(name))
            for name, value in sentinel.items()
        }
    )


def to_frame_coordinates(
    detections: DataFrame, frame_regions: DataFrame, rules: Sequence[LocalRule]
) -> DataFrame:
    """Translate boxes from crop to full-frame coordinates and evaluate the rules' area conditions on them.

    ``changed`` is true if the translation changed the result of any area condition.
    """
    zone_flags = {
        rule.column: is_centred_in(*map(F.lit, rule.area)).cast("int")
        for rule in rules
        if rule.area
    }
    offset_columns = ("x1", "y1", "x1", "y1")
    translated_corners = {
        name: F.col(name).cast("bigint") + F.col(offset)
        for name, offset in zip(BOX_COLUMNS, offset_columns, strict=True)
    }
    return (
        detections.join(
            frame_regions.select("frame_id", "roi_id", "x1", "y1"),
            ["frame_id", "roi_id"],
        )
        .withColumn("zones_in_crop", F.array(*zone_flags.values()))
        .withColumns(translated_corners)
        .withColumns(zone_flags)
        .select(
            *BOX_KEYS,
            *BOX_COLUMNS,
            *map(named, zone_flags),
            (F.array(*map(named, zone_flags)) != F.col("zones_in_crop")).alias(
                "changed"
            ),
        )
    )


def build_frame_documents(frames: DataFrame, pose_results: DataFrame) -> DataFrame:
    """Build one JSON document per frame with its device id, ISO timestamp and person detections."""
    person = F.struct(
        "roi_id",
        "box_no",
        "confidence",
        F.array(*BOX_COLUMNS).alias("bbox_coords"),
        "keypoints",
    )
    people_by_frame = (
        people(pose_results)
        .groupBy("frame_id")
        .agg(F.sort_array(F.collect_list(person)).alias("people"))
    )

    def to_detection(person: Column) -> Column:
        return (
            person.dropFields("box_no")
            .withField("ts", to_epoch_seconds("ts"))
            .withField("label_type", F.lit(PERSON_LABEL))
        )

    detections = F.transform(coalesce_to_empty_array("people"), to_detection)
    # Downstream consumers depend on these field names.
    document = record(
        raspberry_id=F.col("device_id"),
        timestamp=F.col("iso_time"),
        detections=detections,
    )
    return (
        frames.select(*FRAME_ID_COLUMNS, format_utc("ts", ISO_FORMAT).alias("iso_time"))
        .join(people_by_frame, "frame_id", "left")
        .select(
            "frame_id",
            *NODE_KEYS,
            "iso_time",
            size_or_zero("people").alias("n_detections"),
            size_or_zero(F.array_distinct("people.roi_id")).alias("n_rois"),
            F.to_json(document, {"ignoreNullFields": "false"}).alias("payload"),
        )
    )
