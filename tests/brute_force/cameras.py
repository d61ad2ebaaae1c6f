"""Reference implementations of the ROI, frame, inference and recording queries."""

import math
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cache
from itertools import groupby, zip_longest

import numpy as np

from tests.brute_force import log
from tests.brute_force.fleet import (
    MICROS_PER_SECOND,
    Record,
    group_by_node,
    finite,
    group_by,
    sort_by_arrival,
    is_valid_count,
    is_number,
    item,
    node_of,
    nodes_by_key,
    deduplicate,
)

BOX_CORNER_COLUMNS = ("box_x1", "box_y1", "box_x2", "box_y2")


def format_timestamp(epoch_us, separator):
    return (datetime(1970, 1, 1) + timedelta(microseconds=epoch_us)).isoformat(
        separator, "microseconds"
    )


def upsert_rois(fleet):
    null_roi = dict.fromkeys(("roi_name", "x1", "x2", "y1", "y2"))
    return [
        uploads[-1].pick(
            "site_id",
            "device_id",
            roi_id=roi_id,
            upload_seq=uploads[-1].seq,
            **(roi or null_roi),
        )
        for uploads in group_by_node(sort_by_arrival(fleet.roi_uploads)).values()
        for roi_id, roi in enumerate(uploads[-1].rois or [], 1)
    ]


def _state(frame):
    shape = (frame.height, frame.width, frame.channels)
    if frame.pixels is None:
        return "no_pixels"
    if None in shape or min(shape) < 1:
        return "bad_size"
    return "ok" if len(frame.pixels) == math.prod(shape) else "bad_length"


def frames_scan(fleet):
    return [
        frame.pick(
            *("frame_id", "site_id", "device_id", "ts"),
            state=_state(frame),
            n_bytes=None if frame.pixels is None else len(frame.pixels),
            mean_level=(
                sum(frame.pixels) / len(frame.pixels) if _state(frame) == "ok" else None
            ),
        )
        for frame in fleet.frames
    ]


def frame_rois(fleet):
    nodes = nodes_by_key(fleet)
    uploads_by_node = group_by_node(sort_by_arrival(fleet.roi_uploads))
    result = []
    for frame in fleet.frames:
        node = nodes.get(node_of(frame))
        if not node or (node.frame_width or 0) < 1 or (node.frame_height or 0) < 1:
            continue
        limits = {
            "x1": node.frame_width,
            "x2": node.frame_width,
            "y1": node.frame_height,
            "y2": node.frame_height,
        }
        upload = log.get_latest_as_of(frame.ts, uploads_by_node[node_of(frame)])
        ids = frame.pick(
            "frame_id", "site_id", "device_id", upload_seq=upload and upload.seq
        )
        for roi_id, roi in enumerate(
            (upload and upload.rois) or [{**limits, "x1": 0, "y1": 0}], 1
        ):
            if roi and all(roi[coord] is not None for coord in limits):
                clamped = Record(
                    {
                        coord: max(0, min(roi[coord], limit))
                        for coord, limit in limits.items()
                    }
                )
                if clamped.x1 < clamped.x2 and clamped.y1 < clamped.y2:
                    result.append(Record(ids, roi_id=roi_id, **clamped))
    return result


@cache
def _resampling_weights(source, target):
    """Return the ``(target, source)`` matrix of linear interpolation weights, scaled to integers by ``2 * target``."""
    weights = np.zeros((target, source), np.int64)
    for index in range(target):
        position = min(
            max((index + Fraction(1, 2)) * source / target - Fraction(1, 2), 0),
            source - 1,
        )
        for neighbor in {math.floor(position), math.ceil(position)}:
            weights[index, neighbor] = (1 - abs(position - neighbor)) * 2 * target
    return weights


def _iter_crops(fleet):
    nodes = nodes_by_key(fleet)
    valid_frames = {
        frame.frame_id: frame for frame in fleet.frames if _state(frame) == "ok"
    }
    for roi in frame_rois(fleet):
        if frame := valid_frames.get(roi.frame_id):
            node = nodes[node_of(frame)]
            image = np.frombuffer(frame.pixels, np.uint8).reshape(
                frame.height, frame.width, frame.channels
            )
            y_weights = _resampling_weights(frame.height, node.frame_height)
            x_weights = _resampling_weights(frame.width, node.frame_width)
            weighted_sums = (
                y_weights @ image.transpose(2, 0, 1) @ x_weights.T
            ).transpose(1, 2, 0)
            total_weight = 4 * node.frame_width * node.frame_height
            resized = ((2 * weighted_sums + total_weight) // (2 * total_weight)).astype(
                np.uint8
            )
            yield roi.pick("frame_id", "roi_id"), resized[
                roi.y1 : roi.y2, roi.x1 : roi.x2
            ]


def crop_frames(fleet):
    return [
        Record(
            ids,
            **dict(
                zip(("crop_height", "crop_width", "channels"), crop.shape, strict=True)
            ),
            pixels=crop.tobytes(),
            byte_sum=sum(crop.tobytes()),
        )
        for ids, crop in _iter_crops(fleet)
    ]


def batch_inference(fleet):
    result = []
    for ids, crop in _iter_crops(fleet):
        bright_pixels_by_column = [
            [
                (x, y, intensity)
                for y, intensity in enumerate(column)
                if intensity >= 180
            ]
            for x, column in enumerate(crop[:, :, 0].T.tolist())
        ]
        blobs = [
            sum(columns, [])
            for is_bright, columns in groupby(bright_pixels_by_column, key=bool)
            if is_bright
        ]
        for box_no, blob in enumerate(blobs):
            xs, ys, intensities = zip(*blob, strict=True)
            box = {"x1": min(xs), "y1": min(ys), "x2": max(xs) + 1, "y2": max(ys) + 1}
            result.append(
                Record(
                    ids,
                    box_no=box_no,
                    cls=0,
                    confidence=sum(intensities) / len(intensities) / 255,
                    **box,
                )
            )
    return result


def person_detections(fleet):
    frames_by_id = {frame.frame_id: frame for frame in fleet.frames}
    result = []
    for row in deduplicate(fleet.pose_results, "frame_id", "roi_id"):
        for box_no, cls in enumerate(row.cls or []):
            box, keypoints = item(row.xyxy, box_no) or [], item(row.keypoints, box_no)
            is_valid_box = len(box) == 4 and all(
                finite(value) and abs(value) < 2**31 for value in box
            )
            if (
                row.frame_id in frames_by_id
                and cls == 0
                and is_valid_box
                and keypoints is not None
            ):
                result.append(
                    frames_by_id[row.frame_id].pick(
                        *("frame_id", "site_id", "device_id", "ts"),
                        roi_id=row.roi_id,
                        box_no=box_no,
                        confidence=item(row.conf, box_no),
                        keypoints=keypoints,
                        **dict(zip(BOX_CORNER_COLUMNS, map(int, box), strict=True)),
                    )
                )
    return sorted(result, key=lambda row: (row.roi_id, row.box_no))


def frame_coordinates(fleet):
    def get_zone_flags(box):
        x = (box["box_x1"] + box["box_x2"]) / 2
        y = (box["box_y1"] + box["box_y2"]) / 2
        return {
            "zona_forklift": int(1500 <= x <= 1920 and 100 <= y <= 1080),
            "intrusao": int(10 <= x <= 1900 and 10 <= y <= 1000),
        }

    rois_by_key = group_by(frame_rois(fleet), "frame_id", "roi_id")
    result = []
    for row in person_detections(fleet):
        for roi in rois_by_key[row.frame_id, row.roi_id]:
            frame_box = {
                corner: row[corner] + (roi.x1 if "_x" in corner else roi.y1)
                for corner in BOX_CORNER_COLUMNS
            }
            changed = get_zone_flags(frame_box) != get_zone_flags(row)
            result.append(
                row.pick(
                    "frame_id",
                    "roi_id",
                    "box_no",
                    **frame_box,
                    **get_zone_flags(frame_box),
                    changed=changed,
                )
            )
    return result


def frame_payloads(fleet):
    detections_by_frame = group_by(person_detections(fleet), "frame_id")
    result = []
    for frame in fleet.frames:
        rows, iso_time = (
            detections_by_frame[frame.frame_id],
            format_timestamp(frame.ts, "T") + "Z",
        )
        detections = [
            row.pick(
                *("roi_id", "confidence", "keypoints"),
                ts=frame.ts / MICROS_PER_SECOND,
                label_type="person",
                bbox_coords=[row[corner] for corner in BOX_CORNER_COLUMNS],
            )
            for row in rows
        ]
        result.append(
            frame.pick(
                *("frame_id", "site_id", "device_id"),
                iso_time=iso_time,
                n_detections=len(rows),
                n_rois=len({row.roi_id for row in rows}),
                payload={
                    "raspberry_id": frame.device_id,
                    "timestamp": iso_time,
                    "detections": detections,
                },
            )
        )
    return result


def group_by_recording(fleet, rows):
    """Yield each recording run together with the rows from its node that fall within its time range."""
    rows_by_node = group_by_node(rows)
    for node, commands in log.commands(fleet).items():
        for start, end in zip_longest(commands, commands[1:]):
            if start.document["command"] != "START":
                continue
            config = start.document.get("config")
            config = config if isinstance(config, dict) else {}
            interval = config.get("save_interval")
            max_saves = config.get("max_saves")
            run = start.pick(
                "site_id",
                "device_id",
                run_seq=start.seq,
                start_ts=start.arrival_ts,
                end_ts=end and end.arrival_ts,
                ended_by=end and end.document["command"],
                save_interval=(
                    float(interval) if is_number(interval) and interval > 0 else 5.0
                ),
                max_saves=(
                    max_saves if is_valid_count(max_saves) and max_saves > 0 else 10
                ),
            )
            yield run, [
                row
                for row in rows_by_node[node]
                if run.start_ts <= row.ts and (not end or row.ts < run.end_ts)
            ]


def recording_runs(fleet):
    return [
        Record(run, n_frames=len(frames))
        for run, frames in group_by_recording(fleet, fleet.frames)
    ]


def _iter_recording_batches(fleet):
    for run, frames in group_by_recording(fleet, fleet.frames):
        batches = []
        pending = []
        last_save_ts = run.start_ts
        for frame in sorted(frames, key=lambda frame: (frame.ts, frame.frame_id)):
            pending.append(frame)
            if (frame.ts - last_save_ts) / MICROS_PER_SECOND >= run.save_interval:
                batches.append((pending, True))
                pending, last_save_ts = [], frame.ts
        if pending:
            batches.append((pending, False))
        for batch_no, (batch_frames, closed) in enumerate(batches[: run.max_saves], 1):
            yield run.pick(
                "run_seq", "site_id", "device_id", batch_no=batch_no
            ), batch_frames, closed


def interval_batches(fleet):
    return [
        Record(
            batch,
            closed=closed,
            n_frames=len(frames),
            first_ts=frames[0].ts,
            last_ts=frames[-1].ts,
            last_frame_id=frames[-1].frame_id,
        )
        for batch, frames, closed in _iter_recording_batches(fleet)
    ]


def record_detections(fleet):
    detections_by_frame = group_by(
        (Record(row, label_type="person") for row in person_detections(fleet)),
        "frame_id",
    )
    sentinel = dict(
        roi_id=1_000_000,
        box_no=0,
        label_type="none",
        confidence=-999.0,
        keypoints=[[-1.0] * 3] * 17,
    )
    return [
        Record({**batch, **frame.pick("frame_id", "ts"), **row})
        for batch, frames, _ in _iter_recording_batches(fleet)
        for frame in frames
        for row in detections_by_frame[frame.frame_id]
        or [{**sentinel, **dict.fromkeys(BOX_CORNER_COLUMNS, -500)}]
    ]


stream_frame_inference = batch_inference
stream_record_detections = record_detections
