"""End-to-end test that derives site status from the frames of three synthetic colour cameras."""

import json

import numpy as np

from sitewarden.plans.safety import video_to_status
from sitewarden.sources import inputs
from tests.awkward_fleet import write_table
from tests.brute_force import cameras as brute_force
from tests.brute_force.fleet import MICROS_PER_SECOND, Fleet
from tests.support import collect_records

LEFT_WRIST, RIGHT_WRIST = 9, 10


def picture(person_x=None, keypoints=()):
    """Return a 64 x 36 frame, optionally with a five-pixel-wide person at ``person_x`` and adjacent keypoint markers."""
    pixels = np.full((36, 64, 3), 40, np.uint8)
    if person_x is not None:
        pixels[10:25, person_x : person_x + 5, 0] = 230
        for offset, keypoint in enumerate(keypoints):
            pixels[15, person_x + offset, 1:] = (16 * keypoint, 255)
    return pixels.tobytes()


# One entry per second: the frames from cam1, cam2 and cam3, and the expected site status.
SCENES = [
    ([picture()] * 3, "SAFE"),
    ([picture(40)] * 3, "Zona de Perigo"),
    ([picture(55)] * 3, "Acesso a Corredor Logístico"),
    ([picture(55, [LEFT_WRIST, RIGHT_WRIST])] * 3, "Operacao Grua"),
    (
        [picture(40, [LEFT_WRIST, RIGHT_WRIST])] * 2 + [picture(40, [LEFT_WRIST])],
        "Zona de Perigo",
    ),
    ([picture(5)] * 3, "SAFE"),
    ([picture(40), picture(40), b""], "SAFE"),
]


def test_zones_poses_and_fused_status_are_derived_from_cropped_frames(spark, tmp_path):
    cameras = [
        {"site_id": "yard", "device_id": f"cam{n}", "seq": n, "arrival_ts": 0}
        for n in (1, 2, 3)
    ]
    frame_shape = {"height": 36, "width": 64, "channels": 3}
    tables = {
        inputs.NODES: [
            {**camera, "frame_width": 1920, "frame_height": 1080} for camera in cameras
        ],
        inputs.ROI_UPLOADS: [
            {**camera, "rois": [{"x1": 960, "x2": 1920, "y1": 90, "y2": 1080}]}
            for camera in cameras
        ],
        inputs.MESSAGES: [
            {
                **camera,
                "topic": "system/control",
                "payload": json.dumps({"command": "START"}),
            }
            for camera in cameras
        ],
        inputs.VIDEO_FRAMES: [
            {
                **camera,
                **frame_shape,
                "frame_id": 3 * second + camera["seq"],
                "ts": second * MICROS_PER_SECOND,
                "pixels": pixels,
            }
            for second, (frames, _) in enumerate(SCENES)
            for camera, pixels in zip(cameras, frames, strict=True)
        ],
    }
    for table, rows in tables.items():
        write_table(tmp_path, table, rows)
    rows = collect_records(video_to_status(spark, str(tmp_path)).orderBy("frame_id"))
    assert [row.global_status for row in rows] == [
        status for _, scene_status in SCENES for status in (scene_status, None, None)
    ]

    reference_fleet = Fleet(str(tmp_path), frames=Fleet(str(tmp_path)).video_frames)
    crops = {
        ids.frame_id: crop.astype(int)
        for ids, crop in brute_force._iter_crops(reference_fleet)
    }
    person_rows = [row for row in rows if row.label_type == "person"]
    for row, box in zip(
        person_rows, brute_force.batch_inference(reference_fleet), strict=True
    ):
        assert [
            row[f"box_{edge}"] - box[edge] for edge in ("x1", "y1", "x2", "y2")
        ] == [960, 90, 960, 90]
        _, id_channel, marker_channel = crops[row.frame_id][
            box.y1 : box.y2, box.x1 : box.x2
        ].transpose(2, 0, 1)
        for keypoint_id, keypoint in enumerate(row.keypoints):
            marker_coords = np.argwhere(
                (marker_channel >= 240)
                & (id_channel >= 16 * keypoint_id - 8)
                & (id_channel <= 16 * keypoint_id + 7)
            )
            assert keypoint == (
                [row.box_x1 + marker_coords[0, 1], row.box_y1 + marker_coords[0, 0], 1]
                if len(marker_coords)
                else [0, 0, 0]
            )
