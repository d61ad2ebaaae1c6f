-- The usable regions in force for each frame, clamped to its camera's working picture.
WITH uploads AS (
    SELECT * FROM roi_uploads
    QUALIFY seq = max(seq) OVER (PARTITION BY site_id, device_id, arrival_ts)
),
in_force AS (
    SELECT frame_id, frames.site_id, frames.device_id, uploads.seq AS upload_seq, frame_width, frame_height,
        if(len(rois) > 0, rois, [{roi_name: '', x1: 0, x2: frame_width, y1: 0, y2: frame_height}]) AS rois
    FROM frames
    JOIN nodes USING (site_id, device_id)
    ASOF LEFT JOIN uploads
        ON frames.site_id = uploads.site_id AND frames.device_id = uploads.device_id AND frames.ts >= uploads.arrival_ts
    WHERE frame_width >= 1 AND frame_height >= 1
),
listed AS (SELECT *, generate_subscripts(rois, 1)::INTEGER AS roi_id, unnest(rois) AS roi FROM in_force)
SELECT frame_id, roi_id, site_id, device_id, upload_seq,
    greatest(0, least(roi.x1, frame_width)) AS x1, greatest(0, least(roi.x2, frame_width)) AS x2,
    greatest(0, least(roi.y1, frame_height)) AS y1, greatest(0, least(roi.y2, frame_height)) AS y2
FROM listed
WHERE roi.x1 < roi.x2 AND roi.y1 < roi.y2 AND x1 < x2 AND y1 < y2
