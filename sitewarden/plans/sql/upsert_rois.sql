-- The regions of each camera's latest upload.
WITH latest AS (
    SELECT * FROM roi_uploads
    QUALIFY row_number() OVER (PARTITION BY site_id, device_id ORDER BY arrival_ts DESC, seq DESC) = 1
),
listed AS (SELECT *, generate_subscripts(rois, 1)::INTEGER AS roi_id, unnest(rois) AS roi FROM latest)
SELECT site_id, device_id, roi_id, roi.roi_name, roi.x1, roi.x2, roi.y1, roi.y2, seq AS upload_seq
FROM listed
