-- Each usable prediction claims the true box that it overlaps most, and a model's most confident good claim is a hit.
-- uses: validation_boxes
WITH usable AS (
    SELECT * REPLACE (greatest(w, 0) AS w, greatest(h, 0) AS h)
    FROM predictions
    WHERE class_id IS NOT NULL AND isfinite(cx) AND isfinite(cy) AND isfinite(w) AND isfinite(h)
        AND isfinite(confidence)
),
pairs AS (
    SELECT seq, site_id, model_id, confidence, file_path, line_no, p.w * p.h + t.w * t.h AS areas,
        greatest(least(p.cx + p.w / 2, t.cx + t.w / 2) - greatest(p.cx - p.w / 2, t.cx - t.w / 2), 0)
        * greatest(least(p.cy + p.h / 2, t.cy + t.h / 2) - greatest(p.cy - p.h / 2, t.cy - t.h / 2), 0) AS shared
    FROM usable p LEFT JOIN validation_boxes t USING (site_id, image_id, class_id)
),
claims AS (
    SELECT *, coalesce(shared / (areas - shared), 0) AS iou
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY iou DESC, file_path, line_no) = 1
)
SELECT seq, site_id, model_id, iou, iou >= 0.5 AND row_number() OVER (
    PARTITION BY site_id, model_id, file_path, line_no, iou >= 0.5 ORDER BY confidence DESC, seq
) = 1 AS is_hit
FROM claims
