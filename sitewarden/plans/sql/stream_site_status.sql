-- The site statuses of the punctual detections.
-- uses: punctual_detections AS detections, site_safety_status
SELECT * EXCLUDE (row_no) FROM site_safety_status
