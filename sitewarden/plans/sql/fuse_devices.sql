-- The partners of each detection that every device of a site with three or more matches.
-- uses: nearest_partners
WITH anchors AS (SELECT DISTINCT seq, site_id, device_id AS anchor_device FROM detections),
sites AS (SELECT site_id, count(DISTINCT device_id) AS n_devices FROM detections GROUP BY site_id),
partners AS (SELECT * FROM nearest_partners UNION ALL SELECT seq, anchor_device, seq, 0 FROM anchors)
SELECT seq AS anchor_seq, device_id, site_id, anchor_device, matched_seq, gap_us
FROM anchors JOIN sites USING (site_id) JOIN partners USING (seq)
WHERE n_devices >= 3
QUALIFY count(*) OVER (PARTITION BY seq) = n_devices
