-- Each cam1 detection with its nearest cam2 detection, if any.
-- uses: nearest_partners
SELECT seq, site_id, ts, matched_seq, gap_us
FROM (SELECT DISTINCT seq, site_id, ts FROM detections WHERE device_id = 'cam1')
LEFT JOIN (SELECT * FROM nearest_partners WHERE device_id = 'cam2') USING (seq)
