-- The detections that arrived within a minute of being taken.
SELECT * FROM detections WHERE arrival_ts <= ts + INTERVAL 60 SECOND
