-- The alarm records of the punctual detections.
-- uses: punctual_detections AS detections, alarm_telemetry
SELECT * FROM alarm_telemetry
