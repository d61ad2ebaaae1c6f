-- Each camera's first tick, every person, and the 11th clear tick after a hit.
WITH ticks AS (
    SELECT site_id, device_id, ts, bool_or(label_type = 'person') AS is_hit,
        row_number() OVER (PARTITION BY site_id, device_id ORDER BY ts) AS tick_no
    FROM detections
    GROUP BY site_id, device_id, ts
),
people AS (SELECT DISTINCT seq, site_id, device_id, ts, roi_id FROM detections WHERE label_type = 'person'),
records AS (
    SELECT site_id, device_id, ts, 'on' AS kind,
        row_number() OVER (PARTITION BY site_id, device_id, ts ORDER BY seq) - 1 AS polygon_id, seq, roi_id
    FROM people
    UNION ALL
    SELECT site_id, device_id, ts, if(tick_no = 1, 'initial', 'off'), -1, NULL, NULL
    FROM ticks
    QUALIFY tick_no = 1
        OR tick_no - max(if(is_hit, tick_no, NULL)) OVER (PARTITION BY site_id, device_id ORDER BY ts) = 11
)
SELECT site_id, device_id, ts, kind, polygon_id::INTEGER AS polygon_id, kind = 'on' AS status,
    floor(epoch_us(ts) / 1000)::BIGINT AS ts_ms, seq, roi_id
FROM records
