-- Each time that a camera's alarm was on, with the site's unsafe statuses between its first and last hit.
-- uses: alarm_telemetry, site_safety_status
WITH marked AS (
    SELECT *, count(*) FILTER (kind = 'off') OVER (
        PARTITION BY site_id, device_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS episode_no
    FROM alarm_telemetry
    WHERE kind <> 'initial'
),
episodes AS (
    SELECT site_id, device_id, min(ts) AS on_ts, max(ts) FILTER (NOT status) AS off_ts,
        max(ts) FILTER (status) AS last_hit_ts, count(DISTINCT ts) FILTER (status) AS n_hits,
        max(polygon_id) + 1 AS max_people
    FROM marked
    GROUP BY site_id, device_id, episode_no
)
SELECT episodes.*, count(hazards.seq) AS n_confirmed
FROM episodes
LEFT JOIN (SELECT * FROM site_safety_status WHERE global_status <> 'SAFE') hazards
    ON hazards.site_id = episodes.site_id AND hazards.ts BETWEEN on_ts AND last_hit_ts
GROUP BY ALL
