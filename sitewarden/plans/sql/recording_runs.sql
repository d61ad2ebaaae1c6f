-- Each START with its settings, the node's next command, and the frames in between.
-- uses: ingest_messages
WITH commands AS (
    SELECT messages.*, try_cast(payload AS JSON) ->> '$.command' AS command,
        try_cast(payload AS JSON) -> '$.config' AS config
    FROM messages JOIN ingest_messages USING (seq)
    WHERE kind = 'control' AND reason IS NULL AND command IN ('START', 'STOP')
),
runs AS (
    SELECT seq AS run_seq, site_id, device_id, arrival_ts AS start_ts,
        lead(arrival_ts) OVER node AS end_ts, lead(command) OVER node AS ended_by,
        try_cast((config -> '$.save_interval')::VARCHAR AS DOUBLE) AS given_interval,
        (config -> '$.max_saves')::VARCHAR AS given_saves
    FROM commands
    WINDOW node AS (PARTITION BY site_id, device_id ORDER BY arrival_ts, seq)
    QUALIFY command = 'START'
)
SELECT run_seq, runs.site_id, runs.device_id, start_ts, end_ts, ended_by,
    if(given_interval > 0, given_interval, 5) AS save_interval,
    if(regexp_full_match(given_saves, '[1-9][0-9]{0,8}'), try_cast(given_saves AS INTEGER), 10) AS max_saves,
    count(frame_id) AS n_frames
FROM runs
LEFT JOIN frames ON frames.site_id = runs.site_id AND frames.device_id = runs.device_id
    AND ts >= start_ts AND ts < coalesce(end_ts, 'infinity')
GROUP BY ALL
