-- The round of each model update. Each opener is the first update after the last round that is newer than its
-- sender's earlier openers.
-- uses: quorum_gate, node_roles
WITH RECURSIVE received AS (
    SELECT seq, updates.site_id, updates.device_id, arrival_ts, sender, ts, passes
    FROM model_updates updates
    JOIN node_roles USING (site_id, device_id)
    JOIN quorum_gate USING (seq)
    WHERE aggregates AND kind = 'agg' AND sender IS NOT NULL AND model_id IS NOT NULL AND isfinite(ts)
),
rounds(site_id, device_id, round_seq, open_ts, openers) AS (
    SELECT site_id, device_id, NULL::BIGINT, min(arrival_ts) - INTERVAL 5 SECOND,
        []::STRUCT(sender VARCHAR, ts DOUBLE)[]
    FROM received
    GROUP BY site_id, device_id
    UNION ALL
    SELECT site_id, device_id, seq, arrival_ts, list_append(openers, {'sender': sender, 'ts': ts})
    FROM rounds JOIN received USING (site_id, device_id)
    WHERE passes AND arrival_ts >= open_ts + INTERVAL 5 SECOND
        AND len([old FOR old IN openers IF old.sender = received.sender AND old.ts >= received.ts]) = 0
    QUALIFY row_number() OVER (PARTITION BY site_id, device_id ORDER BY arrival_ts, seq) = 1
)
SELECT seq, site_id, device_id, sender, round_seq, open_ts + INTERVAL 5 SECOND AS close_ts
FROM received JOIN rounds USING (site_id, device_id)
WHERE round_seq IS NOT NULL AND (arrival_ts, seq) >= (open_ts, round_seq) AND arrival_ts < open_ts + INTERVAL 5 SECOND
