-- The rounds that the fresh updates form. Each opens with the first update that has a quorum after the last has closed.
-- uses: drop_stale, quorum_gate, node_roles
WITH RECURSIVE received AS (
    SELECT seq, site_id, device_id, arrival_ts, sender, passes
    FROM model_updates
    SEMI JOIN drop_stale USING (seq)
    JOIN node_roles USING (site_id, device_id)
    JOIN quorum_gate USING (seq, site_id, device_id)
    WHERE aggregates AND kind = 'agg'
),
rounds(site_id, device_id, round_no, round_seq, close_ts) AS (
    SELECT site_id, device_id, 0, NULL::BIGINT, min(arrival_ts) FROM received GROUP BY site_id, device_id
    UNION ALL
    SELECT site_id, device_id, round_no + 1, seq, arrival_ts + INTERVAL 5 SECOND
    FROM rounds JOIN received USING (site_id, device_id)
    WHERE passes AND arrival_ts >= close_ts
    QUALIFY row_number() OVER (PARTITION BY site_id, device_id ORDER BY arrival_ts, seq) = 1
)
SELECT round_seq, site_id, device_id, round_no, close_ts, count(*)::INTEGER AS n_updates,
    count(DISTINCT sender)::INTEGER AS n_senders
FROM received JOIN rounds USING (site_id, device_id)
WHERE round_no > 0 AND (arrival_ts, seq) >= (close_ts - INTERVAL 5 SECOND, round_seq) AND arrival_ts < close_ts
GROUP BY round_seq, site_id, device_id, round_no, close_ts
