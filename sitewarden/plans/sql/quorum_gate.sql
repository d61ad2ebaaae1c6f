-- Each model update with the roster in force at its receiver, and whether that makes a quorum.
-- uses: roster_spans
WITH counted AS (
    SELECT updates.seq, updates.site_id, updates.device_id, roster.seq AS roster_seq,
        coalesce(len(entries), 0)::INTEGER AS n_peers, coalesce(nodes.min_peers, 0) AS min_peers
    FROM model_updates updates
    LEFT JOIN nodes USING (site_id, device_id)
    LEFT JOIN roster_spans roster ON roster.site_id = updates.site_id AND roster.device_id = updates.device_id
        AND arrival_ts >= valid_from AND arrival_ts < coalesce(valid_to, 'infinity')
)
SELECT *, n_peers >= min_peers AS passes FROM counted
