-- Each node's role, its coordinator's last known address, and the updates that it had to combine.
-- uses: roster_entries
WITH roles AS (
    SELECT *, coalesce(node_id = central_id, false) AS is_central,
        coalesce(run_mode = 'federated', false) AS is_federated
    FROM nodes
),
addresses AS (
    SELECT site_id, device_id, peer_node_id AS central_id, last(peer_ip ORDER BY valid_from, seq, entry_no) AS peer_ip
    FROM roster_entries
    GROUP BY ALL
),
received AS (SELECT site_id, device_id, count(*) AS n FROM model_updates WHERE kind = 'agg' GROUP BY ALL)
SELECT site_id, device_id, is_central, is_central OR NOT is_federated AS aggregates,
    CASE WHEN is_federated THEN if(is_central, ip, peer_ip) END AS coordinator_ip,
    if(aggregates, coalesce(n, 0), 0) AS n_updates
FROM roles
LEFT JOIN addresses USING (site_id, device_id, central_id)
LEFT JOIN received USING (site_id, device_id)
