-- Each roster message with its entries, and the time at which the node's next one replaced it.
SELECT seq, site_id, device_id, arrival_ts AS valid_from, try_cast(payload AS JSON) -> '$[*]' AS entries,
    lead(arrival_ts) OVER (PARTITION BY site_id, device_id ORDER BY arrival_ts, seq) AS valid_to
FROM messages
WHERE topic = 'system/peers' AND json_type(try_cast(payload AS JSON)) = 'ARRAY'
