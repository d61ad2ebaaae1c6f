-- The usable entries of every roster.
-- uses: roster_spans
SELECT seq, (position - 1)::INTEGER AS entry_no, site_id, device_id, entry ->> 0 AS peer_ip,
    try_cast(entry ->> 1 AS INTEGER) AS peer_node_id, entry ->> 2 AS peer_device_id, valid_from, valid_to
FROM (SELECT *, generate_subscripts(entries, 1) AS position, unnest(entries) AS entry FROM roster_spans)
WHERE json_array_length(entry) = 3
    AND json_type(entry, '$[0]') = 'VARCHAR'
    AND regexp_full_match((entry -> '$[1]')::VARCHAR, '[0-9]{1,9}')
    AND json_type(entry, '$[2]') = 'VARCHAR'
