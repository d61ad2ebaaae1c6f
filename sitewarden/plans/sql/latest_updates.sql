-- Each sender's newest update in every round, and the order in which the senders first appeared.
-- uses: assign_rounds
WITH members AS (
    SELECT round_seq, sender, site_id, device_id, seq, ts, model_id,
        (count(*) OVER own)::INTEGER AS n_updates, min((arrival_ts, seq)) OVER own AS first_seen
    FROM assign_rounds JOIN model_updates USING (seq, site_id, device_id, sender)
    WINDOW own AS (PARTITION BY round_seq, sender)
    QUALIFY row_number() OVER (own ORDER BY ts DESC, arrival_ts, seq) = 1
)
SELECT * EXCLUDE (first_seen),
    (row_number() OVER (PARTITION BY round_seq ORDER BY first_seen) - 1)::INTEGER AS node_order
FROM members
