-- Per recording and sender, the last dataset to arrive, and whether the recording can be fused.
-- uses: ingest_messages, recording_runs
WITH datasets AS (
    SELECT messages.*, sender
    FROM messages JOIN ingest_messages USING (seq)
    WHERE kind = 'dataset' AND reason IS NULL
),
assigned AS (
    SELECT seq, site_id, device_id, arrival_ts, sender, run_seq,
        json_array_length(try_cast(payload AS JSON), '$.labelled_df')::INTEGER AS n_rows
    FROM (SELECT *, (arrival_ts, seq) AS position FROM datasets)
    ASOF JOIN (SELECT *, (start_ts, run_seq) AS position FROM recording_runs) USING (site_id, device_id, position)
),
held AS (
    SELECT run_seq, sender, site_id, device_id, seq, n_rows,
        (count(*) OVER (PARTITION BY run_seq, sender))::INTEGER AS n_received, sender = device_id AS is_own
    FROM assigned
    QUALIFY row_number() OVER (PARTITION BY run_seq, sender ORDER BY arrival_ts DESC, seq DESC) = 1
)
SELECT *, bool_or(is_own) OVER run AND count(*) OVER run >= 3 AS ready
FROM held
WINDOW run AS (PARTITION BY run_seq)
