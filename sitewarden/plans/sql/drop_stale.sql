-- The valid model updates whose time is above that of all earlier ones from the same sender.
SELECT seq, site_id, device_id, kind, sender, ts, model_id
FROM model_updates
WHERE sender IS NOT NULL AND model_id IS NOT NULL AND isfinite(ts)
QUALIFY ts > coalesce(max(ts) OVER (
    PARTITION BY site_id, device_id, kind, sender ORDER BY arrival_ts, seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
), '-infinity')
