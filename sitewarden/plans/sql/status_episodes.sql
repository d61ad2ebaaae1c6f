-- Stretches of one status per site, without a pause of more than 5 seconds.
-- uses: site_safety_status
WITH marked AS (
    SELECT *,
        if(global_status = lag(global_status) OVER site AND ts - lag(ts) OVER site <= INTERVAL 5 SECOND, 0, 1) AS starts
    FROM site_safety_status
    WINDOW site AS (PARTITION BY site_id ORDER BY row_no)
),
numbered AS (SELECT *, (sum(starts) OVER (PARTITION BY site_id ORDER BY row_no))::BIGINT AS episode_no FROM marked)
SELECT site_id, episode_no, global_status, min(ts) AS start_ts, max(ts) AS end_ts,
    epoch_us(max(ts)) - epoch_us(min(ts)) AS duration_us, count(*) AS n_rows
FROM numbered
GROUP BY site_id, episode_no, global_status
