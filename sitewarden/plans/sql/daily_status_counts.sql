-- How often each site had each status per UTC day.
-- uses: site_safety_status
SELECT site_id, make_timestamp(epoch_us(ts))::DATE AS day, global_status, count(*) AS n_instants
FROM site_safety_status
GROUP BY ALL
