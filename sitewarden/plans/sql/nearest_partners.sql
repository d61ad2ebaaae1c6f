-- For each distinct detection, the nearest one within 500 ms on every other device of its site.
WITH seen AS (SELECT DISTINCT seq, site_id, device_id, epoch_us(ts) AS us FROM detections),
reach AS (SELECT *, us // 1000000 + unnest([-1, 0, 1]) AS near_second FROM seen)
SELECT anchor.seq, peer.device_id, peer.seq AS matched_seq, peer.us - anchor.us AS gap_us
FROM reach anchor
JOIN seen peer ON peer.site_id = anchor.site_id AND peer.us // 1000000 = anchor.near_second
WHERE peer.device_id <> anchor.device_id AND abs(gap_us) <= 500000
QUALIFY row_number() OVER (
    PARTITION BY anchor.seq, peer.device_id ORDER BY abs(gap_us), gap_us, if(gap_us <= 0, -peer.seq, peer.seq)
) = 1
