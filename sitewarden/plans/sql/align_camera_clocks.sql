-- For each camera, the shift of its clock under which most of the anchor's ticks find the same labels nearby.
-- uses: label_and_store
WITH ticks AS (
    SELECT site_id, device_id, epoch_us(ts) AS us, bit_or(
        perigo_grua + 2 * queda_detetada + 4 * sinal_sos + 8 * zona_forklift + 16 * proximidade_maquina + 32 * intrusao
    ) AS pattern
    FROM label_and_store
    GROUP BY ALL
),
trials AS (
    SELECT site_id, camera.device_id, shift_ms::INTEGER AS shift_ms, us - 1000 * shift_ms AS us, pattern
    FROM ticks
    JOIN (SELECT DISTINCT site_id, device_id FROM ticks WHERE device_id <> 'cam1') camera USING (site_id),
    generate_series(-10000, 10000, 100) shifts(shift_ms)
    WHERE ticks.device_id = 'cam1'
),
matched AS (
    SELECT t.*, CASE
        WHEN t.us - earlier.us <= least(later.us - t.us, 500000) THEN earlier.pattern
        WHEN later.us - t.us <= 500000 THEN later.pattern
    END AS found
    FROM trials t
    ASOF LEFT JOIN ticks earlier ON t.site_id = earlier.site_id AND t.device_id = earlier.device_id
        AND t.us >= earlier.us
    ASOF LEFT JOIN ticks later ON t.site_id = later.site_id AND t.device_id = later.device_id AND t.us < later.us
),
counted AS (
    SELECT site_id, device_id, shift_ms, count(*) AS n_anchor_ticks, count(found) AS n_matched,
        count(*) FILTER (found = pattern) AS n_agree
    FROM matched
    GROUP BY ALL
)
SELECT *, max(n_agree) FILTER (shift_ms = 0) OVER (PARTITION BY site_id, device_id) AS n_agree_before
FROM counted
QUALIFY row_number() OVER (PARTITION BY site_id, device_id ORDER BY n_agree DESC, abs(shift_ms), shift_ms) = 1
