-- What each node decides about every combined model that reaches it, and its best score until then.
-- uses: quorum_gate, map50
WITH checked AS (
    SELECT seq, site_id, device_id, arrival_ts, sender, ts, model_id, base_model_id, map50,
        CASE
            WHEN NOT passes THEN 'no_quorum'
            WHEN sender IS NULL OR model_id IS NULL OR isfinite(ts) IS NOT TRUE THEN 'invalid'
        END AS fault
    FROM model_updates
    JOIN nodes USING (site_id, device_id)
    JOIN quorum_gate USING (seq, site_id, device_id)
    LEFT JOIN map50 USING (site_id, model_id)
    WHERE kind = 'train'
),
screened AS (
    SELECT *,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN ts <= max(ts) FILTER (fault IS NULL) OVER earlier THEN 'stale'
            WHEN map50 IS NULL THEN 'unscored'
        END AS refusal
    FROM checked
    WINDOW earlier AS (
        PARTITION BY site_id, device_id, sender ORDER BY arrival_ts, seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
scored AS (
    SELECT seq, offer.site_id, device_id, offer.model_id, refusal, if(refusal IS NULL, offer.map50, NULL) AS score,
        greatest(0, base.map50, max(offer.map50) FILTER (refusal IS NULL) OVER earlier) AS best_before
    FROM screened offer
    LEFT JOIN map50 base ON base.site_id = offer.site_id AND base.model_id = base_model_id
    WINDOW earlier AS (
        PARTITION BY offer.site_id, device_id ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT seq, site_id, device_id, model_id,
    coalesce(refusal, if(score >= best_before - 1e-9, 'accepted', 'rejected')) AS decision, score, best_before
FROM scored
