-- For each model and class, the mean over 101 recall levels of the best precision that reaches the level.
-- uses: validation_boxes, match_predictions
WITH classes AS (
    SELECT site_id, model_id, class_id, count(*) AS n_true
    FROM (SELECT DISTINCT site_id, model_id FROM predictions) JOIN validation_boxes USING (site_id)
    GROUP BY ALL
),
ranked AS (
    SELECT site_id, model_id, class_id, count(*) OVER so_far AS place, count(*) FILTER (is_hit) OVER so_far AS hits
    FROM predictions JOIN match_predictions USING (seq, site_id, model_id)
    WINDOW so_far AS (PARTITION BY site_id, model_id, class_id ORDER BY confidence DESC, seq)
),
levels AS (
    SELECT site_id, model_id, class_id, n_true, level, max(place) AS n_predictions, max(hits) AS n_hits,
        max(if(100 * hits >= level * n_true, hits / place, 0)) AS best
    FROM (SELECT *, unnest(range(101)) AS level FROM classes) LEFT JOIN ranked USING (site_id, model_id, class_id)
    GROUP BY site_id, model_id, class_id, n_true, level
)
SELECT site_id, model_id, class_id, n_true, coalesce(max(n_predictions), 0) AS n_predictions,
    coalesce(max(n_hits), 0) AS n_hits, avg(best) AS average_precision
FROM levels
GROUP BY site_id, model_id, class_id, n_true
