-- Each model's mean average precision over the classes that its site's validation images show.
-- uses: class_average_precision
SELECT site_id, model_id, count(*)::INTEGER AS n_classes, sum(n_true)::BIGINT AS n_true, sum(n_hits)::BIGINT AS n_hits,
    avg(average_precision) AS map50
FROM class_average_precision
GROUP BY site_id, model_id
