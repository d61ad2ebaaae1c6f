-- Each distinct detection with the six shipped labels.
WITH seen AS (SELECT DISTINCT ON (seq) * FROM detections),
measured AS (
    SELECT seq, site_id, device_id, ts,
        label_type = 'person' AS is_person,
        CASE WHEN NOT isnan(confidence) THEN confidence END AS confidence,
        (bbox_coords.x1::DOUBLE + bbox_coords.x2) / 2 AS x,
        (bbox_coords.y1::DOUBLE + bbox_coords.y2) / 2 AS y,
        -- DuckDB counts list positions from 1.
        list_transform(
            [{a: keypoints[10], b: keypoints[11]}, {a: keypoints[1], b: keypoints[12]},
             {a: keypoints[11], b: keypoints[1]}, {a: keypoints[11], b: keypoints[7]}],
            lambda pair: CASE
                WHEN len(keypoints) >= 17 AND (
                    len(pair.a) < 3 OR pair.a[3] >= 0.001 AND pair.b[3] >= 0.001 AND NOT isnan(pair.a[3] + pair.b[3])
                )
                THEN sqrt(pow(pair.a[1] - pair.b[1], 2) + pow(pair.a[2] - pair.b[2], 2))
            END
        ) AS distances
    FROM seen
)
SELECT seq, site_id, device_id, ts,
    if(is_person AND confidence >= 0.5 AND distances[1] <= 50, 1, 0) AS perigo_grua,
    if(is_person AND confidence >= 0.6 AND distances[2] <= 30, 1, 0) AS queda_detetada,
    if(is_person AND confidence >= 0.5 AND distances[3] <= 100, 1, 0) AS sinal_sos,
    if(is_person AND x BETWEEN 1500 AND 1920 AND y BETWEEN 100 AND 1080, 1, 0) AS zona_forklift,
    if(is_person AND distances[4] <= 150, 1, 0) AS proximidade_maquina,
    if(is_person AND x BETWEEN 10 AND 1900 AND y BETWEEN 10 AND 1000, 1, 0) AS intrusao
FROM measured
