-- Six rounds of Lloyd's method on 8 parts with 16 entries each, comparing every part with every entry.
WITH RECURSIVE points AS (
    SELECT vec_id, label, [floor(4096 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
components AS (
    SELECT vec_id, n // (len(point) // 8) AS part, n % (len(point) // 8) AS place, point[n + 1] AS x
    FROM (SELECT vec_id, point, unnest(range(len(point))) AS n FROM points)
),
codebooks(round_no, part, entry, place, centre) AS (
    SELECT 0, part, entry, place, x
    FROM components
    JOIN (SELECT vec_id, row_number() OVER (ORDER BY vec_id) - 1 AS entry FROM points) USING (vec_id)
    WHERE entry < 16
    UNION ALL
    SELECT round_no + 1, part, entry, place, coalesce(mean, centre)
    FROM codebooks
    LEFT JOIN (
        SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
        FROM components
        JOIN (
            SELECT vec_id, part, first(entry ORDER BY distance, entry) AS entry
            FROM (
                SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
                FROM components JOIN codebooks USING (part, place)
                GROUP BY vec_id, part, entry)
            GROUP BY vec_id, part) USING (vec_id, part)
        GROUP BY part, entry, place) USING (part, entry, place)
    WHERE round_no < 6
),
learned AS (SELECT * FROM codebooks WHERE round_no = 6),
nearest AS (
    SELECT vec_id, part, first(entry ORDER BY distance, entry) AS entry, min(distance) AS distance
    FROM (
        SELECT vec_id, part, entry, sum((x - centre) * (x - centre)) AS distance
        FROM components JOIN learned USING (part, place)
        GROUP BY vec_id, part, entry)
    GROUP BY vec_id, part
),
coded AS (
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
    FROM nearest
    GROUP BY vec_id
)
SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
       (SELECT sha256(string_agg(centre::VARCHAR, ',' ORDER BY part, entry, place)) FROM learned) AS codebooks_sha256
FROM coded JOIN points USING (vec_id)
