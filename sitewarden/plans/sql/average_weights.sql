-- Each element of a round's first model: the members' mean of a float, or the first model's own integer.
-- uses: latest_updates
WITH chunks AS (
    SELECT round_seq, stored.*, node_order = min(node_order) OVER (PARTITION BY round_seq) AS is_lead
    FROM latest_updates JOIN (SELECT DISTINCT ON (model_id, tensor, chunk) * FROM tensors) stored USING (model_id)
),
fitting AS (
    SELECT round_seq, tensor, chunk, member.float_values
    FROM chunks leader JOIN chunks member USING (round_seq, tensor, chunk)
    WHERE leader.is_lead AND leader.dtype LIKE 'float%'
    QUALIFY bool_and(
        member.shape = leader.shape AND ifnull(len(member.float_values), 0) = ifnull(len(leader.float_values), 0)
    ) OVER (PARTITION BY round_seq, tensor)
),
elements AS (
    SELECT round_seq, tensor, chunk, (generate_subscripts(float_values, 1) - 1)::INTEGER AS pos,
        unnest(float_values)::DOUBLE AS element
    FROM fitting
)
SELECT round_seq, tensor, chunk, pos, count(*)::INTEGER AS n_models,
    if(bool_and(isfinite(element) IS TRUE), avg(element), NULL) AS mean_value, NULL::BIGINT AS int_value
FROM elements
GROUP BY round_seq, tensor, chunk, pos
UNION ALL
SELECT round_seq, tensor, chunk, (generate_subscripts(int_values, 1) - 1)::INTEGER, 1, NULL, unnest(int_values)
FROM chunks
WHERE is_lead AND dtype NOT LIKE 'float%'
