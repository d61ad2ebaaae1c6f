-- Each message's kind, and its sender or the reason why it is unusable.
-- DuckDB reads some malformed JSON that the library refuses, so this holds for ordinary logs only.
WITH parsed AS (
    SELECT *, try_cast(payload AS JSON) AS doc,
        CASE
            WHEN topic = 'system/peers' THEN 'peers'
            WHEN topic = 'system/control' OR starts_with(topic, 'system/control/') THEN 'control'
            WHEN regexp_full_match(topic, '[^/]*/(agg|train|dataset)') THEN split_part(topic, '/', 2)
            ELSE 'other'
        END AS kind
    FROM messages
),
checked AS (
    SELECT *,
        CASE
            WHEN kind = 'other' THEN 'unknown_topic'
            WHEN json_type(doc) IS DISTINCT FROM if(kind = 'peers', 'ARRAY', 'OBJECT') THEN 'bad_json'
            WHEN kind = 'peers' THEN NULL
            WHEN kind = 'control' THEN if(json_type(doc, '$.command') = 'VARCHAR', NULL, 'no_command')
            WHEN json_type(doc, '$.id') IS DISTINCT FROM 'VARCHAR' THEN 'no_id'
            WHEN coalesce(json_type(doc, '$.ts'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'no_ts'
            WHEN kind = 'agg' THEN if(json_type(doc, '$.trained_params') = 'OBJECT', NULL, 'no_body')
            WHEN kind = 'train' THEN if(json_type(doc, '$.agg_params') = 'OBJECT', NULL, 'no_body')
            ELSE if(json_array_length(doc, '$.labelled_df') > 0, NULL, 'no_body')
        END AS reason,
        kind IN ('agg', 'train', 'dataset') AND reason IS NULL AS is_signed
    FROM parsed
)
SELECT seq, site_id, device_id, kind, reason,
    if(is_signed, doc ->> '$.id', NULL) AS sender,
    if(is_signed, try_cast(doc ->> '$.ts' AS DOUBLE), NULL) AS sent_ts
FROM checked
