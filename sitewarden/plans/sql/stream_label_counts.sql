-- Per camera and minute, the distinct detections, people and rule hits.
-- uses: label_and_store
SELECT site_id, device_id, date_trunc('minute', ts) AS minute_ts, count(*) AS n_detections,
    count(*) FILTER (seq IN (SELECT seq FROM detections WHERE label_type = 'person')) AS n_people,
    sum(perigo_grua)::BIGINT AS perigo_grua,
    sum(queda_detetada)::BIGINT AS queda_detetada,
    sum(sinal_sos)::BIGINT AS sinal_sos,
    sum(zona_forklift)::BIGINT AS zona_forklift,
    sum(proximidade_maquina)::BIGINT AS proximidade_maquina,
    sum(intrusao)::BIGINT AS intrusao
FROM label_and_store
GROUP BY site_id, device_id, minute_ts
