-- Each cam1 detection that cam2 and cam3 both match, with the labels that all three have.
-- uses: label_and_store, nearest_partners
SELECT one.seq, one.site_id, one.ts, two.seq AS cam2_seq, three.seq AS cam3_seq,
    one.perigo_grua * two.perigo_grua * three.perigo_grua AS perigo_grua,
    one.queda_detetada * two.queda_detetada * three.queda_detetada AS queda_detetada,
    one.sinal_sos * two.sinal_sos * three.sinal_sos AS sinal_sos,
    one.zona_forklift * two.zona_forklift * three.zona_forklift AS zona_forklift,
    one.proximidade_maquina * two.proximidade_maquina * three.proximidade_maquina AS proximidade_maquina,
    one.intrusao * two.intrusao * three.intrusao AS intrusao
FROM label_and_store one
JOIN nearest_partners to_two ON to_two.seq = one.seq AND to_two.device_id = 'cam2'
JOIN nearest_partners to_three ON to_three.seq = one.seq AND to_three.device_id = 'cam3'
JOIN label_and_store two ON two.seq = to_two.matched_seq
JOIN label_and_store three ON three.seq = to_three.matched_seq
WHERE one.device_id = 'cam1'
