-- Each site's status at every instant that its three cameras saw.
-- uses: confirmed_labels
SELECT seq, site_id, row_number() OVER (PARTITION BY site_id ORDER BY ts, seq) - 1 AS row_no, ts, cam2_seq, cam3_seq,
    CASE 1
        WHEN perigo_grua THEN 'Operacao Grua'
        WHEN queda_detetada THEN 'Possível Queda'
        WHEN sinal_sos THEN 'Pedido de Auxílio'
        WHEN zona_forklift THEN 'Acesso a Corredor Logístico'
        WHEN proximidade_maquina THEN 'Interação Proibida'
        WHEN intrusao THEN 'Zona de Perigo'
        ELSE 'SAFE'
    END AS global_status
FROM confirmed_labels
