SELECT file_path, count(arquivo_origem) AS rows_found, rows_loaded::BIGINT AS rows_recorded,
    CASE WHEN load_status IS NULL THEN 'unrecorded'
        WHEN load_status != 'SUCESSO' THEN 'failed'
        WHEN rows_found = 0 THEN 'missing'
        WHEN bool_or(arquivo_atualizado_em IS DISTINCT FROM modified_at) THEN 'other_version'
        WHEN rows_recorded IS DISTINCT FROM rows_found THEN 'count_differs'
        ELSE 'ok' END AS finding
FROM invoice_target FULL JOIN (FROM load_control WHERE target_table = 't_faturamento') USING (file_path)
GROUP BY file_path, rows_loaded, load_status
