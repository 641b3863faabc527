SELECT target_table, count(*) AS n_files, count(*) FILTER (load_status != 'SUCESSO') AS n_failed,
    coalesce(sum(rows_loaded) FILTER (load_status = 'SUCESSO'), 0)::BIGINT AS rows_loaded,
    coalesce(sum(rows_ignored) FILTER (load_status = 'SUCESSO'), 0)::BIGINT AS rows_ignored,
    max(modified_at) FILTER (load_status = 'SUCESSO') AS newest_loaded,
    coalesce(sum(n), 0)::BIGINT AS n_anomalies, count(n) AS n_files_with_anomalies
FROM load_control LEFT JOIN (SELECT file_path, count(*) AS n FROM anomaly_log GROUP BY file_path) USING (file_path)
GROUP BY target_table
