WITH $pending_files
SELECT * FROM (
    SELECT 'load_control' AS kept_in, control_id AS row_id, file_path FROM load_control
    UNION ALL
    SELECT 'anomaly_log', anomaly_id, file_path FROM anomaly_log
) ANTI JOIN pending_files USING (file_path)
