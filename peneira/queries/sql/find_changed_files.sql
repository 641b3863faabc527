WITH $pending_files
SELECT file_path, file_id, pending_files.modified_at, load_control.modified_at AS recorded_at,
    CASE WHEN load_status IS NULL THEN 'new' WHEN load_status = 'SUCESSO' THEN 'modified' ELSE 'failed'
    END AS pending_reason
FROM pending_files LEFT JOIN load_control USING (file_path)
