newest_files AS (
    SELECT * FROM export_files WHERE $supported
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) = 1
)
