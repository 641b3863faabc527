$newest_files,
pending_files AS (
    SELECT * FROM newest_files
    ANTI JOIN (FROM load_control WHERE load_status = 'SUCESSO') USING (file_path, modified_at)
)
