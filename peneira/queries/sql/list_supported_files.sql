WITH $newest_files
SELECT file_path, file_id, modified_at, split_part(file_path, '/', -1) AS file_name,
    lower(split_part(file_path, '.', -1)) AS extension, octet_length(file_bytes) AS size_bytes
FROM newest_files
