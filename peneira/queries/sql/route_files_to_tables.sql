WITH named AS (
    SELECT DISTINCT file_path,
        coalesce(
            nullif(split_part(file_path, '/', -2), ''), regexp_replace(split_part(file_path, '/', -1), '\.[^.]*\z', '')
        ) AS name
    FROM raw_sheets
)
SELECT file_path, 't_' || regexp_replace(lower(name), '[^\pL\pN]', '_', 'g') AS target_table,
    count(*) OVER (PARTITION BY target_table) AS n_paths_in_table
FROM named
