cells AS (
    SELECT *, (file_path, modified_at, col_name) AS column_key,
        regexp_replace(raw, $padding, '', 'g') AS stripped, nullif(stripped, '') AS value,
        regexp_replace(raw, '\D', '', 'g') AS digits
    FROM invoice_export
    UNPIVOT INCLUDE NULLS (raw FOR col_name IN (COLUMNS(* EXCLUDE (line_id, file_path, modified_at, row_no))))
)
