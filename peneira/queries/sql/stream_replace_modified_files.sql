SELECT line_id, file_path, modified_at, row_no, nota, valor_total
FROM invoice_export QUALIFY modified_at = max(modified_at) OVER (PARTITION BY file_path)
