WITH $sheet_cells
SELECT sheet_id, pos, (row_number() OVER (PARTITION BY sheet_id, pos ORDER BY row_no))::INT AS sample_no, row_no,
    value AS sample_value
FROM cells WHERE value IS NOT NULL QUALIFY sample_no <= 6
