WITH $sheet_cells, $numbers
SELECT sheet_id, row_no, pos, number_text FROM numbers WHERE number_text IS NOT NULL
