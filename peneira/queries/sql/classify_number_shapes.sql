WITH $sheet_cells, $shapes
SELECT sheet_id, row_no, pos, core, is_negative, shape FROM shapes
