WITH $filled_columns
SELECT sheet_id, row_no, min(pos) AS pos, arg_min(value, pos) AS summary_label FROM labels GROUP BY sheet_id, row_no
