WITH $filled_columns
SELECT sheet_id, row_no, list(raw_rows.cells[pos + 1] ORDER BY pos) AS cells
FROM raw_rows JOIN filled_columns USING (sheet_id) ANTI JOIN labels USING (sheet_id, row_no)
GROUP BY sheet_id, row_no
HAVING bool_or(regexp_replace(raw_rows.cells[pos + 1], $padding, '', 'g') != '')
