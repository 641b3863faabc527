WITH $filled_columns
SELECT * FROM (
    SELECT sheet_id, (generate_subscripts(headers, 1) - 1)::INT AS pos, unnest(headers) AS header_text FROM raw_sheets
) ANTI JOIN filled_columns USING (sheet_id, pos)
