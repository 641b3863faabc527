$sheet_cells,
filled_columns AS (
    SELECT sheet_id, pos, row_number() OVER (PARTITION BY sheet_id ORDER BY pos) AS place
    FROM cells JOIN raw_sheets USING (sheet_id) WHERE value IS NOT NULL AND pos < len(headers) GROUP BY sheet_id, pos
),
labels AS (
    SELECT * FROM cells JOIN filled_columns USING (sheet_id, pos)
    WHERE place <= 3 AND regexp_matches(upper(regexp_extract(value, '^[A-Za-z]*')), '^(TOTAL|SUBTOTAL|RESUMO)')
)
