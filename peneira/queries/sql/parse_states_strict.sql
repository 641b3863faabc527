WITH $invoice_cells, $numbers
SELECT line_id, col_name,
    CASE WHEN shape = 'EMPTY' THEN 'EMPTY'
        WHEN shape IN ('MALFORMED', 'NOT_NUMERIC_SHAPED') THEN 'INVALID'
        WHEN shape = 'SINGLE_DOT_3DIGITS' AND has_br = has_iso THEN 'AMBIGUOUS'
        ELSE 'NORMALIZED' END AS parse_state,
    CASE WHEN parse_state = 'NORMALIZED' THEN number_text END AS number_text
FROM numbers WHERE col_name IN ('quantidade', 'valor_total', 'peso_kg')
