WITH $invoice_cells, $numbers,
whole AS (SELECT *, CASE WHEN NOT contains(number_text, '.') THEN number_text END AS number FROM numbers)
SELECT line_id, try_cast(a.number AS INTEGER) AS nota, try_cast(b.number AS SMALLINT) AS quantidade,
    nota IS NULL AND a.value IS NOT NULL AS nota_failed, quantidade IS NULL AND b.value IS NOT NULL AS quantidade_failed
FROM whole a JOIN whole b USING (line_id) WHERE a.col_name = 'nota' AND b.col_name = 'quantidade'
