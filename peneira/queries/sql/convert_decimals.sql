WITH $invoice_cells, $numbers,
rounded AS (
    SELECT *, try_cast(number_text AS DECIMAL(38, 20)) AS exact,
        CASE WHEN col_name = 'peso_kg' THEN round(exact, 3) ELSE round(exact, 2)::DECIMAL(38, 3) END AS amount,
        CASE WHEN value IS NULL OR abs(amount) < 1000000 THEN NULL
            WHEN number_text IS NULL THEN 'not_numeric' ELSE 'out_of_range' END AS failure
    FROM numbers
)
SELECT line_id,
    if(a.failure IS NULL, a.amount, NULL)::DECIMAL(8, 2) AS valor_total,
    if(b.failure IS NULL, b.amount, NULL)::DECIMAL(9, 3) AS peso_kg,
    a.failure AS valor_total_failure, b.failure AS peso_kg_failure
FROM rounded a JOIN rounded b USING (line_id) WHERE a.col_name = 'valor_total' AND b.col_name = 'peso_kg'
