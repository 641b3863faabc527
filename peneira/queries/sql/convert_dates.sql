WITH $invoice_cells, $dates
SELECT line_id, a.parsed::DATE AS emissao, b.parsed AS entrega_em,
    emissao IS NULL AND a.value IS NOT NULL AS emissao_failed,
    entrega_em IS NULL AND b.value IS NOT NULL AS entrega_em_failed
FROM dates a JOIN dates b USING (line_id) WHERE a.col_name = 'emissao' AND b.col_name = 'entrega_em'
