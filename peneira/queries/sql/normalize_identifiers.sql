WITH $invoice_cells
PIVOT (SELECT line_id, col_name, if(digits != '', digits, stripped) AS code FROM cells)
ON col_name IN ('cod_cliente', 'cnpj_cliente', 'cpf_motorista', 'ean') USING max(code) GROUP BY line_id
