WITH $invoice_cells
SELECT line_id, digits,
    CASE WHEN value IS NULL THEN 'blank'
        WHEN length(digits) != 11 THEN 'wrong_length'
        WHEN digits = repeat(digits[1], 11) THEN 'repeated_digit'
        WHEN list_sum([digits[i]::INT * (11 - i) FOR i IN range(1, 10)]) * 10 % 11 % 10 = digits[10]::INT
            AND list_sum([digits[i]::INT * (12 - i) FOR i IN range(1, 11)]) * 10 % 11 % 10 = digits[11]::INT THEN 'valid'
        ELSE 'bad_check' END AS outcome
FROM cells WHERE col_name = 'cpf_motorista'
