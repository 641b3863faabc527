WITH $invoice_cells,
checked AS (
    SELECT *,
        list_sum([try_cast(digits[i] AS INT) * ((12 - i) % 8 + 2) FOR i IN range(1, 13)]) % 11 AS first_rest,
        list_sum([try_cast(digits[i] AS INT) * ((13 - i) % 8 + 2) FOR i IN range(1, 14)]) % 11 AS second_rest,
        length(digits) = 14 AND digits != repeat(digits[1], 14)
            AND digits[13:] = concat(if(first_rest < 2, 0, 11 - first_rest), if(second_rest < 2, 0, 11 - second_rest))
            AS is_valid
    FROM cells WHERE col_name = 'cnpj_cliente' AND digits != ''
)
SELECT digits, is_valid, count(*) AS n_lines, count(DISTINCT file_path) AS n_files, count(DISTINCT raw) AS n_spellings
FROM checked GROUP BY digits, is_valid
