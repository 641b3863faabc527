WITH $invoice_cells,
summed AS (
    SELECT *, list_sum([digits[-i]::INT * if(i % 2 = 0, 3, 1) FOR i IN range(2, length(digits) + 1)]) AS total
    FROM cells WHERE col_name = 'ean' AND value IS NOT NULL
)
SELECT line_id, digits,
    CASE WHEN length(digits) IN (8, 12, 13, 14) THEN ((10 - total % 10) % 10)::INT END AS expected_digit,
    coalesce(expected_digit::VARCHAR = digits[-1], false) AS is_valid
FROM summed
