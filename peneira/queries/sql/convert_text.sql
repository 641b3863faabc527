WITH stripped AS (
    SELECT line_id, regexp_replace(produto, $padding, '', 'g') AS name,
        regexp_replace(observacao, $padding, '', 'g') AS observacao
    FROM invoice_export
)
SELECT line_id, CASE WHEN length(name) <= 40 THEN name END AS produto, observacao,
    coalesce(length(name) > 40, false) AS produto_failed
FROM stripped
