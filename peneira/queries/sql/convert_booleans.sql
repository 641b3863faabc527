WITH $invoice_cells
SELECT line_id,
    CASE WHEN contains(value, 'İ') THEN NULL -- DuckDB lower-cases this letter to a plain i; Unicode does not.
        WHEN lower(value) IN ('s', 'sim', 'true', 'verdadeiro', 'y', '1') THEN true
        WHEN lower(value) IN ('n', 'nao', 'não', 'false', 'falso', '0') THEN false END AS bonificado,
    bonificado IS NULL AND value IS NOT NULL AS bonificado_failed
FROM cells WHERE col_name = 'bonificado'
