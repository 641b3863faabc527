SELECT * REPLACE (
    nota::VARCHAR AS nota, quantidade::INTEGER AS quantidade, valor_total::DECIMAL(14, 4) AS valor_total,
    emissao::TIMESTAMP AS emissao
)
FROM invoice_target
