-- Instalments of each contract: due every 30 days, equal amounts rounded half up to cents (in integer cents).
SELECT id_contrato, CAST(n AS INTEGER) AS num_parcela,
       CAST(data_emissao + INTERVAL (30 * n) DAY AS DATE) AS data_vcto,
       CAST(CAST(sign(valor_total) * ((2 * abs(CAST(valor_total * 100 AS HUGEINT)) + parcelas) // (2 * parcelas)) AS DECIMAL(14,0))
                * 0.01 AS DECIMAL(14,2)) AS vlr_parcela
FROM contracts, generate_series(1, parcelas) AS g(n)
WHERE parcelas >= 1
