-- Schedules of contracts without invoices, keyed after the highest id_fatura.
WITH new_rows AS (
    SELECT c.id_contrato, CAST(n AS INTEGER) AS num_parcela,
           CAST(c.data_emissao + INTERVAL (30 * n) DAY AS DATE) AS data_vcto,
           CAST(CAST(sign(c.valor_total) * ((2 * abs(CAST(c.valor_total * 100 AS HUGEINT)) + c.parcelas) // (2 * c.parcelas)) AS DECIMAL(14,0))
                * 0.01 AS DECIMAL(14,2)) AS vlr_parcela
    FROM contracts c, generate_series(1, c.parcelas) AS g(n)
    WHERE c.parcelas >= 1 AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id_contrato = c.id_contrato)
)
SELECT (SELECT coalesce(max(id_fatura), 0) FROM invoices)
           + row_number() OVER (ORDER BY id_contrato, num_parcela) AS id_fatura,
       id_contrato, num_parcela, data_vcto, vlr_parcela
FROM new_rows
