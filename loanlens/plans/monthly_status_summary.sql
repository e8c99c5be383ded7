-- Instalments and amount per due month and stored status.
SELECT CAST(date_trunc('month', data_vcto) AS DATE) AS mes, status, count(*) AS faturas,
       CAST(sum(vlr_parcela) AS DECIMAL(24,2)) AS valor
FROM invoices GROUP BY ALL
