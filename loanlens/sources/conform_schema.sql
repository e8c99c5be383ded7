-- Invoices with null load times stamped at midnight after the newest load day.
SELECT id_fatura, id_contrato, num_parcela, data_vcto, vlr_parcela, status, data_pgto,
       coalesce(criado_em, (SELECT CAST(max(CAST(criado_em AS DATE)) AS TIMESTAMP) FROM invoices) + INTERVAL 1 DAY) AS criado_em
FROM invoices
