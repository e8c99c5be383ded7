-- Invoice keys that are null or held by two or more rows.
SELECT id_fatura, count(*) AS ocorrencias FROM invoices GROUP BY id_fatura
HAVING id_fatura IS NULL OR count(*) > 1
