-- Rows each table received on the newest invoice load day.
WITH w AS (SELECT (SELECT CAST(max(CAST(criado_em AS DATE)) AS TIMESTAMP) FROM invoices) AS start_at, (SELECT CAST(max(CAST(criado_em AS DATE)) AS TIMESTAMP) FROM invoices) + INTERVAL 1 DAY AS end_at)
SELECT 'borrowers' AS tabela, count(*) AS novas_linhas FROM borrowers, w WHERE criado_em >= start_at AND criado_em < end_at
UNION ALL SELECT 'contracts', count(*) FROM contracts, w WHERE criado_em >= start_at AND criado_em < end_at
UNION ALL SELECT 'invoices', count(*) FROM invoices, w WHERE criado_em >= start_at AND criado_em < end_at
UNION ALL SELECT 'debt_collection', count(*) FROM debt_collection, w WHERE criado_em >= start_at AND criado_em < end_at
