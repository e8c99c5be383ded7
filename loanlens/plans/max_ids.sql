-- Highest key of each table.
SELECT 'borrowers' AS tabela, coalesce(max(id_cliente), 0) AS max_id FROM borrowers
UNION ALL SELECT 'contracts', coalesce(max(id_contrato), 0) FROM contracts
UNION ALL SELECT 'invoices', coalesce(max(id_fatura), 0) FROM invoices
UNION ALL SELECT 'debt_collection', coalesce(max(id_debt_collection), 0) FROM debt_collection
