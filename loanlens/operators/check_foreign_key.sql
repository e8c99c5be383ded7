-- Orphans on the three declared references.
SELECT 'contracts.id_cliente' AS relacao, c.id_contrato AS id_linha, c.id_cliente AS chave
FROM contracts c WHERE NOT EXISTS (SELECT 1 FROM borrowers b WHERE b.id_cliente = c.id_cliente)
UNION ALL
SELECT 'invoices.id_contrato', i.id_fatura, i.id_contrato
FROM invoices i WHERE NOT EXISTS (SELECT 1 FROM contracts c WHERE c.id_contrato = i.id_contrato)
UNION ALL
SELECT 'debt_collection.id_contrato', d.id_debt_collection, d.id_contrato
FROM debt_collection d WHERE NOT EXISTS (SELECT 1 FROM contracts c WHERE c.id_contrato = d.id_contrato)
