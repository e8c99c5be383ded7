-- Contacts whose invoice is missing or belongs to another contract.
SELECT d.id_debt_collection, d.id_contrato, d.num_fatura,
       CASE WHEN NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id_fatura = d.num_fatura) THEN 'fatura inexistente'
            ELSE 'contrato divergente' END AS problema
FROM debt_collection d
WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id_fatura = d.num_fatura AND i.id_contrato = d.id_contrato)
