-- Invoice status recomputed at the newest load day.
SELECT id_fatura, id_contrato, num_parcela, data_vcto, vlr_parcela,
       CASE WHEN data_vcto IS NULL THEN status
            WHEN data_vcto >= (SELECT max(CAST(criado_em AS DATE)) FROM invoices) THEN 'Open'
            WHEN data_pgto IS NOT NULL THEN 'Paid' ELSE 'Overdue' END AS status,
       CASE WHEN data_vcto >= (SELECT max(CAST(criado_em AS DATE)) FROM invoices) THEN NULL ELSE data_pgto END AS data_pgto,
       criado_em
FROM invoices
