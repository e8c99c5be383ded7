-- Invoice rows stored two or more times with identical content.
SELECT id_fatura, id_contrato, num_parcela, data_vcto, vlr_parcela, status, data_pgto, criado_em, count(*) AS vezes FROM invoices GROUP BY ALL HAVING count(*) >= 2
