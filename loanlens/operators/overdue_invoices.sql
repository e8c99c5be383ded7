-- Invoice rows whose status is exactly 'Overdue'.
SELECT id_fatura, id_contrato, num_parcela, data_vcto, vlr_parcela, status, data_pgto, criado_em FROM invoices WHERE status = 'Overdue'
