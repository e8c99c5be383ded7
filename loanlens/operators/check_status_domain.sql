-- Invoice rows whose status is not exactly Paid, Overdue or Open.
SELECT id_fatura, id_contrato, num_parcela, data_vcto, vlr_parcela, status, data_pgto, criado_em FROM invoices WHERE status IS NULL OR status NOT IN ('Paid', 'Overdue', 'Open')
