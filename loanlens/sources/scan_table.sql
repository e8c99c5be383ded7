-- Every stored invoice row in declared columns.
SELECT id_fatura, id_contrato, num_parcela, data_vcto, vlr_parcela, status, data_pgto, criado_em FROM invoices
