-- Invoice rows missing a required value, with the missing column names.
SELECT * FROM (
    SELECT id_fatura, id_contrato, num_parcela, data_vcto, vlr_parcela, status, data_pgto, criado_em,
           list_filter([CASE WHEN id_fatura IS NULL THEN 'id_fatura' END,
                        CASE WHEN id_contrato IS NULL THEN 'id_contrato' END,
                        CASE WHEN num_parcela IS NULL THEN 'num_parcela' END,
                        CASE WHEN data_vcto IS NULL THEN 'data_vcto' END,
                        CASE WHEN vlr_parcela IS NULL THEN 'vlr_parcela' END,
                        CASE WHEN status IS NULL THEN 'status' END], lambda x: x IS NOT NULL) AS colunas_nulas
    FROM invoices
) WHERE len(colunas_nulas) > 0
