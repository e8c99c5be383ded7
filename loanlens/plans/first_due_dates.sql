-- Latest due date of instalments 1 and 2 per contract.
SELECT id_contrato,
       max(CASE WHEN num_parcela = 1 THEN data_vcto END) AS vencimento_parcela_1,
       max(CASE WHEN num_parcela = 2 THEN data_vcto END) AS vencimento_parcela_2
FROM invoices GROUP BY id_contrato
