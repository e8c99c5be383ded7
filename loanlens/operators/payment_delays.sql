-- Paid instalments of known contracts with client and signed delay in days.
SELECT c.id_cliente, i.id_fatura, i.id_contrato, i.num_parcela, i.data_vcto, i.data_pgto,
       CAST(datediff('day', i.data_vcto, i.data_pgto) AS INTEGER) AS dias_atraso
FROM invoices i JOIN contracts c ON c.id_contrato = i.id_contrato
WHERE i.status = 'Paid'
