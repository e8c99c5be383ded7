-- Whether each paid instalment was paid in its own due month.
SELECT id_fatura, id_contrato, num_parcela, data_vcto, data_pgto,
       (year(data_pgto) = year(data_vcto) AND month(data_pgto) = month(data_vcto)) AS pago_no_mes
FROM invoices WHERE status = 'Paid'
