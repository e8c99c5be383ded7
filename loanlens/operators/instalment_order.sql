-- Paid instalments numbered per client in due-date order.
WITH paid AS (
    SELECT c.id_cliente, i.id_fatura, i.id_contrato, i.num_parcela, i.data_vcto, i.data_pgto,
           CAST(datediff('day', i.data_vcto, i.data_pgto) AS INTEGER) AS dias_atraso
    FROM invoices i JOIN contracts c ON c.id_contrato = i.id_contrato
    WHERE i.status = 'Paid'
)
SELECT id_cliente, id_fatura, id_contrato, num_parcela, data_vcto, dias_atraso,
       row_number() OVER (PARTITION BY id_cliente ORDER BY data_vcto NULLS LAST, id_fatura, id_contrato, num_parcela, data_pgto NULLS LAST) AS ordem_parcela
FROM paid
