-- Count, mean and sample deviation of each client's earlier known delays.
WITH paid AS (
    SELECT c.id_cliente, i.id_fatura, i.id_contrato, i.num_parcela, i.data_vcto, i.data_pgto,
           CAST(datediff('day', i.data_vcto, i.data_pgto) AS INTEGER) AS dias_atraso
    FROM invoices i JOIN contracts c ON c.id_contrato = i.id_contrato
    WHERE i.status = 'Paid'
),
sums AS (
    SELECT *,
           CAST(count(dias_atraso) OVER w AS HUGEINT) AS n,
           CAST(coalesce(sum(dias_atraso) OVER w, 0) AS HUGEINT) AS s,
           CAST(coalesce(sum(CAST(dias_atraso AS BIGINT) * dias_atraso) OVER w, 0) AS HUGEINT) AS q
    FROM paid
    WINDOW w AS (PARTITION BY id_cliente ORDER BY data_vcto NULLS LAST, id_fatura, id_contrato, num_parcela, data_pgto NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT id_cliente, id_fatura, id_contrato, num_parcela, data_vcto, dias_atraso,
       CAST(n AS BIGINT) AS n_anteriores,
       CASE WHEN n > 0 THEN CAST(s AS DOUBLE) / CAST(n AS DOUBLE) END AS media_anterior,
       CASE WHEN n > 1 THEN sqrt(CAST(n * q - s * s AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) END AS desvio_anterior
FROM sums
