-- Paid instalments and rounded mean delay per client.
WITH paid AS (
    SELECT c.id_cliente, CAST(datediff('day', i.data_vcto, i.data_pgto) AS BIGINT) AS y
    FROM invoices i JOIN contracts c ON c.id_contrato = i.id_contrato
    WHERE i.status = 'Paid'
),
sums AS (
    SELECT id_cliente, count(*) AS qtd_parcelas_pagas, CAST(count(y) AS HUGEINT) AS n,
           CAST(coalesce(sum(y), 0) AS HUGEINT) AS s
    FROM paid GROUP BY id_cliente
)
SELECT id_cliente, qtd_parcelas_pagas,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) * 10 + n) // (2 * n)) AS DOUBLE) / 10.0 END AS media_atraso
FROM sums
