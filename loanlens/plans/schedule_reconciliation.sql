-- Expected instalments against invoice rows, per contract.
WITH per AS (
    SELECT id_contrato, num_parcela, count(*) AS linhas, sum(vlr_parcela) AS soma
    FROM invoices GROUP BY id_contrato, num_parcela
),
sums AS (
    SELECT c.id_contrato, c.parcelas, c.valor_total,
           coalesce(sum(p.linhas), 0) AS linhas,
           count(*) FILTER (WHERE p.num_parcela BETWEEN 1 AND c.parcelas) AS mantidas,
           sum(p.soma) AS soma
    FROM contracts c LEFT JOIN per p ON p.id_contrato = c.id_contrato
    GROUP BY c.id_contrato, c.parcelas, c.valor_total
)
SELECT id_contrato, parcelas, CAST(linhas AS BIGINT) AS linhas,
       CAST(greatest(parcelas, 0) - mantidas AS BIGINT) AS faltantes,
       CAST(linhas - mantidas AS BIGINT) AS excedentes,
       CAST(soma AS DECIMAL(24,2)) AS soma_faturas,
       CAST(soma - valor_total AS DECIMAL(24,2)) AS diferenca
FROM sums
