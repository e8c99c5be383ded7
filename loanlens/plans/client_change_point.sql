-- Every cut of every history; the sums of squares are compared as fractions of whole numbers.
WITH h AS (
    SELECT id_cliente, data_vcto, (data_pgto - data_vcto)::HUGEINT AS y,
           row_number() OVER w AS i, coalesce(sum((data_pgto - data_vcto)::HUGEINT) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS s
    FROM invoices JOIN contracts USING (id_contrato)
    WHERE status = 'Paid' AND data_vcto IS NOT NULL AND data_pgto IS NOT NULL
    WINDOW w AS (PARTITION BY id_cliente ORDER BY data_vcto, id_fatura, id_contrato, num_parcela, data_pgto)
), t AS (
    SELECT id_cliente, count(*)::HUGEINT AS n, sum(y) AS total, sum(y * y) AS q FROM h GROUP BY id_cliente
), c AS (
    SELECT *, i - 1 AS k, (n * s - (i - 1) * total) * (n * s - (i - 1) * total) AS acima, (i - 1) * (n - i + 1) AS abaixo
    FROM h JOIN t USING (id_cliente) WHERE i > 4 AND n - i + 1 >= 4
)
SELECT id_cliente, n::BIGINT AS parcelas, i AS ordem_mudanca, data_vcto AS data_mudanca, s / k AS media_antes, (total - s) / (n - k) AS media_depois,
       CASE WHEN n * q > total * total THEN acima / abaixo / (n * q - total * total) END AS reducao
FROM c
QUALIFY row_number() OVER (PARTITION BY id_cliente ORDER BY acima // abaixo DESC, (acima % abaixo) * 1000000000000000000 // abaixo DESC, i) = 1
