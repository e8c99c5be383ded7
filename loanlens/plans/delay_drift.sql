-- The largest gap between two months' cumulative shares, over every delay that occurs.
WITH p AS (
    SELECT date_trunc('month', data_pgto)::DATE AS mes, (data_pgto - data_vcto)::INT AS atraso
    FROM (SELECT DISTINCT * FROM invoices) WHERE status = 'Paid' AND data_pgto IS NOT NULL AND data_vcto IS NOT NULL
), n AS (
    SELECT mes, count(*) AS total FROM p GROUP BY mes
), c AS (
    SELECT n.mes, total, d.atraso, (SELECT count(*) FROM p WHERE p.mes = n.mes AND p.atraso <= d.atraso) AS ate
    FROM n, (SELECT DISTINCT atraso FROM p) d
)
SELECT a.mes AS mes_a, b.mes AS mes_b, a.total AS pagamentos_a, b.total AS pagamentos_b, max(abs(a.ate / a.total - b.ate / b.total)) AS distancia
FROM c a JOIN c b ON a.atraso = b.atraso AND a.mes < b.mes
GROUP BY ALL
