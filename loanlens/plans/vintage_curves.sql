-- Cumulative share of each issue month's contracts that reached 30 days past due, by months on book.
WITH cutoff AS (SELECT max(CAST(criado_em AS DATE)) AS d FROM invoices),
events AS (
    SELECT id_contrato, min(data_vcto + 30) AS first_default
    FROM invoices, cutoff
    WHERE data_vcto + 30 <= cutoff.d
      AND (status = 'Overdue' OR (status = 'Paid' AND data_pgto > data_vcto + 30))
    GROUP BY id_contrato
),
issued AS (
    SELECT c.id_contrato, CAST(date_trunc('month', c.data_emissao) AS DATE) AS safra, e.first_default
    FROM contracts c LEFT JOIN events e ON e.id_contrato = c.id_contrato, cutoff
    WHERE c.data_emissao <= cutoff.d
),
placed AS (
    SELECT *, greatest((year(first_default) - year(safra)) * 12 + month(first_default) - month(safra), 0) AS meses
    FROM issued
),
grid AS (
    SELECT safra, count(*) AS contratos,
           (year(any_value(cutoff.d)) - year(safra)) * 12 + month(any_value(cutoff.d)) - month(safra) AS ultimo
    FROM placed, cutoff GROUP BY safra
)
SELECT g.safra, CAST(m AS INTEGER) AS meses_desde_emissao, g.contratos,
       (SELECT count(*) FROM placed p WHERE p.safra = g.safra AND p.first_default IS NOT NULL AND p.meses <= m)
           AS inadimplentes,
       CAST((SELECT count(*) FROM placed p WHERE p.safra = g.safra AND p.first_default IS NOT NULL AND p.meses <= m)
           AS DOUBLE) / g.contratos AS taxa_inadimplencia
FROM grid g, generate_series(0, g.ultimo) AS s(m)
