-- Each due and payment covers a stretch of its contract's running total; they meet where the stretches overlap.
WITH linhas AS (
    SELECT DISTINCT * FROM invoices WHERE status IN ('Paid', 'Overdue', 'Open') AND vlr_parcela > 0
), d AS (
    SELECT *, coalesce(sum(vlr_parcela) OVER (PARTITION BY id_contrato
        ORDER BY data_vcto NULLS LAST, id_fatura, num_parcela NULLS LAST, vlr_parcela, rowid_ ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS de
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM linhas)
), p AS (
    SELECT *, coalesce(sum(vlr_parcela) OVER (PARTITION BY id_contrato
        ORDER BY data_pgto NULLS LAST, id_fatura, vlr_parcela, rowid_ ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS de
    FROM (SELECT *, row_number() OVER () AS rowid_ FROM linhas WHERE status = 'Paid')
), total AS (
    SELECT id_contrato, sum(vlr_parcela) AS pago FROM p GROUP BY id_contrato
)
SELECT d.id_contrato, d.id_fatura, d.num_parcela, d.data_vcto, p.id_fatura AS id_pagamento, p.data_pgto,
       (least(d.de + d.vlr_parcela, p.de + p.vlr_parcela) - greatest(d.de, p.de))::DECIMAL(14, 2) AS valor
FROM d JOIN p ON d.id_contrato = p.id_contrato AND p.de < d.de + d.vlr_parcela AND d.de < p.de + p.vlr_parcela
UNION ALL
SELECT d.id_contrato, d.id_fatura, d.num_parcela, d.data_vcto, NULL, NULL,
       (d.de + d.vlr_parcela - greatest(d.de, coalesce(pago, 0)))::DECIMAL(14, 2)
FROM d LEFT JOIN total USING (id_contrato)
WHERE d.de + d.vlr_parcela > coalesce(pago, 0)
