-- What each contract owes on each month end, and whether it is then over 30 or 90 days late.
WITH dias AS (
    SELECT last_day(m::DATE) AS dia
    FROM range((SELECT min(date_trunc('month', data_emissao)) FROM contracts)::TIMESTAMP, TIMESTAMP '2025-06-01', INTERVAL 1 MONTH) t(m)
    WHERE last_day(m::DATE) <= DATE '2025-05-22'
), parcelas AS (
    SELECT DISTINCT * FROM invoices
    WHERE data_vcto IS NOT NULL AND (status IN ('Overdue', 'Open') OR (status = 'Paid' AND data_pgto IS NOT NULL))
), devido AS (
    SELECT id_contrato, id_cliente, dia, sum(coalesce(vlr_parcela, 0)) AS saldo, max(dia - data_vcto) AS atraso
    FROM parcelas JOIN contracts USING (id_contrato) JOIN dias ON dia >= data_emissao AND (status <> 'Paid' OR data_pgto > dia)
    GROUP BY ALL
), r AS (
    SELECT coalesce((SELECT s FROM (VALUES ('Corporate'), ('Varejo'), ('Agro'), ('PME')) v(s) WHERE lower(s) = lower(trim(segmento))), trim(segmento)) AS segmento,
           dia, sum(saldo) AS saldo, coalesce(sum(saldo) FILTER (WHERE atraso > 30), 0) AS saldo_30,
           coalesce(sum(saldo) FILTER (WHERE atraso > 90), 0) AS saldo_90
    FROM devido JOIN borrowers USING (id_cliente) GROUP BY ALL
)
SELECT *, saldo_30::DOUBLE / nullif(saldo, 0)::DOUBLE AS par_30, saldo_90::DOUBLE / nullif(saldo, 0)::DOUBLE AS par_90 FROM r
