-- Distinct instalments by status and amount still owed, per contract.
WITH rows AS (SELECT DISTINCT * FROM invoices),
per AS (
    SELECT id_contrato,
           count(*) FILTER (WHERE status = 'Paid') AS pagas,
           count(*) FILTER (WHERE status = 'Overdue') AS vencidas,
           count(*) FILTER (WHERE status = 'Open') AS abertas,
           count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Paid', 'Overdue', 'Open')) AS outras,
           sum(vlr_parcela) FILTER (WHERE status IN ('Overdue', 'Open')) AS saldo
    FROM rows GROUP BY id_contrato
)
SELECT c.id_contrato, coalesce(p.pagas, 0) AS pagas, coalesce(p.vencidas, 0) AS vencidas,
       coalesce(p.abertas, 0) AS abertas, coalesce(p.outras, 0) AS outras,
       CAST(coalesce(p.saldo, 0) AS DECIMAL(24,2)) AS saldo_devedor
FROM contracts c LEFT JOIN per p ON p.id_contrato = c.id_contrato
