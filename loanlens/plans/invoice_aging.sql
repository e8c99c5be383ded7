-- Overdue invoices per days-past-due band at the newest load day.
WITH due AS (
    SELECT DISTINCT * FROM invoices WHERE status = 'Overdue' AND data_vcto < (SELECT max(CAST(criado_em AS DATE)) FROM invoices)
),
banded AS (
    SELECT *, datediff('day', data_vcto, (SELECT max(CAST(criado_em AS DATE)) FROM invoices)) AS d FROM due
)
SELECT CASE WHEN d <= 30 THEN '1-30' WHEN d <= 60 THEN '31-60' WHEN d <= 90 THEN '61-90'
            WHEN d <= 180 THEN '91-180' WHEN d <= 360 THEN '181-360' ELSE '>360' END AS faixa,
       count(*) AS faturas, CAST(sum(vlr_parcela) AS DECIMAL(24,2)) AS valor
FROM banded GROUP BY 1
