-- Overdue amount, invoices and clients per borrower state and segment.
WITH overdue AS (SELECT DISTINCT * FROM invoices WHERE status = 'Overdue')
SELECT upper(regexp_replace(b.uf, '^\s+|\s+$', '', 'g')) AS uf, CASE lower(regexp_replace(b.segmento, '^\s+|\s+$', '', 'g')) WHEN 'corporate' THEN 'Corporate' WHEN 'varejo' THEN 'Varejo' WHEN 'agro' THEN 'Agro' WHEN 'pme' THEN 'PME' ELSE regexp_replace(b.segmento, '^\s+|\s+$', '', 'g') END AS segmento,
       count(*) AS faturas, count(DISTINCT c.id_cliente) AS clientes,
       CAST(sum(o.vlr_parcela) AS DECIMAL(24,2)) AS valor
FROM overdue o JOIN contracts c ON c.id_contrato = o.id_contrato JOIN borrowers b ON b.id_cliente = c.id_cliente
GROUP BY 1, 2
