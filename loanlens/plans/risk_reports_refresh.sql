-- Rows of each risk report.
SELECT 'fpd_spd' AS relatorio, count(DISTINCT id_contrato) AS linhas FROM invoices
UNION ALL
SELECT 'payment_anomalies', count(*) FROM invoices i JOIN contracts c ON c.id_contrato = i.id_contrato WHERE i.status = 'Paid'
UNION ALL
SELECT 'client_delay_trend', count(DISTINCT c.id_cliente)
FROM invoices i JOIN contracts c ON c.id_contrato = i.id_contrato JOIN borrowers b ON b.id_cliente = c.id_cliente
WHERE i.status = 'Paid'
