-- Invoice rows per stored status.
SELECT status, count(*) AS linhas FROM invoices GROUP BY status
