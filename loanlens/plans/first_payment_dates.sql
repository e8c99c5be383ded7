-- First and second payment dates per contract.
WITH numbered AS (
    SELECT id_contrato, data_pgto, row_number() OVER (PARTITION BY id_contrato ORDER BY data_pgto) AS k
    FROM invoices WHERE status = 'Paid' AND data_pgto IS NOT NULL
)
SELECT id_contrato, max(CASE WHEN k = 1 THEN data_pgto END) AS primeiro_pagamento,
       max(CASE WHEN k = 2 THEN data_pgto END) AS segundo_pagamento
FROM numbered GROUP BY id_contrato
