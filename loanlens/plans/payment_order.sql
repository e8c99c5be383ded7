-- Each contract's dated payments numbered by payment date, then id_fatura.
SELECT id_contrato, id_fatura, data_pgto,
       row_number() OVER (PARTITION BY id_contrato ORDER BY data_pgto, id_fatura) AS ordem_pagamento
FROM invoices WHERE status = 'Paid' AND data_pgto IS NOT NULL
