-- (contract, instalment number) pairs held by two or more invoice rows.
SELECT id_contrato, num_parcela, count(*) AS ocorrencias, count(DISTINCT data_vcto) AS datas_vcto
FROM invoices GROUP BY id_contrato, num_parcela HAVING count(*) >= 2
