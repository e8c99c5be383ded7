-- Overdue invoices reached by right-party contacts per channel, and those paid within 30 days of one.
WITH contacts AS (
    SELECT num_fatura, id_contrato, data_acionamento,
           CASE strip_accents(lower(nfc_normalize(trim(forma_acionamento))))
               WHEN 'sms' THEN 'sms' WHEN 'email' THEN 'email' WHEN 'ligacao' THEN 'ligação'
               ELSE trim(forma_acionamento) END AS forma_acionamento
    FROM (SELECT * FROM debt_collection UNION ALL SELECT * FROM collection_archive) WHERE cpc = 1
)
SELECT forma_acionamento, count(DISTINCT (id_fatura, i.id_contrato)) AS faturas,
       count(DISTINCT (id_fatura, i.id_contrato)) FILTER (status = 'Paid' AND data_pgto - data_acionamento <= 30) AS pagas,
       pagas / faturas AS taxa
FROM contacts c JOIN invoices i ON i.id_fatura = c.num_fatura AND i.id_contrato = c.id_contrato
WHERE status IN ('Paid', 'Overdue') AND data_vcto < data_acionamento
  AND (data_pgto IS NULL OR data_pgto >= data_acionamento)
GROUP BY forma_acionamento
