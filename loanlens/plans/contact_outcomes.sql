-- Contacts per folded channel, month and outcome.
WITH contacts AS (SELECT DISTINCT * FROM debt_collection)
SELECT CASE lower(strip_accents(regexp_replace(forma_acionamento, '^\s+|\s+$', '', 'g'))) WHEN 'sms' THEN 'sms' WHEN 'email' THEN 'email' WHEN 'ligacao' THEN 'ligação' ELSE regexp_replace(forma_acionamento, '^\s+|\s+$', '', 'g') END AS forma_acionamento,
       CAST(date_trunc('month', data_acionamento) AS DATE) AS mes, resultado, count(*) AS contatos
FROM contacts GROUP BY 1, 2, 3
