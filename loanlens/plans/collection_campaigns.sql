-- A contact more than 30 days after the one before it starts a new campaign.
WITH c AS (
    SELECT * FROM debt_collection UNION SELECT * FROM collection_archive
), g AS (
    SELECT *, coalesce(data_acionamento - lag(data_acionamento) OVER w > 30, true) AS novo FROM c WINDOW w AS (PARTITION BY id_contrato ORDER BY data_acionamento)
), n AS (
    SELECT *, sum(novo::INT) OVER (PARTITION BY id_contrato ORDER BY data_acionamento) AS campanha FROM g
)
SELECT id_contrato, min(data_acionamento) AS inicio, max(data_acionamento) AS fim, count(*) AS contatos,
       count(DISTINCT num_fatura) AS faturas, count(*) FILTER (WHERE cpc = 1) AS cpc
FROM n GROUP BY id_contrato, campanha
