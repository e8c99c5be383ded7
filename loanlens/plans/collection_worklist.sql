-- Overdue invoices with client, days past due and contacts so far.
WITH overdue AS (SELECT DISTINCT * FROM invoices WHERE status = 'Overdue'),
contacts AS (
    SELECT id_contrato, num_fatura, count(DISTINCT id_debt_collection) AS contatos,
           max(data_acionamento) AS ultimo_contato, bool_or(cpc = 1) AS houve_cpc
    FROM debt_collection GROUP BY id_contrato, num_fatura
)
SELECT o.id_fatura, o.id_contrato, c.id_cliente, o.data_vcto, o.vlr_parcela,
       CAST(datediff('day', o.data_vcto, (SELECT max(CAST(criado_em AS DATE)) FROM invoices)) AS INTEGER) AS dias_vencido,
       coalesce(k.contatos, 0) AS contatos, k.ultimo_contato, coalesce(k.houve_cpc, false) AS houve_cpc
FROM overdue o
LEFT JOIN contacts k ON k.id_contrato = o.id_contrato AND k.num_fatura = o.id_fatura
LEFT JOIN contracts c ON c.id_contrato = o.id_contrato
