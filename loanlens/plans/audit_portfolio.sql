-- Rows breaking each integrity rule, per table and rule, zero counts included.
WITH b AS (
    SELECT *, count(*) OVER (PARTITION BY id_cliente) AS k FROM borrowers
),
c AS (
    SELECT *, count(*) OVER (PARTITION BY id_contrato) AS k,
           NOT EXISTS (SELECT 1 FROM borrowers p WHERE p.id_cliente = contracts.id_cliente) AS orphan
    FROM contracts
),
i AS (
    SELECT *, count(*) OVER (PARTITION BY id_fatura) AS k,
           NOT EXISTS (SELECT 1 FROM contracts p WHERE p.id_contrato = invoices.id_contrato) AS orphan
    FROM invoices
),
d AS (
    SELECT *, count(*) OVER (PARTITION BY id_debt_collection) AS k,
           NOT EXISTS (SELECT 1 FROM contracts p WHERE p.id_contrato = debt_collection.id_contrato) AS orphan
    FROM debt_collection
)
SELECT 'borrowers' AS tabela, 'chave_primaria' AS regra, count(*) FILTER (WHERE id_cliente IS NULL OR k > 1) AS linhas FROM b
UNION ALL SELECT 'borrowers', 'nao_nulo', count(*) FILTER (WHERE id_cliente IS NULL OR nome IS NULL OR segmento IS NULL OR uf IS NULL OR data_cadastro IS NULL) FROM b
UNION ALL SELECT 'borrowers', 'limites', count(*) FILTER (WHERE length(nome) > 150 OR length(segmento) > 50 OR length(uf) > 2) FROM b
UNION ALL SELECT 'contracts', 'chave_primaria', count(*) FILTER (WHERE id_contrato IS NULL OR k > 1) FROM c
UNION ALL SELECT 'contracts', 'nao_nulo', count(*) FILTER (WHERE id_contrato IS NULL OR id_cliente IS NULL OR data_emissao IS NULL OR valor_total IS NULL OR parcelas IS NULL) FROM c
UNION ALL SELECT 'contracts', 'chave_estrangeira', count(*) FILTER (WHERE orphan) FROM c
UNION ALL SELECT 'contracts', 'limites', count(*) FILTER (WHERE abs(valor_total) >= 1000000000000) FROM c
UNION ALL SELECT 'invoices', 'chave_primaria', count(*) FILTER (WHERE id_fatura IS NULL OR k > 1) FROM i
UNION ALL SELECT 'invoices', 'nao_nulo', count(*) FILTER (WHERE id_fatura IS NULL OR id_contrato IS NULL OR num_parcela IS NULL OR data_vcto IS NULL OR vlr_parcela IS NULL OR status IS NULL) FROM i
UNION ALL SELECT 'invoices', 'chave_estrangeira', count(*) FILTER (WHERE orphan) FROM i
UNION ALL SELECT 'invoices', 'dominio_status', count(*) FILTER (WHERE status IS NULL OR status NOT IN ('Paid', 'Overdue', 'Open')) FROM i
UNION ALL SELECT 'invoices', 'limites', count(*) FILTER (WHERE length(status) > 20 OR abs(vlr_parcela) >= 1000000000000) FROM i
UNION ALL SELECT 'debt_collection', 'chave_primaria', count(*) FILTER (WHERE id_debt_collection IS NULL OR k > 1) FROM d
UNION ALL SELECT 'debt_collection', 'nao_nulo', count(*) FILTER (WHERE id_debt_collection IS NULL OR id_contrato IS NULL OR num_fatura IS NULL OR data_acionamento IS NULL OR forma_acionamento IS NULL OR cpc IS NULL) FROM d
UNION ALL SELECT 'debt_collection', 'chave_estrangeira', count(*) FILTER (WHERE orphan) FROM d
UNION ALL SELECT 'debt_collection', 'limites', count(*) FILTER (WHERE length(forma_acionamento) > 50) FROM d
