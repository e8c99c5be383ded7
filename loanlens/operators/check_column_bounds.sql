-- Cells longer than their declared size or beyond DECIMAL(14,2).
SELECT 'borrowers' AS tabela, 'nome' AS coluna, id_cliente AS id_linha, nome AS valor FROM borrowers WHERE length(nome) > 150
UNION ALL SELECT 'borrowers', 'segmento', id_cliente, segmento FROM borrowers WHERE length(segmento) > 50
UNION ALL SELECT 'borrowers', 'uf', id_cliente, uf FROM borrowers WHERE length(uf) > 2
UNION ALL SELECT 'contracts', 'valor_total', id_contrato, CAST(valor_total AS VARCHAR) FROM contracts WHERE abs(valor_total) >= 1000000000000
UNION ALL SELECT 'invoices', 'status', id_fatura, status FROM invoices WHERE length(status) > 20
UNION ALL SELECT 'invoices', 'vlr_parcela', id_fatura, CAST(vlr_parcela AS VARCHAR) FROM invoices WHERE abs(vlr_parcela) >= 1000000000000
UNION ALL SELECT 'debt_collection', 'forma_acionamento', id_debt_collection, forma_acionamento FROM debt_collection WHERE length(forma_acionamento) > 50
