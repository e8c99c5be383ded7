-- The latest load on or before each contact, by an as-of join.
WITH c AS (
    SELECT * FROM debt_collection UNION SELECT * FROM collection_archive
), s AS (
    SELECT * FROM invoice_snapshots
    QUALIFY row_number() OVER (PARTITION BY id_fatura, data_carga ORDER BY data_vcto NULLS LAST, status) = 1
)
SELECT id_debt_collection, num_fatura, data_acionamento, data_carga, status, (data_acionamento - data_vcto)::INT AS dias_vencido
FROM c ASOF LEFT JOIN s ON c.num_fatura = s.id_fatura AND c.data_acionamento >= s.data_carga
