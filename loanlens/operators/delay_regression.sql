-- Unrounded least-squares slope and correlation of delay on paid-instalment ordinal.
WITH paid AS (
    SELECT c.id_cliente, i.id_fatura, i.id_contrato, i.num_parcela, i.data_vcto, i.data_pgto,
           CAST(datediff('day', i.data_vcto, i.data_pgto) AS INTEGER) AS dias_atraso
    FROM invoices i JOIN contracts c ON c.id_contrato = i.id_contrato
    WHERE i.status = 'Paid'
),
numbered AS (
    SELECT id_cliente, CAST(dias_atraso AS BIGINT) AS y,
           CAST(row_number() OVER (PARTITION BY id_cliente ORDER BY data_vcto NULLS LAST, id_fatura, id_contrato, num_parcela, data_pgto NULLS LAST) AS HUGEINT) AS x
    FROM paid
),
sums AS (
    SELECT id_cliente, CAST(count(y) AS HUGEINT) AS m,
           CAST(coalesce(sum(y), 0) AS HUGEINT) AS sy,
           CAST(coalesce(sum(y * y), 0) AS HUGEINT) AS syy,
           CAST(coalesce(sum(CASE WHEN y IS NOT NULL THEN x END), 0) AS HUGEINT) AS sx,
           CAST(coalesce(sum(CASE WHEN y IS NOT NULL THEN x * x END), 0) AS HUGEINT) AS sxx,
           CAST(coalesce(sum(x * y), 0) AS HUGEINT) AS sxy
    FROM numbered GROUP BY id_cliente
),
c AS (SELECT *, m * sxx - sx * sx AS cxx, m * syy - sy * sy AS cyy, m * sxy - sx * sy AS cxy FROM sums)
SELECT id_cliente, CAST(m AS BIGINT) AS pares,
       CASE WHEN cxx > 0 THEN CAST(cxy AS DOUBLE) / CAST(cxx AS DOUBLE) END AS slope,
       CASE WHEN cxx > 0 AND cyy > 0 THEN CAST(cxy AS DOUBLE) / sqrt(CAST(cxx AS DOUBLE) * CAST(cyy AS DOUBLE)) END
           AS correlacao
FROM c
