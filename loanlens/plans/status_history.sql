-- Unbroken series of equal statuses of each instalment over the loads.
WITH s AS (
    SELECT id_fatura, data_vcto, data_carga,
           max(coalesce((SELECT v.s FROM (VALUES ('Open'), ('Overdue'), ('Paid')) v(s) WHERE lower(v.s) = lower(trim(status))), trim(status))) AS status
    FROM invoice_snapshots WHERE data_carga IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id_fatura, data_vcto ORDER BY data_carga)
            - row_number() OVER (PARTITION BY id_fatura, data_vcto, status ORDER BY data_carga) AS island
    FROM s
), runs AS (
    SELECT id_fatura, data_vcto, status, island, min(data_carga) AS desde, count(*) AS cargas FROM numbered GROUP BY ALL
)
SELECT id_fatura, data_vcto, status, desde,
       lead(desde) OVER (PARTITION BY id_fatura, data_vcto ORDER BY desde) AS ate, cargas
FROM runs
