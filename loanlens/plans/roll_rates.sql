-- Moves of instalments between states from each load to the next, and their share of the state they left.
WITH ranked AS (
    SELECT id_fatura, data_carga,
           max(CASE WHEN status = 'Paid' THEN 1 WHEN status = 'Open' THEN 2
                    WHEN status = 'Overdue' AND data_carga - data_vcto >= 1 THEN
                        3 + len(list_filter([30, 60, 90, 180, 360], lambda x: x < data_carga - data_vcto)) END) AS state
    FROM invoice_snapshots GROUP BY ALL
), names AS (SELECT ['pago', 'a vencer', '1-30', '31-60', '61-90', '91-180', '181-360', '>360'] AS n)
SELECT a.data_carga, n[a.state] AS faixa_origem, n[b.state] AS faixa_destino, count(*) AS parcelas,
       count(*) / sum(count(*)) OVER (PARTITION BY a.data_carga, a.state) AS taxa
FROM ranked a JOIN ranked b USING (id_fatura), names
WHERE a.state IS NOT NULL AND b.state IS NOT NULL
  AND b.data_carga = (SELECT min(data_carga) FROM invoice_snapshots s WHERE s.data_carga > a.data_carga)
GROUP BY a.data_carga, a.state, b.state, n
