-- Paid instalments per due month split by anomaly label.
WITH labelled AS (
    WITH paid AS (
        SELECT c.id_cliente, i.id_fatura, i.id_contrato, i.num_parcela, i.data_vcto, i.data_pgto,
               CAST(datediff('day', i.data_vcto, i.data_pgto) AS INTEGER) AS dias_atraso
        FROM invoices i JOIN contracts c ON c.id_contrato = i.id_contrato
        WHERE i.status = 'Paid'
    ),
    hist AS (
        SELECT *,
               row_number() OVER w AS ordem,
               CAST(count(dias_atraso) OVER wp AS HUGEINT) AS n,
               CAST(coalesce(sum(dias_atraso) OVER wp, 0) AS HUGEINT) AS s,
               CAST(coalesce(sum(CAST(dias_atraso AS BIGINT) * dias_atraso) OVER wp, 0) AS HUGEINT) AS q
        FROM paid
        WINDOW w AS (PARTITION BY id_cliente
                     ORDER BY data_vcto NULLS LAST, id_fatura, id_contrato, num_parcela, data_pgto NULLS LAST),
               wp AS (PARTITION BY id_cliente
                      ORDER BY data_vcto NULLS LAST, id_fatura, id_contrato, num_parcela, data_pgto NULLS LAST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ),
    band AS (
        SELECT *, n * dias_atraso - s AS gap,
               abs(n * dias_atraso - s) - 3 * n AS a
        FROM hist
    )
    SELECT id_cliente, id_contrato, num_parcela, data_vcto, dias_atraso,
           CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) * 10 + n) // (2 * n)) AS DOUBLE) / 10.0 END
               AS media_historica,
           CASE WHEN n > 1 THEN
               CAST(floor((sqrt(CAST((n * q - s * s) * 400 AS DOUBLE) / CAST(n * (n - 1) AS DOUBLE)) + 1) / 2) AS DOUBLE) / 10.0
           END AS desvio_historico,
           CASE
               WHEN ordem = 1 THEN 'Sem histórico anterior'
               WHEN a > 0 AND (n = 1 OR a * a * (n - 1) > n * (n * q - s * s)) AND gap > 0
                   THEN 'Piora pontual (acima do histórico dele)'
               WHEN a > 0 AND (n = 1 OR a * a * (n - 1) > n * (n * q - s * s)) AND gap < 0
                   THEN 'Melhora pontual (abaixo do histórico dele)'
               ELSE 'Dentro do histórico'
           END AS classificacao_pontual
    FROM band
)
SELECT CAST(date_trunc('month', data_vcto) AS DATE) AS mes, count(*) AS pagamentos,
       count(*) FILTER (WHERE classificacao_pontual = 'Sem histórico anterior') AS sem_historico,
       count(*) FILTER (WHERE classificacao_pontual = 'Piora pontual (acima do histórico dele)') AS piora,
       count(*) FILTER (WHERE classificacao_pontual = 'Melhora pontual (abaixo do histórico dele)') AS melhora,
       count(*) FILTER (WHERE classificacao_pontual = 'Dentro do histórico') AS dentro
FROM labelled GROUP BY 1
