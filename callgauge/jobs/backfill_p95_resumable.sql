-- Exact p95 response time per day of every payment and security API.
WITH reports AS (
    SELECT 'payments' AS source, * FROM reports_payments
    UNION ALL SELECT 'security' AS source, * FROM reports_security
)
SELECT source, ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod, count(*) AS qtd,
    (count(*) * 95 + 50) // 100 AS posicao_p95_nearest_rank,
    list_sort(list(processtimespan))[(count(*) * 95 + 50) // 100] AS p95
FROM reports
WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
    AND status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
    AND processtimespan > 0 AND ts_to_date_gmt IS NOT NULL
GROUP BY ALL
