-- Exact p95 response time per day and API.
SELECT ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod, count(*) AS qtd,
    (count(*) * 95 + 50) // 100 AS posicao_p95_nearest_rank,
    list_sort(list(processtimespan))[(count(*) * 95 + 50) // 100] AS p95
FROM reports_clients
WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
    AND status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
    AND processtimespan > 0 AND ts_to_date_gmt IS NOT NULL
GROUP BY ALL
ORDER BY ALL
