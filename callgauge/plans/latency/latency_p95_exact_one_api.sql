-- Exact p95 response time of one API on one day.
SELECT ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod, count(*) AS qtd,
    (count(*) * 95 + 50) // 100 AS posicao_p95_nearest_rank,
    list_sort(list(processtimespan))[(count(*) * 95 + 50) // 100] AS p95
FROM reports_clients
WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
    AND status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
    AND processtimespan > 0 AND ts_to_date_gmt = '2025-07-02'
    AND serverorgid = '3ba6bc4b-0013-47df-ac5b-b50d0d4e3f5f'
    AND endpoint = '/share/wallets/v1/purses/{purseId}/movements' AND httpmethod = 'GET'
GROUP BY ALL
ORDER BY ALL
