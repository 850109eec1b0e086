-- The daily p95 figures inside the window of each look-up.
WITH daily AS (
    SELECT ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod, count(*) AS qtd,
        list_sort(list(processtimespan))[(count(*) * 95 + 50) // 100] AS p95
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
        AND processtimespan > 0
    GROUP BY ALL
)
SELECT request_id, ts_to_date, coalesce(daily.qtd, 0) AS qtd,
    (daily.qtd * 95 + 50) // 100 AS posicao_p95_nearest_rank, p95
FROM p95_requests
LEFT JOIN daily ON orgid = serverorgid AND ndpnt = endpoint AND mthd = httpmethod
    AND ts_to_date BETWEEN init_date AND final_date
