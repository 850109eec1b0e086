-- Daily p95 per API with and without the answers with code 423.
WITH sorted AS (
    SELECT ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod,
        count(*) AS qtd, count(*) FILTER (statuscode != '423') AS qtd_old,
        list_sort(list(processtimespan)) AS times,
        list_sort(list(processtimespan) FILTER (statuscode != '423')) AS old_times
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
        AND processtimespan > 0
    GROUP BY ALL
)
SELECT ts_to_date, serverorgid, endpoint, httpmethod, qtd, times[(qtd * 95 + 50) // 100] AS p95,
    qtd_old, old_times[(qtd_old * 95 + 50) // 100] AS p95_old, p95 - p95_old AS difference
FROM sorted
