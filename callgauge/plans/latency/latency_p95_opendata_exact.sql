-- Exact p95 response time, in whole milliseconds, per local day and open-data API.
SELECT ts_to_date_gmt AS ts_to_date, organisationid AS serverorgid, endpoint, httpmethod,
    count(*) AS qtd, (count(*) * 95 + 50) // 100 AS posicao_p95_nearest_rank,
    round(list_sort(list(processtimespan))[(count(*) * 95 + 50) // 100])::BIGINT AS p95
FROM reports_opendata
WHERE status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
    AND processtimespan > 0 AND processtimespan < 2 ** 63 AND ts_to_date_gmt IS NOT NULL
GROUP BY ALL
ORDER BY ALL
