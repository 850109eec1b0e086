-- Days over the response-time limit, and their longest run, per month and API.
WITH daily AS (
    SELECT ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod, count(*) AS qtd,
        list_sort(list(processtimespan))[(count(*) * 95 + 50) // 100] AS p95
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
        AND processtimespan > 0
    GROUP BY ALL
), judged AS (
    SELECT *, date_trunc('month', ts_to_date)::DATE AS month_start, p95 > p95_limit_ms AS is_over
    FROM daily JOIN api_endpoints USING (endpoint)
    WHERE ts_to_date IS NOT NULL AND p95_limit_ms IS NOT NULL
), monthly AS (
    SELECT month_start, serverorgid, endpoint, httpmethod, p95_limit_ms,
        count(*) AS days_measured, count(*) FILTER (is_over) AS days_over,
        list(day(ts_to_date)) FILTER (is_over) AS over_days
    FROM judged
    GROUP BY ALL
), drawn AS (
    SELECT * EXCLUDE (over_days),
        array_to_string([if(list_contains(over_days, d), 'x', ' ') FOR d IN range(1, 32)], '')
            AS calendar
    FROM monthly
)
SELECT * EXCLUDE (calendar), list_max([len(run) FOR run IN split(calendar, ' ')]) AS longest_run
FROM drawn
