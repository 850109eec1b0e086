-- Percentiles of the whole minutes from call to arrival, per month and reporter.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), sorted AS (
    SELECT date_trunc('month', ts_to_date_gmt)::DATE AS month_start,
        if(role = 'CLIENT', clientorgid, serverorgid) AS orgid, count(*) AS reports,
        count(*) FILTER (arrived_at >= ts) AS timed_reports,
        list_sort(
            list((epoch_us(arrived_at) - epoch_us(ts)) // 60000000) FILTER (arrived_at >= ts)
        ) AS delays
    FROM reports
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(timed_reports * 50 + 50) // 100] AS p50_minutes,
    delays[(timed_reports * 95 + 50) // 100] AS p95_minutes,
    delays[(timed_reports * 99 + 50) // 100] AS p99_minutes
FROM sorted
