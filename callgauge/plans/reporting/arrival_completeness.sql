-- The share of each day's reports that were in 0 to 7 days later.
WITH reports AS (
    SELECT 'clients' AS source, * FROM reports_clients
    UNION ALL SELECT 'payments' AS source, * FROM reports_payments
    UNION ALL SELECT 'security' AS source, * FROM reports_security
), checks AS (
    SELECT source, ts_to_date_gmt AS ts_to_date, unnest(range(8))::INT AS lag_days,
        (arrived_at - INTERVAL 3 HOUR)::DATE - ts_to_date_gmt AS delay
    FROM reports
    WHERE ts_to_date_gmt IS NOT NULL
)
SELECT source, ts_to_date, lag_days, count(*) AS total_reports,
    count(*) FILTER (delay <= lag_days) AS arrived_reports,
    arrived_reports / total_reports AS completeness
FROM checks
GROUP BY source, ts_to_date, lag_days
