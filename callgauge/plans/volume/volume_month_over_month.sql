-- Calls per institution, side and month against the month before.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), sides AS (
    SELECT unnest([serverorgid, clientorgid]) AS orgid, unnest(['SERVER', 'CLIENT']) AS side,
        date_trunc('month', ts_to_date_gmt)::DATE AS month_start
    FROM reports
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND ts_to_date_gmt IS NOT NULL
), padded AS (
    SELECT *, 1 AS weight FROM sides
    UNION ALL
    SELECT orgid, side, unnest(
        (SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH) FROM sides)
    )::DATE, 0
    FROM (SELECT DISTINCT orgid, side FROM sides)
), monthly AS (
    SELECT orgid, side, month_start, sum(weight)::BIGINT AS calls FROM padded GROUP BY ALL
)
SELECT *, lag(calls) OVER (PARTITION BY orgid, side ORDER BY month_start) AS previous_calls,
    (calls - previous_calls) / nullif(previous_calls, 0) AS growth
FROM monthly
