-- The five busiest clients of each server and month.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), clients AS (
    SELECT date_trunc('month', ts_to_date_gmt)::DATE AS month_start, serverorgid, clientorgid,
        count(*) AS calls, count(*) FILTER (statuscode IN ('429', '529')) AS refused_calls
    FROM reports
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND serverorgid IS NOT NULL AND clientorgid IS NOT NULL AND ts_to_date_gmt IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, serverorgid,
    (row_number() OVER (server_month ORDER BY calls DESC, clientorgid))::INT AS client_rank,
    clientorgid, calls, calls / sum(calls) OVER server_month AS share, refused_calls
FROM clients
WINDOW server_month AS (PARTITION BY month_start, serverorgid)
QUALIFY client_rank <= 5
