-- One row per distinct report with its first arrival and its number of copies.
WITH reports AS (
    SELECT 'clients' AS source, * FROM reports_clients
    UNION ALL SELECT 'payments' AS source, * FROM reports_payments
    UNION ALL SELECT 'security' AS source, * FROM reports_security
)
SELECT source, role, status, serverorgid, clientorgid, endpoint, httpmethod, statuscode,
    processtimespan, ts, ts_to_date_gmt, min(arrived_at) AS arrived_at, count(*) AS copies
FROM reports
GROUP BY ALL
