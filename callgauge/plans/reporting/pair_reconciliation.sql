-- Each side's paired reports and median response time per source, day, server and client.
WITH reports AS (
    SELECT 'clients' AS source, * FROM reports_clients
    UNION ALL SELECT 'payments' AS source, * FROM reports_payments
    UNION ALL SELECT 'security' AS source, * FROM reports_security
)
SELECT source, ts_to_date_gmt AS ts_to_date, serverorgid, clientorgid,
    count(*) FILTER (role = 'CLIENT') AS client_reports,
    count(*) FILTER (role = 'SERVER') AS server_reports,
    client_reports - server_reports AS count_gap,
    quantile_disc(processtimespan, 0.5) FILTER (role = 'CLIENT' AND processtimespan > 0)
        AS client_median_ms,
    quantile_disc(processtimespan, 0.5) FILTER (role = 'SERVER' AND processtimespan > 0)
        AS server_median_ms,
    client_median_ms - server_median_ms AS latency_gap_ms
FROM reports
WHERE status = 'PAIRED' AND role IN ('CLIENT', 'SERVER')
GROUP BY source, ts_to_date_gmt, serverorgid, clientorgid
