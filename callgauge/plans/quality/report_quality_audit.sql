-- Faulty reports per source and reporter.
WITH reports AS (
    SELECT 'clients' AS source, * FROM reports_clients
    UNION ALL SELECT 'payments' AS source, * FROM reports_payments
    UNION ALL SELECT 'security' AS source, * FROM reports_security
)
SELECT source, if(role = 'CLIENT', clientorgid, serverorgid) AS orgid, count(*) AS total_rows,
    count(*) - count(*) FILTER (role IN ('CLIENT', 'SERVER')) AS bad_role,
    count(*) - count(*) FILTER (
        status IN ('PAIRED', 'UNPAIRED', 'PAIRED_INCONSISTENT', 'DISCARDED')
    ) AS bad_status,
    count(*) - count(*) FILTER (regexp_full_match(statuscode, '[1-5][0-9][0-9]')) AS bad_code,
    count(*) - count(*) FILTER (processtimespan > 0) AS bad_latency,
    count(*) - count(*) FILTER (ts_to_date_gmt = (ts - INTERVAL 3 HOUR)::DATE) AS bad_day,
    count(*) - count(*) FILTER (arrived_at >= ts) AS bad_arrival,
    count(*) - count(institutions.orgid) AS unlisted_server,
    count(*) - count(product) AS unlisted_endpoint
FROM reports
LEFT JOIN institutions ON serverorgid = institutions.orgid
LEFT JOIN api_endpoints USING (endpoint)
GROUP BY ALL
