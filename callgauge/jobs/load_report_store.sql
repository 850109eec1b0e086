-- Reports loaded and quarantined per source and day.
WITH reports AS (
    SELECT 'clients' AS source, * FROM reports_clients
    UNION ALL SELECT 'payments' AS source, * FROM reports_payments
    UNION ALL SELECT 'security' AS source, * FROM reports_security
    UNION ALL BY NAME
    SELECT 'opendata' AS source, organisationid AS serverorgid, endpoint, httpmethod,
        ts_to_date AS ts, ts_to_date_gmt
    FROM reports_opendata
)
SELECT source, ts_to_date_gmt,
    CASE
        WHEN ts IS NULL OR ts_to_date_gmt IS NULL THEN 'no_time'
        WHEN source != 'opendata' AND coalesce(role, '') NOT IN ('CLIENT', 'SERVER') THEN 'bad_role'
        WHEN coalesce(serverorgid, '') = '' THEN 'no_server'
        WHEN coalesce(endpoint, '') = '' OR coalesce(httpmethod, '') = '' THEN 'no_api'
        ELSE 'loaded'
    END AS outcome,
    count(*) AS row_count
FROM reports
GROUP BY ALL
