-- Calls, servers and clients per month, product and API version.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), versions AS (
    SELECT date_trunc('month', ts_to_date_gmt)::DATE AS month_start, product,
        [part FOR part IN split(endpoint, '/') IF regexp_full_match(part, 'v[0-9]+')][1]
            AS api_version,
        count(*) AS calls, count(DISTINCT serverorgid) AS server_count,
        count(DISTINCT clientorgid) AS client_count
    FROM reports JOIN api_endpoints USING (endpoint)
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
    GROUP BY month_start, product, api_version
)
SELECT month_start, product, api_version, calls,
    calls / sum(calls) OVER (PARTITION BY month_start, product) AS share, server_count, client_count
FROM versions
