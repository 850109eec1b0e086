-- All calls and valid calls per day, server, client and API, June 2025.
WITH two_sided AS (
    SELECT 'clients' AS source, * FROM reports_clients
    UNION ALL SELECT 'payments' AS source, * FROM reports_payments
    UNION ALL SELECT 'security' AS source, * FROM reports_security
), calls AS (
    SELECT *, ts_to_date_gmt AS ts_to_date
    FROM two_sided
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
    UNION ALL BY NAME
    SELECT 'opendata' AS source, organisationid AS serverorgid, endpoint, httpmethod, status,
        statuscode, ts_to_date::DATE AS ts_to_date, ts_to_date_gmt
    FROM reports_opendata
)
SELECT ts_to_date, serverorgid, clientorgid, endpoint, httpmethod, count(*) AS total_requisicoes,
    count(*) FILTER (regexp_matches(statuscode, '^([25]|408$|422$)')) AS requisicoes_validas
FROM calls
WHERE ts_to_date BETWEEN '2025-06-01' AND '2025-06-30'
GROUP BY ALL
