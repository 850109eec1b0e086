-- Share of overload answers per institution and day, August and September 2025.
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
SELECT serverorgid AS orgid, ts_to_date, count(*) FILTER (statuscode = '529') AS volume_529,
    count(*) AS volume_total, avg((statuscode = '529')::INT) AS percentual_529
FROM calls
WHERE status NOT IN ('PAIRED_INCONSISTENT', 'DISCARDED')
    AND regexp_matches(statuscode, '^([25]|408$|422$)')
    AND ts_to_date BETWEEN '2025-08-01' AND '2025-09-30'
GROUP BY ALL
ORDER BY ALL
