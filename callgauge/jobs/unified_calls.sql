-- One row per call over all four sources.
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
SELECT source, ts_to_date, serverorgid, clientorgid, endpoint, httpmethod, status, statuscode,
    coalesce(regexp_matches(statuscode, '^([25]|408$|422$)'), false) AS is_valid
FROM calls
