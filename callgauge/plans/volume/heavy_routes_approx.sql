-- Server APIs with at least 0.2 % of all calls.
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
SELECT serverorgid, endpoint, httpmethod, count(*) AS calls_estimate,
    (SELECT count(*) FROM calls) AS total_calls
FROM calls
GROUP BY serverorgid, endpoint, httpmethod
HAVING count(*) * 500 >= (SELECT count(*) FROM calls)
