-- Calls per source, month, server and response code.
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
), codes AS (
    SELECT source, date_trunc('month', ts_to_date_gmt)::DATE AS month_start, serverorgid,
        statuscode,
        CASE
            WHEN regexp_matches(statuscode, '^(2|422$)') THEN 'success'
            WHEN regexp_matches(statuscode, '^(5|408$)') THEN 'failure'
            ELSE 'ignored'
        END AS code_class,
        count(*) AS calls
    FROM calls
    GROUP BY ALL
)
SELECT *, calls / sum(calls) OVER (PARTITION BY source, month_start, serverorgid) AS share
FROM codes
