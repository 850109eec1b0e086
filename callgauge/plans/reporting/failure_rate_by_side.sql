-- The failure rate of each server and month as its clients report it and as it does itself.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), judged AS (
    SELECT date_trunc('month', ts_to_date_gmt)::DATE AS month_start, serverorgid, role,
        regexp_matches(statuscode, '^(5|408$)')::INT AS failed
    FROM reports
    WHERE role IN ('CLIENT', 'SERVER') AND status IN ('PAIRED', 'UNPAIRED', 'PAIRED_INCONSISTENT')
        AND regexp_matches(statuscode, '^([25]|408$|422$)')
)
SELECT month_start, serverorgid, count(*) FILTER (role = 'CLIENT') AS client_reports,
    count(*) FILTER (role = 'SERVER') AS server_reports,
    avg(failed) FILTER (role = 'CLIENT') AS client_failure_rate,
    avg(failed) FILTER (role = 'SERVER') AS server_failure_rate,
    client_failure_rate - server_failure_rate AS understated_by
FROM judged
GROUP BY month_start, serverorgid
