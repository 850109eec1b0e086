-- Minutes in which at least two servers were down.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), servers AS (
    SELECT serverorgid, date_trunc('minute', ts) AS minute_start, count(*) AS calls,
        count(*) FILTER (regexp_matches(statuscode, '^(2|422$)')) AS good
    FROM reports
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND regexp_matches(statuscode, '^([25]|408$|422$)')
        AND ts IS NOT NULL AND serverorgid IS NOT NULL
    GROUP BY ALL
)
SELECT minute_start, count(*) AS servers_seen,
    count(*) FILTER (good / calls < 0.95) AS servers_down,
    list(serverorgid ORDER BY serverorgid) FILTER (good / calls < 0.95) AS down_orgids,
    (sum(calls - good) FILTER (good / calls < 0.95))::BIGINT AS failed_calls
FROM servers
GROUP BY minute_start
HAVING servers_down >= 2
