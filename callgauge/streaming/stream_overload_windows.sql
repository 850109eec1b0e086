-- Sliding five-minute windows with an overload answer, per server.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), placed AS (
    SELECT serverorgid, statuscode = '529' AS refused,
        date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start
    FROM reports
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status NOT IN ('PAIRED_INCONSISTENT', 'DISCARDED')
        AND regexp_matches(statuscode, '^([25]|408$|422$)') AND ts IS NOT NULL
)
SELECT serverorgid, window_start, count(*) FILTER (refused) AS volume_529,
    count(*) AS volume_total, avg(refused::INT) AS percentual_529
FROM placed
GROUP BY ALL
HAVING volume_529 > 0
