-- Calls that fell into a down minute of their API, per day, server and client.
WITH judged AS (
    SELECT *, date_trunc('minute', ts) AS minute_start,
        regexp_matches(statuscode, '^(2|422$)') AS good
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND regexp_matches(statuscode, '^([25]|408$|422$)')
        AND ts IS NOT NULL
), marked AS (
    SELECT *, avg(good::INT) OVER (
        PARTITION BY serverorgid, endpoint, httpmethod, minute_start
    ) < 0.95 AS exposed
    FROM judged
)
SELECT ts_to_date_gmt AS ts_to_date, serverorgid, clientorgid, count(*) AS calls,
    count(*) FILTER (exposed) AS exposed_calls,
    count(*) FILTER (exposed AND NOT good) AS failed_calls,
    count(DISTINCT minute_start) FILTER (exposed) AS minutes_hit
FROM marked
GROUP BY ALL
HAVING exposed_calls > 0
