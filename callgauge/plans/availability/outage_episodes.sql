-- Unbroken runs of down minutes per API.
WITH down AS (
    SELECT serverorgid, endpoint, httpmethod, date_trunc('minute', ts) AS minute_start,
        count(*) AS calls, count(*) FILTER (regexp_matches(statuscode, '^(2|422$)')) AS good
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND regexp_matches(statuscode, '^([25]|408$|422$)')
        AND ts IS NOT NULL
    GROUP BY ALL
    HAVING good / calls < 0.95
), marked AS (
    SELECT *, lag(minute_start) OVER (
        PARTITION BY serverorgid, endpoint, httpmethod ORDER BY minute_start
    ) IS DISTINCT FROM minute_start - INTERVAL 1 MINUTE AS opens
    FROM down
), numbered AS (
    SELECT *, sum(opens::INT) OVER (
        PARTITION BY serverorgid, endpoint, httpmethod ORDER BY minute_start
    ) AS outage
    FROM marked
)
SELECT serverorgid, endpoint, httpmethod, min(minute_start) AS started_at,
    max(minute_start) + INTERVAL 1 MINUTE AS ended_at, count(*) AS down_minutes,
    sum(calls)::BIGINT AS total_requests, sum(calls - good)::BIGINT AS failed_calls
FROM numbered
GROUP BY serverorgid, endpoint, httpmethod, outage
