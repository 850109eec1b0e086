-- Availability per API and day, August to October 2025.
WITH minutes AS (
    SELECT serverorgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date,
        date_trunc('minute', ts) AS minute_start, count(*) AS calls,
        count(*) FILTER (regexp_matches(statuscode, '^(2|422$)')) AS good
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND regexp_matches(statuscode, '^([25]|408$|422$)')
    GROUP BY ALL
)
SELECT serverorgid, endpoint, httpmethod, ts_to_date,
    count(*) FILTER (good / calls >= 0.95) AS minutes_disponible, count(*) AS total_minutes,
    sum(calls)::BIGINT AS volume, minutes_disponible / total_minutes AS disp_dia
FROM minutes
WHERE ts_to_date BETWEEN '2025-08-01' AND '2025-10-31'
GROUP BY serverorgid, endpoint, httpmethod, ts_to_date
