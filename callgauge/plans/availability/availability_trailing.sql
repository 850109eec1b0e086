-- Daily availability per API with its mean over the last 90 calendar days.
WITH minutes AS (
    SELECT serverorgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date,
        date_trunc('minute', ts) AS minute_start, count(*) AS calls,
        count(*) FILTER (regexp_matches(statuscode, '^(2|422$)')) AS good
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND regexp_matches(statuscode, '^([25]|408$|422$)')
    GROUP BY ALL
), daily AS (
    SELECT serverorgid, endpoint, httpmethod, ts_to_date,
        avg((good / calls >= 0.95)::INT) AS disp_dia
    FROM minutes
    WHERE ts_to_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER recent AS days_seen, avg(disp_dia) OVER recent AS disp_90d
FROM daily
WINDOW recent AS (
    PARTITION BY serverorgid, endpoint, httpmethod ORDER BY ts_to_date
    RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW
)
