-- Availability per server, product and day.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), minutes AS (
    SELECT serverorgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date,
        date_trunc('minute', ts),
        count(*) AS calls, count(*) FILTER (regexp_matches(statuscode, '^(2|422$)')) AS good
    FROM reports
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND regexp_matches(statuscode, '^([25]|408$|422$)')
    GROUP BY ALL
)
SELECT serverorgid, product, ts_to_date,
    count(*) FILTER (good / calls >= 0.95) AS minutes_disponible, count(*) AS total_minutes,
    sum(calls)::BIGINT AS volume, minutes_disponible / total_minutes AS disp_dia
FROM minutes LEFT JOIN api_endpoints USING (endpoint)
GROUP BY serverorgid, product, ts_to_date
