-- Down minutes allowed at 99.5 % availability, and those that occurred, per month and API.
WITH minutes AS (
    SELECT serverorgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date,
        date_trunc('minute', ts) AS minute_start, count(*) AS calls,
        count(*) FILTER (regexp_matches(statuscode, '^(2|422$)')) AS good
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND regexp_matches(statuscode, '^([25]|408$|422$)')
    GROUP BY ALL
), monthly AS (
    SELECT date_trunc('month', ts_to_date)::DATE AS month_start, serverorgid, endpoint, httpmethod,
        count(*) AS total_minutes, count(*) // 200 AS budget_minutes,
        count(*) FILTER (good / calls < 0.95) AS down_minutes,
        list(ts_to_date ORDER BY ts_to_date) FILTER (good / calls < 0.95) AS down_days
    FROM minutes
    WHERE ts_to_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (down_days), down_days[budget_minutes + 1] AS exhausted_on FROM monthly
