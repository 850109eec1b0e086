-- Monthly availability per API, ranked among the servers of the same endpoint and method.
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
        count(*) FILTER (good / calls >= 0.95) AS minutes_disponible, count(*) AS total_minutes
    FROM minutes
    GROUP BY ALL
)
SELECT *, minutes_disponible / total_minutes AS availability,
    count(*) OVER same_api AS peers,
    (rank() OVER (same_api ORDER BY minutes_disponible / total_minutes DESC))::INT AS peer_rank
FROM monthly
WINDOW same_api AS (PARTITION BY month_start, endpoint, httpmethod)
