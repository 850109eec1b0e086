-- Every minute with traffic per API and day.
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
    strftime(minute_start, '%Y-%m-%d %H:%M:%S') AS minute_ts,
    good::DOUBLE AS sucess, calls AS total_requests, good / calls >= 0.95 AS is_up
FROM minutes
