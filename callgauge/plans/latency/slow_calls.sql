-- Calls slower than the p95 of their API and day.
WITH ranked AS (
    SELECT ts_to_date_gmt AS ts_to_date, serverorgid, endpoint, httpmethod, clientorgid, ts,
        statuscode, processtimespan,
        row_number() OVER (api_day ORDER BY processtimespan)
            = (count(*) OVER api_day * 95 + 50) // 100 AS is_p95
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND statuscode NOT IN ('429', '529')
        AND processtimespan > 0
    WINDOW api_day AS (PARTITION BY ts_to_date_gmt, serverorgid, endpoint, httpmethod)
)
SELECT * EXCLUDE (is_p95), max(processtimespan) FILTER (is_p95) OVER (
    PARTITION BY ts_to_date, serverorgid, endpoint, httpmethod
) AS p95
FROM ranked
QUALIFY processtimespan > p95
