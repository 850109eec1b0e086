-- Final availability per API and day beside the figure at the morning deadline.
WITH judged AS (
    SELECT *, regexp_matches(statuscode, '^(2|422$)')::INT AS good,
        coalesce(arrived_at <= ts_to_date_gmt + INTERVAL 35 HOUR, false) AS timely
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND status != 'PAIRED_INCONSISTENT' AND regexp_matches(statuscode, '^([25]|408$|422$)')
), minutes AS (
    SELECT serverorgid, endpoint, httpmethod, ts_to_date_gmt AS ts_to_date,
        date_trunc('minute', ts),
        count(*) AS calls, count(*) FILTER (timely) AS timely_calls,
        avg(good) >= 0.95 AS up, avg(good) FILTER (timely) >= 0.95 AS first_up
    FROM judged
    GROUP BY ALL
)
SELECT serverorgid, endpoint, httpmethod, ts_to_date, sum(calls)::BIGINT AS volume,
    avg(up::INT) AS disp_dia, avg(first_up::INT) AS first_disp_dia,
    CASE sum(timely_calls) WHEN 0 THEN 'inserted' WHEN sum(calls) THEN 'unchanged' ELSE 'updated'
    END AS change_kind
FROM minutes
GROUP BY ALL
