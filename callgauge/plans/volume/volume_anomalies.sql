-- Each server's daily calls against the same weekday of the seven weeks before.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), counted AS (
    SELECT serverorgid, ts_to_date_gmt AS ts_to_date, count(*) AS calls
    FROM reports
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
        AND serverorgid IS NOT NULL AND ts_to_date_gmt IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT serverorgid, unnest(
        generate_series(first_day, (SELECT max(ts_to_date) FROM counted), INTERVAL 1 DAY)
    )::DATE AS ts_to_date
    FROM (SELECT serverorgid, min(ts_to_date) AS first_day FROM counted GROUP BY serverorgid)
), series AS (
    SELECT serverorgid, ts_to_date, coalesce(counted.calls, 0) AS calls,
        list(coalesce(counted.calls, 0)) OVER (
            PARTITION BY serverorgid, dayofweek(ts_to_date) ORDER BY ts_to_date
            ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM calendar LEFT JOIN counted USING (serverorgid, ts_to_date)
), centred AS (
    SELECT *, list_sort(earlier)[4] AS baseline FROM series WHERE len(earlier) = 7
), compared AS (
    SELECT * EXCLUDE (earlier), list_sort([abs(n - baseline) FOR n IN earlier])[4] AS spread
    FROM centred
)
SELECT *,
    CASE
        WHEN calls - baseline > 5 * greatest(spread, 1) THEN 'high'
        WHEN baseline - calls > 5 * greatest(spread, 1) THEN 'low'
        ELSE 'normal'
    END AS direction
FROM compared
