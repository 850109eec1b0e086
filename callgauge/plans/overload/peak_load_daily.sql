-- The most calls in any sliding second and minute per server and day.
WITH reports AS (
    SELECT * FROM reports_clients
    UNION ALL SELECT * FROM reports_payments
    UNION ALL SELECT * FROM reports_security
), loads AS (
    SELECT serverorgid, ts_to_date_gmt AS ts_to_date, ts,
        count(*) OVER (timeline RANGE BETWEEN 999999 PRECEDING AND CURRENT ROW) AS load_1s,
        count(*) OVER (timeline RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS load_60s
    FROM reports
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED') AND ts IS NOT NULL
    WINDOW timeline AS (PARTITION BY serverorgid ORDER BY epoch_us(ts))
)
SELECT serverorgid, ts_to_date, count(*) AS calls, max(load_1s) AS peak_1s,
    max(load_60s) AS peak_60s, first(ts ORDER BY load_60s DESC, ts) AS peak_at
FROM loads
GROUP BY ALL
