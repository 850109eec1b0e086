-- Volume by side once all three waves of reports are in.
WITH sides AS (
    SELECT unnest([serverorgid, clientorgid]) AS orgid, unnest([true, false]) AS serves,
        endpoint, httpmethod, ts_to_date_gmt AS ts_to_date,
        CASE
            WHEN arrived_at <= ts_to_date_gmt + INTERVAL 35 HOUR THEN 1
            WHEN arrived_at <= ts + INTERVAL 7 DAY THEN 2
            ELSE 3
        END AS wave
    FROM reports_clients
    WHERE (role = 'CLIENT' OR role = 'SERVER' AND status = 'UNPAIRED')
)
SELECT orgid, endpoint, httpmethod, ts_to_date, count(*) FILTER (serves) AS volume_as_server,
    count(*) FILTER (NOT serves) AS volume_as_client, count(*) AS volume_total,
    max(wave) AS last_batch
FROM sides
GROUP BY ALL
